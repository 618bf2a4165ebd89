"""Data quality checks on the raw export, for issues that cleaning would silently ignore."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import any_of, alias_columns
from holdfast.functions.numbers import parse_number, finite_or_null
from holdfast.operators.dedup import deduplicate_accounts
from holdfast.schema import ACCOUNT_COLUMNS, SERVICE_COLUMNS


def _build_quality_checks() -> dict[str, Column]:
    tenure = F.col("tenure")
    monthly = finite_or_null(F.col("monthly_charges"))
    total = parse_number(F.col("total_charges"))
    return {
        "no_id": F.isnull("customer_id"),
        "bad_tenure": tenure.isNull() | (tenure < 0),
        "bad_monthly_charges": monthly.isNull() | (monthly < 0),
        "billed_without_amount": (tenure > 0) & total.isNull(),
        "negative_total": total < 0,
        "null_service": any_of(map(F.isnull, SERVICE_COLUMNS)),
    }


def find_quality_violations(accounts_df: DataFrame) -> DataFrame:
    """Return one row per deduplicated account and failed check. Checks run first, so only flags are shuffled."""
    checks = _build_quality_checks()
    return (
        deduplicate_accounts(
            accounts_df.select("line_no", "customer_id", *alias_columns(checks))
        )
        .unpivot(["line_no", "customer_id"], list(checks), "fault", "is_found")
        .filter("is_found")
        .select("line_no", "fault", "customer_id")
    )


def find_duplicate_ids(accounts_df: DataFrame) -> DataFrame:
    """Report each duplicate customer ID with its retained line, distinct version count and label conflict flag."""
    return (
        accounts_df.groupBy(*ACCOUNT_COLUMNS)
        .agg(F.count("*").alias("n_rows"), F.min("line_no").alias("line_no"))
        .groupBy("customer_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("line_no").alias("kept_line_no"),
            F.min_by("churn", "line_no").alias("kept_churn"),
            F.count("*").alias("n_versions"),
            F.expr("any(churn <=> 'Yes') AND any(churn <=> 'No')").alias(
                "label_conflict"
            ),
        )
        .filter("n_rows > 1")
    )
