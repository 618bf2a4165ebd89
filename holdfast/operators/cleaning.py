"""Clean raw accounts for modeling: deduplicate by id, parse charges, derive features and encode the label as 0/1."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from holdfast.errors import INVALID_LABEL, error_record_columns
from holdfast.functions.features import (
    avg_monthly_spend,
    parse_total_charges,
    encode_label,
    services_subscribed,
)
from holdfast.functions.numbers import parse_number, is_blank
from holdfast.operators.dedup import deduplicate_accounts
from holdfast.schema import ACCOUNT_COLUMNS, SERVICE_COLUMNS

# Aggregates over the output of `compute_id_outcomes` that reconcile an export's row counts.
CLEANING_METRICS = (
    "coalesce(sum(n_rows), 0) AS rows_read",
    "coalesce(sum(n_imputed), 0) AS charges_imputed",
    "coalesce(sum(n_rows - 1), 0) AS duplicates_dropped",
    "count(*) - count(label) AS labels_rejected",
    "count(label) AS rows_written",
    "avg(label) AS positive_rate",
)


def _label_column(accounts: DataFrame) -> Column:
    """Return the label as 0/1, or null if invalid. Exports may contain Yes/No strings or already encoded labels."""
    churn = F.col("churn")
    if isinstance(accounts.schema["churn"].dataType, StringType):
        return encode_label(churn)
    return F.when(churn.cast("double").isin(0, 1), churn.cast("int"))


def derived_features(columns: Mapping[str, Column]) -> dict[str, Column]:
    """Build the `avg_monthly_spend` and `services_subscribed` expressions from account columns keyed by name."""
    return {
        "avg_monthly_spend": avg_monthly_spend(
            columns["total_charges"], columns["tenure"]
        ),
        "services_subscribed": services_subscribed(
            columns[name] for name in SERVICE_COLUMNS if name in columns
        ),
    }


def with_derived_features(df: DataFrame) -> DataFrame:
    """Add the `derived_features` columns. `total_charges` must already be numeric."""
    return df.withColumns(
        derived_features(
            {name: F.col(name) for name in ACCOUNT_COLUMNS if name in df.columns}
        )
    )


def with_model_inputs(df: DataFrame) -> DataFrame:
    """Parse `total_charges` and add derived features to a batch or streaming DataFrame of raw accounts."""
    return with_derived_features(
        df.withColumn("total_charges", parse_total_charges(F.col("total_charges")))
    )


def clean_rows(df: DataFrame) -> DataFrame:
    """Encode `churn` as 0/1, drop rows with invalid labels and add the model inputs."""
    return with_model_inputs(
        df.withColumn("churn", _label_column(df)).filter("churn IS NOT NULL")
    )


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """Deduplicate accounts before cleaning them, so a later duplicate never replaces a row with an invalid label."""
    return clean_rows(deduplicate_accounts(accounts))


def coerce_charges(accounts: DataFrame) -> DataFrame:
    """Parse each row's `total_charges` as a number, with a status of `parsed`, `blank` or `unreadable`."""
    raw_charges = F.col("total_charges")
    status = (
        F.when(parse_number(raw_charges).isNotNull(), "parsed")
        .when(is_blank(raw_charges), "blank")
        .otherwise("unreadable")
    )
    return accounts.select(
        "line_no",
        parse_total_charges(raw_charges).alias("total_charges"),
        status.alias("status"),
    )


def compute_id_outcomes(accounts: DataFrame) -> DataFrame:
    """Return each id's row and imputation counts, plus the line number, raw label and 0/1 label of its first row."""
    needs_imputation = parse_number(F.col("total_charges")).isNull()
    labeled = accounts.withColumns(
        {"label": _label_column(accounts), "lacks_amount": needs_imputation}
    )
    return labeled.groupBy("customer_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if("lacks_amount").alias("n_imputed"),
        F.min("line_no").alias("line_no"),
        F.min_by("churn", "line_no").alias("churn"),
        F.min_by("label", "line_no").alias("label"),
    )


def compute_cleaning_metrics(accounts: DataFrame) -> DataFrame:
    """Return a one-row summary of the rows read, imputed, dropped, rejected and written during cleaning."""
    return compute_id_outcomes(accounts).selectExpr(*CLEANING_METRICS)


def label_error_records(outcomes: DataFrame) -> DataFrame:
    """Return a SYS-102 error record for each row from `compute_id_outcomes` with an invalid label."""
    label_text = F.coalesce(
        F.concat(F.lit('the label "'), "churn", F.lit('"')), F.lit("no label")
    )
    error_columns = error_record_columns(
        F.lit(INVALID_LABEL), F.format_string("line %d has %s", "line_no", label_text)
    )
    return outcomes.filter("label IS NULL").select(
        "line_no", "customer_id", "churn", *error_columns
    )


def invalid_label_values(accounts: DataFrame) -> DataFrame:
    """Return each invalid label value left after deduplication, with its row count and first line number."""
    return (
        deduplicate_accounts(accounts)
        .filter(_label_column(accounts).isNull())
        .groupBy("churn")
        .agg(F.count("*").alias("n_rows"), F.min("line_no").alias("first_line_no"))
        .withColumn("error_code", F.lit(INVALID_LABEL))
    )
