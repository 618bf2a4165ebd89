"""Assign accounts to lifecycle segments and compute segment statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from holdfast.errors import MISSING_COLUMNS, SchemaValidationFault
from holdfast.functions.columns import any_of, explode_variants
from holdfast.functions.segments import (
    first_matching_segment,
    matching_segments,
    in_segment,
)
from holdfast.operators.dedup import deduplicate_accounts_with_id, latest_updates
from holdfast.operators.totals import append_padding_row
from holdfast.schema import require_columns
from holdfast.settings import Segmentation

Schemes = Mapping[str, Segmentation]


def require_segmentation_column(df: DataFrame, segmentation: Segmentation) -> None:
    """Raise SYS-101 if the segmentation column is missing or not numeric."""
    require_columns(df, [segmentation.column], "the table to segment")
    if not isinstance(df.schema[segmentation.column].dataType, NumericType):
        raise SchemaValidationFault(
            MISSING_COLUMNS,
            f"the segmentation column {segmentation.column} is not numeric",
        )


def with_segment(df: DataFrame, segmentation: Segmentation) -> DataFrame:
    """Add a `segment` column with the first matching segment, or null if none matches. Preserves the row count."""
    require_segmentation_column(df, segmentation)
    return df.withColumn("segment", first_matching_segment(segmentation))


def with_every_segment(df: DataFrame, segmentation: Segmentation) -> DataFrame:
    """Add `segment` like `with_segment`, but emit one row per matching segment when segments overlap."""
    if not segmentation.may_overlap:
        return with_segment(df, segmentation)
    require_segmentation_column(df, segmentation)
    return df.withColumn(
        "segment", F.explode_outer(F.array_distinct(matching_segments(segmentation)))
    )


def explode_segment_memberships(schemes: Schemes) -> Column:
    """Build a generator column that emits one row per `scheme` and `segment`, with a `holds` membership flag."""
    return explode_variants(
        {
            "scheme": scheme_name,
            "segment": name,
            "holds": any_of(
                in_segment(F.col(scheme.column), bound)
                for bound in scheme.segments
                if bound.name == name
            ),
        }
        for scheme_name, scheme in schemes.items()
        for name in scheme.names
    )


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows that match the condition, defaulting to 0."""
    return F.zeroifnull(F.sum(F.when(condition, F.col(column))))


def summarize_segment_counts(counts: DataFrame, min_segment_rows: int) -> DataFrame:
    """Compute size, churn rate and status per scheme and segment, summing `n` and `churned` where `holds` is true."""
    is_member = F.col("holds")
    size = F.col("n_accounts")
    status = (
        F.when(size == 0, "empty")
        .when(size < min_segment_rows, "too_small")
        .otherwise("trainable")
    )
    return (
        counts.groupBy("scheme", "segment")
        .agg(
            sum_where(is_member, "n").alias("n_accounts"),
            sum_where(is_member, "churned").alias("n_churned"),
        )
        .withColumns({"churn_rate": F.try_divide("n_churned", size), "status": status})
    )


def segment_sizes(
    clean_df: DataFrame, schemes: Schemes, min_segment_rows: int
) -> DataFrame:
    """Compute the size, churn rate and status (`empty`, `too_small` or `trainable`) of every configured segment.

    All schemes must use the same segmentation column.
    """
    (column,) = {scheme.column for scheme in schemes.values()}
    counts = append_padding_row(
        clean_df.groupBy(column).agg(
            F.count("*").alias("n"), F.sum("churn").alias("churned")
        )
    )
    return summarize_segment_counts(
        counts.select("n", "churned", explode_segment_memberships(schemes)),
        min_segment_rows,
    )


def segment_transitions(
    accounts: DataFrame, updates: DataFrame, segmentation: Segmentation
) -> DataFrame:
    """Count customers by export segment (`new` if not in the export) and latest segment (`none` if unmatched)."""
    segment = F.coalesce(first_matching_segment(segmentation), F.lit("none"))
    exported = deduplicate_accounts_with_id(accounts).select(
        "customer_id", segment.alias("exported")
    )
    updated = latest_updates(updates).select("customer_id", segment.alias("updated"))
    return (
        exported.join(updated, "customer_id", "full")
        .groupBy(
            F.coalesce("exported", F.lit("new")).alias("from_segment"),
            F.coalesce("updated", "exported").alias("to_segment"),
        )
        .agg(F.count("*").alias("n_customers"), F.count("updated").alias("n_updated"))
    )
