"""Profiling of cleaned accounts: feature matrices, churn rates by tenure and category, and quantiles."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import explode_variants
from holdfast.functions.numbers import is_finite
from holdfast.operators.ordered import sort_into_partitions, with_running_totals
from holdfast.schema import (
    CATEGORICAL_COLUMNS,
    FEATURE_VIEWS,
    NUMERIC_COLUMNS,
    view_inputs,
)
from holdfast.session import materialize

CONTINUOUS_COLUMNS = ("tenure", "monthly_charges", "total_charges", "avg_monthly_spend")

# This accuracy limits the quantile sketch's rank error to 0.1% of the group's row count.
SKETCH_ACCURACY = 1000


def feature_matrices(
    segmented_df: DataFrame, views: Iterable[str] = tuple(FEATURE_VIEWS)
) -> DataFrame:
    """Return one row per account and `feature_view`, with the view's features in `numbers` and `categories`."""
    features_by_view = {view: view_inputs(view, segmented_df.columns) for view in views}
    exploded_features = explode_variants(
        {
            "feature_view": view,
            "numbers": F.array(
                *(name for name in names if name in NUMERIC_COLUMNS)
            ).cast("array<double>"),
            "categories": F.array(
                *(name for name in names if name in CATEGORICAL_COLUMNS)
            ).cast("array<string>"),
        }
        for view, names in features_by_view.items()
    )
    labelled_df = segmented_df.select(
        "*", exploded_features, F.col("churn").alias("label")
    )
    return labelled_df.drop("churn", *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS)


def unpivot_categories(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the categorical columns into `feature` and `category`, keeping `id_cols`."""
    return df.unpivot(id_cols, CATEGORICAL_COLUMNS, "feature", "category")


def _churn_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_accounts"),
        F.sum("churn").alias("n_churned"),
        F.avg("churn").alias("churn_rate"),
    ]


def tenure_churn_rates(clean_df: DataFrame) -> DataFrame:
    """Compute the churn rate at, up to and above each tenure. The widest gap suggests a segment boundary."""
    counts_df = (
        clean_df.filter("tenure >= 0").groupBy("tenure").agg(*_churn_aggregates())
    )
    sorted_df = sort_into_partitions(counts_df, "tenure")
    return with_running_totals(
        sorted_df, [], seen=F.col("n_accounts"), gone=F.col("n_churned")
    ).selectExpr(
        *counts_df.columns,
        "gone / seen AS rate_up_to",
        "try_divide(gone_total - gone, seen_total - seen) AS rate_above",
    )


def category_churn_rates(segmented_df: DataFrame) -> DataFrame:
    """Compute each category's churn rate per segment, and its lift over the segment's base rate."""
    unpivoted_df = unpivot_categories(
        segmented_df.filter("segment IS NOT NULL"), "segment", "churn"
    )
    counts_df = materialize(
        unpivoted_df.groupBy("segment", "feature", "category").agg(*_churn_aggregates())
    )
    base_rates_df = counts_df.groupBy("segment").agg(
        (F.sum("n_churned") / F.sum("n_accounts")).alias("base_rate")
    )
    # Safe to broadcast: there is only one base rate per configured segment.
    joined_df = counts_df.join(F.broadcast(base_rates_df), "segment")
    return joined_df.select(
        *counts_df.columns, F.try_divide("churn_rate", "base_rate").alias("lift")
    )


def compute_approx_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact count `n` and approximate `quantile` (an observed value) per group and percentile `pct`."""
    quantiles = F.percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], SKETCH_ACCURACY
    )
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("n"), quantiles.alias("quantile"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select(*keys, "n", F.inline(F.arrays_zip("pct", "quantile")))
    )


def feature_deciles(segmented_df: DataFrame) -> DataFrame:
    """Compute approximate deciles of each continuous feature per segment, ignoring non-finite values."""
    unpivoted_df = segmented_df.filter("segment IS NOT NULL").unpivot(
        "segment", CONTINUOUS_COLUMNS, "feature", "value"
    )
    finite_df = unpivoted_df.filter(is_finite(F.col("value")))
    return compute_approx_quantiles(
        finite_df, ["segment", "feature"], "value", range(10, 100, 10)
    ).selectExpr(
        "segment",
        "feature",
        "int(pct DIV 10) AS decile",
        "n AS n_values",
        "quantile AS feature_value",
    )
