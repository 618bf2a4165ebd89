"""Score and feature drift relative to the models' baseline data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.distributions import (
    bin_shares,
    period_start,
    psi,
    psi_term,
    score_bin,
)
from holdfast.functions.numbers import finite_or_null
from holdfast.operators.joins import lookup_join
from holdfast.operators.profiles import unpivot_categories
from holdfast.operators.risk_log import monthly_scores
from holdfast.operators.segmentation import with_segment
from holdfast.schema import CATEGORICAL_COLUMNS
from holdfast.session import materialize
from holdfast.settings import Segmentation

# Bucket width for each monitored numeric feature. Categorical features use one bucket per value.
BUCKET_WIDTHS = {"senior_citizen": 1, "tenure": 6, "monthly_charges": 10}
MONITORED_INPUTS = (*CATEGORICAL_COLUMNS, *BUCKET_WIDTHS)

# Doubles of at least this magnitude are already integers, and larger ones can overflow `floor`.
_DOUBLE_EXACT_INT_LIMIT = 2.0**53


def monthly_score_drift(risk_log: DataFrame) -> DataFrame:
    """Compute the PSI of the score distribution per segment and month, against the segment's first month."""
    monthly_stats = (
        monthly_scores(risk_log)
        .withColumn("bin_no", score_bin(F.col("score")))
        .groupBy("segment", "month_start")
        .agg(
            F.count("*").alias("n_scores"),
            F.avg("score").alias("mean_score"),
            bin_shares(F.col("bin_no")).alias("shares"),
        )
    )
    with_baseline = monthly_stats.withColumn(
        "baseline",
        F.first("shares").over(Window.partitionBy("segment").orderBy("month_start")),
    )
    return with_baseline.withColumn(
        "psi", psi(F.col("shares"), F.col("baseline"))
    ).drop("shares", "baseline")


def _bucket_shares(df: DataFrame) -> DataFrame:
    """Compute the count `n` and `share` per `month_start`, `feature` and `bucket`, keeping null months and buckets."""
    buckets = {}
    for name, width in BUCKET_WIDTHS.items():
        scaled = finite_or_null(F.col(name) / width)
        buckets[name] = (
            F.when(F.abs(scaled) < _DOUBLE_EXACT_INT_LIMIT, F.floor(scaled))
            .otherwise(scaled)
            .cast("string")
        )
    unpivoted = df.withColumns(buckets).unpivot(
        "month_start", MONITORED_INPUTS, "feature", "bucket"
    )
    counts = materialize(
        unpivoted.groupBy("month_start", "feature", "bucket").agg(
            F.count("*").alias("n")
        )
    )
    # Any single feature gives the monthly row count. With one row per month, the totals are safe to broadcast.
    totals = (
        counts.filter("feature = 'tenure'")
        .groupBy("month_start")
        .sum("n")
        .toDF("month", "total")
    )
    with_totals = counts.join(F.broadcast(totals), F.equal_null("month_start", "month"))
    return with_totals.withColumn("share", F.col("n") / F.col("total"))


def monthly_feature_drift(clean_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the PSI of the updates per month and feature, using the clean table as the baseline.

    This avoids cross joining months with all baseline buckets. The sum starts from the PSI of a month with every
    baseline bucket absent, then substitutes the actual term for each bucket that is present.
    """
    month_start = period_start(F.col("changed_at"), "month").alias("month_start")
    distinct_updates = updates.select(
        "update_id", month_start, *MONITORED_INPUTS
    ).distinct()
    # Baseline rows are identified by a null `month_start`.
    shares = _bucket_shares(
        distinct_updates.unionByName(
            clean_df.select(*MONITORED_INPUTS), allowMissingColumns=True
        )
    )

    def baseline_value(column: str, *keys: str) -> Column:
        return F.max(F.when(F.isnull("month_start"), F.col(column))).over(
            Window.partitionBy(*keys)
        )

    baseline = F.col("baseline")
    psi_sums = (
        shares.withColumn("baseline", baseline_value("share", "feature", "bucket"))
        .groupBy("month_start", "feature")
        .agg(
            F.sum("n").alias("n_updates"),
            F.count_if(baseline.isNull()).alias("n_new_buckets"),
            F.count(baseline).alias("n_known"),
            F.sum(psi_term(F.col("share"), baseline)).alias("present"),
            F.sum(psi_term(F.lit(0.0), baseline)).alias("if_absent"),
        )
    )
    has_absent_buckets = F.col("n_known") < baseline_value("n_known", "feature")
    absent_psi = F.greatest(
        F.when(
            has_absent_buckets,
            baseline_value("if_absent", "feature") - F.col("if_absent"),
        ),
        F.lit(0.0),
    )
    drift = psi_sums.withColumn("psi", F.col("present") + absent_psi).filter(
        "month_start IS NOT NULL"
    )
    return drift.drop("n_known", "present", "if_absent")


def find_unseen_categories(
    clean_df: DataFrame, updates: DataFrame, segmentation: Segmentation
) -> DataFrame:
    """Return the category values in `updates` that do not occur in the same segment of the clean table."""

    def unpivot_by_segment(df: DataFrame, *extra_columns: str) -> DataFrame:
        segmented = with_segment(df, segmentation).filter("segment IS NOT NULL")
        return unpivot_categories(segmented, "segment", *extra_columns).filter(
            "category IS NOT NULL"
        )

    keys = ["segment", "feature", "category"]
    update_categories = unpivot_by_segment(
        updates, "update_id", "customer_id", "changed_at"
    )
    return (
        lookup_join(
            update_categories,
            unpivot_by_segment(clean_df).distinct(),
            keys,
            "left_anti",
        )
        .distinct()
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_updates"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.min("changed_at").alias("first_changed_at"),
        )
    )
