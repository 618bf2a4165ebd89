"""Analysis of the scoring log: current customer risk, risk history and churn outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import any_of
from holdfast.functions.distributions import period_start
from holdfast.functions.numbers import finite_or_null, is_probability
from holdfast.functions.risk import (
    predicts_churn,
    risk_columns,
    count_valid_probabilities,
    mean_valid_probability,
)
from holdfast.functions.segments import first_matching_segment
from holdfast.operators.dedup import (
    deduplicate_by_key,
    deduplicate_accounts_with_id,
    deduplicate_accounts,
    newest_first,
)
from holdfast.operators.joins import as_of_join, lookup_join
from holdfast.operators.ordered import (
    sort_into_partitions,
    with_row_numbers,
    with_running_totals,
)
from holdfast.operators.profiles import compute_approx_quantiles
from holdfast.operators.totals import aggregate_with_totals
from holdfast.schema import VIEW_PROBABILITIES
from holdfast.session import materialize
from holdfast.settings import Segmentation

SCORING_ORDER = ("scored_at", "score_id")

# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_SKETCH_BITS = 15


def _with_risk(log_df: DataFrame) -> DataFrame:
    scored_df = log_df.withColumn(
        "score", mean_valid_probability([F.col(name) for name in VIEW_PROBABILITIES])
    )
    return scored_df.select("*", *risk_columns(F.col("score")))


def filter_valid_scorings(log_df: DataFrame) -> DataFrame:
    """Keep the rows of a batch or streaming DataFrame that have at least one valid probability.

    Adds `score` (the mean of the valid probabilities), its `risk_columns` and `month_start`.
    """
    valid_df = log_df.filter(
        any_of(is_probability(F.col(name)) for name in VIEW_PROBABILITIES)
    )
    return _with_risk(valid_df).withColumn(
        "month_start", period_start(F.col("scored_at"), "month")
    )


def customer_scorings(log_df: DataFrame) -> DataFrame:
    """Return valid scoring records with a non-null customer ID."""
    return filter_valid_scorings(log_df.filter("customer_id IS NOT NULL"))


def get_latest_scorings(log_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest valid scoring record per customer, or per customer and `extra_keys` if given."""
    return deduplicate_by_key(
        customer_scorings(log_df),
        ["customer_id", *extra_keys],
        newest_first(SCORING_ORDER),
    )


def published_scorings(log_df: DataFrame) -> DataFrame:
    """Format scoring records for publishing. Those with no valid probability get a null score and are only monitored."""
    return _with_risk(
        log_df.select(
            "score_id", "customer_id", "segment", *VIEW_PROBABILITIES
        ).distinct()
    ).select(
        "score_id",
        "customer_id",
        "segment",
        count_valid_probabilities([F.col(name) for name in VIEW_PROBABILITIES]).alias(
            "n_views"
        ),
        "churn_risk_score",
        predicts_churn(F.col("score")).cast("int").alias("predicted_label"),
        "risk_band",
        "recommended_action",
    )


def risk_ranks(log_df: DataFrame) -> DataFrame:
    """Rank customers by current risk, overall and within each segment, breaking ties by lowest customer ID."""
    latest_df = get_latest_scorings(log_df).select(
        "customer_id", "segment", "churn_risk_score"
    )
    sorted_df = with_row_numbers(
        sort_into_partitions(latest_df, F.desc("churn_risk_score"), "customer_id"),
        "overall_rank",
    )
    ranked_df = with_running_totals(sorted_df, ["segment"], segment_rank=F.lit(1))
    return ranked_df.select(*latest_df.columns, "overall_rank", "segment_rank")


def outreach_shortlist(
    log_df: DataFrame,
    accounts_df: DataFrame,
    updates_df: DataFrame,
    per_segment: int = 25,
) -> DataFrame:
    """Return each segment's top high-risk customers who have not churned, with their contract and monthly charges."""
    churned_df = updates_df.filter("churn = 'Yes'").select("customer_id").distinct()
    # As in `deduplicate_by_key`, each task shuffles only its local top rows to the segment window.
    call_order = F.row_number().over(
        Window.partitionBy("segment").orderBy(F.desc("churn_risk_score"), "customer_id")
    )
    shortlist_df = materialize(
        get_latest_scorings(log_df)
        .filter("risk_band = 'high'")
        .join(churned_df, "customer_id", "left_anti")
        .select(
            "segment", call_order.alias("call_order"), "customer_id", "churn_risk_score"
        )
        .filter(F.col("call_order") <= per_segment)
    )
    contracts_df = accounts_df.select(
        "customer_id", "line_no", "contract", "monthly_charges"
    )
    matched_contracts_df = lookup_join(
        contracts_df, shortlist_df.select("customer_id"), ["customer_id"], "left_semi"
    )
    enriched_df = shortlist_df.join(
        deduplicate_accounts(matched_contracts_df), "customer_id", "left"
    )
    return enriched_df.select(*shortlist_df.columns, "contract", "monthly_charges")


def charges_by_band(log_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Sum monthly charges by segment and current risk band. Subtotal and grand total rows have null keys."""
    price = finite_or_null(F.col("monthly_charges")).alias("price")
    return aggregate_with_totals(
        get_latest_scorings(log_df).join(
            deduplicate_accounts_with_id(accounts_df).select("customer_id", price),
            "customer_id",
            "left",
        ),
        ["segment", "risk_band"],
        F.count("customer_id").alias("n_customers"),
        F.count("price").alias("n_priced"),
        F.zeroifnull(F.sum("price")).alias("monthly_charges"),
    )


def churn_by_band(
    log_df: DataFrame, updates_df: DataFrame, horizon_days: int = 60
) -> DataFrame:
    """Count customers who churned within `horizon_days` of being scored, by month, segment and risk band.

    Only the first and last churn events in each `horizon_days` bucket are kept. Any horizon that contains a churn
    event contains one of these, so the date range bounds the data per customer on both sides of the join.
    """
    churn_events_df = (
        updates_df.filter("churn = 'Yes'")
        .groupBy(
            "customer_id", F.floor(F.unix_date(F.to_date("changed_at")) / horizon_days)
        )
        .agg(F.array(F.min("changed_at"), F.max("changed_at")).alias("moments"))
        .groupBy("customer_id")
        .agg(F.flatten(F.collect_list("moments")).alias("moments"))
    )
    scored_at = F.col("scored_at")
    horizon_end = scored_at + timedelta(days=horizon_days)
    has_churned = F.exists(
        "moments",
        lambda churned_at: (churned_at > scored_at) & (churned_at <= horizon_end),
    )
    return (
        get_latest_scorings(log_df, "month_start")
        .join(churn_events_df, "customer_id", "left")
        .groupBy("month_start", "segment", "risk_band")
        .agg(F.count("*").alias("n_customers"), F.count_if(has_churned).alias("n_left"))
        .withColumn("left_rate", F.col("n_left") / F.col("n_customers"))
    )


def band_transitions(log_df: DataFrame) -> DataFrame:
    """Count month-over-month risk band transitions. `from_band` is `none` if the previous month has no score."""
    # Deduplication leaves one row per customer and month, so these window partitions stay small.
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(customer_window) == F.add_months(
        "month_start", -1
    )
    from_band_window = Window.partitionBy("month_start", "from_band")
    return (
        get_latest_scorings(log_df, "month_start")
        .withColumn(
            "from_band",
            F.when(
                is_consecutive_month, F.lag("risk_band").over(customer_window)
            ).otherwise("none"),
        )
        .groupBy("month_start", "from_band", F.col("risk_band").alias("to_band"))
        .agg(F.count("*").alias("n_customers"))
        .withColumn(
            "from_share",
            F.col("n_customers") / F.sum("n_customers").over(from_band_window),
        )
    )


def audit_segment_routing(
    log_df: DataFrame,
    updates_df: DataFrame,
    accounts_df: DataFrame,
    segmentation: Segmentation,
) -> DataFrame:
    """Check whether each scoring record used the correct segment's models, given the account state at that time."""
    customer_log_df = log_df.filter("customer_id IS NOT NULL")
    scorings_df = customer_log_df.selectExpr(
        "score_id", "customer_id", "segment", "scored_at AS moment"
    ).distinct()
    snapshot_df = deduplicate_accounts_with_id(accounts_df).join(
        customer_log_df.select("customer_id").distinct(), "customer_id"
    )
    changes_df = updates_df.filter("customer_id IS NOT NULL").withColumnRenamed(
        "changed_at", "moment"
    )
    states_df = changes_df.select(
        "customer_id", "moment", "update_id", segmentation.column
    ).distinct()
    states_df = states_df.unionByName(
        snapshot_df.select("customer_id", segmentation.column), allowMissingColumns=True
    )

    expected_segment = first_matching_segment(segmentation)
    routing_status = (
        F.when(F.isnull("state"), "unknown_customer")
        .when(expected_segment.isNull(), "no_segment")
        .when(F.col("segment") == expected_segment, "ok")
        .otherwise("misrouted")
    )
    return (
        as_of_join(
            scorings_df, states_df, "customer_id", "moment", "score_id", "update_id"
        )
        .select(
            "score_id",
            "customer_id",
            "segment",
            "state",
            "state.update_id",
            f"state.{segmentation.column}",
        )
        .withColumns({"expected_segment": expected_segment, "verdict": routing_status})
        .drop("state")
    )


def monthly_scores(log_df: DataFrame) -> DataFrame:
    """Return valid scores with their ID, segment and month, dropping redeliveries, which are exact duplicates."""
    return (
        filter_valid_scorings(log_df)
        .select("score_id", "segment", "month_start", "score")
        .distinct()
    )


def score_percentiles(
    log_df: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate score percentiles per segment and month, for comparison with the fixed risk band thresholds."""
    quantiles_df = compute_approx_quantiles(
        monthly_scores(log_df), ["segment", "month_start"], "score", percentiles
    )
    return quantiles_df.selectExpr(
        "segment", "month_start", "pct", "n AS n_scores", "quantile AS score"
    )


def estimate_distinct_customers(log_df: DataFrame) -> DataFrame:
    """Estimate distinct customers, both overall and ever scored high risk, over a cube of month and segment.

    HyperLogLog sketches are built once per month and segment, then merged for the totals to avoid a rescan.
    """
    # Hash the ID first, because the sketch would skip an empty string.
    customer_hash = F.xxhash64("customer_id")
    sketch_inputs = {
        "n_customers": customer_hash,
        "n_high_customers": F.when(F.col("risk_band") == "high", customer_hash),
    }
    sketches = (
        F.hll_sketch_agg(value, _SKETCH_BITS).alias(name)
        for name, value in sketch_inputs.items()
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in sketch_inputs
    )
    keys = ["month_start", "segment"]
    scorings_df = (
        customer_scorings(log_df)
        .select("score_id", *keys, "customer_id", "risk_band")
        .distinct()
    )
    sketches_df = scorings_df.groupBy(*keys).agg(F.count("*").alias("n"), *sketches)
    return aggregate_with_totals(
        sketches_df,
        keys,
        F.zeroifnull(F.sum("n")).alias("n_scores"),
        *estimates,
        cube=True,
    )
