"""Validate and score requests using the same features and scoring logic as the batch risk table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.risk import risk_columns
from holdfast.functions.segments import first_matching_segment
from holdfast.learning.model import Ensemble
from holdfast.operators.cleaning import derived_features, with_derived_features
from holdfast.operators.dedup import deduplicate_accounts_with_id
from holdfast.operators.joins import salted_join
from holdfast.operators.scoring import has_segment_model, with_score_lists, with_scores
from holdfast.session import materialize
from holdfast.settings import Segmentation
from holdfast.sources.requests import REQUEST_COLUMNS, parse_bodies

# Maps each column compared against the account table to the name of its mismatch count column.
_MISMATCH_COUNT_COLUMNS = {
    "tenure": "n_tenure_differs",
    "monthly_charges": "n_charges_differ",
    "contract": "n_contract_differs",
}


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by `request_id`. Retries are exact duplicates, so any copy can be kept."""
    return requests.dropDuplicates(["request_id"])


def feature_rows(parsed: DataFrame) -> DataFrame:
    """Explode parsed requests into feature rows with a 1-based `row_no`, and add the derived features.

    No cleaning is applied: the models receive the caller's values unchanged.
    """
    # An inner explode would make Spark add a filter first, which would parse every body twice.
    exploded = parsed.select(
        "*", F.posexplode_outer("feature_rows").alias("place", "sent")
    ).filter("place IS NOT NULL")
    return with_derived_features(
        exploded.selectExpr(
            "request_id", "place + 1 AS row_no", "caller", "segment", "sent.*"
        )
    )


def validate_requests(requests: DataFrame, segments: Collection[str]) -> DataFrame:
    """Parse the requests once and add a `status` column: `ok`, or the first rejection reason.

    Only accepted requests keep their `segment` and `feature_rows`, and only rejected requests keep their `body`.
    """
    status = (
        F.when(~has_segment_model(segments), "no_model")
        .when(F.isnull("feature_rows"), "bad_features")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    masked_columns = {
        "segment": F.when(is_ok, F.col("segment")),
        "feature_rows": F.when(is_ok, F.col("feature_rows")),
        "body": F.when(~is_ok, F.col("body")),
    }
    validated = parse_bodies(requests).withColumn("status", F.coalesce("fault", status))
    return materialize(validated.withColumns(masked_columns).drop("fault"))


def refused_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests to quarantine, with their original columns and `status`."""
    return validated.filter("status != 'ok'").drop("segment", "feature_rows")


def score_feature_rows(validated: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Score every feature row of the accepted requests. The caller-supplied segment is used as is."""
    scored = with_scores(feature_rows(validated), ensemble)
    return scored.select(
        "request_id", "row_no", "customer_id", "segment", *risk_columns(F.col("score"))
    )


def _model_inputs(sent: Column) -> dict[str, Column]:
    raw_features = {name: sent[name] for name in REQUEST_COLUMNS}
    return raw_features | derived_features(raw_features)


def responses(validated: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Build one response per accepted request, with scores, bands and actions as parallel arrays in input order.

    Each request is scored within its partition, so no shuffle is needed.
    """
    return (
        with_score_lists(
            validated.filter("status = 'ok'"), "feature_rows", _model_inputs, ensemble
        )
        .withColumn(
            "answers",
            F.transform("scores", lambda score: F.struct(*risk_columns(score))),
        )
        .selectExpr(
            "request_id",
            "segment",
            "answers.churn_risk_score AS risk_scores",
            "answers.risk_band AS risk_bands",
            "answers.recommended_action AS recommended_actions",
        )
    )


def online_offline_skew(
    requests: DataFrame, accounts: DataFrame, segmentation: Segmentation
) -> DataFrame:
    """Count, per caller, the feature rows with a wrong segment and the values that differ from the account table."""
    is_correct_segment = (
        F.col("segment") == first_matching_segment(segmentation)
    ).alias("names_own_segment")
    online = feature_rows(parse_bodies(deduplicate_requests(requests))).select(
        "caller", "customer_id", *_MISMATCH_COUNT_COLUMNS, is_correct_segment
    )
    offline = deduplicate_accounts_with_id(accounts).select(
        "customer_id", F.struct(*_MISMATCH_COUNT_COLUMNS).alias("stored")
    )
    stored = F.col("stored")
    mismatch_counts = (
        F.count_if(stored.isNotNull() & ~F.equal_null(column, stored[column])).alias(
            metric_name
        )
        for column, metric_name in _MISMATCH_COUNT_COLUMNS.items()
    )
    return (
        salted_join(online, offline, ["customer_id"], "left")
        .groupBy("caller")
        .agg(
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count_if("names_own_segment")).alias("n_wrong_segment"),
            F.count(stored).alias("n_known"),
            *mismatch_counts,
        )
    )
