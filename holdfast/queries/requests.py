"""Queries that parse, validate and score JSON requests in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.serving import (
    deduplicate_requests,
    feature_rows,
    online_offline_skew,
)
from holdfast.plans.serve import answer_requests, validate_and_quarantine_requests
from holdfast.queries.defaults import (
    DEFAULTS,
    create_isolated_settings,
    get_live_folder,
    create_live_settings,
    read_accounts,
)
from holdfast.schema import DERIVED_COLUMNS
from holdfast.settings import Settings
from holdfast.sources.model_store import get_served_segments
from holdfast.sources.requests import parse_bodies
from holdfast.sources.tables import read_table


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed requests into model input rows and return their main columns."""
    features_df = feature_rows(
        parse_bodies(
            deduplicate_requests(read_table(spark, data_dir, "scoring_requests"))
        )
    )
    payload_columns = (
        "tenure",
        "internet_service",
        "contract",
        "payment_method",
        "monthly_charges",
        "total_charges",
    )
    return features_df.select(
        "request_id",
        "row_no",
        "segment",
        "customer_id",
        *payload_columns,
        *DERIVED_COLUMNS,
    )


def validate_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each request's validation status: `ok` or the first check that failed."""
    live_folder = get_live_folder(settings)
    served_segments = get_served_segments(
        read_table(spark, data_dir, "model_files"), [live_folder]
    ).get(live_folder, ())
    validated_df = validate_and_quarantine_requests(
        spark, create_isolated_settings(spark, data_dir, settings), served_segments
    )
    return validated_df.select(
        "request_id", "caller", "status", F.array_size("feature_rows").alias("n_rows")
    )


def serve_score_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the scores, risk bands and actions for each request, flagging those that could not be scored."""
    return answer_requests(spark, create_live_settings(spark, data_dir, settings))


def request_skew(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure online/offline skew per caller: feature mismatches against the account table, and wrong segments."""
    requests_df = read_table(spark, data_dir, "scoring_requests")
    accounts_df = read_accounts(spark, data_dir, settings)
    return online_offline_skew(requests_df, accounts_df, settings.segmentation)
