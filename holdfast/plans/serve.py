"""Batch serving: every request is either scored or quarantined with a rejection reason."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.serving import (
    deduplicate_requests,
    refused_requests,
    responses,
    validate_requests,
)
from holdfast.plans.workspace import load_scoring_models
from holdfast.settings import Settings
from holdfast.sources.storage import write_json_lines
from holdfast.sources.tables import read_table


def validate_and_quarantine_requests(
    spark: SparkSession, settings: Settings, segments: Collection[str]
) -> DataFrame:
    """Validate every request against the segments that have a model, and quarantine the rejected requests."""
    validated = validate_requests(
        deduplicate_requests(read_table(spark, settings.input_dir, "scoring_requests")),
        segments,
    )
    write_json_lines(
        refused_requests(validated), settings.output("errors", "refused_requests")
    )
    return validated


def answer_requests(spark: SparkSession, settings: Settings) -> DataFrame:
    """Write one JSON response per accepted request, and return all requests with an `answered` flag."""
    ensemble = load_scoring_models(spark, settings)
    validated = validate_and_quarantine_requests(spark, settings, ensemble.segments)
    responses_df = write_json_lines(
        responses(validated, ensemble), settings.output("responses")
    )
    rejected_df = refused_requests(validated).selectExpr(
        "request_id", "false AS answered"
    )
    return rejected_df.unionByName(
        responses_df.selectExpr("*", "true AS answered"), allowMissingColumns=True
    )
