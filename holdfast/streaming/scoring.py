"""Streaming jobs that score requests and account updates. Models are loaded when a job is created."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.risk import risk_columns
from holdfast.operators.cleaning import with_model_inputs
from holdfast.operators.scoring import scoring_status, with_scores
from holdfast.operators.segmentation import with_segment
from holdfast.operators.serving import (
    refused_requests,
    score_feature_rows,
    validate_requests,
)
from holdfast.plans.workspace import load_scoring_models
from holdfast.session import materialize, run_concurrently
from holdfast.settings import Settings
from holdfast.sources.incremental import BatchLog
from holdfast.streaming.job import StreamJob, deduplicate_stream


class RequestScoring(StreamJob):
    """Appends risk scores for each request's feature rows exactly once and quarantines rejected requests."""

    name = "request_scoring"
    source = "scoring_requests"

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        super().__init__(spark, settings)
        self.ensemble = load_scoring_models(spark, settings)
        self.scored = BatchLog(spark, self.path("scored"))
        self.quarantine = BatchLog(spark, self.path("quarantine"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream, "request_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        validated = validate_requests(batch, self.ensemble.segments)
        run_concurrently(
            self.spark,
            lambda: self.scored.put(
                score_feature_rows(validated, self.ensemble), batch_id
            ),
            lambda: self.quarantine.put(refused_requests(validated), batch_id),
        )

    def result(self) -> DataFrame:
        return self.scored.read()


class CustomerScoring(StreamJob):
    """Cleans, segments and scores each account update once. Updates with no segment or model go to `unscored`."""

    name = "customer_scoring"
    source = "account_updates"

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        super().__init__(spark, settings)
        self.ensemble = load_scoring_models(spark, settings)
        self.scored = BatchLog(spark, self.path("scored"))
        self.unscored = BatchLog(spark, self.path("unscored"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Score before deduplicating so that only five columns are shuffled instead of the full account row."""
        scored = with_scores(
            with_segment(with_model_inputs(stream), self.settings.segmentation),
            self.ensemble,
        )
        status = scoring_status(self.ensemble.segments).alias("status")
        return deduplicate_stream(
            scored.select("update_id", "customer_id", status, "segment", "score"),
            "update_id",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        updates = materialize(batch)
        risks = updates.filter("status = 'scored'").select(
            "*", *risk_columns(F.col("score"))
        )
        run_concurrently(
            self.spark,
            lambda: self.scored.put(risks.drop("score"), batch_id),
            lambda: self.unscored.put(
                updates.filter("status != 'scored'").drop("score"), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.scored.read().unionByName(
            self.unscored.read(), allowMissingColumns=True
        )
