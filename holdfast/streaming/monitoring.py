"""Streaming jobs that monitor the score log: latest risk, daily band counts, alerts and weekly drift."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import explode_variants
from holdfast.functions.distributions import bin_shares, period_start, psi, score_bin
from holdfast.functions.numbers import is_probability
from holdfast.functions.risk import RISK_COLUMNS
from holdfast.operators.dedup import deduplicate_by_key, newest_first
from holdfast.operators.joins import (
    broadcast_if_small,
    lookup_join,
    prefilter_by_key_bitmap,
)
from holdfast.operators.ordered import sort_into_partitions, with_previous_non_null
from holdfast.operators.risk_log import (
    SCORING_ORDER,
    customer_scorings,
    filter_valid_scorings,
)
from holdfast.schema import FEATURE_VIEWS, VIEW_PROBABILITIES
from holdfast.session import materialize, run_concurrently
from holdfast.settings import Settings
from holdfast.sources.incremental import BatchLog, KeyedTable
from holdfast.sources.tables import read_table
from holdfast.streaming.job import StreamJob, deduplicate_stream

LATENESS_THRESHOLD = timedelta(hours=1)


class LatestRisk(StreamJob):
    """Maintains each customer's latest score, risk band and action. A late row never overwrites a newer one.

    The keyed table resolves conflicts in favor of the newer row, so the stream is stateless.
    """

    name = "latest_risk"
    source = "score_log"

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        super().__init__(spark, settings)
        self.risks = KeyedTable(
            spark,
            self.path("risks"),
            ["customer_id"],
            prefer=newest_first(SCORING_ORDER),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return customer_scorings(stream).select(
            "customer_id", "score_id", "scored_at", "segment", *RISK_COLUMNS
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.risks.upsert(
            deduplicate_by_key(batch, ["customer_id"], newest_first(SCORING_ORDER)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.risks.read()


class BandCounts(StreamJob):
    """Maintains daily counts per segment and risk band. A late row rewrites only the counts for its event date."""

    name = "band_counts"
    source = "score_log"
    _KEYS = ("score_date", "segment", "risk_band")

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        super().__init__(spark, settings)
        self.counts = KeyedTable(spark, self.path("counts"), self._KEYS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        scored_at = F.col("scored_at")
        dated = filter_valid_scorings(stream).withColumns(
            {
                "score_date": scored_at.cast("date"),
                "is_late": F.col("logged_at") > scored_at + LATENESS_THRESHOLD,
            }
        )
        scores = deduplicate_stream(
            dated.select("score_id", *self._KEYS, "score", "is_late"), "score_id"
        )
        return scores.groupBy(*self._KEYS).agg(
            F.count("*").alias("n_scores"),
            F.count_if("is_late").alias("n_late"),
            F.avg("score").alias("mean_score"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class HighRiskAlerts(StreamJob):
    """Raises an alert when a customer enters the high risk band. Late rows can update or retract an alert.

    Per-customer state would send the catch-all ID's entire history to one task, so the job uses two tables instead.
    `latest` holds each customer's latest score, which is enough for in-order rows. `history` holds every score with
    its previous band, and is read only for customers with a late row, starting from that row's event time.
    """

    name = "high_risk_alerts"
    source = "score_log"
    _COLUMNS = ("score_id", "customer_id", "segment", "scored_at", "churn_risk_score")

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        super().__init__(spark, settings)
        self.latest = KeyedTable(
            spark,
            self.path("latest"),
            ["customer_id"],
            prefer=newest_first(SCORING_ORDER),
        )
        self.history = BatchLog(spark, self.path("history"), order=("scored_at",))
        self.alerts = KeyedTable(spark, self.path("alerts"), ["score_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            customer_scorings(stream).select(*self._COLUMNS, "risk_band"), "score_id"
        )

    def _overtaken(self, late_customers: DataFrame, batch_id: int) -> DataFrame | None:
        """Return the stored scores after each customer's earliest late row (`since`), or None if no rows are late."""
        (min_date,) = late_customers.agg(F.min("since.scored_at").cast("date")).first()
        if min_date is None:
            return None
        recent = self.history.before(batch_id).filter(F.col("scored_on") >= min_date)
        matched = lookup_join(
            prefilter_by_key_bitmap(recent, late_customers, ["customer_id"]),
            late_customers,
            ["customer_id"],
            "inner",
        )
        subsequent = matched.filter(F.struct(*SCORING_ORDER) > F.col("since"))
        return materialize(
            deduplicate_by_key(subsequent, ["score_id"], [F.desc("batch_id")])
        )

    def _context(self, incoming: DataFrame, batch_id: int) -> list[DataFrame]:
        """Return stored rows that follow incoming ones, plus an undated seed row with each customer's prior band."""
        earliest = materialize(
            incoming.groupBy("customer_id").agg(
                F.min(F.struct(*SCORING_ORDER)).alias("since")
            )
        )
        if (latest := self.latest.look_up(earliest, before=batch_id)) is None:
            return []
        existing = materialize(latest.join(earliest, "customer_id"))
        is_late = F.struct(*SCORING_ORDER) > F.col("since")
        context = [existing.filter(~is_late).select("customer_id", "risk_band")]
        if (
            subsequent := self._overtaken(
                existing.filter(is_late).select(earliest.columns), batch_id
            )
        ) is not None:
            first_subsequent = deduplicate_by_key(
                subsequent, ["customer_id"], SCORING_ORDER
            )
            context.append(
                first_subsequent.selectExpr("customer_id", "previous_band AS risk_band")
            )
            context.append(
                subsequent.select(
                    *self._COLUMNS,
                    "risk_band",
                    F.struct("previous_band").alias("stored"),
                )
            )
        return context

    def process(self, batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch)
        timeline = incoming.withColumn(
            "stored", F.lit(None).cast("STRUCT<previous_band: STRING>")
        )
        for context_rows in self._context(incoming, batch_id):
            timeline = timeline.unionByName(context_rows, allowMissingColumns=True)
        sorted_timeline = sort_into_partitions(timeline, "customer_id", *SCORING_ORDER)
        changed = self.history.put(
            with_previous_non_null(
                sorted_timeline, "customer_id", "risk_band", "previous_band"
            )
            .filter("score_id IS NOT NULL AND NOT stored <=> struct(previous_band)")
            .select(
                *self._COLUMNS,
                "risk_band",
                "previous_band",
                F.isnull("stored").alias("is_new"),
            )
            .withColumns(
                {
                    "scored_on": F.col("scored_at").cast("date"),
                    "batch_id": F.lit(batch_id).cast("bigint"),
                }
            ),
            batch_id,
        )
        alerts = (
            changed.withColumn("is_raised", ~F.col("previous_band").eqNullSafe("high"))
            .filter("risk_band = 'high' AND (is_raised OR NOT is_new)")
            .select(*self._COLUMNS, "previous_band", "is_raised")
        )
        latest = deduplicate_by_key(
            changed.filter("is_new"), ["customer_id"], newest_first(SCORING_ORDER)
        )
        run_concurrently(
            self.spark,
            lambda: self.alerts.upsert(alerts, batch_id),
            lambda: self.latest.upsert(
                latest.select("customer_id", *SCORING_ORDER, "risk_band"), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.alerts.read().filter("is_raised").drop("is_raised")


def _compute_histograms(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    probability = F.col("probability")
    binned = df.filter(is_probability(probability)).withColumn(
        "bin_no", score_bin(probability)
    )
    return binned.groupBy(*keys).agg(
        F.count("*").alias("n_scores"), bin_shares(F.col("bin_no")).alias("shares")
    )


class WeeklyScoreDrift(StreamJob):
    """Maintains the PSI of each model's weekly probabilities against its holdout test scores, loaded at startup."""

    name = "score_drift"
    source = "score_log"
    _MODEL = ("segment", "feature_view")
    _KEYS = ("week_start", *_MODEL)

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        super().__init__(spark, settings)
        self.weeks = KeyedTable(spark, self.path("weeks"), self._KEYS)
        test_scores = read_table(spark, settings.input_dir, "holdout_scores").filter(
            "split_name = 'test'"
        )
        self.baselines = broadcast_if_small(
            _compute_histograms(test_scores, self._MODEL).selectExpr(
                *self._MODEL, "shares AS base"
            )
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        week_start = period_start(F.col("scored_at"), "week").alias("week_start")
        scores = deduplicate_stream(
            stream.select("score_id", week_start, "segment", *VIEW_PROBABILITIES),
            "score_id",
        )
        views = explode_variants(
            {"feature_view": view, "probability": F.col(f"p_{view}")}
            for view in FEATURE_VIEWS
        )
        return _compute_histograms(scores.select("*", views), self._KEYS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        joined = batch.join(self.baselines, list(self._MODEL), "left")
        drift = psi(F.col("shares"), F.col("base")).alias("psi")
        self.weeks.upsert(joined.select(*self._KEYS, "n_scores", drift), batch_id)

    def result(self) -> DataFrame:
        return self.weeks.read()
