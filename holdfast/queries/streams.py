"""Queries that run each streaming job from scratch until all available input is processed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from holdfast.queries.defaults import BILLING_COLUMNS, DEFAULTS, create_live_settings
from holdfast.settings import Settings
from holdfast.sources.storage import size_in_bytes
from holdfast.sources.tables import table_path
from holdfast.streaming.ingest import FileIngest, FirstAccountArrivals
from holdfast.streaming.job import StreamJob
from holdfast.streaming.monitoring import (
    BandCounts,
    HighRiskAlerts,
    LatestRisk,
    WeeklyScoreDrift,
)
from holdfast.streaming.scoring import CustomerScoring, RequestScoring

_INPUT_BYTES_PER_PARTITION = 128 << 20


def _run_stream_once(
    job: type[StreamJob], spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Run a new job once. It receives no further input, so the current input size sets its state partition count."""
    input_bytes = size_in_bytes(spark, table_path(spark, data_dir, job.source))
    n_partitions = max(
        spark.sparkContext.defaultParallelism, input_bytes // _INPUT_BYTES_PER_PARTITION
    )
    return job(
        spark,
        replace(
            create_live_settings(spark, data_dir, settings),
            stream_partitions=n_partitions,
        ),
    ).run()


def stream_ingest_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each landed file's ingestion status: accepted into the clean store, or rejected with a reason."""
    return _run_stream_once(FileIngest, spark, data_dir, settings)


def stream_first_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's earliest change feed record by arrival time."""
    accounts = _run_stream_once(FirstAccountArrivals, spark, data_dir, settings)
    return accounts.select("customer_id", "update_id", "arrived_at", *BILLING_COLUMNS)


def stream_score_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every feature row in the valid requests, writing each result exactly once."""
    return _run_stream_once(RequestScoring, spark, data_dir, settings)


def stream_score_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every account update with its risk score, or the reason it could not be scored."""
    return _run_stream_once(CustomerScoring, spark, data_dir, settings)


def stream_latest_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's latest score, risk band and recommended action."""
    return _run_stream_once(LatestRisk, spark, data_dir, settings)


def stream_band_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count scoring events per day, segment and risk band, including late arrivals."""
    return _run_stream_once(BandCounts, spark, data_dir, settings)


def stream_high_risk_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one alert for each time a customer enters the high risk band."""
    return _run_stream_once(HighRiskAlerts, spark, data_dir, settings)


def stream_score_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each model's weekly score drift (PSI) relative to its holdout distribution."""
    return _run_stream_once(WeeklyScoreDrift, spark, data_dir, settings)
