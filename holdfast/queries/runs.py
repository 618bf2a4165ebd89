"""Queries over training run history and hyperparameter tuning trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.reports import (
    gate_verdicts,
    ranked_importances,
    run_documents,
    run_summaries,
    stopping_points,
)
from holdfast.operators.trials import best_trials, suggested_trials
from holdfast.plans.ledger import RunLedger
from holdfast.plans.release import promote_runs
from holdfast.queries.defaults import DEFAULTS, create_isolated_settings
from holdfast.settings import Settings
from holdfast.sources.storage import write_json_lines
from holdfast.sources.tables import read_table


def _read_model_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_reports")


def metrics_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each run's metrics meet their minimums and are within tolerance of the committed baseline."""
    return gate_verdicts(_read_model_reports(spark, data_dir), settings.gate)


def promote_gated_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the release history: each run's quality gate result, the resulting live run and the rollback target."""
    return promote_runs(
        spark, create_isolated_settings(spark, data_dir, settings), data_dir
    )


def weighted_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's summary metrics weighted by test set size, and export one JSON report per run."""
    reports_df = _read_model_reports(spark, data_dir)
    summaries_df = run_summaries(reports_df)
    write_json_lines(
        run_documents(reports_df, summaries_df),
        create_isolated_settings(spark, data_dir, DEFAULTS).output("run_reports"),
    )
    return summaries_df.drop("trained_at")


def top_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five features by importance for each reported model."""
    return ranked_importances(_read_model_reports(spark, data_dir))


def early_stop_round(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the best iteration and the number of iterations run under early stopping for each validation curve."""
    return stopping_points(
        _read_model_reports(spark, data_dir), settings.boosting.patience
    )


def _build_run_ledger(spark: SparkSession, data_dir: str) -> RunLedger:
    ledger = RunLedger(
        spark, create_isolated_settings(spark, data_dir, DEFAULTS).output("ledger")
    )
    ledger.log(_read_model_reports(spark, data_dir))
    return ledger


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log all reported runs and their models to a run ledger and return the logged metrics."""
    metrics_df = _build_run_ledger(spark, data_dir).metrics()
    return metrics_df.select(
        "run_id", "report_id", "metric", "run_name", "metric_value", "logged_at"
    )


def ledger_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the run ledger and return its runs, with each model run linked to its parent training run."""
    runs_df = _build_run_ledger(spark, data_dir).runs()
    return runs_df.select(
        "run_key", "parent_key", "run_id", "report_id", "run_name", "logged_at"
    )


def select_best_trial(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select each study's best trial by F1 among those that meet the minimum precision and recall."""
    return best_trials(read_table(spark, data_dir, "tuning_trials"), settings.tuning)


def suggest_next_trials(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest the next hyperparameter sets for each study based on its completed trials."""
    return suggested_trials(
        read_table(spark, data_dir, "tuning_trials"), settings.tuning
    )
