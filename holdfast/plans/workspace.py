"""Shared paths and I/O helpers for job inputs, intermediate outputs and run reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import MISSING_MODEL, PipelineFault
from holdfast.learning.model import Ensemble
from holdfast.schema import require_columns, with_standard_names
from holdfast.settings import Settings
from holdfast.sources.csv_exports import read_export
from holdfast.sources.model_store import load_ensemble, load_saved_ensemble
from holdfast.sources.storage import (
    list_empty_files,
    escape_glob,
    read_document,
    read_folder,
    read_committed_table,
    require_path,
    write_document,
)
from holdfast.sources.tables import read_with_inferred_schema, read_table

logger = logging.getLogger(__name__)

FILE_CHECKS = "file_checks.parquet"
CLEAN_TABLE = "clean_accounts.parquet"
MODEL_STORE = "models"
METRICS_REPORT = "metrics.json"
ACTIVE_MODEL_POINTER = "in_service.json"
UNSCORED_TABLE = "unscored.parquet"
RISK_TABLE = "risk_table.parquet"


def write_job_report(
    spark: SparkSession, settings: Settings, job_name: str, metrics: Mapping[str, Any]
) -> None:
    """Log a job's metrics and write them to `reports/<job_name>.json`."""
    logger.info("%s: %s", job_name, json.dumps(metrics))
    write_document(spark, metrics, settings.output("reports", f"{job_name}.json"))


def read_source_accounts(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the unmodified Parquet export from `accounts_table` if set, otherwise from the `accounts` table."""
    if not settings.accounts_table:
        return read_with_inferred_schema(spark, settings.input_dir, "accounts")
    require_path(spark, settings.accounts_table, "deliver the export first")
    return spark.read.parquet(escape_glob(settings.accounts_table))


def read_raw_accounts(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the export with its source columns from `csv_file` or `accounts_table`, defaulting to the `accounts` table.

    The configured columns are also exposed under their standard names. Raises SYS-101 if any is missing.
    """
    if settings.csv_file:
        return read_export(spark, settings.csv_file, settings.cleaning.field_names)
    accounts = read_source_accounts(spark, settings)
    require_columns(accounts, settings.columns.own_names.values(), "the export")
    return with_standard_names(accounts, settings.columns.own_names)


def landed_files(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the landed export files from `csv_dir` if set, otherwise from the `landed_files` table."""
    if settings.csv_dir:
        return read_folder(spark, settings.csv_dir).union(
            list_empty_files(spark, settings.csv_dir)
        )
    return read_table(spark, settings.input_dir, "landed_files")


def read_clean_table(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the clean accounts table with standard column names; raise SYS-103 if preprocessing has not finished."""
    clean_df = read_committed_table(
        spark, settings.output(CLEAN_TABLE), "run preprocessing first"
    )
    return with_standard_names(clean_df, settings.columns.own_names)


def read_tuning_trials(spark: SparkSession, settings: Settings) -> DataFrame | None:
    """Read the tuning trials that supply training hyperparameters, or return None if `trials_dir` is not set."""
    return (
        read_table(spark, settings.trials_dir, "tuning_trials")
        if settings.trials_dir
        else None
    )


def run_folder_name(run_id: int) -> str:
    """Return the model store folder name for a training run."""
    return f"run-{run_id}"


def resolve_model_folder(spark: SparkSession, settings: Settings) -> str:
    """Resolve the model folder to use for scoring, as documented in `Settings`; raise SYS-301 if there is none."""
    if configured_folder := settings.deployed_folder or settings.saved_folder:
        return configured_folder
    filename, key = (
        (ACTIVE_MODEL_POINTER, "serving_run_id")
        if settings.gated_release
        else (METRICS_REPORT, "run_id")
    )
    run_id = (read_document(spark, settings.output(filename)) or {}).get(key)
    if run_id is None:
        raise PipelineFault(
            MISSING_MODEL,
            f"{settings.output(filename)} names no training run; train, or choose a folder",
        )
    return run_folder_name(run_id)


def load_scoring_models(spark: SparkSession, settings: Settings) -> Ensemble:
    """Load the ensemble from the folder given by `resolve_model_folder`; raise SYS-301 if it contains no models."""
    folder = resolve_model_folder(spark, settings)
    if settings.deployed_folder:
        return load_ensemble(
            read_table(spark, settings.input_dir, "model_files"),
            folder,
            settings.capacity,
        )
    return load_saved_ensemble(
        spark, settings.output(MODEL_STORE), folder, settings.capacity
    )
