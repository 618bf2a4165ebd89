"""Queries that verify, read and clean landed CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.chain import run_chain
from holdfast.plans.preprocess import preprocess_files
from holdfast.plans.verify import audit_files, verify_files
from holdfast.queries.defaults import (
    BILLING_COLUMNS,
    DEFAULTS,
    create_isolated_settings,
    run_or_empty_if_untrainable,
)
from holdfast.schema import DERIVED_COLUMNS
from holdfast.settings import Settings
from holdfast.sources.csv_exports import parse_export_rows
from holdfast.sources.tables import read_table

_RISK_SCHEMA = (
    "customer_id STRING, label INT, segment STRING, churn_risk_score DOUBLE, risk_band STRING, "
    "recommended_action STRING"
)


def verify_landed_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the SHA-256 checksum verification status of every file that has landed or is in the manifest."""
    return verify_files(
        spark, create_isolated_settings(spark, data_dir, settings)
    ).checks.drop("source_url")


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV exports into one typed DataFrame, without validation or cleaning."""
    return parse_export_rows(read_table(spark, data_dir, "landed_files"))


def file_error_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return an error record for each file that is missing, lacks a required column or has an unknown label."""
    return audit_files(spark, create_isolated_settings(spark, data_dir, settings))


def preprocess_landed_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean the valid exports and return each account's main columns, source file and row number."""
    clean_df = preprocess_files(
        spark, create_isolated_settings(spark, data_dir, settings)
    )
    columns = settings.columns
    return clean_df.select(
        "file_path",
        "row_no",
        columns.id,
        *BILLING_COLUMNS,
        *DERIVED_COLUMNS,
        columns.label,
    )


def run_files_to_risk_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the end-to-end pipeline (verify, clean, train, score) and return the risk table.

    The result is empty if no segment is large enough to train on.
    """
    settings = create_isolated_settings(spark, data_dir, settings)
    return run_or_empty_if_untrainable(
        spark, lambda: run_chain(spark, settings), _RISK_SCHEMA
    )
