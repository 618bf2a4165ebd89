"""Queries that clean the billing export, audit the cleaning and apply incremental updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.cleaning import (
    compute_cleaning_metrics,
    coerce_charges,
    compute_id_outcomes,
    invalid_label_values,
    label_error_records,
)
from holdfast.operators.quality import find_quality_violations, find_duplicate_ids
from holdfast.plans.preprocess import preprocess_export
from holdfast.plans.upsert import merge_account_updates
from holdfast.queries.defaults import (
    BILLING_COLUMNS,
    DEFAULTS,
    create_isolated_settings,
    read_accounts,
)
from holdfast.schema import DERIVED_COLUMNS
from holdfast.settings import Settings


def preprocess_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and return the clean table: one row per customer with a valid label, including derived features."""
    return preprocess_export(spark, create_isolated_settings(spark, data_dir, settings))


def invalid_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the label values that would fail strict preprocessing, with their row count and first line number."""
    return invalid_label_values(read_accounts(spark, data_dir, settings))


def bad_label_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the error record that preprocessing quarantines for each account with an invalid label."""
    return label_error_records(
        compute_id_outcomes(read_accounts(spark, data_dir, settings))
    )


def coerce_total_charges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each row's total charges as a number, imputing zero for blank or unparseable values."""
    return coerce_charges(read_accounts(spark, data_dir, settings))


def duplicate_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return duplicated customer IDs, with the line that deduplication keeps and whether the duplicates conflict."""
    return find_duplicate_ids(read_accounts(spark, data_dir, settings))


def cleaning_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a one-row summary of how many export rows were read, imputed, dropped, rejected and written."""
    return compute_cleaning_metrics(read_accounts(spark, data_dir, settings))


def account_quality_faults(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per data quality violation in the deduplicated accounts."""
    return find_quality_violations(read_accounts(spark, data_dir, settings))


def upsert_account_updates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the change feed into the account table and return each customer's current state."""
    current_accounts = merge_account_updates(
        spark, create_isolated_settings(spark, data_dir, settings)
    )
    return current_accounts.select(
        "customer_id", "origin", "update_id", *BILLING_COLUMNS, *DERIVED_COLUMNS
    )
