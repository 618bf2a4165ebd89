"""Verify landed CSV files against their manifest checksums and clean the valid files.

A file that fails validation is rejected entirely, because its remaining rows cannot be trusted either.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.errors import (
    INVALID_INPUT,
    INVALID_LABEL,
    MISSING_COLUMNS,
    error_record_columns,
)
from holdfast.functions.features import encode_label
from holdfast.operators.cleaning import clean_rows
from holdfast.operators.dedup import deduplicate_by_key
from holdfast.operators.joins import (
    broadcast_if_small,
    lookup_join,
    materialize_and_check_size,
    prefilter_by_key_bitmap,
)
from holdfast.session import materialize
from holdfast.settings import Cleaning
from holdfast.sources.csv_exports import parse_export_records
from holdfast.sources.storage import write_table

CHECK_STATUSES = ("ok", "mismatch", "missing", "unlisted")


def _with_digest(files: DataFrame) -> DataFrame:
    return files.withColumn("actual_sha256", F.sha2("content", 256))


def verify_checksums(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Assign one of `CHECK_STATUSES` to each landed or listed file. Only checksums are shuffled, not file contents."""
    size = F.octet_length("content").cast("bigint")
    actual = _with_digest(files).select(
        "file_path", "actual_sha256", size.alias("size_bytes")
    )
    expected = manifest.selectExpr(
        "file_path", "source_url", "sha256 AS expected_sha256", "true AS is_listed"
    )
    status = (
        F.when(F.isnull("actual_sha256"), "missing")
        .when(F.isnull("is_listed"), "unlisted")
        .when(F.col("actual_sha256") == F.col("expected_sha256"), "ok")
        .otherwise("mismatch")
    )
    return actual.join(expected, "file_path", "full").select(
        "file_path",
        status.alias("status"),
        "expected_sha256",
        "actual_sha256",
        "size_bytes",
        "source_url",
    )


def filter_verified_files(files: DataFrame, checks: DataFrame) -> DataFrame:
    """Keep the files that passed `verify_checksums`, rehashing them in case any have changed since.

    To avoid shuffling file contents, broadcast the verified keys or, if they are too large, the few rejected keys.
    """
    join_keys = ["file_path", "actual_sha256"]
    hashed_files = _with_digest(files)
    verified_keys, is_small = materialize_and_check_size(
        checks.filter("status = 'ok'").select(join_keys)
    )
    if is_small:
        return hashed_files.join(
            F.broadcast(verified_keys), join_keys, "left_semi"
        ).drop("actual_sha256")
    rejected_keys = hashed_files.select(join_keys).join(
        verified_keys, join_keys, "left_anti"
    )
    return hashed_files.join(
        broadcast_if_small(rejected_keys), join_keys, "left_anti"
    ).drop("actual_sha256")


def _error_records(
    files: DataFrame, code: Column, problem: Column, offenders: Column
) -> DataFrame:
    *error_columns, context = error_record_columns(
        code, F.format_string("file %s %s", "file_path", problem)
    )
    return files.select(
        "file_path",
        *error_columns,
        offenders.cast("array<string>").alias("offenders"),
        context,
    )


def unverified_file_records(checks: DataFrame) -> DataFrame:
    """Return a SYS-103 error record, with expected and actual checksums, per file that failed `verify_checksums`."""
    template = "is unverified (%s): expected SHA-256 %s, found %s"
    problem = F.format_string(template, "status", "expected_sha256", "actual_sha256")
    return _error_records(
        checks.filter("status != 'ok'"), F.lit(INVALID_INPUT), problem, F.array()
    )


def missing_file_records(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return a SYS-103 error record for each file in the manifest that has not landed."""
    missing_files = manifest.join(files, "file_path", "left_anti")
    return _error_records(
        missing_files,
        F.lit(INVALID_INPUT),
        F.lit("is listed but has not landed"),
        F.array(),
    )


@dataclass(frozen=True)
class FileValidationResult:
    """The raw data rows of the accepted files, and one error record per rejected file."""

    rows: DataFrame
    errors: DataFrame


def _find_content_errors(records: DataFrame, config: Cleaning) -> DataFrame:
    """Validate each file's header and the label of each customer's first row in that file.

    Before deduplication, rows are prefiltered to customers with at least one invalid label in the file.
    """
    data_rows = records.filter("row_no > 0").selectExpr(
        "struct(file_path, customer_id) AS account", "row_no", "churn"
    )
    has_invalid_label = encode_label(F.col("churn")).isNull()
    candidates = prefilter_by_key_bitmap(
        data_rows, data_rows.filter(has_invalid_label), ["account"]
    )
    invalid_labels = (
        deduplicate_by_key(candidates, ["account"], ["row_no"])
        .filter(has_invalid_label)
        .select("account.file_path", "churn")
    )
    required_headers = F.lit(
        [config.field_names[column] for column in config.required_columns]
    )
    # Collecting is safe: each file is already read as one value, and its distinct invalid labels cannot be larger.
    file_checks = (
        records.filter("row_no = 0")
        .select("file_path", "header")
        .unionByName(invalid_labels.fillna({"churn": ""}), allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            F.max(F.array_except(required_headers, "header")).alias("lacking"),
            F.sort_array(F.collect_set("churn")).alias("labels"),
        )
    )
    has_missing_columns = F.size("lacking") > 0
    missing_columns_message = F.concat(
        F.lit("lacks the columns "), F.array_join("lacking", ", ")
    )
    return _error_records(
        file_checks.filter(has_missing_columns | (F.size("labels") > 0)),
        code=F.when(has_missing_columns, MISSING_COLUMNS).otherwise(INVALID_LABEL),
        problem=F.when(has_missing_columns, missing_columns_message).otherwise(
            "has labels other than Yes and No"
        ),
        offenders=F.when(has_missing_columns, F.col("lacking")).otherwise(
            F.col("labels")
        ),
    )


def content_error_records(files: DataFrame, config: Cleaning) -> DataFrame:
    """Return an error record for each file with a missing required column (SYS-101) or an invalid label (SYS-102)."""
    validation_columns = ("file_path", "row_no", "header", "customer_id", "churn")
    return _find_content_errors(
        materialize(
            parse_export_records(files, config.field_names).select(*validation_columns)
        ),
        config,
    )


def validate_files(
    files: DataFrame, config: Cleaning, staging_path: str
) -> FileValidationResult:
    """Return the rows of the valid files and error records for the rest; see `content_error_records`.

    The files are parsed once into a Parquet table at `staging_path`, from which validation reads only five columns.
    """
    records = write_table(parse_export_records(files, config.field_names), staging_path)
    errors = materialize(_find_content_errors(records, config))
    data_rows = records.filter("row_no > 0").drop("header")
    return FileValidationResult(
        lookup_join(data_rows, errors.select("file_path"), ["file_path"], "left_anti"),
        errors,
    )


def clean_file_rows(df: DataFrame, per_file: bool = False) -> DataFrame:
    """Deduplicate and clean CSV rows, keeping each customer's first row by file path and row number.

    If `per_file` is set, deduplicate within each file instead. Service columns missing from a file are not counted
    as subscribed.
    """
    keys = ["customer_id", "file_path"] if per_file else ["customer_id"]
    clean_df = clean_rows(deduplicate_by_key(df, keys, ["file_path", "row_no"]))
    service_count = F.col("services_subscribed") - F.col("absent_services")
    return clean_df.withColumn("services_subscribed", service_count).drop(
        "absent_services"
    )
