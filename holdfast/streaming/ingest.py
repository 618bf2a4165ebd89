"""Streaming ingestion of raw files and account updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import INVALID_INPUT, INVALID_LABEL, MISSING_COLUMNS
from holdfast.functions.columns import first_match
from holdfast.functions.numbers import parse_number
from holdfast.operators.cleaning import with_model_inputs
from holdfast.operators.dedup import deduplicate_by_key
from holdfast.operators.files import (
    clean_file_rows,
    verify_checksums,
    validate_files,
    unverified_file_records,
    filter_verified_files,
)
from holdfast.operators.joins import prefilter_by_key_bitmap
from holdfast.session import materialize, run_concurrently
from holdfast.settings import Settings
from holdfast.sources.incremental import BatchLog, KeyedTable
from holdfast.sources.storage import list_empty_files, read_folder
from holdfast.sources.tables import read_table, stream_reader
from holdfast.streaming.job import StreamJob

REJECTION_REASONS = {
    INVALID_INPUT: "unverified",
    MISSING_COLUMNS: "missing_columns",
    INVALID_LABEL: "bad_label",
}
ARRIVAL_ORDER = ("arrived_at", "update_id")


def _build_ingest_audit(
    checksums: DataFrame, errors: DataFrame, clean: DataFrame
) -> DataFrame:
    """Return the ingest status and row counts of each checked file, computed from the rows actually written."""
    combined = (
        checksums.select("file_path")
        .unionByName(errors.select("file_path", "error_code"), allowMissingColumns=True)
        .unionByName(
            clean.select("file_path", "churn", "charges_imputed"),
            allowMissingColumns=True,
        )
    )
    rejection_cases = (
        (F.max("error_code") == code, status)
        for code, status in REJECTION_REASONS.items()
    )
    return combined.groupBy("file_path").agg(
        first_match(rejection_cases, "accepted").alias("status"),
        F.count("churn").alias("rows_written"),
        F.count_if(F.col("churn") == 1).alias("n_churned"),
        F.count_if("charges_imputed").alias("n_imputed"),
    )


class FileIngest(StreamJob):
    """Verifies, validates and cleans each landed file, appending either all of its rows or none.

    The manifest is reloaded for every micro-batch. Each path is processed once, so a corrected file needs a new path.
    """

    name = "file_ingest"
    source = "landed_files"

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        super().__init__(spark, settings)
        self.clean = BatchLog(spark, self.path("clean"))
        self.errors = BatchLog(spark, self.path("errors"))
        self.receipts = BatchLog(spark, self.path("receipts"))

    def read(self, files_per_batch: int | None) -> DataFrame:
        if self.settings.csv_dir:
            return read_folder(
                self.spark,
                self.settings.csv_dir,
                stream_reader(self.spark, files_per_batch),
            )
        return super().read(files_per_batch)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.settings.csv_dir:
            batch = batch.union(list_empty_files(self.spark, self.settings.csv_dir))
        paths = materialize(batch.select("file_path"))
        manifest = prefilter_by_key_bitmap(
            read_table(self.spark, self.settings.input_dir, "file_manifest"),
            paths,
            paths.columns,
        )
        checksums = verify_checksums(batch, manifest).filter(
            "actual_sha256 IS NOT NULL"
        )
        if (processed := self.receipts.before(batch_id)) is not None:
            checksums = checksums.join(
                prefilter_by_key_bitmap(processed, paths, paths.columns),
                "file_path",
                "left_anti",
            )
        checksums = materialize(checksums.distinct())

        validated = validate_files(
            filter_verified_files(batch, checksums),
            self.settings.cleaning,
            self.path("parsed"),
        )
        flagged = validated.rows.withColumn(
            "charges_imputed", parse_number(F.col("total_charges")).isNull()
        )
        clean, errors = run_concurrently(
            self.spark,
            lambda: self.clean.put(clean_file_rows(flagged, per_file=True), batch_id),
            lambda: self.errors.put(
                unverified_file_records(checksums).unionByName(validated.errors),
                batch_id,
            ),
        )
        self.receipts.put(_build_ingest_audit(checksums, errors, clean), batch_id)

    def result(self) -> DataFrame:
        return self.receipts.read()


class FirstAccountArrivals(StreamJob):
    """Keeps each customer's earliest record by arrival time, even if the stream delivers it out of order.

    The keyed table resolves conflicts in favor of the earlier row, so the stream is stateless.
    """

    name = "first_accounts"
    source = "account_updates"

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        super().__init__(spark, settings)
        self.accounts = KeyedTable(
            spark, self.path("accounts"), ["customer_id"], prefer=ARRIVAL_ORDER
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.accounts.upsert(
            with_model_inputs(
                deduplicate_by_key(batch, ["customer_id"], ARRIVAL_ORDER)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.accounts.read()
