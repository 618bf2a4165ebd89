"""File verification: no job should process a file whose checksum differs from the manifest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import INVALID_INPUT, SchemaValidationFault
from holdfast.operators.files import (
    CHECK_STATUSES,
    missing_file_records,
    content_error_records,
    verify_checksums,
    unverified_file_records,
    filter_verified_files,
)
from holdfast.plans.workspace import FILE_CHECKS, landed_files, write_job_report
from holdfast.session import run_concurrently
from holdfast.settings import Settings
from holdfast.sources.storage import (
    write_table_with_metrics,
    write_csv,
    write_json_lines,
)
from holdfast.sources.tables import read_table


@dataclass(frozen=True)
class VerificationResult:
    """Result of file verification: the `landed` files, their persisted `checks`, and file counts by status.

    `fingerprint` changes whenever the set of verified files or any of their checksums changes.
    """

    landed: DataFrame
    checks: DataFrame
    counts: dict[str, int]
    fingerprint: str

    def verified(self) -> DataFrame:
        """Return the files that passed verification and can be processed downstream."""
        return filter_verified_files(self.landed, self.checks)


def verify_files(
    spark: SparkSession, settings: Settings, fail_on_mismatch: bool = False
) -> VerificationResult:
    """Verify every file against the manifest, record the rejected files and list those to refetch."""
    files = landed_files(spark, settings)
    status = F.col("status")
    checks, counts = write_table_with_metrics(
        verify_checksums(files, read_table(spark, settings.input_dir, "file_manifest")),
        settings.output(FILE_CHECKS),
        fingerprint=F.hex(
            F.zeroifnull(
                F.bit_xor(
                    F.when(status == "ok", F.xxhash64("file_path", "actual_sha256"))
                )
            )
        ),
        **{name: F.count_if(status == name) for name in CHECK_STATUSES},
    )
    fingerprint = counts.pop("fingerprint")
    files_to_refetch = checks.filter(status.isin("missing", "mismatch")).drop(
        "actual_sha256", "size_bytes"
    )
    run_concurrently(
        spark,
        lambda: write_json_lines(
            unverified_file_records(checks),
            settings.output("errors", "unverified_files"),
        ),
        lambda: write_csv(files_to_refetch, settings.output("refetch")),
    )
    write_job_report(spark, settings, "verify", counts)
    if fail_on_mismatch and counts["mismatch"]:
        raise SchemaValidationFault(
            INVALID_INPUT, f"{counts['mismatch']} files differ from their pinned digest"
        )
    return VerificationResult(files, checks, counts, fingerprint)


def audit_files(spark: SparkSession, settings: Settings) -> DataFrame:
    """Write JSON error records for manifest files that are missing and landed files with invalid content."""
    files = landed_files(spark, settings)
    missing_records = missing_file_records(
        files, read_table(spark, settings.input_dir, "file_manifest")
    )
    error_records = missing_records.unionByName(
        content_error_records(files, settings.cleaning)
    )
    return write_json_lines(error_records, settings.output("errors", "file_audit"))
