"""Input table schemas and their batch and streaming readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from holdfast.schema import ACCOUNT_FIELDS
from holdfast.sources.storage import escape_glob, require_path

# Cap the micro-batch size so that a failure does not reprocess the entire backlog.
BATCH_BYTES = 64 << 30

_ACCOUNT = ", ".join(f"{field.column} {field.raw_type}" for field in ACCOUNT_FIELDS)
MODEL_FIELDS = (
    "bias DOUBLE, trees ARRAY<STRUCT<"
    "splits: ARRAY<STRUCT<feature: STRING, threshold: DOUBLE, category: STRING>>, leaves: ARRAY<DOUBLE>>>"
)

SCHEMAS = {
    "accounts": f"line_no BIGINT, {_ACCOUNT}",
    "account_updates": f"update_id BIGINT, changed_at TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ, {_ACCOUNT}",
    "landed_files": "file_path STRING, landed_at TIMESTAMP_NTZ, content STRING",
    "file_manifest": "file_path STRING, source_url STRING, sha256 STRING",
    "scoring_requests": (
        "request_id BIGINT, received_at TIMESTAMP_NTZ, caller STRING, content_type STRING, body STRING"
    ),
    "model_files": f"file_path STRING, {MODEL_FIELDS}",
    "segment_bounds": "bound_no BIGINT, scheme STRING, segment STRING, min_tenure INT, max_tenure INT",
    "score_log": (
        "score_id BIGINT, customer_id STRING, segment STRING, scored_at TIMESTAMP_NTZ, "
        "logged_at TIMESTAMP_NTZ, p_activity DOUBLE, p_profile DOUBLE"
    ),
    "holdout_scores": (
        "holdout_id BIGINT, run_tag STRING, segment STRING, feature_view STRING, split_name STRING, "
        "customer_id STRING, probability DOUBLE, label INT"
    ),
    "model_reports": (
        "report_id BIGINT, run_id BIGINT, baseline_run_id BIGINT, trained_at TIMESTAMP_NTZ, segment STRING, "
        "feature_view STRING, roc_auc DOUBLE, pr_auc DOUBLE, f1 DOUBLE, n_test BIGINT, "
        "importances ARRAY<STRUCT<feature: STRING, importance: DOUBLE>>, val_auc ARRAY<DOUBLE>"
    ),
    "tuning_trials": (
        "trial_id BIGINT, study_id BIGINT, model_name STRING, iterations INT, learning_rate DOUBLE, depth INT, "
        "l2_leaf_reg DOUBLE, random_strength DOUBLE, val_precision DOUBLE, val_recall DOUBLE, val_f1 DOUBLE"
    ),
}


def table_path(spark: SparkSession, input_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or directory, or raise SYS-103 if it is missing."""
    path = f"{input_dir.rstrip('/')}/{name}.parquet"
    require_path(spark, path, f"deliver the {name} table first")
    return path


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(table_path(spark, input_dir, name))
    )


def read_with_inferred_schema(
    spark: SparkSession, input_dir: str, name: str
) -> DataFrame:
    """Read an input table with the schema inferred from its files, for jobs that validate its columns."""
    return spark.read.parquet(escape_glob(table_path(spark, input_dir, name)))


def stream_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Return a file stream reader limited to `files_per_batch` files per trigger, or `BATCH_BYTES` if unset."""
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    return spark.readStream.options(**limit)


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a Parquet file stream with its declared schema."""
    reader = stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    parent, _, basename = escape_glob(table_path(spark, input_dir, name)).rpartition(
        "/"
    )
    # The file stream source only accepts a single file when it is matched by a glob pattern.
    return reader.parquet(f"{parent}/{{{basename}}}")
