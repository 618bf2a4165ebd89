"""Read and write output tables and small JSON documents on any file system that Spark supports."""

from __future__ import annotations

import json
import logging
import re
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from holdfast.errors import INVALID_INPUT, SchemaValidationFault
from holdfast.functions.columns import alias_columns
from holdfast.session import new_run_folder, create_single_partition_df

logger = logging.getLogger(__name__)

COMMIT_MARKER = "_SUCCESS"

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return the file's modification time in epoch milliseconds, or None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.getFileStatus(hadoop_path).getModificationTime()
        if file_system.exists(hadoop_path)
        else None
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def require_path(spark: SparkSession, path: str, error_hint: str) -> None:
    """Raise SYS-103 with a hint on how to fix the problem if the path does not exist."""
    if not exists(spark, path):
        raise SchemaValidationFault(
            INVALID_INPUT, f"nothing found at {path}; {error_hint}"
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the folders directly under `parent` that contain a commit marker."""
    file_system, pattern = _resolve_hadoop_path(
        spark, f"{escape_glob(parent)}/*/{COMMIT_MARKER}"
    )
    return sorted(
        status.getPath().getParent().getName()
        for status in file_system.globStatus(pattern) or ()
    )


def write_document(
    spark: SparkSession, document: Any, path: str, indent: int | None = 2
) -> None:
    """Write a small JSON document, such as a report or a model, to a single file."""
    payload = json.dumps(document, indent=indent, allow_nan=False).encode()
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(payload)
    finally:
        stream.close()


def read_document(spark: SparkSession, path: str) -> Any | None:
    """Read a document written by `write_document`. Return None if the file is missing or partially written."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except ValueError:
        logger.warning("%s is not a whole JSON document and is taken as absent", path)
        return None
    finally:
        stream.close()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at the path and read it back."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        path, mode="overwrite"
    )
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def stage_table(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as a new Parquet table in the shared folder. The files are not cleaned up.

    Parquet is much smaller than a checkpoint of the same rows and allows column pruning in later passes.
    """
    return write_table(df, f"{new_run_folder(df.sparkSession)}/staged.parquet")


def write_table_with_metrics(
    df: DataFrame, path: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `write_table`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    return (
        write_table(df.observe(observation, *alias_columns(aggregates)), path),
        observation.get,
    )


def read_committed_table(spark: SparkSession, path: str, error_hint: str) -> DataFrame:
    """Read a table committed by `write_table`. A partially written table is treated as missing (SYS-103)."""
    require_path(spark, f"{path}/{COMMIT_MARKER}", error_hint)
    return spark.read.parquet(escape_glob(path))


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the JSON Lines files at the path, one object per row, and read them back."""
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(escape_glob(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV files at the path. File names sort in row order, and whitespace is not trimmed."""
    df.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _qualify_path(spark: SparkSession, folder: str) -> Any:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(hadoop_path)


def read_folder(
    spark: SparkSession,
    folder: str,
    reader: DataFrameReader | DataStreamReader | None = None,
) -> DataFrame:
    """Read each non-empty file under a folder as one row: relative `file_path`, `landed_at` and `content`.

    Return a streaming DataFrame if `reader` is a `DataStreamReader`.
    """
    require_path(spark, folder, "deliver the files first")
    source = (reader or spark.read).format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    root = _qualify_path(spark, folder).toString().rstrip("/")
    return source.load(escape_glob(folder), recursiveFileLookup=True).select(
        F.substr("path", F.lit(len(root) + 2)).alias("file_path"),
        F.convert_timezone(
            None, F.lit("UTC"), F.col("modificationTime").cast("timestamp_ntz")
        ).alias("landed_at"),
        F.col("content").cast("string"),
    )


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the empty files that `read_folder` omits, with a null `landed_at`. Spark lists them but reads no rows."""
    files = read_folder(spark, folder)
    root = _qualify_path(spark, folder).toUri().getPath().rstrip("/")
    listing = (
        {"file_path": unquote(urlsplit(uri).path)[len(root) + 1 :], "content": ""}
        for uri in files.inputFiles()
    )
    return create_single_partition_df(spark, listing, files.schema.toDDL()).join(
        files.select("file_path"), "file_path", "left_anti"
    )
