"""Helpers to read corpora, project documents to narrow tables, and join operator results back to the documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.dedup import deduplicate_by_key
from holdfast.operators.joins import broadcast_if_small
from holdfast.sources.storage import escape_glob, size_in_bytes
from holdfast.sources.tables import table_path

_MIN_TASK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 32


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of documents, repartitioning across cores if it is too small for Spark to split."""
    documents = spark.read.parquet(escape_glob(path))
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = size_in_bytes(spark, path) // _MIN_TASK_BYTES
    return (
        documents.repartition(min(n_tasks, n_cores), "doc_id")
        if 1 < n_tasks < 4 * n_cores
        else documents
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return read_texts(spark, table_path(spark, data_dir, "documents"))


def select_texts(documents: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select `doc_id`, `text` with nulls replaced by empty strings, and any extra columns."""
    return documents.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_cols,
    )


def text_hash() -> Column:
    """Hash the text. Together with `doc_id`, this identifies a document even if ids are null or duplicated."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")


def estimate_partitions(texts: DataFrame, partition_bytes: int) -> tuple[int, int]:
    """Return the partition count and total bytes. Targets `partition_bytes` each, or less to avoid idle cores."""
    n_bytes = (
        texts.agg(F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 1
    )
    min_partitions = min(
        texts.sparkSession.sparkContext.defaultParallelism, n_bytes // _MIN_TASK_BYTES
    )
    return max(math.ceil(n_bytes / partition_bytes), min_partitions), n_bytes


def _pack_with_join_key(documents: DataFrame, *extra_keys: str) -> DataFrame:
    """Pack each row into a `document` struct with a join key. The key is a struct to make the join null-safe."""
    key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_hash(), *extra_keys
    )
    return documents.select(key.alias("key"), F.struct("*").alias("document"))


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join `documents` against `exclusions` on `doc_id` and `text_hash`, preserving all columns."""
    keys = exclusions.select(F.struct("doc_id", "text_hash").alias("key")).distinct()
    return (
        _pack_with_join_key(documents)
        .join(broadcast_if_small(keys), "key", "left_anti")
        .select("document.*")
    )


def join_documents(df: DataFrame, documents: DataFrame, *extra_keys: str) -> DataFrame:
    """Join each row to one deduplicated `document` struct on `doc_id`, `text_hash` and any extra keys."""
    deduped = deduplicate_by_key(
        _pack_with_join_key(documents, *extra_keys),
        ["key"],
        [F.col("document.text").isNull()],
    )
    return (
        df.withColumn("key", F.struct("doc_id", "text_hash", *extra_keys))
        .join(deduped, "key")
        .drop("key")
    )
