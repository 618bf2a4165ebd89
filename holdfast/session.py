"""Helpers for the Spark session and the shared checkpoint directory for data that must survive executor loss."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.errors import INVALID_SETTINGS, ConfigurationError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

SESSION_DEFAULTS = {
    "spark.app.name": "holdfast",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.checkpoint.compress": "true",
    # Without this, a long-running stream would fill the shared directory with micro-batch checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams keep every ID they have seen in state, so use RocksDB to store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Over TCP a Python task can wait 40 ms for the end of its input, which is longer than most training scans.
    # Use /tmp because an executor's temp directory may exceed the Unix socket path length limit.
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
    "spark.python.unix.domain.socket.dir": "/tmp",
    # Recording the Python call site of every column expression costs several JVM calls each.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PARTITIONS_LOCK = threading.Lock()
_BATCH_BYTES_LOCK = threading.RLock()


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. Set master, memory and partition counts via `spark-submit` or `options`."""
    return SparkSession.builder.config(
        map={**SESSION_DEFAULTS, **(options or {})}
    ).getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Configure the checkpoint directory from `spark.checkpoint.dir` and return its path.

    Only local sessions fall back to a temp directory, because a cluster needs storage shared by all executors.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ConfigurationError(
                INVALID_SETTINGS,
                f"set {CHECKPOINT_SETTING} to a folder all executors share",
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="holdfast-")
    if not current_dir or urlsplit(checkpoint_dir).path not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique run path under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/holdfast-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so plans can reuse it without recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def create_single_partition_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a small result set, such as one row per fitted model."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)


@contextmanager
def shuffle_partitions(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Temporarily override the session's shuffle partition count. None keeps the current value."""
    with _PARTITIONS_LOCK:
        original_count = spark.conf.get(PARTITIONS_SETTING)
        spark.conf.set(PARTITIONS_SETTING, count or original_count)
        try:
            yield
        finally:
            spark.conf.set(PARTITIONS_SETTING, original_count)


@contextmanager
def arrow_batch_bytes(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Set the Arrow batch byte limit for actions run in the block. The limit is soft, as rows are never split."""
    with _BATCH_BYTES_LOCK:
        original_limit = spark.conf.get(BATCH_BYTES_SETTING)
        spark.conf.set(BATCH_BYTES_SETTING, n_bytes)
        try:
            yield
        finally:
            spark.conf.set(BATCH_BYTES_SETTING, original_limit)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to avoid idle executors, and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
