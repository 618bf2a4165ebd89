"""Common base for streaming jobs: a checkpointed source and an idempotent micro-batch handler.

Rows may be redelivered or arrive weeks late and must still be counted exactly once. No job sets a watermark, since it
would drop late rows, and jobs that count rows keep every ID in Spark's state store. On restart, Spark replays the
unfinished micro-batch with the same ID and rows. Writes are keyed by batch ID, so the batch is applied only once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.session import shuffle_partitions
from holdfast.settings import Settings
from holdfast.sources.tables import stream_table


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by `id_column`, no matter how late the duplicates arrive.

    On a stream, `dropDuplicates` shuffles all rows with the same ID to one task. Each Arrow batch is deduplicated
    before the shuffle so that a heavily duplicated row does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_column], return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )


class StreamJob(ABC):
    """A restartable job that reads the input table `source` and writes its tables under `streams/<name>`."""

    name: ClassVar[str]
    source: ClassVar[str]

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings

    def path(self, table: str) -> str:
        """Return the output path for one of the job's tables."""
        return self.settings.output("streams", self.name, table)

    def read(self, files_per_batch: int | None) -> DataFrame:
        """Read the source table as a stream."""
        return stream_table(
            self.spark, self.settings.input_dir, self.source, files_per_batch
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. If they aggregate, each micro-batch holds only the updated groups."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query on any stream with the source schema. Run every `interval`, or until caught up if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(self.process)
            .trigger(**trigger)
        )
        # A streaming query copies the session configuration when it starts.
        with shuffle_partitions(stream.sparkSession, self.settings.stream_partitions):
            return writer.start(
                outputMode="update", checkpointLocation=self.path("checkpoint")
            )

    def run(
        self, files_per_batch: int | None = None, interval: str | None = None
    ) -> DataFrame:
        """Process the source files added since the last run and return the result."""
        self.start(self.read(files_per_batch), interval).awaitTermination()
        return self.result()
