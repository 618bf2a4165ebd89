"""Incremental Parquet tables with idempotent batch writes.

Each batch is written to its own folder and becomes visible only after Spark commits it, so an interrupted job
leaves the table unchanged and readers see only complete batches. Each table assumes a single writer at a time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import INVALID_INPUT, SchemaValidationFault
from holdfast.operators.dedup import deduplicate_by_key
from holdfast.operators.joins import (
    null_safe_semi_join,
    null_safe_anti_join,
    prefilter_by_key_bitmap,
)
from holdfast.session import materialize
from holdfast.sources.storage import (
    COMMIT_MARKER,
    list_committed_folders,
    escape_glob,
    exists,
    read_document,
    write_document,
    write_table,
)

_INDEX = "_index.json"
_VERSION = "_version"


def append_new_rows(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append rows with new keys to a plain Parquet table. No file is written if all keys already exist."""
    spark = rows.sparkSession
    if exists(spark, path):
        rows = materialize(
            null_safe_anti_join(
                rows, spark.read.schema(rows.schema).parquet(escape_glob(path)), keys
            )
        )
        if rows.isEmpty():
            return
    rows.write.parquet(path, mode="append")


class _BatchRange(NamedTuple):
    """The range of batches in one folder. A single batch is tier 0; a compacted range is one tier above its inputs."""

    first: int
    last: int
    tier: int = 0

    @classmethod
    def of_folder(cls, name: str) -> _BatchRange:
        numbers = [int(number) for number in name.split("-")[1:]]
        return cls(*numbers) if len(numbers) > 1 else cls(*numbers * 2)

    @property
    def folder(self) -> str:
        return (
            f"merged-{self.first:010d}-{self.last:010d}-{self.tier}"
            if self.tier
            else f"batch-{self.last:010d}"
        )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table of batches with increasing IDs.

    Once `fan_in` earlier folders accumulate in a tier, they are compacted into one, with each file sorted by
    `order`. This keeps both write amplification and the number of active folders logarithmic. An index tracks the
    active folders; the others are never listed or read again. Compaction is disabled if `fan_in` is None.
    """

    spark: SparkSession
    path: str
    fan_in: int | None = 16
    order: tuple[str, ...] = ()

    def _spans(self) -> list[_BatchRange]:
        """Return the active batch ranges, oldest first. A partially written index is recovered from folder names."""
        names = read_document(self.spark, f"{self.path}/{_INDEX}")
        if names is None:
            names = [
                name
                for name in list_committed_folders(self.spark, self.path)
                if name.startswith(("batch", "merged"))
            ]
        elif names and not exists(
            self.spark, f"{self.path}/{names[-1]}/{COMMIT_MARKER}"
        ):
            names.pop()
        spans: list[_BatchRange] = []
        for span in sorted(
            map(_BatchRange.of_folder, names), key=lambda span: (span.first, -span.tier)
        ):
            if not spans or span.first > spans[-1].last:
                spans.append(span)
        return spans

    def _keep(self, spans: Sequence[_BatchRange]) -> None:
        write_document(
            self.spark, [span.folder for span in spans], f"{self.path}/{_INDEX}"
        )

    def _read(self, spans: Sequence[_BatchRange]) -> DataFrame:
        if not spans:
            raise SchemaValidationFault(
                INVALID_INPUT, f"no batch has been stored at {self.path} yet"
            )
        return self.spark.read.parquet(
            *(escape_glob(f"{self.path}/{span.folder}") for span in spans)
        )

    def _compacted(self, spans: list[_BatchRange]) -> list[_BatchRange]:
        while (
            self.fan_in
            and len(spans) >= self.fan_in
            and spans[-self.fan_in].tier == spans[-1].tier
        ):
            spans, to_compact = spans[: -self.fan_in], spans[-self.fan_in :]
            spans.append(
                _BatchRange(
                    to_compact[0].first, to_compact[-1].last, to_compact[0].tier + 1
                )
            )
            rows = (
                self._read(to_compact).sortWithinPartitions(*self.order)
                if self.order
                else self._read(to_compact)
            )
            write_table(rows, f"{self.path}/{spans[-1].folder}")
        return spans

    def batch_ids(self) -> list[int]:
        """Return the last batch ID of each active folder, oldest first."""
        return [span.last for span in self._spans()]

    def put(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the latest batch, overwriting any previous attempt, and read it back."""
        prior_spans = self._compacted(
            [span for span in self._spans() if span.last < batch_id]
        )
        new_span = _BatchRange(batch_id, batch_id)
        write_table(rows, f"{self.path}/{new_span.folder}")
        self._keep([*prior_spans, new_span])
        # A micro-batch DataFrame belongs to the stream's own session, where adaptive query execution may be disabled.
        return self.spark.read.schema(rows.schema).parquet(
            escape_glob(f"{self.path}/{new_span.folder}")
        )

    def retire_before(self, batch_id: int) -> None:
        """Remove batches before `batch_id` from the index without deleting their files."""
        self._keep([span for span in self._spans() if span.last >= batch_id])

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read a subset of `batch_ids()`, or all batches by default. Raise SYS-103 if nothing is stored yet."""
        return self._read(
            [
                span
                for span in self._spans()
                if batch_ids is None or span.last in batch_ids
            ]
        )

    def before(self, batch_id: int) -> DataFrame | None:
        """Read all batches before the latest one, `batch_id`, or return None if there are none."""
        prior_spans = [span for span in self._spans() if span.last < batch_id]
        return self._read(prior_spans) if prior_spans else None


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent changes.

    Parquet has no MERGE, and rewriting all customers for each small batch would not scale. Instead, an upsert
    writes only its own rows, reads merge the pending changes with the snapshot, and a new snapshot is written after
    `max_pending` change batches. For each key, the first row by `prefer` is kept; ties go to the latest write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        prefer: Sequence[str | Column] = (),
        max_pending: int = 16,
    ) -> None:
        self._snapshots = BatchLog(spark, f"{path}/snapshots", fan_in=None)
        self._changes = BatchLog(spark, f"{path}/changes", fan_in=None)
        self._keys = keys
        self._prefer = prefer
        self._max_pending = max_pending

    def _versions(self, before: float = math.inf) -> list[int]:
        """Return the latest snapshot version, followed by the versions of subsequent changes."""
        snapshots = [
            version for version in self._snapshots.batch_ids() if version < before
        ]
        if not snapshots:
            return []
        return [
            snapshots[-1],
            *(
                version
                for version in self._changes.batch_ids()
                if snapshots[-1] < version < before
            ),
        ]

    def next_version(self) -> int:
        """Return the next version number, or 0 for a new table."""
        return max(self._versions(), default=-1) + 1

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Idempotently upsert rows as the latest version. The rows must have unique keys."""
        prior_versions = self._versions(before=version)
        if not prior_versions:
            self.replace(rows, version)
            return
        if len(prior_versions) > self._max_pending:
            self.replace(self._merged(prior_versions), prior_versions[-1])
        self._changes.put(
            rows.withColumn(_VERSION, F.lit(version).cast("bigint")), version
        )

    def replace(self, rows: DataFrame, version: int) -> None:
        """Replace the table with a new snapshot at `version`. Older folders are no longer read."""
        self._snapshots.put(
            rows.withColumn(_VERSION, F.lit(version).cast("bigint")), version
        )
        self._snapshots.retire_before(version)
        self._changes.retire_before(version + 1)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._merged(self._versions()).drop(_VERSION)

    def look_up(self, keys_df: DataFrame, before: int) -> DataFrame | None:
        """Return the rows for the given keys prior to version `before`, or None if the table did not exist yet.

        Other keys are filtered out before the shuffle, so its size scales with the number of requested keys.
        """
        versions = self._versions(before)
        if not versions:
            return None
        stored_df = self._snapshots.read(versions[:1])
        if len(versions) > 1:
            stored_df = stored_df.unionByName(self._changes.read(versions[1:]))
        candidates_df = deduplicate_by_key(
            prefilter_by_key_bitmap(stored_df, keys_df, self._keys),
            self._keys,
            [*self._prefer, F.desc(_VERSION)],
        )
        return null_safe_semi_join(candidates_df, keys_df, self._keys).drop(_VERSION)

    def _merged(self, versions: Sequence[int]) -> DataFrame:
        snapshot_df = self._snapshots.read(versions[:1])
        if len(versions) == 1:
            return snapshot_df
        changes_df = self._changes.read(versions[1:])
        unchanged_df = null_safe_anti_join(snapshot_df, changes_df, self._keys)
        if self._prefer:
            changes_df = changes_df.unionByName(
                null_safe_semi_join(snapshot_df, changes_df, self._keys)
            )
        if self._prefer or len(versions) > 2:
            changes_df = deduplicate_by_key(
                changes_df, self._keys, [*self._prefer, F.desc(_VERSION)]
            )
        return unchanged_df.unionByName(changes_df)
