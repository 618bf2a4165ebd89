"""Storage for a tokenized corpus: one sequence of token ids in `doc_id` order, as directly addressable codes.

The sequence is split into *parts*, one per write task, and each part into *segments* of whole documents. Parquet
is only the container format, so that any file system and Spark's commit protocol can be used:

- `segments/` has one row per segment: its `part`, its token `offset` within the part, `n_tokens`, its
  documents' `doc_ids` and `lengths`, and the `levels` encoded by `direct_codes`.
- `parts/` has each part's global offset, `part_start`. It is written last and marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm import direct_codes
from holdfast.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    lengths_to_offsets,
    iter_with_memory_release,
    iter_text_chunks,
)
from holdfast.llm.corpus import estimate_partitions, text_hash, select_texts
from holdfast.llm.encoders import TextEncoder
from holdfast.operators.joins import broadcast_if_small
from holdfast.session import arrow_batch_bytes
from holdfast.sources.storage import escape_glob, read_committed_table

_LEVEL_TYPE = pa.struct(
    {
        "width": pa.int32(),
        "chunks": pa.binary(),
        "continues": pa.binary(),
        "ranks": pa.binary(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "levels": pa.list_(_LEVEL_TYPE),
    }
)
# Each row holds megabytes of bit-packed data, so compression does not help and row groups should hold few rows.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def _iter_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, list[direct_codes.Level]]]:
    for batch in batches:
        for segment in batch.to_struct_array():
            yield segment, [
                direct_codes.Level(**level) for level in segment["levels"].as_py()
            ]


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment, levels in _iter_segments(batches):
        lengths = segment["lengths"].values.to_numpy()
        offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": segment["doc_ids"].values,
                "start": segment["part_start"].as_py()
                + segment["offset"].as_py()
                + offsets[:-1],
                "n_tokens": lengths,
                "token_ids": to_binary_array(
                    direct_codes.decode(levels, offsets[-1]).astype("<u4"), 4 * offsets
                ),
            }
        )


def _lookup_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment, levels in _iter_segments(batches):
        doc_ids, indexes, segment_positions = segment["picks"].values.flatten()
        token_ids = direct_codes.take(levels, segment_positions.to_numpy())
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "index": indexes,
                "token_id": token_ids.astype(np.int64),
            }
        )


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored at `path`, which must be accessible to all executors."""

    spark: SparkSession
    path: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        eos_token_id: int,
        encoder_type: type[TextEncoder] = TextEncoder,
        part_bytes: int = 160 << 20,
        segment_bytes: int = CHUNK_BYTES,
    ) -> TokenStore:
        """Tokenize each row's text, append `eos_token_id` and write the token ids. The store must not exist yet.

        An empty text is stored as just the EOS token. Rows are sorted by `doc_id` (nulls first), then by text hash.
        Duplicate rows are preserved because data mixtures may upsample documents. Empty input produces an empty
        store. `part_bytes` and `segment_bytes` are measured in input text and do not affect the token sequence.
        """
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

        def encode_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder, offset = encoder_type(tokenizer_json), 0
            for chunk in iter_text_chunks(batches, segment_bytes):
                token_ids, lengths = encoder.encode(chunk["text"])
                token_ids = np.insert(token_ids, np.cumsum(lengths), eos_token_id)
                segment = {
                    "part": chunk["part"][0].as_py(),
                    "offset": offset,
                    "n_tokens": len(token_ids),
                    "doc_ids": chunk["doc_id"].to_pylist(),
                    "lengths": lengths + 1,
                    "levels": [
                        level._asdict() for level in direct_codes.encode(token_ids)
                    ],
                }
                yield pa.RecordBatch.from_pylist([segment], _SEGMENT_SCHEMA)
                offset += len(token_ids)

        # Use the source partition id as the last range key so that duplicate rows can be spread across parts.
        texts = select_texts(
            documents, text_hash(), F.spark_partition_id().alias("origin")
        )
        segments = (
            texts.repartitionByRange(
                estimate_partitions(texts, part_bytes)[0],
                "doc_id",
                "text_hash",
                "origin",
            )
            .sortWithinPartitions("doc_id", "text_hash")
            .select(F.spark_partition_id().alias("part"), "doc_id", "text")
            .mapInArrow(
                lambda batches: iter_with_memory_release(encode_part(batches)),
                from_arrow_schema(_SEGMENT_SCHEMA),
            )
        )
        # Each batch has several off-heap copies: in the JVM's Arrow vectors, its send buffer and the Python worker.
        # Spark closes a batch after the row that reaches the limit, so reserve an eighth of a segment for that row.
        with arrow_batch_bytes(
            segments.sparkSession, segment_bytes - segment_bytes // 8
        ):
            segments.write.options(**_PARQUET_OPTIONS).parquet(f"{self.path}/segments")

        part_sizes = (
            self._read_segments()
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        running_total = F.sum("n_tokens").over(
            Window.partitionBy(F.col("part") >= 0).orderBy("part")
        )
        part_sizes.select(
            "part", (running_total - F.col("n_tokens")).alias("part_start")
        ).write.parquet(f"{self.path}/parts")
        return self

    def _read_segments(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
            escape_glob(f"{self.path}/segments")
        )

    def _placed_segments(self) -> DataFrame:
        # The parts table has one row per write task, so it is always small enough to broadcast.
        parts = F.broadcast(
            read_committed_table(
                self.spark, f"{self.path}/parts", "write the token store first"
            )
        )
        return self._read_segments().join(parts, "part")

    def documents(self) -> DataFrame:
        """Return the `doc_id`, global `start` offset, `n_tokens` and `token_ids` of every stored document.

        `token_ids` holds little-endian unsigned 32-bit integers, readable with `numpy.frombuffer`.
        """
        schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids BINARY"
        return self._placed_segments().mapInArrow(
            lambda batches: iter_with_memory_release(_decode_documents(batches)), schema
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return `doc_id`, `index` and `token_id` for the requested positions without decoding other tokens.

        `positions` has a `doc_id` and a zero-based `index` within the document. Pairs that match no stored token
        or contain a null are dropped. A document stored multiple times returns one result per copy.
        """
        segments = self._placed_segments()
        segment_keys = ["part", "offset"]
        preceding_rows = (
            Window.partitionBy(*segment_keys)
            .orderBy("row_no")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        doc_offsets = (
            segments.select(
                *segment_keys,
                F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias("row_no", "row"),
            )
            .withColumns(
                {"doc_id": F.col("row.doc_ids"), "length": F.col("row.lengths")}
            )
            .withColumn(
                "first", F.coalesce(F.sum("length").over(preceding_rows), F.lit(0))
            )
        )
        # Deduplicating the positions bounds each collected list by its segment's token count.
        lookups = (
            doc_offsets.join(
                positions.select("doc_id", F.col("index").cast("bigint")).distinct(),
                "doc_id",
            )
            .where("index >= 0 AND index < length")
            .groupBy(*segment_keys)
            .agg(
                F.expr(
                    "collect_list(struct(doc_id, index, first + index AS place)) AS picks"
                )
            )
        )
        matched_segments = segments.join(
            broadcast_if_small(lookups), segment_keys
        ).select("levels", "picks")
        return matched_segments.mapInArrow(
            _lookup_tokens, "doc_id BIGINT, index BIGINT, token_id BIGINT"
        )
