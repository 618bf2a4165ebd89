"""Stupid Backoff language model scoring (Brants et al. 2007), computed as a join with the corpus's n-gram counts.

The full model is never materialized on a single node. The plan has three steps:

1. Hash documents into blocks, and explode each block into its distinct n-grams and their counts.
2. Partition the n-grams by hash. Each partition aggregates its counts and joins the totals back to the n-grams.
3. Shuffle the totals back to their blocks, score each word, and sum the scores per document.

Each block emits an n-gram only once, so frequent words and duplicate texts do not cause partition skew.
N-grams sent from one block to one partition are packed into a single row, at about six bytes each. An n-gram's key
is its full 64-bit hash: the upper three bytes are delta-encoded and the lower five are stored raw. Deltas, counts
and texts are compressed with DEFLATE before shuffling.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm import varints
from holdfast.llm.batches import (
    TokenizedTexts,
    to_binary_array,
    chain_hash,
    deflate_values,
    inflate_values,
    lengths_to_offsets,
    split_words,
    iter_text_chunks,
)
from holdfast.llm.corpus import estimate_partitions, select_texts

_NGRAM_SCHEMA = pa.schema(
    {"block": pa.int64(), "partition": pa.int64(), "n": pa.int64()}
    | {"upper_bytes": pa.binary(), "lower_bytes": pa.binary(), "counts": pa.binary()}
)
_JOINED_SCHEMA = "block BIGINT, partition BIGINT, n BIGINT, totals BINARY"
_SCORE_SCHEMA = "doc_id BIGINT, n_words BIGINT, n_backoffs BIGINT, log_score DOUBLE"
_TEXT_SCHEMA = (
    "doc_id BIGINT, text BINARY, is_counted BOOLEAN, is_scored BOOLEAN, block BIGINT"
)
_LOWER_BYTES = 5


@dataclass(frozen=True)
class _ScoringPlan:
    """Parameters and logic shared by the three scoring steps."""

    order: int
    backoff: float
    partitions: int

    def ngrams(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (n, n-gram end positions, n-gram hash keys) for each n from 0 through `order`.

        The single 0-gram ends at every word, so its count is the corpus size.
        """
        vocab = words.distinct.cast(pa.large_binary()).to_pylist()
        word_hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, vocab), np.uint64, len(vocab)
        )[words.codes]
        positions = np.arange(len(word_hashes), dtype=np.int32)
        hashes = np.zeros_like(word_hashes)
        for n in range(self.order + 1):
            if n > 1:
                has_next = np.append(np.diff(words.text_no) == 0, False)[positions]
                positions = positions[has_next] + 1
                hashes = hashes[has_next]
            if n > 0:
                hashes = chain_hash(hashes, word_hashes[positions])
            yield n, positions, hashes

    def explode(self, block: pa.Table) -> pa.Table:
        """Pack a block's distinct n-grams and their counts in `is_counted` texts into one row per n and partition."""
        words = _tokenize_block(block)
        is_counted = block["is_counted"].to_numpy()[words.text_no]
        tables = []
        for n, positions, keys in self.ngrams(words):
            unique_keys, counts = np.unique(keys, return_counts=True)
            excluded_keys, excluded_counts = np.unique(
                keys[~is_counted[positions]], return_counts=True
            )
            counts[np.searchsorted(unique_keys, excluded_keys)] -= excluded_counts
            leading_bits = (unique_keys >> np.uint64(64 - 31)).view(np.int64)
            partitions, lengths = np.unique(
                (leading_bits * self.partitions) >> 31, return_counts=True
            )
            offsets = lengths_to_offsets(lengths)
            id_columns = [
                np.full_like(partitions, block["block"][0].as_py()),
                partitions,
                np.full_like(partitions, n),
            ]
            packed_columns = [
                *_pack_keys(unique_keys, offsets),
                _pack_counts(counts, offsets),
            ]
            tables.append(pa.table([*id_columns, *packed_columns], _NGRAM_SCHEMA))
        return pa.concat_tables(tables)

    def score(self, block: pa.Table, joined: pa.Table) -> pa.Table:
        """Score a block's words using leave-one-out counts, and sum the scores per document."""
        words = _tokenize_block(block)
        is_counted = block["is_counted"].to_numpy()[words.text_no]
        backoffs = np.zeros(len(words.codes), np.int16)
        for n, positions, keys in self.ngrams(words):
            counts = _leave_one_out_counts(
                keys,
                words.text_no[positions],
                is_counted[positions],
                _filter_by_ngram_order(joined, n),
            )
            if n == 0:
                relative_freqs = 1 / (counts + 1)
                prev_counts = counts
                continue
            context_counts = prev_counts[positions - (n > 1)]
            # An n-gram's count can only exceed its context's count through a hash collision.
            counts[counts > context_counts] = 0
            seen = np.flatnonzero(counts)
            relative_freqs[positions[seen]] = counts[seen] / context_counts[seen]
            backoffs[positions] = np.where(counts > 0, 0, backoffs[positions] + 1)
            prev_counts[positions] = counts
        scores = {
            "doc_id": block["doc_id"],
            "n_words": words.per_text(),
            "n_backoffs": words.per_text(backoffs).astype(np.int64),
            "log_score": words.per_text(
                np.log(relative_freqs) + backoffs * math.log(self.backoff)
            ).astype(float),
        }
        return pa.table(scores).filter(block["is_scored"])


def _tokenize_block(block: pa.Table) -> TokenizedTexts:
    words = split_words(pc.utf8_lower(block["text"].combine_chunks()))
    # The remaining work runs in NumPy, which cannot reuse freed memory held by Arrow's pool.
    pa.default_memory_pool().release_unused()
    return words


def _deflate_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        yield chunk.set_column(
            chunk.schema.get_field_index("text"), "text", deflate_values(chunk["text"])
        )


def _inflate_texts(block: pa.Table) -> pa.Table:
    return block.set_column(
        block.schema.get_field_index("text"),
        "text",
        inflate_values(block["text"]).view(pa.string()),
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return deflate_values(varints.pack(counts, offsets), zlib.Z_RLE)


def _unpack_counts(packed: pa.ChunkedArray) -> np.ndarray:
    return varints.unpack(inflate_values(packed))[0]


def _pack_keys(
    keys: np.ndarray, offsets: np.ndarray
) -> tuple[pa.BinaryArray, pa.BinaryArray]:
    """Pack the sorted keys between consecutive offsets into delta-encoded upper bytes and raw lower bytes."""
    upper = varints.pack_ascending(
        (keys >> np.uint64(8 * _LOWER_BYTES)).view(np.int64), offsets
    )
    lower = (
        keys.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :_LOWER_BYTES]
    )
    return deflate_values(upper, zlib.Z_RLE), to_binary_array(
        lower.ravel(), _LOWER_BYTES * offsets
    )


def _unpack_keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode the keys and offsets packed by `_pack_keys`."""
    upper, offsets = varints.unpack_ascending(inflate_values(rows["upper_bytes"]))
    lower = np.frombuffer(b"".join(rows["lower_bytes"].to_pylist()), np.uint8).reshape(
        -1, _LOWER_BYTES
    )
    keys = np.pad(lower, [(0, 0), (0, 8 - _LOWER_BYTES)]).view("<u8").ravel()
    keys |= upper.view(np.uint64) << np.uint64(8 * _LOWER_BYTES)
    return keys, offsets


def _filter_by_ngram_order(rows: pa.Table, n: int) -> pa.Table:
    return rows.filter(pc.equal(rows["n"], n))


def _count_and_join(partition: pa.Table) -> pa.Table:
    """Aggregate the counts in one hash partition, and join the totals back to each block's n-grams."""
    joined = []
    for n in pc.unique(partition["n"]).to_pylist():
        rows = _filter_by_ngram_order(partition, n)
        keys, offsets = _unpack_keys(rows)
        key_indices = np.unique(keys, return_inverse=True)[1]
        count_table = np.bincount(key_indices, _unpack_counts(rows["counts"])).astype(
            np.int64
        )
        totals = _pack_counts(count_table[key_indices], offsets)
        joined.append(
            rows.select(["block", "partition", "n"]).append_column("totals", totals)
        )
    return pa.concat_tables(joined)


def _leave_one_out_counts(
    keys: np.ndarray, text_idx: np.ndarray, is_counted: np.ndarray, joined: pa.Table
) -> np.ndarray:
    """Return the corpus count for each n-gram occurrence, excluding its own document's contribution."""
    # A stable sort keeps each n-gram's occurrences in document order.
    sort_idx = np.argsort(keys, kind="stable")
    is_new_key = np.ones(len(keys), bool)
    is_new_key[1:] = np.diff(keys[sort_idx]) != 0
    totals = _unpack_counts(joined.sort_by("partition")["totals"])
    if len(totals) != np.count_nonzero(is_new_key):
        raise RuntimeError(
            "the documents changed between two reads; store them before scoring"
        )
    run_starts = np.flatnonzero(
        is_new_key | (np.diff(text_idx[sort_idx], prepend=-1) != 0)
    )
    run_lengths = np.diff(run_starts, append=len(keys))
    other_doc_counts = (
        totals[np.cumsum(is_new_key[run_starts]) - 1]
        - run_lengths * is_counted[sort_idx[run_starts]]
    )
    counts = np.empty(len(keys), np.int64)
    counts[sort_idx] = np.repeat(other_doc_counts, run_lengths)
    return counts


def score_documents(
    docs: DataFrame,
    training_docs: DataFrame | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 10 << 20,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_backoffs`, `log_score` (in nats) and `perplexity` for each input row.

    Text is lowercased and split on ASCII whitespace. A word's score is the relative frequency of the longest
    seen n-gram ending at that word, multiplied by `backoff` for each longer, unseen n-gram. Unseen unigrams fall
    back to 1 / (total word count + 1). Counts come from `training_docs` if given. Otherwise they come from all
    *other* documents (leave-one-out), so a document cannot inflate its own score, although duplicate texts and
    duplicate rows do count toward each other.

    A document with no words has a log score of 0 and null perplexity. `block_bytes` bounds per-task memory.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("the order must be positive and the backoff factor in (0, 1]")

    def select_with_flags(
        df: DataFrame, is_counted: bool, is_scored: bool
    ) -> DataFrame:
        return select_texts(
            df,
            F.lit(is_counted).alias("is_counted"),
            F.lit(is_scored).alias("is_scored"),
        )

    texts = select_with_flags(docs, training_docs is None, True)
    if training_docs is not None:
        texts = texts.union(select_with_flags(training_docs, True, False))
    n_blocks, _ = estimate_partitions(texts, block_bytes)
    plan = _ScoringPlan(order, backoff, 2 * n_blocks)

    # Salt the hash with the partition ID so that duplicate rows are also spread across blocks.
    block_id = F.pmod(
        F.xxhash64("doc_id", "text", F.spark_partition_id()), F.lit(n_blocks)
    )
    blocks = (
        texts.withColumn("block", block_id)
        .mapInArrow(_deflate_texts, _TEXT_SCHEMA)
        .groupBy("block")
    )
    ngrams = blocks.applyInArrow(
        lambda rows: plan.explode(_inflate_texts(rows)),
        from_arrow_schema(_NGRAM_SCHEMA),
    )
    joined = ngrams.groupBy("partition").applyInArrow(_count_and_join, _JOINED_SCHEMA)
    with_counts = blocks.cogroup(joined.groupBy("block"))
    scores = with_counts.applyInArrow(
        lambda rows, counts: plan.score(_inflate_texts(rows), counts), _SCORE_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.exp(F.try_divide(-F.col("log_score"), "n_words"))
    )
