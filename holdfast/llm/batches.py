"""Helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence into slices that each total less than `target_size`, excluding their first item."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_size)) + 1
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
        if start < stop
    ]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `chunk_bytes` of text to bound the memory used by per-word arrays."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice]


def iter_with_memory_release(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches unchanged, releasing unused memory to the OS after each batch and at the end.

    Otherwise, the Arrow and NumPy allocators keep a worker at its peak memory usage even when it is idle.
    """

    def release_memory() -> None:
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    for batch in batches:
        yield batch
        release_memory()
    release_memory()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def deflate_values(
    values: pa.Array, strategy: int = zlib.Z_DEFAULT_STRATEGY
) -> pa.BinaryArray:
    """Compress each string or binary value independently with DEFLATE.

    Unlike LZ4, Spark's default shuffle codec, DEFLATE uses Huffman coding to give frequent bytes shorter codes.
    """

    def deflate(value: bytes) -> bytes:
        compressor = zlib.compressobj(
            zlib.Z_BEST_SPEED, wbits=-zlib.MAX_WBITS, strategy=strategy
        )
        return compressor.compress(value) + compressor.flush()

    return pa.array(
        map(deflate, values.cast(pa.large_binary()).to_pylist()), pa.binary()
    )


def inflate_values(values: pa.Array | pa.ChunkedArray) -> pa.BinaryArray:
    """Decompress values produced by `deflate_values`."""
    return pa.array(
        [zlib.decompress(value, -zlib.MAX_WBITS) for value in values.to_pylist()],
        pa.binary(),
    )


def chain_hash(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Hash each sequence by combining the uint64 hashes of its prefix and its last item."""
    # The constants are the increment and the first multiplier of the SplitMix64 generator.
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + item_hashes
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in text order, each with its index into `distinct` and the index of its text."""

    distinct: pa.Array
    codes: np.ndarray
    text_no: np.ndarray
    n_texts: int

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-word `values` for each text, or count its words if `values` is omitted."""
        return np.bincount(self.text_no, values, self.n_texts)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode them, so each distinct word is processed only once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_word).dictionary_encode()
    text_idx = pc.list_parent_indices(token_lists).filter(is_word)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), text_idx.to_numpy(), len(texts)
    )
