"""Vectorized base-128 varint encoding: each byte holds seven data bits and a continuation bit."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.batches import to_binary_array, lengths_to_offsets


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Varint-encode non-negative integers, producing one binary value per slice between consecutive offsets."""
    byte_counts = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_counts += values >= 1 << bits
    byte_offsets = lengths_to_offsets(byte_counts)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while positions.size:
        has_more = values >= 128
        data[positions] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        values = values[has_more] >> 7
    return to_binary_array(data, byte_offsets[offsets])


def unpack(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into the original values and offsets."""
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    end_positions = np.flatnonzero(data < 128)
    byte_counts = np.diff(end_positions, prepend=-1)
    values = data[end_positions].astype(np.int64)
    for offset_from_end in range(1, byte_counts.max(initial=0)):
        pending = np.flatnonzero(byte_counts > offset_from_end)
        values[pending] = (
            values[pending] << 7 | data[end_positions[pending] - offset_from_end] & 127
        )
    return values, np.searchsorted(
        end_positions, lengths_to_offsets(pc.binary_length(packed).to_numpy())
    )


def pack_ascending(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Delta-encode and `pack` non-empty ascending slices. The deltas take less space than the original values."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return pack(deltas, offsets)


def unpack_ascending(
    packed: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_ascending` into the original values and offsets."""
    deltas, offsets = unpack(packed)
    # The prefix sums may overflow and wrap around, but their differences remain correct.
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
