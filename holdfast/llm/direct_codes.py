"""Directly addressable codes (Brisaboa, Ladra and Navarro 2013): variable-length id encoding with random access.

An id is split into bit chunks, least significant first. Level k stores the k-th chunk of every id that has one, a
continuation bitmap, and a rank directory over that bitmap. The rank of an id's continuation bit is its index in the
next level, so any id can be read with a few lookups and without decoding its neighbors.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from holdfast.llm.batches import lengths_to_offsets

_WORDS_PER_RANK = 8
_BITS_PER_FLAG = 1 + 32 / (64 * _WORDS_PER_RANK)


class Level(NamedTuple):
    """One serialized level. All buffers are little-endian, and the last level stores only chunks.

    `chunks` has `width` bits per id. `continues` has one bit per id, padded to 64-bit words. `ranks` stores a
    32-bit cumulative count of the set bits before each 512-bit block.
    """

    width: int
    chunks: bytes
    continues: bytes
    ranks: bytes

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        """Return the chunks at the given indices."""
        # The buffer is padded so that an eight-byte read is safe from any byte of chunk data.
        words = np.ndarray(len(self.chunks) - 7, "<i8", self.chunks, strides=(1,))
        bit_offsets = indices * self.width
        return (words[bit_offsets >> 3] >> (bit_offsets & 7)).astype(
            np.uint32
        ) & np.uint32((1 << self.width) - 1)

    def first_chunks(self, count: int) -> np.ndarray:
        """Return the first `count` chunks. Every eighth chunk has the same bit alignment, at a `width`-byte stride."""
        groups = np.empty((-(-count // 8), 8), np.uint32)
        for idx in range(min(count, 8)):
            byte_offset, shift = divmod(idx * self.width, 8)
            words = np.ndarray(
                len(groups), "<u8", self.chunks, byte_offset, (self.width,)
            )
            np.right_shift(words, shift, out=groups[:, idx], casting="unsafe")
        groups &= np.uint32((1 << self.width) - 1)
        return groups.ravel()[:count]

    def continues_at(self, indices: np.ndarray) -> np.ndarray:
        """Return whether the id at each index has a chunk in the next level."""
        return (
            np.frombuffer(self.continues, np.uint8)[indices >> 3] >> (indices & 7) & 1
            == 1
        )

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set continuation bits before each index."""
        words = np.frombuffer(self.continues, "<u8")
        blocks, word_offsets = np.divmod(indices >> 6, _WORDS_PER_RANK)
        ranks = np.frombuffer(self.ranks, "<u4")[blocks].astype(np.int64)
        for word in range(_WORDS_PER_RANK - 1):
            ranks += np.bitwise_count(words[blocks * _WORDS_PER_RANK + word]) * (
                word < word_offsets
            )
        low_bits_mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - np.uint64(
            1
        )
        return ranks + np.bitwise_count(words[indices >> 6] & low_bits_mask)


def _find_optimal_widths(ids: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize encoded size, using dynamic programming from the highest bit down."""
    max_bits = max(int(ids.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for low in reversed(range(max_bits)):
        level_size = np.count_nonzero(ids >= 1 << low) if low else len(ids)
        best[low] = min(
            (
                level_size * (high - low + _BITS_PER_FLAG * (high < max_bits)) + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best.items()
        )
    return best[0][1]


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    """Bit-pack the lowest `width` bits of each value. Each group of eight values fills exactly `width` bytes."""
    groups = np.pad(
        values & np.uint32((1 << width) - 1), (0, -len(values) % 8)
    ).reshape(-1, 8)
    packed = np.zeros((len(groups), width), np.uint8)
    for idx in range(8):
        byte_offset, shift = divmod(idx * width, 8)
        shifted = groups[:, idx].astype(np.uint64) << np.uint64(shift)
        for byte in range((shift + width + 7) // 8):
            packed[:, byte_offset + byte] |= (shifted >> np.uint64(8 * byte)).astype(
                np.uint8
            )
    return packed.tobytes() + bytes(8)


def encode(ids: np.ndarray) -> list[Level]:
    """Encode a sequence of unsigned 32-bit ids as a list of levels."""
    *inner_widths, last_width = _find_optimal_widths(ids)
    levels = []
    for width in inner_widths:
        continues = ids >= 1 << width
        bitmap = np.packbits(
            np.pad(continues, (0, -len(ids) % (64 * _WORDS_PER_RANK))),
            bitorder="little",
        )
        ranks = lengths_to_offsets(np.bitwise_count(bitmap.view("<u8")))[
            :-1:_WORDS_PER_RANK
        ]
        levels.append(
            Level(
                width,
                _pack_bits(ids, width),
                bitmap.tobytes(),
                ranks.astype("<u4").tobytes(),
            )
        )
        ids = np.compress(continues, ids) >> np.uint32(width)
    return [*levels, Level(last_width, _pack_bits(ids, last_width), b"", b"")]


def take(levels: Sequence[Level], indices: np.ndarray) -> np.ndarray:
    """Decode the ids at the given indices, in constant time per id."""
    level, *higher_levels = levels
    ids = level.chunks_at(indices)
    if higher_levels:
        continued = np.flatnonzero(level.continues_at(indices))
        ids[continued] |= take(
            higher_levels, level.rank(indices[continued])
        ) << np.uint32(level.width)
    return ids


def decode(levels: Sequence[Level], count: int) -> np.ndarray:
    """Decode all `count` ids. Every level preserves id order, so sequential decoding needs no rank lookups."""
    level, *higher_levels = levels
    ids = level.first_chunks(count)
    if higher_levels:
        continued = np.flatnonzero(
            np.unpackbits(
                np.frombuffer(level.continues, np.uint8), bitorder="little"
            ).view(bool)
        )
        ids[continued] |= decode(higher_levels, len(continued)) << np.uint32(
            level.width
        )
    return ids
