"""Turning texts into token ids with the `tokenizers` library, inside a task."""

from __future__ import annotations

from itertools import batched, chain
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from holdfast.llm.batches import to_list_array, split_words

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_MAX_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 64
# The first UTF-8 byte of the letters from À to ÿ.
_LATIN_LEAD_BYTE = 0xC3


class TextEncoder:
    """Encodes whole texts with any tokenizer, without special tokens, padding or truncation."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids, texts.to_pylist()), _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all the texts end to end, and how many each text has."""
        lists = self._encode_each(texts)
        return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(
            np.int64
        )


def _split_trailing_punctuation(words: pa.LargeStringArray) -> pa.LargeStringArray:
    """Two pieces per word: letters that end in a Latin-1 one and the punctuation after them, or it and nothing."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(words) + 1)
    octets = np.frombuffer(data, np.uint8)
    stems = pc.ascii_rtrim(words, punctuation)
    stem_ends = offsets[:-1] + pc.binary_length(stems).to_numpy()
    # Normalising another letter may leave a combining mark, which would stick to the punctuation.
    ends_in_latin = (octets[stem_ends - 1] < 128) | (
        octets.take(stem_ends - 2, mode="clip") == _LATIN_LEAD_BYTE
    )
    is_cut = pc.utf8_is_alpha(stems).to_numpy(zero_copy_only=False) & ends_in_latin
    borders = np.insert(
        offsets, np.arange(len(words)) + 1, np.where(is_cut, stem_ends, offsets[1:])
    )
    return pa.LargeStringArray.from_buffers(2 * len(words), pa.py_buffer(borders), data)


class WordEncoder(TextEncoder):
    """Gives the same ids several times faster, for uncased tokenizers that mark word ends and split off punctuation.

    Such a tokenizer encodes a word alike wherever it stands, so only words that are new to the task reach it.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        pieces = ("ab", punctuation, "cd", ".")
        if not suffix or self._ids(" {}{}\n {}{}".format(*pieces)) != [
            *chain.from_iterable(map(self._ids, pieces))
        ]:
            raise ValueError(
                "this tokenizer does not encode words apart from the space and punctuation around them"
            )
        if self._encode_ready(pa.array([ascii_letters.lower()])).to_pylist() != [
            self._ids(ascii_letters)
        ]:
            raise ValueError(
                "this tokenizer does not hand ASCII letters to its model in lower case"
            )
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [number for token, number in vocabulary.items() if token.endswith(suffix)]
        ] = True
        self._forget()

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _encode_ready(self, words: pa.Array) -> pa.ListArray:
        """Words of a to z only. Normalising and splitting would not change them, so they go straight to the model."""
        tokenized = map(
            self._tokenizer.model.tokenize, words.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            ([token.id for token in tokens] for tokens in tokenized),
            _TOKEN_IDS_TYPE,
            size=len(words),
        )

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Words of letters only, many to a call. Each ends at a word-end token, unless one has several of those."""
        texts = map(
            " ".join, batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, texts)), np.uint32)
        ends = np.flatnonzero(self._ends_word[ids])
        return (
            to_list_array(ids, np.diff(ends, prepend=-1))
            if len(ends) == len(words)
            else self._encode_each(words)
        )

    def _look_up(self, distinct: pa.Array) -> np.ndarray:
        """The place of each piece among the known ones, which the new ones join."""
        if self._known.nbytes + self._known_ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # It is cheaper to hash the few pieces at hand and probe with the many known ones than the reverse.
        matches = pc.index_in(self._known, distinct)
        places = np.full(len(distinct), -1)
        places[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        new = np.flatnonzero(places < 0)
        is_ready, is_plain = (
            test(distinct.take(new)).to_numpy(zero_copy_only=False)
            for test in (pc.ascii_is_alpha, pc.utf8_is_alpha)
        )
        kinds = new[is_ready], new[is_plain & ~is_ready], new[~is_plain]
        places[np.concatenate(kinds)] = len(self._known) + np.arange(len(new))
        ready, plain, other = map(distinct.take, kinds)
        encoded = (
            self._encode_ready(ready),
            self._encode_plain(plain),
            self._encode_each(other),
        )
        self._known = pa.concat_arrays([self._known, ready, plain, other])
        self._known_ids = pa.concat_arrays([self._known_ids, *encoded])
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all the texts end to end, and how many each text has."""
        words = split_words(texts)
        pieces = _split_trailing_punctuation(words.distinct.cast(pa.large_string()))
        pieces = pc.if_else(
            pc.ascii_is_alpha(pieces), pc.ascii_lower(pieces), pieces
        ).dictionary_encode()
        places = self._look_up(pieces.dictionary)
        by_piece = self._known_ids.take(places[pieces.indices])
        by_word = pa.ListArray.from_arrays(by_piece.offsets[::2], by_piece.values).take(
            words.codes
        )
        return by_word.flatten().to_numpy(), words.per_text(
            by_word.value_lengths().to_numpy()
        ).astype(np.int64)
