"""Greedy WordPiece token counting in linear time (Song et al. 2021, "Fast WordPiece Tokenization").

Longest-match-first tokenization backtracks whenever the vocabulary trie has no edge for the next byte. Here the
number of tokens emitted and the node to resume from are precomputed for each node, so every byte is read once and
the tokens are never materialized.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.batches import split_words, iter_text_chunks
from holdfast.llm.corpus import select_texts

_WORD_START, _INSIDE_WORD, _DEAD = 0, 1, -1


class WordPieceCounter:
    """A token counter backed by a byte trie with separate roots for word-initial and continuation tokens.

    Each node has a failure link and a pop count, used when no edge matches the next byte. The pop count is the
    number of tokens matched from the start of the node's path, and the link points to the remaining suffix's node.
    """

    def __init__(
        self, initial_tokens: Iterable[bytes], continuation_tokens: Iterable[bytes]
    ) -> None:
        self._edges: dict[int, int] = {}
        depths, terminal_nodes = [0, 0], set()
        for root, vocabulary in (
            (_WORD_START, initial_tokens),
            (_INSIDE_WORD, continuation_tokens),
        ):
            for token in vocabulary:
                node = root
                for depth, byte in enumerate(token, 1):
                    node = self._edges.setdefault(node << 8 | byte, len(depths))
                    if node == len(depths):
                        depths.append(depth)
                terminal_nodes.add(node)

        self._links = [_DEAD] * len(depths)
        self._popped = [0] * len(depths)
        for edge, node in sorted(self._edges.items(), key=lambda item: depths[item[1]]):
            if node in terminal_nodes:
                self._links[node], self._popped[node] = _INSIDE_WORD, 1
            else:
                parent, byte = divmod(edge, 256)
                self._links[node], pop_count = self._walk(self._links[parent], [byte])
                self._popped[node] = self._popped[parent] + pop_count

    @classmethod
    def from_tokenizer_file(cls, path: str) -> WordPieceCounter:
        """Build a counter from a `tokenizers` JSON file with a WordPiece or byte-level model.

        In a byte-level vocabulary, single bytes and tokens with a leading space are treated as word-initial.
        """
        tokenizer = json.loads(Path(path).read_bytes())
        model = tokenizer["model"]
        if model["type"] == "WordPiece":
            tokens, prefix = [token.encode() for token in model["vocab"]], model[
                "continuing_subword_prefix"
            ].encode()
            return cls(
                tokens,
                [
                    token.removeprefix(prefix)
                    for token in tokens
                    if token.startswith(prefix)
                ],
            )
        if (tokenizer["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError(
                f"{path} marks neither the pieces that open a word nor those that continue one"
            )
        alphabet = _byte_alphabet()
        tokens = [
            token.translate(alphabet).encode("latin-1") for token in model["vocab"]
        ]
        initial_tokens = [
            token.removeprefix(b" ")
            for token in tokens
            if token.startswith(b" ") or len(token) == 1
        ]
        return cls(
            initial_tokens, [token for token in tokens if not token.startswith(b" ")]
        )

    def _walk(self, node: int, data: Iterable[int]) -> tuple[int, int]:
        """Traverse the trie from `node` over `data`, returning the final node and the number of tokens emitted."""
        edges = self._edges
        failure_links = self._links
        pop_counts = self._popped
        total = 0
        for byte in data:
            while (child := edges.get(node << 8 | byte)) is None:
                if node == _DEAD:
                    return _DEAD, total
                total += pop_counts[node]
                node = failure_links[node]
            node = child
        return node, total

    def count(self, word: bytes) -> int:
        """Return the number of tokens in the word, or 0 if greedy matching cannot tokenize it."""
        node, total = self._walk(_WORD_START, word)
        while node not in (_INSIDE_WORD, _DEAD):
            total += self._popped[node]
            node = self._links[node]
        return 0 if node == _DEAD else total


def _byte_alphabet() -> dict[int, int]:
    """Map byte-level placeholder characters (U+0100 onward) back to the space and non-printable Latin-1 bytes."""
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return dict(enumerate(escaped_bytes, 256))


def count_tokens(documents: DataFrame, counter: WordPieceCounter) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for every row, including duplicates, without a shuffle.

    Words are split on ASCII whitespace, with no normalization or length limit. A word that cannot be tokenized
    counts as a single unknown token. A text with no words has counts of 0.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = split_words(chunk["text"])
            distinct_words = words.distinct.cast(pa.large_binary()).to_pylist()
            tokens_per_word = np.fromiter(
                map(counter.count, distinct_words), np.int64, len(distinct_words)
            )[words.codes]
            counts = {
                "n_words": None,
                "n_tokens": np.maximum(tokens_per_word, 1),
                "n_unknown": tokens_per_word == 0,
            }
            totals = {
                name: words.per_text(values).astype(np.int64)
                for name, values in counts.items()
            }
            yield pa.record_batch({"doc_id": chunk["doc_id"], **totals})

    schema = "doc_id BIGINT, n_words BIGINT, n_tokens BIGINT, n_unknown BIGINT"
    return select_texts(documents).mapInArrow(count_batches, schema)
