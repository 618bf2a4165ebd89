"""Tests for the longest-match automaton against a backtracking reference and the `tokenizers` library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from holdfast.llm.queries import (
    COUNTING_VOCABULARY,
    ENCODING_VOCABULARY,
    resolve_tokenizer_path,
)
from holdfast.llm.token_counts import WordPieceCounter, count_tokens
from tests.llm.made_up import VOCABULARY, odd_documents, words_of
from tests.support import assert_rows

SUBWORD_SETS = st.sets(
    st.text("abc", min_size=1, max_size=5).map(str.encode), max_size=25
)


def count_greedy_tokens(word, initial_pieces, continuation_pieces):
    count = 0
    while word:
        length = max(
            (
                len(piece)
                for piece in (continuation_pieces if count else initial_pieces)
                if word.startswith(piece)
            ),
            default=0,
        )
        if not length:
            return 0
        word, count = word[length:], count + 1
    return count


@settings(max_examples=300, deadline=None, database=None)
@given(
    SUBWORD_SETS,
    SUBWORD_SETS,
    st.lists(
        st.text("abc", min_size=1, max_size=14).map(str.encode), min_size=5, max_size=10
    ),
)
def test_automaton_counts_match_backtracking_reference(
    initial_pieces, continuation_pieces, words
):
    initial_pieces, continuation_pieces = initial_pieces | {
        b"a"
    }, continuation_pieces | {b"a", b"b"}
    counter = WordPieceCounter(initial_pieces, continuation_pieces)
    assert [counter.count(word) for word in words] == [
        count_greedy_tokens(word, initial_pieces, continuation_pieces) for word in words
    ]


def test_token_counts_match_wordpiece_tokenizer_on_edge_cases(odd, empty, tmp_path):
    pieces = {
        "[UNK]",
        "h",
        "##a",
        *VOCABULARY[::9],
        *(word[:3] for word in VOCABULARY[::2]),
    }
    pieces |= {
        f"##{word[start:stop]}"
        for word in VOCABULARY
        for start, stop in [(3, 4), (3, 5), (4, 6)]
    }
    tokenizer = Tokenizer(
        models.WordPiece(
            {piece: token_id for token_id, piece in enumerate(sorted(pieces))}
        )
    )
    tokenizer.save(str(tmp_path / "pieces.json"))
    counter = WordPieceCounter.from_tokenizer_file(str(tmp_path / "pieces.json"))
    expected = []
    for doc_id, text, _ in odd_documents():
        tokens = tokenizer.encode(words_of(text), is_pretokenized=True).tokens
        expected.append(
            (doc_id, len(words_of(text)), len(tokens), tokens.count("[UNK]"))
        )
    assert_rows(count_tokens(odd, counter), expected)
    assert count_tokens(empty, counter).isEmpty()


def test_byte_level_vocabulary_covers_every_word():
    counter = WordPieceCounter.from_tokenizer_file(
        resolve_tokenizer_path(COUNTING_VOCABULARY)
    )
    assert [
        counter.count(word.encode()) for word in ("the", "tokenization", "café")
    ] == [1, 2, 1]
    assert all(
        counter.count(bytes([byte, byte])) for byte in range(256) if byte != ord(" ")
    )
    with pytest.raises(ValueError, match="marks neither"):
        WordPieceCounter.from_tokenizer_file(
            resolve_tokenizer_path(ENCODING_VOCABULARY)
        )
