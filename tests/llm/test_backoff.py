"""Tests for Stupid Backoff scoring against a dictionary-based reference implementation."""

from collections import Counter
from math import exp, log

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import varints
from holdfast.llm.backoff import (
    _count_and_join,
    _deflate_texts,
    _inflate_texts,
    _ScoringPlan,
    _unpack_keys,
    score_documents,
)
from holdfast.llm.batches import split_words
from tests.llm.made_up import make_numbered_documents, odd_documents, prose, words_of
from tests.support import assert_rows


def ngram_counts(texts, order):
    counts = Counter()
    for words in (words_of((text or "").lower()) for text in texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(zip(*(words[offset:] for offset in range(n))))
    return counts


def scored(text, counts, excluded_counts, order, backoff):
    words = words_of((text or "").lower())
    n_backoffs = 0
    log_score = 0.0
    for end in range(len(words)):
        ngram = tuple(words[max(end + 1 - order, 0) : end + 1])
        while ngram and counts[ngram] == excluded_counts[ngram]:
            ngram, n_backoffs = ngram[1:], n_backoffs + 1
        context_count = counts[ngram[:-1]] - excluded_counts[ngram[:-1]]
        log_score += log(
            (counts[ngram] - excluded_counts[ngram]) / context_count
            if ngram
            else 1 / (context_count + 1)
        )
    log_score += n_backoffs * log(backoff)
    return (
        len(words),
        n_backoffs,
        log_score,
        exp(-log_score / len(words)) if words else None,
    )


@pytest.mark.parametrize(("order", "block_bytes"), [(3, 20_000), (1, 1 << 20)])
def test_scores_documents_with_leave_one_out_counts(odd, order, block_bytes):
    counts = ngram_counts([text for _, text, _ in odd_documents()], order)
    expected = [
        (row[0], *scored(row[1], counts, ngram_counts([row[1]], order), order, 0.4))
        for row in odd_documents()
    ]
    assert_rows(score_documents(odd, order=order, block_bytes=block_bytes), expected)


@pytest.mark.parametrize("texts", [[prose(2), prose(2), prose(77), None], []])
def test_scores_documents_with_reference_corpus_counts(spark, odd, texts):
    counts = ngram_counts(texts, 4)
    expected = [
        (doc_id, *scored(text, counts, Counter(), 4, 0.25))
        for doc_id, text, _ in odd_documents()
    ]
    assert_rows(
        score_documents(
            odd, make_numbered_documents(spark, texts), order=4, backoff=0.25
        ),
        expected,
    )


def test_trigrams_with_same_48_bit_hash_prefix_are_counted_separately(spark):
    scores = score_documents(
        make_numbered_documents(spark, ["w87 w202 w126", "w139 w221 w105"])
    )
    oov_log_score = 3 * log(1 / 4) + 6 * log(0.4)
    assert_rows(
        scores,
        [(doc_id, 3, 6, oov_log_score, exp(-oov_log_score / 3)) for doc_id in (0, 1)],
    )


def test_backs_off_when_ngram_count_exceeds_context_count():
    class CollidingTrigramPlan(_ScoringPlan):
        def ngrams(self, words):
            return (
                (n, positions, keys * (n < 3))
                for n, positions, keys in super().ngrams(words)
            )

    plan = CollidingTrigramPlan(3, 0.4, 2)
    texts = ["a b c", "a b d", "e f g"]
    block = pa.table(
        dict(
            doc_id=[0, 1, 2],
            text=texts,
            block=[0] * 3,
            is_counted=[True] * 3,
            is_scored=[True] * 3,
        )
    )
    expected = [
        scored(text, ngram_counts(texts, 3), ngram_counts([text], 3), 3, 0.4)[2]
        for text in texts
    ]
    assert plan.score(block, _count_and_join(plan.explode(block)))[
        "log_score"
    ].to_pylist() == pytest.approx(expected)


def test_shuffled_keys_and_texts_are_compressed_losslessly():
    # Synthetic texts of random words.
    texts = [
        " ".join(f"w{word}" for word in words)
        for words in np.random.default_rng(0).integers(0, 5000, (400, 500))
    ]
    metadata = {"block": 0, "is_counted": True, "is_scored": True}
    block = pa.Table.from_pylist(
        [{"text": text, **metadata} for text in [*texts, "", "naïve \0 文"]]
    )
    plan = _ScoringPlan(3, 0.4, 8)
    ngrams = plan.explode(block)
    keys = np.concatenate(
        [
            np.unique(keys)
            for _, _, keys in plan.ngrams(split_words(block["text"].combine_chunks()))
        ]
    )
    assert ngrams.nbytes < 6.2 * len(keys)
    assert np.array_equal(_unpack_keys(ngrams)[0], keys)
    compressed = pa.Table.from_batches(_deflate_texts(block.to_batches()))
    assert compressed.nbytes < block.nbytes / 2 and _inflate_texts(compressed) == block


def test_handles_blank_texts_and_empty_input(spark, empty):
    assert_rows(
        score_documents(make_numbered_documents(spark, [None, " "])),
        [(0, 0, 0, 0.0, None), (1, 0, 0, 0.0, None)],
    )
    assert score_documents(empty).isEmpty()


def test_varints_round_trip_at_every_bit_width():
    boundary_values = np.array(
        sorted(
            {value for bits in range(63) for value in (1 << bits, (2 << bits) - 1)}
            | {0}
        )
    )
    values = np.tile(boundary_values, 4)
    offsets = np.arange(5) * len(boundary_values)
    for pack, unpack in [
        (varints.pack, varints.unpack),
        (varints.pack_ascending, varints.unpack_ascending),
    ]:
        assert all(
            map(np.array_equal, unpack(pack(values, offsets)), (values, offsets))
        )
