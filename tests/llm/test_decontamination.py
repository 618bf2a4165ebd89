"""Tests for containment search against a brute-force comparison of all documents and benchmark items."""

import re
from random import Random

import pytest

from holdfast.llm.decontamination import ContainmentConfig, drop_leaks, find_leaks
from holdfast.operators import joins
from tests.llm.made_up import make_numbered_documents, odd_documents, prose
from tests.support import assert_rows


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING")


def shingles(text, width):
    words = re.findall(r"[\w\u0301]+", (text or "").lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def find_expected_leaks(docs, items, config):
    shingled_items = [
        (item_id, shingles(text, config.shingle_words)) for item_id, text in set(items)
    ]
    for doc_id, text in set(docs):
        doc_shingles = shingles(text, config.shingle_words)
        for item_id, item in shingled_items:
            if item and len(item & doc_shingles) / len(item) >= config.threshold:
                yield doc_id, item_id, len(item & doc_shingles), len(item), len(
                    item & doc_shingles
                ) / len(item)


@pytest.mark.parametrize(
    ("search", "broadcast_bytes"),
    [(ContainmentConfig(), 1 << 20), (ContainmentConfig(3, 0.5), 0)],
)
def test_finds_full_and_truncated_items_across_document_sizes(
    spark, monkeypatch, search, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = Random(0)
    items = [
        (item_id, prose(1000 + item_id, rng.choice([14, 24, 60, 300])))
        for item_id in range(20)
    ]
    texts = []
    for i in range(150):
        words = rng.choice(items)[1].split()
        excerpt = ", ".join(words[rng.choice([0, 1, 2, 3, 4, 12]) :]).upper()
        texts.append(
            f"{prose(i, rng.choice([0, 30, 3000]))}\n({excerpt}) {prose(-i, i)}"
        )
    expected = list(find_expected_leaks(enumerate(texts), items, search))
    assert 80 < len(expected) < 150 and search.threshold in {
        leak[-1] for leak in expected
    } | {0.5}
    assert_rows(
        find_leaks(
            make_numbered_documents(spark, texts), benchmark(spark, items), search
        ).drop("text_hash"),
        expected,
    )


def test_handles_edge_cases_in_corpus_and_benchmark(spark, odd):
    tail = " ".join(prose(1, 40_000).split()[-5:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "two words."),
        (5, tail),
        (5, tail),
        (5, prose(91)),
        (None, prose(11)),
    ]
    expected = list(
        find_expected_leaks(
            [row[:2] for row in odd_documents()], items, ContainmentConfig()
        )
    )
    assert {item_id for _, item_id, *_ in expected} == {4, 5, None}
    assert_rows(find_leaks(odd, benchmark(spark, items)).drop("text_hash"), expected)


def test_drop_leaks_is_noop_for_empty_benchmark_or_corpus(spark, odd, empty):
    assert_rows(drop_leaks(odd, benchmark(spark, [])), odd)
    assert drop_leaks(empty, benchmark(spark, [(1, prose(1))])).isEmpty()
