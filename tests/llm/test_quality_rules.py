"""Tests for the quality rules against a pure Python reference implementation."""

import re
from collections import Counter
from math import log

import pytest

from holdfast.llm.quality_rules import (
    QualityRules,
    bucket_log_ratios,
    drop_low_quality,
    evaluate_document_quality,
)
from tests.llm.made_up import (
    junk,
    make_numbered_documents,
    odd_documents,
    prose,
    words_of,
)
from tests.support import assert_rows


def expected_quality_stats(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_stats_match_reference_and_only_base_rules_apply_without_trusted_texts(
    odd, empty
):
    results = (
        evaluate_document_quality(odd, empty)
        .where("kept != base_failed")
        .drop("kept", "text_hash")
    )
    assert_rows(
        results,
        [
            (doc_id, *expected_quality_stats(text), 0.0)
            for doc_id, text, _ in set(odd_documents())
        ],
    )


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    results = evaluate_document_quality(
        make_numbered_documents(spark, ["a B", "a#"]),
        make_numbered_documents(spark, ["A b"]),
        QualityRules(),
    )
    # The raw corpus has six n-grams and the trusted corpus three, so the expected trusted count is half the raw count.
    shared = log(5 / 5)
    only_trusted = log(5 / 4.5)
    only_raw = log(4 / 4.5)
    expected = {0: (shared + 2 * only_trusted) / 3, 1: (shared + 2 * only_raw) / 3}
    assert dict(results.select("doc_id", "log_ratio").collect()) == pytest.approx(
        expected, abs=1e-6
    )


def test_text_is_trusted_if_any_duplicate_is_trusted(spark):
    corpus = make_numbered_documents(spark, ["a b", "a#", "a b"])
    first, last = (
        bucket_log_ratios(corpus, corpus.where(f"doc_id = {doc_id}").select("doc_id"))
        for doc_id in (0, 2)
    )
    assert not last.where("weight > 0").isEmpty()
    assert_rows(last, first)


@pytest.mark.parametrize("n_fillers", [1, 30_000])
def test_duplicate_texts_are_counted_once_regardless_of_corpus_size(spark, n_fillers):
    unique_docs = make_numbered_documents(spark, ["a b", "a#", "c d", "e", "f"])
    duplicates = spark.createDataFrame(
        [(5, "a#"), (2, "c d"), (None, "e")], "doc_id BIGINT, text STRING"
    )
    fillers = spark.range(10, 10 + n_fillers).selectExpr("id", "'f'")
    corpus = unique_docs.select("doc_id", "text").union(duplicates).union(fillers)
    trusted = spark.range(1).toDF("doc_id")
    assert_rows(
        bucket_log_ratios(corpus, trusted), bucket_log_ratios(unique_docs, trusted)
    )


def test_drops_only_low_quality_documents_despite_heavily_duplicated_untrusted_text(
    spark,
):
    half_repeated = f"{prose(600, 15)} {prose(601, 30)} {prose(600, 15)}"
    over_half_repeated = f"{prose(600, 15)} {prose(601, 29)} {prose(600, 15)}"
    good_texts = [*map(prose, range(100)), *[prose(500)] * 80, half_repeated]
    corpus = make_numbered_documents(
        spark, [*good_texts, *map(junk, range(24)), over_half_repeated, prose(7, 49)]
    )
    filtered = drop_low_quality(corpus, corpus.where("doc_id < 60").select("doc_id"))
    assert_rows(filtered, corpus.where(f"doc_id < {len(good_texts)}"))


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(odd, empty, capsys):
    assert evaluate_document_quality(empty, odd).isEmpty()
    evaluate_document_quality(odd, odd).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
