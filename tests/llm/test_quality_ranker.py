"""Tests for the Bradley-Terry ranker: parameter recovery and held-out accuracy."""

from math import log

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm.quality_ranker import (
    RankingConfig,
    fit_strengths,
    preferences_from_labels,
    rank_quality,
    extract_text_features,
)
from tests.llm.made_up import junk, make_numbered_documents, odd_documents, prose
from tests.support import assert_rows


def make_preferences(spark, *pairs):
    return spark.createDataFrame(pairs, "winner BIGINT, loser BIGINT")


def test_extracts_features_independently_per_text():
    features = extract_text_features(pa.array(["Aa b b b b | END.", "", "END. b b b"]))
    assert features[0] == pytest.approx(
        [log(8), log(1 + 11 / 7), *np.array([6, 1, 1, 1, 1, 3, 3, 1]) / 7]
    )
    assert not features[1].any()
    assert np.array_equal(features[2:], extract_text_features(pa.array(["END. b b b"])))


def test_recovers_true_weights_from_noisy_comparisons():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -0.5, 0.0])
    first, second = rng.normal(size=(2, 20_000, 3))
    first_wins = ((first - second) @ true_weights > rng.logistic(size=20_000))[:, None]
    weights, _ = fit_strengths(
        np.where(first_wins, first, second),
        np.where(first_wins, second, first),
        l2=1e-6,
    )
    assert weights == pytest.approx(true_weights, abs=0.06)


def test_ranker_generalizes_to_unlabeled_documents(spark):
    corpus = make_numbered_documents(
        spark, [prose(i) if i % 5 else junk(i) for i in range(300)]
    )
    labels = corpus.filter("doc_id < 100").selectExpr(
        "doc_id", "if(doc_id = 1, NULL, int(doc_id % 5 > 0)) AS quality"
    )
    config = RankingConfig(max_pairs=200, score_at_cut=0.3)
    ranked = rank_quality(corpus, preferences_from_labels(labels, config), config)
    assert_rows(
        ranked.selectExpr("doc_id", "kept", "score >= 0.3"),
        [(i, i % 5 > 0, i % 5 > 0) for i in range(300)],
    )


def test_drops_configured_fraction_of_documents(spark):
    corpus = make_numbered_documents(
        spark, [" ".join(map(str, range(1000, 1001 + i))) for i in range(40)]
    )
    ranked = rank_quality(
        corpus, make_preferences(spark, (30, 3), (9, 8)), RankingConfig(drop_share=0.25)
    )
    assert_rows(ranked.select("doc_id", "kept"), [(i, i >= 10) for i in range(40)])


def test_scores_edge_case_rows_and_keeps_all_without_valid_pairs(spark, odd, empty):
    ranked = rank_quality(
        odd, make_preferences(spark, (51, -9), (54, 21), (None, 0), (0, 12345))
    )
    assert_rows(
        ranked.filter("score BETWEEN 0 AND 1").select("doc_id"),
        [row[:1] for row in odd_documents()],
    )
    single_class_preferences = preferences_from_labels(
        odd.selectExpr("doc_id", "1 AS quality")
    )
    assert_rows(
        rank_quality(odd, single_class_preferences)
        .select("strength", "kept")
        .distinct(),
        [(0.0, True)],
    )
    assert rank_quality(empty, make_preferences(spark, (1, 2))).isEmpty()
