"""Tests for source mixing: per-source targets, the splitting tree and the resulting mixture."""

from collections import Counter

import numpy as np
import pytest

from holdfast.llm.mixing import (
    MixingConfig,
    SplittingTree,
    compute_capped_targets,
    assign_cyclic_weights,
    mix_sources,
)
from tests.llm.made_up import documents, odd_documents, prose, words_of
from tests.support import assert_rows

SMALL_SHARDS = MixingConfig(block_words=50, shard_blocks=40)


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    # By weight alone, b would get 25 words, under its cap of 30. Redistributing a's excess pushes it over the cap.
    targets = compute_capped_targets(
        {"a": 5, "b": 10, "c": 85, None: 0},
        {"a": 4, "b": 2, "c": 1, None: 1},
        MixingConfig(),
    )
    assert targets == {"a": 15, "b": 30, "c": 55, None: 0}


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(odd):
    assert list(assign_cyclic_weights(odd, (5, 2, 1)).items()) == [
        ("Z", 5),
        ("b", 2),
        ("hot", 1),
        ("é", 5),
        (None, 2),
    ]
    with pytest.raises(ValueError, match="max_sources"):
        assign_cyclic_weights(odd, (1,), max_sources=4)


def test_tree_assigns_each_draw_once_and_is_consistent_across_shard_ranges():
    tree = SplittingTree(np.array([700, 0, 290, 13]), n_shards=7, seed=1)
    _, offsets, counts = map(np.array, zip(*tree.leaves(range(7))))
    assert np.array_equal(counts.sum(axis=0), tree.quotas) and set(
        counts.sum(axis=1)
    ) == {143, 144}
    assert np.array_equal(offsets, counts.cumsum(axis=0) - counts)
    assert np.array_equal(
        [counts for _, _, counts in tree.leaves(range(2, 5))], counts[2:5]
    )


def test_shard_counts_match_hypergeometric_mean_and_variance():
    counts = [
        next(SplittingTree(np.array([300, 700]), 5, seed).leaves(range(3, 4)))[2][0]
        for seed in range(1500)
    ]
    assert np.mean(counts) == pytest.approx(60, abs=0.5)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.12)


def test_mixture_meets_targets_with_balanced_shards_regardless_of_input_layout(spark):
    rows = [(i, prose(i, 5 + i % 40), "aaaaaabbbc"[i % 10]) for i in range(600)]
    weights = {"a": 1, "b": 1.5, "c": 5}
    mixture = mix_sources(documents(spark, rows), weights, SMALL_SHARDS)
    usage = mixture.usage.toPandas()
    draws = mixture.draws.toPandas()
    for source, source_usage in usage.groupby("source"):
        assert (
            abs(source_usage.taken.sum() - source_usage.target.iloc[0])
            <= source_usage["size"].max() / 2
        )
        assert (
            set(source_usage.taken / source_usage["size"])
            == {"a": {0, 1}, "b": {1, 2}, "c": {3}}[source]
        )
    assert draws.shard.nunique() == 8
    for _, shard in draws.groupby("shard"):
        assert (
            sorted(shard.slot) == list(range(len(shard)))
            and shard.source.nunique() == 3
        )
        assert shard["size"].sum() == pytest.approx(usage["size"].sum() / 8, rel=0.2)
    assert_rows(
        mix_sources(
            documents(spark, rows[::-1]).coalesce(1), weights, SMALL_SHARDS
        ).draws,
        mixture.draws,
    )


def test_edge_case_rows_are_reported_in_usage_and_fetched_once_per_draw(odd):
    mixture = mix_sources(
        odd,
        {"hot": 1, "b": 1, None: 1, "Z": 0, "absent": 1},
        MixingConfig(share=2, max_epochs=2),
    )
    sizes = [len(words_of(text)) for _, text, _ in odd_documents()]
    totals = Counter()
    for (_, _, source), size in zip(odd_documents(), sizes):
        totals[source] += size
    epochs = {source: 0 if source in ("Z", "é") else 2 for source in totals}
    expected = [
        (
            doc_id,
            size,
            totals[source],
            float(epochs[source] * totals[source]),
            epochs[source] * size,
            source,
        )
        for (doc_id, _, source), size in zip(odd_documents(), sizes)
    ]
    assert_rows(mixture.usage, expected)
    expected_fetched = [
        tuple(row) for row in odd.collect() if epochs[row.source] and words_of(row.text)
    ] * 2
    assert_rows(mixture.fetch(odd), expected_fetched)


def test_empty_input_returns_empty_mixture(empty):
    mixture = mix_sources(empty, {})
    assert mixture.usage.isEmpty() and mixture.fetch(empty).isEmpty()
