"""Tests for SimHash fingerprints, BK-trees and connected components against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from holdfast.llm import bk_trees
from holdfast.llm.components import find_component_roots
from holdfast.llm.simhash import (
    SimHashConfig,
    bucket_masks,
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
)
from holdfast.operators import joins
from tests.llm.made_up import documents, odd_documents, prose, words_of
from tests.support import assert_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text):
    words = [word.encode().lower() for word in words_of(text)]
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
            for start in starts
        ],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
        )
    )


def min_component_ids(fingerprints, radius=4):
    """Map each fingerprint to the minimum document ID in its connected component."""
    groups = {value: {value} for _, value in fingerprints}
    for left, right in combinations(groups, 2):
        if (
            hamming_distance(left, right) <= radius
            and groups[left] is not groups[right]
        ):
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return {
        key: min(
            (doc_id for doc_id, value in rows_with_id if value in groups[key]),
            default=None,
        )
        for key in groups
    }


def clustered_fingerprints(n_values):
    """Generate fingerprints in dense clusters and in chains where each step flips up to five bits."""
    rng, values = Random(1), [0, 2**64 - 1]
    while len(values) < n_values:
        base = rng.choice([values[0], values[-1], values[-1], rng.getrandbits(64)])
        values.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    return [to_signed_int64(value) for value in values]


def test_fingerprints_and_components_match_reference_on_edge_cases(odd):
    fingerprints = [
        (doc_id, fingerprint(text)) for doc_id, text, _ in set(odd_documents())
    ]
    component_ids = min_component_ids(fingerprints)
    groups_df = group_near_duplicates(odd).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_rows(
        groups_df,
        [(doc_id, value, component_ids[value]) for doc_id, value in fingerprints],
    )


@pytest.mark.parametrize("radius", [0, 4, 64])
def test_bk_forest_search_returns_exactly_the_nodes_within_radius(radius):
    values = np.array(list(dict.fromkeys(clustered_fingerprints(600)))[:300])
    sizes = np.array([2, 1, 297])
    forest = bk_trees.BKForest(values, *bk_trees.build_trees(values, sizes), sizes)
    node_tree_ids = np.repeat([0, 1, 2], sizes)
    query_tree_ids = np.arange(300) % 3
    matches = [
        pair
        for level in forest.search(values, query_tree_ids, radius)
        for pair in zip(*level)
    ]
    within_radius = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= radius
    )
    assert sorted(matches) == list(
        zip(*np.nonzero(within_radius & (query_tree_ids[:, None] == node_tree_ids)))
    )


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(0, 5), (10**8, 15), (10**10, 35), (10**13, 70)]
)
def test_fingerprints_within_radius_share_a_bucket_at_every_corpus_size(
    n_fingerprints, n_masks
):
    masks = bucket_masks(n_fingerprints, SimHashConfig())
    rng = Random(0)
    differences = [
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000)
    ]
    assert len(masks) == n_masks and all(
        any(not mask & bits for mask in masks) for bits in differences
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 25, 0])
def test_sharding_skewed_buckets_preserves_components(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    fingerprints = list(enumerate(clustered_fingerprints(500)))
    df = spark.createDataFrame(
        [(*row, 0) for row in fingerprints],
        "doc_id BIGINT, fingerprint BIGINT, text_hash BIGINT",
    )
    component_ids = min_component_ids(fingerprints)
    groups_df = group_fingerprints(df, SimHashConfig(tree_size=8)).select(
        "doc_id", "component_id", "is_first"
    )
    assert_rows(
        groups_df,
        [
            (doc_id, component_ids[value], doc_id == component_ids[value])
            for doc_id, value in fingerprints
        ],
    )


def test_long_chain_forms_single_component(spark):
    edges_df = spark.range(60).selectExpr("id + 1 AS node", "id AS target")
    assert_rows(find_component_roots(edges_df), [(node, 0) for node in range(1, 61)])


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(spark, empty):
    long_text = prose(1, 3000)
    unique_rows = [
        (1, long_text, "a"),
        (2, None, None),
        (None, prose(2), "a"),
        (7, prose(3), "a"),
        (7, prose(4), "a"),
    ]
    duplicates = [
        unique_rows[0],
        (5, f"{long_text} end", "b"),
        (None, long_text.replace(" ", "\n"), "a"),
        (3, " ", "a"),
    ]
    assert_rows(
        drop_near_duplicates(documents(spark, unique_rows + duplicates)),
        documents(spark, unique_rows),
    )
    assert drop_near_duplicates(empty).isEmpty()
