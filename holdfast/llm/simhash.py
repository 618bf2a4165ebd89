"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Fingerprints are bucketed by
subsets of their bits, so that any two within the Hamming radius share a bucket (Manku et al. 2007). Each bucket is
split into shards of bounded size, and each shard is indexed in a BK-tree and queried with its own fingerprints.
In oversized buckets, the trees are also broadcast to the bucket's other shards, or shuffle-joined if they are too
large to broadcast. No match within the radius is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from holdfast.llm import bk_trees
from holdfast.llm.batches import to_list_array, slice_by_size
from holdfast.llm.components import find_component_roots, union_components
from holdfast.llm.corpus import text_hash, select_texts, join_documents
from holdfast.llm.text import join_window_tokens, windows, words
from holdfast.operators.joins import broadcast_if_small, lookup_join
from holdfast.session import PARTITIONS_SETTING, materialize

_TREE_COLUMNS = ("fingerprints", "parents", "distances")
_MAX_KEY_BLOCKS = 4
_FOREST_NODES = 1 << 16


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Documents match if their fingerprints differ in at most `radius` bits.

    `tree_size` is the target maximum number of fingerprints per shard. It does not affect the result.
    """

    shingle_words: int = 4
    radius: int = 4
    tree_size: int = 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius <= 16 or self.tree_size < 2:
            raise ValueError(f"out of range: {self}")


def fingerprint_documents(
    documents: DataFrame, shingle_words: int = SimHashConfig.shingle_words
) -> DataFrame:
    """Return the `doc_id`, `text_hash` and SimHash `fingerprint` of each document.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, so a tie gives 0. ASCII letters are
    lowercased, and every occurrence of a shingle counts. A text shorter than `shingle_words` forms one shingle,
    and a text with no words has fingerprint 0. Duplicate rows produce one output row.
    """
    hashes = (
        select_texts(documents, text_hash())
        .withColumn(
            "words", words(F.translate("text", ascii_uppercase, ascii_lowercase))
        )
        .select(
            "doc_id",
            "text_hash",
            F.explode_outer(windows("words", shingle_words)).alias("window"),
        )
        .withColumn(
            "hash",
            F.when(
                F.isnotnull("window"),
                F.xxhash64(join_window_tokens(F.col("window"), shingle_words)),
            ),
        )
    )
    # Each sum packs the counts for two bit positions, 32 bits apart.
    bit_counts = F.array(
        *(
            F.expr(f"sum(shiftrightunsigned(hash, {bit}) & {1 << 32 | 1})")
            for bit in range(32)
        )
    )

    def majority_bits(packed_counts: Column, bit: Column) -> Column:
        low = (2 * packed_counts.bitwiseAND(0xFFFFFFFF) > F.col("n_shingles")).cast(
            "bigint"
        )
        high = (2 * F.shiftright(packed_counts, 32) > F.col("n_shingles")).cast(
            "bigint"
        )
        return F.call_function("shiftleft", F.shiftleft(high, 32) + low, bit)

    fingerprint = F.aggregate(
        F.transform("votes", majority_bits),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc.bitwiseOR(x),
    )
    return (
        hashes.groupBy("doc_id", "text_hash")
        .agg(bit_counts.alias("votes"), F.count("hash").alias("n_shingles"))
        .select(
            "doc_id",
            "text_hash",
            F.coalesce(fingerprint, F.lit(0)).alias("fingerprint"),
        )
    )


def bucket_masks(n_fingerprints: int, settings: SimHashConfig) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius are equal under at least one mask.

    When the bits are split into radius + k blocks, at least k blocks are identical. k grows with the corpus size,
    which keeps buckets of unrelated fingerprints to a fraction of `tree_size`.
    """
    key_bits = math.log2(max(1, 4 * n_fingerprints / settings.tree_size))
    valid_block_counts = (
        k
        for k in range(1, _MAX_KEY_BLOCKS)
        if 64 * k / (settings.radius + k) >= key_bits
    )
    n_key_blocks = next(valid_block_counts, _MAX_KEY_BLOCKS)
    blocks = np.array_split(
        np.int64(1) << np.arange(64), settings.radius + n_key_blocks
    )
    return [
        int(np.bitwise_or.reduce(np.concatenate(key_blocks)))
        for key_blocks in combinations(blocks, n_key_blocks)
    ]


def _flatten_to_numpy(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy()


def _iter_tree_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batch slices with a bounded node count, along with their tree sizes. Each row holds one tree."""
    for batch in batches:
        sizes = batch["fingerprints"].value_lengths().to_numpy()
        for row_slice in slice_by_size(sizes, _FOREST_NODES):
            yield batch[row_slice], sizes[row_slice]


def _build_tree_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shards, sizes in _iter_tree_batches(batches):
        parents, distances = (
            to_list_array(values, sizes)
            for values in bk_trees.build_trees(
                _flatten_to_numpy(shards["fingerprints"]), sizes
            )
        )
        yield shards.append_column("parents", parents).append_column(
            "distances", distances
        )


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Query each row's tree, merging matches with a local union-find to emit at most one edge per fingerprint."""
    for batch, sizes in _iter_tree_batches(batches):
        forest = bk_trees.BKForest(
            *(_flatten_to_numpy(batch[name]) for name in _TREE_COLUMNS), sizes
        )
        probes = _flatten_to_numpy(batch["probes"])
        distinct, inverse = np.unique(
            np.concatenate([probes, _flatten_to_numpy(batch["fingerprints"])]),
            return_inverse=True,
        )
        roots = np.arange(len(distinct))
        tree_indices = np.repeat(np.arange(len(batch)), batch["probes"].value_lengths())
        for probe_indices, node_indices in forest.search(probes, tree_indices, radius):
            union_components(
                roots, inverse[probe_indices], inverse[len(probes) + node_indices]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(distinct)))
        yield pa.record_batch(
            {"node": distinct[non_roots], "target": distinct[roots[non_roots]]}
        )


def _build_shard_trees(
    distinct_fingerprints: DataFrame, n_fingerprints: int, settings: SimHashConfig
) -> DataFrame:
    """Build one BK-tree per `bucket` and `shard`. The `shards` column holds the bucket's shard count."""
    masks = bucket_masks(n_fingerprints, settings)
    buckets = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        )
    )
    bucketed = distinct_fingerprints.select(
        "fingerprint", F.explode(buckets).alias("bucket")
    )
    oversized_buckets = (
        bucketed.groupBy("bucket")
        .agg(F.ceil(F.count("*") / settings.tree_size).alias("shards"))
        .filter("shards > 1")
    )
    shards = (
        lookup_join(bucketed, oversized_buckets, ["bucket"], "left")
        .fillna({"shards": 1})
        .groupBy(
            "bucket",
            "shards",
            F.pmod(F.xxhash64("fingerprint"), "shards").alias("shard"),
        )
        .agg(F.collect_set("fingerprint").alias("fingerprints"))
        .filter("shards > 1 OR size(fingerprints) > 1")
    )
    schema = f"{shards.schema.toDDL()}, parents ARRAY<INT>, distances ARRAY<TINYINT>"
    return materialize(shards.mapInArrow(_build_tree_batches, schema))


def _links(trees: DataFrame, radius: int) -> DataFrame:
    """Return edges that form the same connected components as the full set of matches within the radius."""
    same_shard_queries = trees.select(
        *_TREE_COLUMNS, F.col("fingerprints").alias("probes")
    )
    target_trees = broadcast_if_small(
        trees.filter("shard < shards - 1").select("bucket", "shard", *_TREE_COLUMNS)
    )
    cross_shard_queries = (
        trees.filter("shard > 0")
        .selectExpr(
            "bucket",
            "shard AS home",
            "fingerprints AS probes",
            "explode(sequence(0, shard - 1)) AS shard",
        )
        # These rows are few but expensive to process, so prevent AQE from coalescing their partitions.
        .repartition(
            int(trees.sparkSession.conf.get(PARTITIONS_SETTING)),
            "bucket",
            "shard",
            "home",
        )
        .join(target_trees, ["bucket", "shard"])
        .select(*_TREE_COLUMNS, "probes")
    )
    return same_shard_queries.union(cross_shard_queries).mapInArrow(
        partial(_search_trees, radius), "node BIGINT, target BIGINT"
    )


def group_fingerprints(
    fingerprints: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add `component_id` and `is_first` to the output of `fingerprint_documents`; see `group_near_duplicates`."""
    sort_key = F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "text_hash")
    fingerprints = materialize(fingerprints)
    observation = Observation()
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        .observe(observation, F.count("*").alias("rows"))
    )
    roots = find_component_roots(
        _links(
            _build_shard_trees(
                distinct_fingerprints, observation.get["rows"], settings
            ),
            settings.radius,
        )
    )
    members = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    duplicates = materialize(
        distinct_fingerprints.join(members, "fingerprint", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    )
    first_by_component = duplicates.groupBy("root").agg(F.min("first").alias("first"))
    first_by_fingerprint = lookup_join(
        duplicates.drop("first"), first_by_component, ["root"], "inner"
    ).drop("root")
    first_key = F.coalesce("first", sort_key)
    return lookup_join(
        fingerprints, first_by_fingerprint, ["fingerprint"], "left"
    ).select(
        *fingerprints.columns,
        first_key["doc_id"].alias("component_id"),
        (first_key == sort_key).alias("is_first"),
    )


def group_near_duplicates(
    documents: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per document with `doc_id`, `text_hash`, `fingerprint`, `component_id` and `is_first`.
    `component_id` is the component's minimum `doc_id`. `is_first` marks exactly one document per component: the
    first by `doc_id` (nulls last), then `text_hash`. Empty texts are matched like any other, so they share one
    component. Duplicate rows produce one output row.
    """
    return group_fingerprints(
        fingerprint_documents(documents, settings.shingle_words), settings
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one row for the first document of each component, preserving all columns."""
    first_keys = (
        group_near_duplicates(documents, settings)
        .filter("is_first")
        .select("doc_id", "text_hash")
    )
    return join_documents(first_keys, documents).select("document.*")
