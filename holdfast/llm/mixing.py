"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source is a stream of documents in seeded random order, repeated as needed to reach its target and split into
blocks with a fixed word count. This gives every source an exact block quota. A binary tree over the output shards
splits the quotas: each node divides its blocks between its two children with one hypergeometric draw, matching the
distribution of a global shuffle of all blocks. Shards then sample disjoint blocks through a permutation of each
stream and shuffle their documents locally. Only ids and sizes are sorted; texts move once, when they are fetched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, cycle
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.corpus import text_hash, select_texts, join_documents
from holdfast.llm.text import WORD_PATTERN
from holdfast.operators.ordered import sort_into_partitions, with_running_totals
from holdfast.session import materialize, create_single_partition_df

Source = str | None

_QUOTA_SCHEMA = "weighted STRING, source_no BIGINT, target DOUBLE, blocks BIGINT, stride BIGINT, shift BIGINT"
# NumPy's hypergeometric sampler requires fewer than a billion items, so very large mixtures use larger blocks.
_MAX_BLOCKS = 500_000_000


@dataclass(frozen=True)
class MixingConfig:
    """Settings for sampling `share` times the weighted sources' word count, capped at `max_epochs` per source.

    A shard holds at most `shard_blocks` blocks of `block_words` words each.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 512
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or self.seed < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(f"out of range: {self}")


class Mixture(NamedTuple):
    """The sampling plan and usage statistics returned by `mix_sources`.

    `draws` has one row each time a document is sampled: `shard`, zero-based `slot`, `epoch`, `doc_id`, `text_hash`,
    `source` and `size`. `usage` has one row per input row: `doc_id`, `size` in words, the source's `source_size` and
    `target`, `taken` (words sampled from the document across all epochs), and `source`.
    """

    draws: DataFrame
    usage: DataFrame

    def fetch(self, documents: DataFrame) -> DataFrame:
        """Return the mixed corpus: one full document row per draw, partitioned by shard and sorted by slot."""
        sampled = join_documents(self.draws, documents, "source")
        return (
            sampled.repartition("shard")
            .sortWithinPartitions("shard", "slot")
            .select("document.*")
        )


def _sort_sources(sources: Sequence[Source]) -> list[Source]:
    return sorted(sources, key=lambda source: (source is None, source))


def assign_cyclic_weights(
    documents: DataFrame, weights: Sequence[float], max_sources: int = 1_000_000
) -> dict[Source, float]:
    """Assign `weights` round-robin to the sources, sorted by code point with null last.

    Weights are held in memory as configuration, so more than `max_sources` sources raises a `ValueError`.
    """
    sources = [
        row.source
        for row in documents.select("source").distinct().take(max_sources + 1)
    ]
    if len(sources) > max_sources:
        raise ValueError(
            f"more than {max_sources} sources; group them, or raise max_sources"
        )
    return dict(zip(_sort_sources(sources), cycle(weights)))


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Mapping[Source, float], config: MixingConfig
) -> dict[Source, float]:
    """Allocate word targets by positive weights, capping each source at `max_epochs` and redistributing the excess."""
    remaining_words = Fraction(config.share) * sum(sizes.values())
    remaining_weight = sum(Fraction(weights[source]) for source in sizes)
    targets = {}
    for source in sorted(
        sizes, key=lambda source: sizes[source] / Fraction(weights[source])
    ):
        weight = Fraction(weights[source])
        target = min(
            remaining_words * weight / remaining_weight,
            config.max_epochs * sizes[source],
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - weight
    return targets


@dataclass(frozen=True)
class SplittingTree:
    """Splits each source's block quota across shards whose sizes differ by at most one block.

    Each node has its own seed, so any task can compute any range of shards and retries are deterministic.
    """

    quotas: np.ndarray
    n_shards: int
    seed: int

    def leaves(
        self, shard_range: range
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the shard number, per-source draw offsets and per-source draw counts for each shard in the range."""
        total_blocks = int(self.quotas.sum())
        stack = [(0, self.n_shards, np.zeros_like(self.quotas), self.quotas)]
        while stack:
            start, stop, offsets, quotas = stack.pop()
            if stop <= shard_range.start or start >= shard_range.stop:
                continue
            if stop - start == 1:
                yield start, offsets, quotas
                continue
            mid = (start + stop) // 2
            left_size = (
                mid * total_blocks // self.n_shards
                - start * total_blocks // self.n_shards
            )
            left_quotas = np.random.default_rng(
                [self.seed, start, stop]
            ).multivariate_hypergeometric(quotas, left_size)
            stack += [
                (mid, stop, offsets + left_quotas, quotas - left_quotas),
                (start, mid, offsets, left_quotas),
            ]

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute `leaves` for batches of consecutive shard numbers, with one row per shard and contributing source."""
        for batch in batches:
            first_shard = batch["id"][0].as_py()
            for shard, offsets, quotas in self.leaves(
                range(first_shard, first_shard + len(batch))
            ):
                source_ids = np.flatnonzero(quotas)
                columns = [
                    np.full_like(source_ids, shard),
                    source_ids,
                    offsets[source_ids],
                    quotas[source_ids],
                ]
                yield pa.record_batch(
                    columns, ["shard", "source_no", "first_draw", "n_draws"]
                )


def _compute_quotas(
    targets: Mapping[Source, float], block_words: int, seed: int
) -> list[dict[str, Any]]:
    """Compute each source's block count and the affine permutation used to sample its blocks."""
    rng = np.random.default_rng(seed)
    rows = []
    for source_no, source in enumerate(_sort_sources(list(targets))):
        n_blocks = math.ceil(targets[source] / block_words)
        start, shift = rng.integers(1, n_blocks + 2, 2).tolist()
        stride = next(
            stride for stride in count(start) if math.gcd(stride, max(n_blocks, 1)) == 1
        )
        plan = {
            "target": targets[source],
            "blocks": n_blocks,
            "stride": stride,
            "shift": shift,
        }
        rows.append({"weighted": source, "source_no": source_no, **plan})
    return rows


def _assign_blocks_to_shards(
    quotas: DataFrame, block_counts: Sequence[int], config: MixingConfig
) -> DataFrame:
    """Assign each (`source_no`, `block`) pair to a `shard`."""
    tree = SplittingTree(
        np.array(block_counts, np.int64),
        math.ceil(sum(block_counts) / config.shard_blocks),
        config.seed,
    )
    return (
        quotas.sparkSession.range(tree.n_shards)
        .mapInArrow(
            tree.deal,
            "shard BIGINT, source_no BIGINT, first_draw BIGINT, n_draws BIGINT",
        )
        .join(quotas, "source_no")
        .withColumn(
            "draw", F.explode(F.expr("sequence(first_draw, first_draw + n_draws - 1)"))
        )
        .selectExpr("shard", "source_no", "(draw * stride + shift) % blocks AS block")
    )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[Source, float],
    config: MixingConfig = MixingConfig(),
) -> Mixture:
    """Sample whole documents so that per-source word counts follow `weights`. Requires a `source` column.

    Each source's sampled word count is within half a document of its target, and its documents' sample counts differ
    by at most one. Null is treated as a regular source. Sources without a positive weight get a target of 0, and texts
    with no words are never sampled. Duplicate rows count as separate documents. The result depends only on the rows
    and the seed, not on row order or partitioning.
    """
    spark = documents.sparkSession
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = materialize(
        select_texts(documents, text_hash(), "source")
        .withColumn("size", word_count)
        .drop("text")
    )

    source_matches = F.equal_null("source", "weighted")
    weighted_sources = create_single_partition_df(
        spark,
        ({"weighted": source} for source in weights if weights[source] > 0),
        "weighted STRING",
    )
    source_sizes = dict(
        doc_sizes.join(F.broadcast(weighted_sources), source_matches)
        .groupBy("source")
        .sum("size")
        .collect()
    )
    targets = compute_capped_targets(source_sizes, weights, config)
    block_words = max(
        config.block_words, math.ceil(math.fsum(targets.values()) / _MAX_BLOCKS)
    )
    quota_rows = _compute_quotas(targets, block_words, config.seed)
    quotas = F.broadcast(create_single_partition_df(spark, quota_rows, _QUOTA_SCHEMA))

    doc_keys = ("doc_id", "text_hash")
    shuffled = sort_into_partitions(
        doc_sizes, "source", F.xxhash64(F.lit(config.seed), *doc_keys), *doc_keys
    )
    streams = materialize(
        with_running_totals(shuffled, ["source"], end=F.col("size"))
        .join(quotas, source_matches, "left")
        .select(
            *doc_keys,
            "source",
            "source_no",
            "size",
            "end",
            F.col("end_total").alias("source_size"),
            "target",
        )
        .fillna({"target": 0.0})
    )
    # Assign each document occurrence to the block containing its midpoint; keep it if that is below the target.
    midpoint = F.col("epoch") * F.col("source_size") + F.col("end") - F.col("size") / 2
    draw_keys = ("source_no", "end", "epoch")
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(config.seed), *draw_keys), *draw_keys
    )
    draws = (
        streams.withColumn("epoch", F.explode(F.lit(list(range(config.max_epochs)))))
        .filter((F.col("size") > 0) & (midpoint < F.col("target")))
        .withColumn("block", F.floor(midpoint / block_words))
        .join(
            _assign_blocks_to_shards(
                quotas, [row["blocks"] for row in quota_rows], config
            ),
            ["source_no", "block"],
        )
        .withColumn("slot", F.row_number().over(shard_window).cast("bigint") - 1)
    )
    sampled_words = draws.groupBy("source_no", "end").agg(F.sum("size").alias("taken"))
    usage = (
        streams.filter("size > 0")
        .join(sampled_words, ["source_no", "end"], "left")
        .unionByName(streams.filter("size = 0"), allowMissingColumns=True)
        .fillna({"taken": 0})
    )
    return Mixture(
        draws.select("shard", "slot", "epoch", *doc_keys, "source", "size"),
        usage.select("doc_id", "size", "source_size", "target", "taken", "source"),
    )
