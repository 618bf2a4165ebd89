"""Sharding by proportional stratified interleaving.

Within each source, rows are ranked in seeded random order, and row i of n gets the fractional rank
(i - 1/2) / n. Sorting by this rank distributes each source evenly over the whole sequence, so any contiguous range,
and therefore every shard, preserves the corpus's source proportions. Both sorts use balanced range partitions, so
no source or shard has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.corpus import text_hash, join_documents
from holdfast.operators.ordered import (
    sort_into_partitions,
    with_row_numbers,
    with_running_totals,
)
from holdfast.session import materialize


def assign_shards(
    documents: DataFrame, n_shards: int, seed: int = 42, carried: Column | None = None
) -> DataFrame:
    """Return each input row's `shard`, zero-based `slot` within it, `doc_id`, `text_hash`, `source` and `carried`.

    `carried` is an optional expression over the documents to pass through to the output. Shard row counts differ
    by at most one; with fewer rows than shards, some are empty. Null is treated as its own source, ties in
    fractional rank are broken by source, and duplicate texts and rows each get their own slot. The result is
    deterministic for the same rows and seed.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    key_cols = ("doc_id", "text_hash")
    extra_cols = [] if carried is None else [carried.alias("carried")]
    keys_df = materialize(
        documents.select(
            F.col("doc_id").cast("bigint"), text_hash(), "source", *extra_cols
        )
    )
    n_rows = max(keys_df.count(), 1)

    shuffled_df = sort_into_partitions(
        keys_df, "source", F.xxhash64(F.lit(seed), *key_cols), *key_cols
    )
    fraction = (F.col("rank") - 0.5) / F.col("rank_total")
    ranked_df = with_running_totals(shuffled_df, ["source"], rank=F.lit(1)).select(
        *keys_df.columns, fraction.alias("fraction")
    )
    return (
        with_row_numbers(sort_into_partitions(ranked_df, "fraction", "source"), "place")
        .withColumn("shard", F.expr(f"(place - 1) * {n_shards} DIV {n_rows}"))
        .withColumn(
            "slot",
            F.expr(f"place - 1 - (shard * {n_rows} + {n_shards - 1}) DIV {n_shards}"),
        )
        .select(F.col("shard").cast("int"), "slot", *keys_df.columns)
    )


def write_shards(
    documents: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 42,
    run_rows: int = 50_000,
) -> None:
    """Write a new Parquet dataset partitioned by `shard`, with `slot` and a `document` struct of all input columns.

    Each file is sorted by slot and contains complete runs of `run_rows` consecutive slots.
    """
    sharded_df = join_documents(
        assign_shards(documents, n_shards, seed), documents, "source"
    )
    partitioned_df = sharded_df.select("shard", "slot", "document").repartition(
        "shard", F.floor(F.col("slot") / run_rows)
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
