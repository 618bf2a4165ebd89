"""Join strategies for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from holdfast.functions.columns import all_of
from holdfast.operators.ordered import sort_into_partitions, with_previous_non_null
from holdfast.session import materialize

MAX_BROADCAST_BYTES = 32 << 20

_SIEVE_WORDS = 1 << 21


def materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether its measured size is within the broadcast limit."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, F.expr("sum(octet_length(to_json(struct(*)))) AS n_bytes")
        )
    )
    return materialized_df, (observation.get["n_bytes"] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough. Otherwise the join shuffles, so its keys must not be skewed."""
    materialized_df, is_small = materialize_and_check_size(df)
    return F.broadcast(materialized_df) if is_small else materialized_df


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key (inner, left, semi or anti).

    The salt is the fact row's partition ID, so no salted key exceeds the size of one partition. Lookup rows are
    replicated only for the salts that occur with their key, so a rare key needs just one copy.
    """
    salted_df = materialize(fact_df.withColumn("_salt", F.spark_partition_id()))
    replicated_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Use a broadcast join if the lookup table is small enough, falling back to `salted_join`."""
    materialized_df, is_small = materialize_and_check_size(lookup_df)
    return (
        fact_df.join(F.broadcast(materialized_df), list(keys), how)
        if is_small
        else salted_join(fact_df, materialized_df, keys, how)
    )


def _filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys_df = other.select(*keys).toDF(*(f"_other_{key}" for key in keys))
    return df.join(
        other_keys_df, all_of(F.equal_null(key, f"_other_{key}") for key in keys), how
    )


def null_safe_semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key exists in `other`, treating nulls as equal."""
    return _filter_by_keys(df, other, keys, "left_semi")


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key does not exist in `other`, treating nulls as equal."""
    return _filter_by_keys(df, other, keys, "left_anti")


def prefilter_by_key_bitmap(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key may exist in `other`, without shuffling `df`. False positives are possible.

    The keys of `other` are hashed into a bitmap capped at about two million words, so it can always be broadcast.
    A subsequent join then shuffles only likely matches. The key types must be the same on both sides.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_SIEVE_WORDS)).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = F.broadcast(
        other.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    is_bit_set = bit_mask.bitwiseAND(F.col("_bits")) != 0
    return (
        df.select("*", word_index)
        .join(bitmap_df, "_word")
        .filter(is_bit_set)
        .drop(*bitmap_df.columns)
    )


def as_of_join(
    events_df: DataFrame,
    states_df: DataFrame,
    key: str,
    time_col: str,
    event_id_col: str,
    state_id_col: str,
) -> DataFrame:
    """Add a `state` struct to each event: the latest state for its key at or before the event time, or null.

    Both inputs must have the `key` and `time_col` columns. Ties between states go to the highest `state_id_col`,
    and states with a null timestamp sort first. Events and states are unioned and sorted rather than joined
    pairwise, so the row count stays linear and a hot key is spread across many tasks.
    """

    def to_timeline_entries(df: DataFrame, id_col: str, struct_name: str) -> DataFrame:
        is_event = F.lit(struct_name == "event").alias("is_event")
        payload = F.struct(
            *(name for name in df.columns if name not in (key, time_col))
        )
        return df.select(
            key,
            time_col,
            is_event,
            F.col(id_col).alias("entry_id"),
            payload.alias(struct_name),
        )

    timeline_df = to_timeline_entries(states_df, state_id_col, "carried").unionByName(
        to_timeline_entries(events_df, event_id_col, "event"), allowMissingColumns=True
    )
    sorted_df = sort_into_partitions(timeline_df, key, time_col, "is_event", "entry_id")
    return (
        with_previous_non_null(sorted_df, key, "carried", "state")
        .filter("is_event")
        .select(key, time_col, "event.*", "state")
    )
