"""Aggregation helpers that emit fixed report rows, such as a zero grand total, even for empty input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def append_padding_row(df: DataFrame) -> DataFrame:
    """Append a row that is null in every column except the added `_is_padding` flag."""
    return df.unionByName(
        df.sparkSession.sql("SELECT true AS _is_padding"), allowMissingColumns=True
    )


def aggregate_with_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, cube: bool = False
) -> DataFrame:
    """Compute a rollup or cube that always includes the grand total, which Spark omits for empty input.

    The keys must be non-null, and the aggregates must ignore an all-null row, which rules out `count(*)`.
    """
    padded = append_padding_row(df)
    grouped = padded.cube(*keys) if cube else padded.rollup(*keys)
    keep_group = F.some(F.isnull("_is_padding")) | (
        F.grouping_id() == 2 ** len(keys) - 1
    )
    return (
        grouped.agg(*aggregates, keep_group.alias("_is_wanted"))
        .filter("_is_wanted")
        .drop("_is_wanted")
    )
