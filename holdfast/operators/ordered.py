"""Skew-resistant row numbers, running totals and previous-value lookups.

A standard window processes each group in a single task, and a group here can be an entire segment, a model or a
placeholder customer ID. To avoid that, the data is first range-partitioned evenly, regardless of group. Windows
then run within each partition, with state from earlier partitions passed in as one seed row per partition and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.functions.columns import explode_variants
from holdfast.session import materialize

_PARTITION_ID_COLUMN = "_slice"
_POSITION_COLUMN = "_position"


def sort_into_partitions(df: DataFrame, *sort_cols: str | Column) -> DataFrame:
    """Sort globally and add `_slice` (the partition ID) and `_position`, both increasing in sort order.

    Positions are consecutive within a partition. The result is checkpointed because the partition boundaries
    are sampled and must not change if an executor is lost.
    """
    index_cols = {
        _PARTITION_ID_COLUMN: F.spark_partition_id(),
        _POSITION_COLUMN: F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*sort_cols).withColumns(index_cols))


def _cross_partition_window(keys: Sequence[str]) -> WindowSpec:
    """Build a window over one summary row per partition and group, which stays small even with a single group."""
    return Window.partitionBy(*keys or [F.col(_PARTITION_ID_COLUMN) >= 0])


def _apply_window_with_seed_rows(
    sorted_df: DataFrame, seeds_df: DataFrame, window_exprs: dict[str, Column]
) -> DataFrame:
    """Evaluate window expressions with seed rows prepended (their null positions sort first), then drop the seeds."""
    return (
        sorted_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumns(window_exprs)
        .filter(F.isnotnull(_POSITION_COLUMN))
    )


def with_row_numbers(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add a global 1-based row number to the output of `sort_into_partitions`, without shuffling its rows."""
    sizes_df = sorted_df.groupBy(_PARTITION_ID_COLUMN).agg(
        F.count("*").alias("size"), F.max(_POSITION_COLUMN).alias("last")
    )
    offset = F.sum("size").over(
        _cross_partition_window([]).orderBy(_PARTITION_ID_COLUMN)
    ) - F.col("last")
    # One row per partition is always small enough to broadcast.
    offsets_df = F.broadcast(
        sizes_df.select(_PARTITION_ID_COLUMN, offset.alias(output_col))
    )
    return sorted_df.join(offsets_df, _PARTITION_ID_COLUMN).withColumn(
        output_col, F.col(_POSITION_COLUMN) + F.col(output_col)
    )


def with_running_totals(
    sorted_df: DataFrame, keys: Sequence[str], **counts: Column
) -> DataFrame:
    """For each `name=count`, add the group's running total as `name` and its overall total as `name_total`.

    `sorted_df` must come from `sort_into_partitions`. A count of 1 gives row numbers and group sizes.
    """
    increments_df = sorted_df.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )
    group_window = _cross_partition_window(keys)
    preceding_window = group_window.orderBy(_PARTITION_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    seeds_df = (
        increments_df.groupBy(_PARTITION_ID_COLUMN, *keys)
        .agg(*(F.sum(name).alias(name) for name in counts))
        .withColumns(
            {f"{name}_total": F.sum(name).over(group_window) for name in counts}
        )
        .withColumns({name: F.sum(name).over(preceding_window) for name in counts})
    )
    running_window = (
        Window.partitionBy(_PARTITION_ID_COLUMN, *keys)
        .orderBy(_POSITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sum_cols = [*counts, *(f"{name}_total" for name in counts)]
    return _apply_window_with_seed_rows(
        increments_df,
        seeds_df,
        {name: F.sum(name).over(running_window) for name in sum_cols},
    )


def with_previous_non_null(
    sorted_df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the last non-null `value_col` from preceding rows with the same key.

    `sorted_df` must come from `sort_into_partitions`, sorted by `key` first. Only a partition's first key can
    continue from an earlier partition, so seeds need two rows per partition: its first and its last non-null.
    """

    def get_previous_non_null(window: WindowSpec) -> Column:
        return F.last(value_col, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    boundaries_df = sorted_df.groupBy(_PARTITION_ID_COLUMN).agg(
        F.min_by(key, _POSITION_COLUMN).alias("opening_key"),
        F.max_by(
            F.struct(key, value_col),
            F.when(F.isnotnull(value_col), F.col(_POSITION_COLUMN)),
        ).alias("closing"),
    )
    start_row = {key: F.col("opening_key"), value_col: None, "is_closing": False}
    end_row = {
        key: F.col("closing")[key],
        value_col: F.col("closing")[value_col],
        "is_closing": True,
    }
    seeds_df = (
        boundaries_df.select(
            _PARTITION_ID_COLUMN, explode_variants([start_row, end_row])
        )
        .withColumn(
            value_col,
            get_previous_non_null(
                _cross_partition_window([key]).orderBy(
                    _PARTITION_ID_COLUMN, "is_closing"
                )
            ),
        )
        .filter("NOT is_closing")
        .drop("is_closing")
    )
    return _apply_window_with_seed_rows(
        sorted_df,
        seeds_df,
        {
            output_col: get_previous_non_null(
                Window.partitionBy(_PARTITION_ID_COLUMN, key).orderBy(_POSITION_COLUMN)
            )
        },
    )
