"""Row deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPDATE_ORDER = ("changed_at", "update_id")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row per key in the given sort order. Null is treated as a regular key value.

    This is safe for skewed keys: Spark plans a window group limit on both sides of the shuffle. Each map task
    emits one row per key, so even a hot key sends only a few rows to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def newest_first(columns: Sequence[str]) -> list[Column]:
    """Return descending sort expressions for the given chronological ordering columns."""
    return [F.desc(column) for column in columns]


def deduplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Keep each customer's first row in the export, regardless of its label."""
    return deduplicate_by_key(accounts, ["customer_id"], ["line_no"])


def deduplicate_accounts_with_id(accounts: DataFrame) -> DataFrame:
    """Deduplicate accounts, dropping those with a null `customer_id` because they cannot be joined."""
    return deduplicate_accounts(accounts.filter("customer_id IS NOT NULL"))


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest change feed record per non-null `customer_id`, by event time rather than arrival order."""
    return deduplicate_by_key(
        updates.filter("customer_id IS NOT NULL"),
        ["customer_id"],
        newest_first(UPDATE_ORDER),
    )
