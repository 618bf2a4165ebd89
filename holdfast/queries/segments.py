"""Lifecycle segment queries: segment assignment, tenure range coverage and churn rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.dedup import deduplicate_accounts
from holdfast.operators.profiles import (
    category_churn_rates,
    feature_deciles,
    tenure_churn_rates,
)
from holdfast.operators.segment_bounds import (
    every_segment_per_scheme,
    first_segment_per_scheme,
    scheme_coverage,
    scheme_profiles,
)
from holdfast.operators.segmentation import segment_transitions
from holdfast.queries.defaults import (
    DEFAULTS,
    read_accounts,
    read_clean,
    read_segmented,
)
from holdfast.settings import Settings
from holdfast.sources.tables import read_table


def _read_deduped_tenures(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return deduplicate_accounts(
        read_accounts(spark, data_dir, settings).select(
            "line_no", "customer_id", "tenure"
        )
    )


def _read_segment_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_bounds")


def assign_first_segment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each account exactly one segment per scheme: the first match, or the fallback if none matches."""
    assigned = first_segment_per_scheme(
        _read_deduped_tenures(spark, data_dir, settings),
        _read_segment_bounds(spark, data_dir),
    )
    return assigned.select(
        "line_no", "scheme", "customer_id", "tenure", "segment", "is_matched"
    )


def segment_range_join(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Range join accounts on tenure to every matching segment in each scheme."""
    matched = every_segment_per_scheme(
        _read_deduped_tenures(spark, data_dir, settings),
        _read_segment_bounds(spark, data_dir),
    )
    return matched.select("line_no", "scheme", "segment", "customer_id", "tenure")


def segment_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each scheme matches every account exactly once, and list its tenure gaps and overlaps."""
    return scheme_coverage(
        _read_deduped_tenures(spark, data_dir, settings),
        _read_segment_bounds(spark, data_dir),
    )


def segment_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each configured segment's size and churn rate, and whether it is large enough to train on."""
    clean_accounts = read_clean(spark, data_dir, settings)
    return scheme_profiles(
        clean_accounts,
        _read_segment_bounds(spark, data_dir),
        settings.splitting.min_segment_rows,
    )


def segment_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count customers by their segment in the export and their segment after the latest update."""
    accounts = read_accounts(spark, data_dir, settings)
    updates = read_table(spark, data_dir, "account_updates")
    return segment_transitions(accounts, updates, settings.segmentation)


def churn_by_tenure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the churn rate at, up to and above each tenure, to help choose segment bounds."""
    return tenure_churn_rates(read_clean(spark, data_dir, settings))


def churn_by_category(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the churn rate and lift of each categorical feature value per segment."""
    return category_churn_rates(read_segmented(spark, data_dir, settings))


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return approximate deciles of each continuous feature per segment."""
    return feature_deciles(read_segmented(spark, data_dir, settings))
