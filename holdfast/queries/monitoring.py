"""Monitoring queries for production models: current risk, observed churn, and score and feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.drift import (
    monthly_feature_drift,
    monthly_score_drift,
    find_unseen_categories,
)
from holdfast.operators.risk_log import (
    band_transitions,
    charges_by_band,
    estimate_distinct_customers,
    churn_by_band,
    outreach_shortlist,
    published_scorings,
    risk_ranks,
    audit_segment_routing,
    score_percentiles,
)
from holdfast.queries.defaults import DEFAULTS, read_accounts, read_clean
from holdfast.settings import Settings
from holdfast.sources.tables import read_table


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def _read_account_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_updates")


def band_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published score, predicted label, risk band and action for each logged prediction."""
    return published_scorings(_read_score_log(spark, data_dir))


def rank_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by current risk, overall and within their segment."""
    return risk_ranks(_read_score_log(spark, data_dir))


def retention_shortlist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each segment's top 25 customers by score who are in the high-risk band and have not churned."""
    accounts_df = read_accounts(spark, data_dir, settings)
    return outreach_shortlist(
        _read_score_log(spark, data_dir),
        accounts_df,
        _read_account_updates(spark, data_dir),
    )


def revenue_at_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum monthly charges by segment and current risk band, with subtotals and a grand total."""
    return charges_by_band(
        _read_score_log(spark, data_dir), read_accounts(spark, data_dir, settings)
    )


def band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each risk band who churned within 60 days of being scored."""
    return churn_by_band(
        _read_score_log(spark, data_dir), _read_account_updates(spark, data_dir)
    )


def band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month customer transitions between risk bands."""
    return band_transitions(_read_score_log(spark, data_dir))


def audit_score_routing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each prediction used the models for the account's segment as of scoring time."""
    accounts_df = read_accounts(spark, data_dir, settings)
    return audit_segment_routing(
        _read_score_log(spark, data_dir),
        _read_account_updates(spark, data_dir),
        accounts_df,
        settings.segmentation,
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score percentiles per segment and month."""
    return score_percentiles(_read_score_log(spark, data_dir))


def approx_scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct scored and high-risk customers by month and segment, with all subtotals and a grand total."""
    return estimate_distinct_customers(_read_score_log(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly score drift from each segment's first month using the population stability index (PSI)."""
    return monthly_score_drift(_read_score_log(spark, data_dir))


def feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure per-feature drift between each month's account updates and the training data."""
    return monthly_feature_drift(
        read_clean(spark, data_dir, settings), _read_account_updates(spark, data_dir)
    )


def unseen_categories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find categorical values in account updates that are absent from their segment's training data."""
    return find_unseen_categories(
        read_clean(spark, data_dir, settings),
        _read_account_updates(spark, data_dir),
        settings.segmentation,
    )
