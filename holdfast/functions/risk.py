"""Derive the published risk score, band and action from per-view probabilities."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.columns import first_match
from holdfast.functions.numbers import is_probability, round_half_even

SCORE_DECIMALS = 6
DECISION_THRESHOLD = 0.5

# Minimum score for each band above `low`, and the retention team's action for each band.
BAND_THRESHOLDS = {"high": 0.7, "medium": 0.4}
BAND_ACTIONS = {
    "high": "priority_retention_outreach",
    "medium": "targeted_offer",
    "low": "monitor",
}

RISK_COLUMNS = ("churn_risk_score", "risk_band", "recommended_action")


def count_valid_probabilities(probabilities: Sequence[Column]) -> Column:
    """Count the probabilities that are in [0, 1]."""
    return sum(F.when(is_probability(value), 1).otherwise(0) for value in probabilities)


def mean_valid_probability(probabilities: Sequence[Column]) -> Column:
    """Average the probabilities that are in [0, 1], or return null if there are none."""
    total = sum(
        F.when(is_probability(value), value).otherwise(0.0) for value in probabilities
    )
    return F.try_divide(total, count_valid_probabilities(probabilities))


def predicts_churn(score: Column) -> Column:
    """Check whether the score is at or above the decision threshold."""
    return score >= DECISION_THRESHOLD


def _map_score_by_band(score: Column, labels: Mapping[str, str]) -> Column:
    value = F.nanvl(score, F.lit(0.0))
    return first_match(
        ((value >= cutoff, labels[band]) for band, cutoff in BAND_THRESHOLDS.items()),
        labels["low"],
    )


def risk_band(score: Column) -> Column:
    """Map a score to its risk band. Null and NaN map to `low`."""
    return _map_score_by_band(score, {band: band for band in BAND_ACTIONS})


def published_score(score: Column) -> Column:
    """Round a score to its published precision."""
    return round_half_even(score, SCORE_DECIMALS)


def risk_columns(score: Column) -> list[Column]:
    """Build `RISK_COLUMNS`. Bands use the unrounded score, so 0.6999999 is published as 0.7 but is `medium`."""
    values = (
        published_score(score),
        risk_band(score),
        _map_score_by_band(score, BAND_ACTIONS),
    )
    return [value.alias(name) for name, value in zip(RISK_COLUMNS, values)]
