"""Column expressions for calendar periods, score histograms and the population stability index (PSI)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_BINS = 10
MIN_BIN_SHARE = 0.0001


def period_start(timestamp: Column, unit: str) -> Column:
    """Return the first day of the timestamp's `month` or `week` (Monday), regardless of session time zone."""
    return F.trunc(timestamp.cast("date"), unit)


def score_bin(score: Column) -> Column:
    """Return the score's zero-based index among equal-width bins over [0, 1]. A score of 1 is in the last bin."""
    return F.least(F.floor(score * SCORE_BINS), F.lit(SCORE_BINS - 1)).cast("int")


def bin_shares(bin_index: Column) -> Column:
    """Aggregate into an array holding the fraction of rows in each score bin."""
    total = F.count("*")
    return F.array(*(F.count_if(bin_index == i) / total for i in range(SCORE_BINS)))


def psi_term(share: Column, baseline_share: Column) -> Column:
    """Compute one bin's PSI term. Null and tiny shares are clamped to `MIN_BIN_SHARE` to keep the log finite."""
    actual, expected = (
        F.greatest(value, F.lit(MIN_BIN_SHARE)) for value in (share, baseline_share)
    )
    return (actual - expected) * F.log(actual / expected)


def psi(shares: Column, baseline_shares: Column) -> Column:
    """Compute the PSI between two arrays of shares over the same bins, or null if the baseline is null."""
    return F.aggregate(
        F.zip_with(shares, baseline_shares, psi_term),
        F.lit(0.0),
        lambda acc, term: acc + term,
    )
