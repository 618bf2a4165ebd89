"""Tests for isotonic and Platt calibration against their mathematical definitions."""

from bisect import bisect_right
from fractions import Fraction
from itertools import groupby

import numpy as np
import pytest
from holdfast.queries.evaluation import (
    calibrate_isotonic,
    calibrate_platt,
    calibrated_test_scores,
    compare_calibrations,
)
from holdfast.queries.evaluation_sql import ENSEMBLE_SCORES
from tests.support import assert_rows, run_sql

CASE_SCHEMA = "run_tag STRING, segment STRING, score DOUBLE, label INT"


def cases_by_group(data_dir, split_name):
    cases = run_sql(
        data_dir, f"WITH {ENSEMBLE_SCORES} FROM cases WHERE split_name = '{split_name}'"
    ).to_pandas()
    return dict(iter(cases.groupby(["run_tag", "segment"])))


def isotonic_fit(cases):
    """Compute the isotonic fit at each score by the min-max formula: max over starts of the min mean over ends."""
    counts = cases.groupby("score").label.agg(["sum", "count"])
    cum_churned, cum_total = (
        [0, *counts[column].cumsum()] for column in ("sum", "count")
    )

    def interval_mean(start, end):
        return Fraction(
            cum_churned[end + 1] - cum_churned[start],
            cum_total[end + 1] - cum_total[start],
        )

    return {
        score: max(
            min(interval_mean(start, end) for end in range(i, len(counts)))
            for start in range(i + 1)
        )
        for i, score in enumerate(counts.index)
    }


def step_value(fit, score):
    scores = list(fit)
    return float(fit[scores[max(bisect_right(scores, score) - 1, 0)]])


def band(score):
    return (
        None
        if score is None
        else "high" if score >= 0.7 else "medium" if score >= 0.4 else "low"
    )


def logistic(fit, scores):
    return 1 / (1 + np.exp(-(fit.slope * scores + fit.intercept)))


def assert_platt_optimum(fit, scores, labels):
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2)
    )
    probs = logistic(fit, scores)
    assert [
        np.mean(probs - targets),
        np.mean((probs - targets) * scores),
    ] == pytest.approx([0, 0], abs=1e-9)
    assert fit.loss == pytest.approx(
        -np.mean(targets * np.log(probs) + (1 - targets) * np.log(1 - probs))
    )


@pytest.fixture(scope="module")
def fits(awkward):
    return {
        group: isotonic_fit(cases)
        for group, cases in cases_by_group(awkward, "val").items()
    }


@pytest.fixture(scope="module")
def curves(spark, awkward):
    return {row[:2]: row for row in calibrate_platt(spark, awkward).collect()}


def test_isotonic_steps_match_constant_intervals_of_reference_fit(spark, awkward, fits):
    expected = []
    for group, cases in cases_by_group(awkward, "val").items():
        for step_no, (value, scores) in enumerate(
            groupby(fits[group], fits[group].get), 1
        ):
            step = cases[cases.score.isin(list(scores))]
            counts = (len(step), step.label.sum())
            expected.append(
                (
                    *group,
                    step_no,
                    step.score.min(),
                    step.score.max(),
                    *counts,
                    float(value),
                )
            )
    assert_rows(calibrate_isotonic(spark, awkward), expected)


def test_calibrated_test_scores_use_step_at_or_below_raw_score(spark, awkward, fits):
    expected = []
    for group, cases in cases_by_group(awkward, "test").items():
        for case in cases.itertuples():
            value = step_value(fits[group], case.score) if group in fits else None
            expected.append(
                (
                    *group,
                    case.customer_id,
                    case.label,
                    case.score,
                    value,
                    band(case.score),
                    band(value),
                )
            )
    assert_rows(calibrated_test_scores(spark, awkward), expected)


def test_loss_gradient_is_zero_at_platt_coefficients(awkward, curves):
    groups = cases_by_group(awkward, "val")
    assert set(curves) == set(groups)
    for group, cases in groups.items():
        fit = curves[group]
        assert (fit.n_cases, fit.n_churned) == (len(cases), cases.label.sum())
        if min(cases.label.nunique(), cases.score.nunique()) > 1:
            assert_platt_optimum(fit, cases.score.to_numpy(), cases.label.to_numpy())
        else:
            assert (fit.slope, fit.intercept, fit.loss) == (None, None, None)


def test_compare_calibrations_reports_brier_scores_on_test_split(
    spark, awkward, fits, curves
):
    expected = []
    for group, cases in cases_by_group(awkward, "test").items():
        isotonic_probs = (
            np.array([step_value(fits[group], score) for score in cases.score])
            if group in fits
            else None
        )
        platt_probs = (
            logistic(curves[group], cases.score)
            if group in curves and curves[group].slope is not None
            else None
        )
        predictions = (cases.score, isotonic_probs, platt_probs)
        brier_scores = (
            None if probs is None else ((probs - cases.label) ** 2).mean()
            for probs in predictions
        )
        expected.append((*group, len(cases), *brier_scores))
    assert_rows(compare_calibrations(spark, awkward), expected)
