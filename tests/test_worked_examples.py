"""Tests for analytical queries on small synthetic datasets, checked against hand-calculated results."""

from datetime import date
from math import log

import pytest

from holdfast.queries.catalog import QUERIES
from tests.made_up import NAN, account, moment, add_row_numbers, make_request, update
from tests.support import assert_rows, deliver

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
ABSENT = 0.0001


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(name, **tables):
        deliver(tmp_path, **tables)
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def scorings(*entries):
    rows = [
        {
            "customer_id": customer_id,
            "segment": "guest",
            "scored_at": moment(day),
            "logged_at": moment(day),
            "p_activity": risk,
        }
        for customer_id, day, risk in entries
    ]
    return add_row_numbers(rows, "score_id")


def held_out(*entries):
    columns = ("split_name", "feature_view", "customer_id", "probability", "label")
    return add_row_numbers(
        [
            {"run_tag": "r", "segment": "guest", **dict(zip(columns, row))}
            for row in entries
        ],
        "holdout_id",
    )


def psi(*share_pairs):
    return sum(
        (current - baseline) * log(current / baseline)
        for current, baseline in share_pairs
    )


def test_churn_window_excludes_scoring_time_and_includes_day_sixty(result_of):
    churn_days = {
        "on day 60": 60,
        "a second later": 60 + 1 / 86_400,
        "as it was scored": 0,
    }
    outcomes = result_of(
        "band_outcomes",
        score_log=scorings(
            *((customer_id, 0, 0.9) for customer_id in churn_days), ("stays", 0, 0.1)
        ),
        account_updates=[
            update(i, customer_id, day, churn="Yes")
            for i, (customer_id, day) in enumerate(churn_days.items())
        ],
    )
    assert_rows(
        outcomes,
        [(JANUARY, "guest", "high", 3, 1, 1 / 3), (JANUARY, "guest", "low", 1, 0, 0.0)],
    )


def test_band_migration_has_no_previous_band_after_skipped_month(result_of):
    log_rows = scorings(
        ("A", 0, 0.9), ("A", 60, 0.1), ("B", 0, 0.1), ("B", 30, 0.9), ("B", 31, 0.5)
    )
    expected = [
        (JANUARY, "none", "high", 2, 1.0),
        (FEBRUARY, "high", "medium", 1, 1.0),
        (MARCH, "none", "low", 1, 1.0),
    ]
    assert_rows(result_of("band_migration", score_log=log_rows), expected)


def test_score_drift_uses_minimum_share_for_empty_bucket(result_of):
    drift = result_of(
        "score_drift",
        score_log=scorings(("A", 0, 0.05), ("B", 0, 1.0), ("A", 31, 0.95)),
    )
    assert_rows(
        drift,
        [
            ("guest", JANUARY, 2, 0.525, 0.0),
            ("guest", FEBRUARY, 1, 0.95, psi((ABSENT, 0.5), (1, 0.5))),
        ],
    )


def test_feature_drift_detects_new_category_and_ignores_changes_within_bucket(
    result_of,
):
    drift = result_of(
        "feature_drift",
        accounts=add_row_numbers([account("A", tenure=6), account("B", tenure=11)]),
        account_updates=[
            update(1, "A", 0, tenure=7, contract="Weekly"),
            update(2, "B", 1, tenure=8),
        ],
    )
    expected = [
        (JANUARY, "contract", 2, 1, psi((0.5, ABSENT), (0.5, 1))),
        (JANUARY, "tenure", 2, 0, 0.0),
    ]
    assert_rows(drift.filter("feature IN ('contract', 'tenure')"), expected)


def test_threshold_ties_resolve_to_higher_threshold(result_of):
    # F1 is 2/3 at both 0.9 and 0.3; recall is 1 only at 0.3, where precision is exactly 0.5.
    val_rows = [
        ("val", "activity", f"V{risk}", risk, label)
        for risk, label in [(0.9, 1), (0.7, 0), (0.5, 0), (0.3, 1)]
    ]
    test_rows = [("test", "activity", "T1", 0.9, 0), ("test", "activity", "T2", 0.4, 1)]
    thresholds = result_of(
        "goal_thresholds", holdout_scores=held_out(*val_rows, *test_rows)
    ).drop("run_tag", "segment")
    strict_result = (0.9, 1.0, 0.5, 0.0, 0.0)
    assert_rows(
        thresholds,
        [
            ("balanced", *strict_result),
            ("high_surety", *strict_result),
            ("capture_all", 0.3, 0.5, 1.0, 0.5, 1.0),
        ],
    )


def test_gains_assigns_four_rows_to_four_deciles_and_breaks_ties_by_id(result_of):
    predictions = [("B", 0.8, 1), ("A", 0.8, 0), ("C", 0.6, 1), ("D", 0.2, 0)]
    gains = result_of(
        "gains_by_decile",
        holdout_scores=held_out(*(("test", "activity", *row) for row in predictions)),
    )
    expected = [
        (3, 0, 0.8, 0.0, 0.0),
        (5, 1, 0.8, 0.5, 2.0),
        (8, 1, 0.6, 1.0, 2.0),
        (10, 0, 0.2, 1.0, 0.0),
    ]
    assert_rows(
        gains.select("decile", "n_churned", "min_score", "captured", "lift"), expected
    )


def test_early_stopping_patience_is_exactly_fifty_iterations(result_of):
    curves = [[0.6, *[0.5] * 49, 0.7], [0.6, *[0.5] * 50, 0.7], [NAN, 0.6, 0.6]]
    stop_rounds = result_of(
        "early_stop_round",
        model_reports=add_row_numbers(
            [{"val_auc": curve} for curve in curves], "report_id"
        ),
    )
    assert_rows(
        stop_rounds,
        [(1, 50, 0.7, 51, False), (2, 0, 0.6, 51, True), (3, 1, 0.6, 3, False)],
    )


def test_request_skew_counts_wrong_segments_and_mismatches_with_first_account_record(
    result_of,
):
    rows = [
        {"customerID": "A", "tenure": 3, "MonthlyCharges": 50, "Contract": "no"},
        {"customerID": "B", "tenure": 4.5, "Contract": "No"},
        {"customerID": "stranger", "tenure": 30},
    ]
    skew = result_of(
        "request_skew",
        scoring_requests=[make_request(1, {"segment": "guest", "features": rows})] * 2,
        accounts=add_row_numbers(
            [
                account("A", tenure=3),
                account("A", tenure=9),
                account("B", monthly_charges=None),
            ]
        ),
    )
    assert_rows(skew, [("desk", 3, 2, 2, 1, 0, 1)])


def test_view_agreement_pairs_by_customer_and_predicts_churn_at_threshold(result_of):
    predictions = {
        "A": (0.5, 0.5, 1),
        "B": (0.1, 0.9, 0),
        "C": (0.9, 0.1, 0),
        "D": (0.5, 0.5, 0),
    }
    rows = [
        ("test", view, customer_id, risk, label)
        for customer_id, (*risks, label) in predictions.items()
        for view, risk in zip(("activity", "profile"), risks)
    ]
    agreement = result_of(
        "view_agreement",
        holdout_scores=held_out(*rows, ("test", "activity", "alone", 0.3, 0)),
    )
    assert_rows(agreement, [("r", "guest", 4, 1, 1, 1, 1, -1.0)])


def test_run_failing_quality_gate_is_not_promoted(result_of):
    runs = {
        1: (0.6, None),
        2: (0.8, None),
        3: (0.82, 2),
        4: (0.805, 2),
        5: (0.8, 99),
        6: (NAN, None),
        7: (0.8, 4),
    }
    defaults = {"segment": "guest", "feature_view": "profile", "pr_auc": 0.5, "f1": 0.5}
    reports = [
        {
            **defaults,
            "run_id": run_id,
            "trained_at": moment(run_id),
            "roc_auc": roc_auc,
            "baseline_run_id": baseline,
        }
        for run_id, (roc_auc, baseline) in runs.items()
    ]
    history = result_of(
        "promote_gated_runs", model_reports=add_row_numbers(reports, "report_id")
    ).drop("trained_at")
    expected = [
        (1, False, None, None),
        (2, True, 2, None),
        (3, False, 2, None),
        (4, True, 4, 2),
    ]
    assert_rows(
        history, [*expected, (5, False, 4, 2), (6, False, 4, 2), (7, True, 7, 4)]
    )
