"""Tests for validating and serving scoring requests. Bodies are synthetic, and many are deliberately malformed."""

import math
from dataclasses import replace

import pytest

from holdfast.operators.serving import feature_rows, validate_requests
from holdfast.plans.serve import answer_requests
from holdfast.queries.catalog import QUERIES
from holdfast.sources.requests import DUPLICATE_KEYS_SETTING, parse_bodies
from tests.made_up import make_model_file, make_request, make_tree
from tests.support import assert_rows, deliver, input_table, read_json_lines

VALID_REQUEST_BODY = '{"segment": "guest", "features": [{"tenure": 1}]}'


def guest(features):
    return {"segment": "guest", "features": features}


def make_scoring_requests(spark, bodies):
    return input_table(
        spark,
        "scoring_requests",
        [make_request(request_id, body) for request_id, body in enumerate(bodies)],
    )


def test_request_status_reports_first_failed_validation(spark):
    cases = {
        "ok": [
            VALID_REQUEST_BODY,
            f" {VALID_REQUEST_BODY}\n",
            *map(guest, [[{}], [{"x": {"tenure": "1"}}], {"gender": [None], "x": 1}]),
        ],
        "bad_json": [
            None,
            "",
            "[]",
            "null",
            VALID_REQUEST_BODY[:-1],
            f"{VALID_REQUEST_BODY} x",
            f"{VALID_REQUEST_BODY}]",
            f"{VALID_REQUEST_BODY}, 1",
            "{'segment': 1}",
        ],
        "no_segment": [{}, {"segment": None, "features": []}, {"Segment": "guest"}],
        "no_model": [
            {"segment": "Guest"},
            {"segment": ""},
            {"segment": 7},
            {"segment": ["guest"]},
        ],
        "bad_features": [
            *map(
                guest,
                [
                    None,
                    [],
                    {},
                    "[{}]",
                    [1],
                    [{}, None],
                    [[]],
                    {"other": [1]},
                    {"tenure": []},
                    {"tenure": 1},
                ],
            ),
            *(
                guest([{"tenure": 1}, {"tenure": value}])
                for value in ("1", "NaN", True, [1], {})
            ),
            *(guest([{"gender": value}]) for value in (1, False, ["a"], {"tenure": 1})),
            *map(
                guest,
                [
                    {"tenure": [1, 2], "gender": ["a"]},
                    {"tenure": [1, "2"]},
                    {"gender": [["a"]]},
                ],
            ),
        ],
    }
    statuses, bodies = zip(
        *((status, body) for status, group in cases.items() for body in group)
    )
    validated = validate_requests(make_scoring_requests(spark, bodies), ["guest", "7"])
    assert_rows(validated.select("request_id", "status"), enumerate(statuses))


def test_row_and_column_oriented_features_produce_same_uncleaned_rows(spark):
    row_oriented = '{"features": [{"ten\\u0075re": 2.5, "TotalCharges": 1e2}, {"customerID": "é", "tenure": 0}]}'
    column_oriented = {
        "features": {
            "tenure": [2.5, 0],
            "TotalCharges": [100, None],
            "customerID": [None, "é"],
        }
    }
    df = feature_rows(
        parse_bodies(make_scoring_requests(spark, [row_oriented, column_oriented]))
    )
    actual = df.select(
        "row_no",
        "customer_id",
        "tenure",
        "total_charges",
        "avg_monthly_spend",
        "services_subscribed",
    )
    assert_rows(
        actual, [(1, None, 2.5, 100.0, 40.0, 9), (2, "é", 0.0, None, None, 9)] * 2
    )


@pytest.mark.parametrize(
    ("name", "accepted"),
    [
        ("validate_requests", "status = 'ok'"),
        ("parse_requests", "tenure = 1"),
        ("serve_score_requests", "risk_scores = array(0.5D)"),
        ("stream_score_requests", "churn_risk_score = 0.5"),
        ("request_skew", "n_rows = 1"),
    ],
)
def test_duplicate_json_keys_are_accepted_with_default_session_config(
    spark, tmp_path, name, accepted
):
    body = (
        '{"segment": "guest", "features": [{"tenure": 9, "tenure": 1}], "x": 1, "x": 2}'
    )
    deliver(
        tmp_path,
        scoring_requests=[make_request(1, body)],
        model_files=[make_model_file("live/guest_profile")],
        accounts=[],
    )
    session = spark.newSession()
    assert session.conf.get(DUPLICATE_KEYS_SETTING) == "false"
    assert QUERIES[name](session, str(tmp_path)).filter(accepted).count() == 1


def test_serving_writes_responses_in_row_order_and_quarantines_rejected_requests(
    spark, settings
):
    valid_request = make_request(1, guest({"tenure": [9, 1, None]}))
    deliver(
        settings.input_dir,
        model_files=[
            make_model_file(
                "live/guest_activity", make_tree([0.0, math.log(3)], tenure=2.0)
            )
        ],
        scoring_requests=[
            valid_request,
            valid_request,
            make_request(2, VALID_REQUEST_BODY.replace("guest", "casual")),
        ],
    )
    answer_requests(spark, replace(settings, deployed_folder="live"))

    (response,) = read_json_lines(settings.output("responses"))
    assert response == {
        "request_id": 1,
        "segment": "guest",
        "risk_scores": [0.75, 0.5, 0.5],
        "risk_bands": ["high", "medium", "medium"],
        "recommended_actions": [
            "priority_retention_outreach",
            "targeted_offer",
            "targeted_offer",
        ],
    }
    (rejected,) = read_json_lines(settings.output("errors", "refused_requests"))
    assert (rejected["request_id"], rejected["status"]) == (2, "no_model")
    assert "casual" in rejected["body"]
