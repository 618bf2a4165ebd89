"""Tests for row-level column functions, using synthetic edge cases."""

import numpy as np
from pyspark.sql import functions as F

from holdfast.functions.features import (
    avg_monthly_spend,
    encode_label,
    services_subscribed,
)
from holdfast.functions.numbers import parse_number, round_half_even, int_or_null
from holdfast.functions.risk import risk_columns, mean_valid_probability
from holdfast.functions.segments import first_matching_segment, matching_segments
from holdfast.settings import Segment, Segmentation
from tests.made_up import INF, NAN
from tests.support import assert_rows


def check(spark, schema, expression, cases):
    """Assert the expression's result for each case, given as input values followed by the expected value."""
    df = spark.createDataFrame([case[:-1] for case in cases], schema)
    assert_rows(map(tuple, df.select("*", expression).collect()), cases)


def test_parse_number_accepts_only_ascii_decimals_and_infinities(spark):
    valid = {
        "-20.00": -20.0,
        "+75.": 75.0,
        ".5": 0.5,
        "007.10": 7.1,
        "1.2E3": 1200.0,
        "\xa0\t1\u3000\n": 1.0,
    }
    valid |= {"inf": INF, "-Infinity": -INF}
    invalid = [
        None,
        "",
        " ",
        ".",
        "e3",
        "1e",
        "nan",
        "1.0d",
        "45f",
        "0x1F",
        "1,234.50",
        "12 50",
        "１２",
        "ınf",
    ]
    check(
        spark,
        "text STRING",
        parse_number(F.col("text")),
        [*valid.items(), *((text, None) for text in invalid)],
    )


def test_int_or_null_accepts_only_whole_numbers_in_int_range(spark):
    cases = [
        (3.0, 3),
        (-0.0, 0),
        (2.0**31 - 1, 2**31 - 1),
        (2.0**31, None),
        (4.5, None),
        (INF, None),
        (NAN, None),
    ]
    check(spark, "value DOUBLE", int_or_null(F.col("value")), cases)


def test_round_half_even_matches_numpy(spark):
    values = [1.00005, 0.00005, 0.00015, -2.50005, 29.85, INF]
    check(
        spark,
        "value DOUBLE",
        round_half_even(F.col("value"), 4),
        [(value, float(np.round(value, 4))) for value in values],
    )


def test_only_exact_labels_are_encoded(spark):
    cases = [("Yes", 1), ("No", 0), ("yes", None), ("No ", None), (None, None)]
    check(spark, "churn STRING", encode_label(F.col("churn")), cases)


def test_avg_monthly_spend_uses_minimum_tenure_of_one_and_propagates_nulls(spark):
    cases = [
        (0.0, 0, 0.0),
        (50.0, -3, 50.0),
        (100.0, 3, 33.3333),
        (100.0, None, None),
        (None, 3, None),
    ]
    check(
        spark,
        "total DOUBLE, tenure INT",
        avg_monthly_spend(F.col("total"), F.col("tenure")),
        cases,
    )


def test_services_subscribed_excludes_only_declined_services(spark):
    cases = [
        ("Yes", "DSL", 2),
        ("No", "No internet service", 0),
        ("No phone service", None, 1),
        ("no", "", 2),
    ]
    check(
        spark,
        "a STRING, b STRING",
        services_subscribed([F.col("a"), F.col("b")]),
        cases,
    )


def test_mean_ignores_invalid_probabilities(spark):
    cases = [(0.2, 0.6, 0.4), (NAN, 1.0, 1.0), (0.0, 1.1, 0.0), (None, -0.1, None)]
    check(
        spark,
        "a DOUBLE, b DOUBLE",
        mean_valid_probability([F.col("a"), F.col("b")]),
        cases,
    )


def test_risk_bands_apply_inclusive_lower_bounds_to_unrounded_score(spark):
    high = ("high", "priority_retention_outreach")
    medium = ("medium", "targeted_offer")
    low = ("low", "monitor")
    cases = [
        (0.7, (0.7, *high)),
        (0.6999999, (0.7, *medium)),
        (0.4, (0.4, *medium)),
        (0.39, (0.39, *low)),
    ]
    cases += [(NAN, (NAN, *low)), (None, (None, *low))]
    check(spark, "score DOUBLE", F.struct(*risk_columns(F.col("score"))), cases)


def test_segment_bounds_are_inclusive_and_gaps_return_null(spark):
    cases = [
        (0.0, "guest"),
        (4.0, "guest"),
        (5.0, "casual"),
        (24.0, "casual"),
        (25.0, "power_user"),
    ]
    cases += [
        (999.0, "power_user"),
        (4.5, None),
        (-1.0, None),
        (NAN, None),
        (None, None),
    ]
    check(spark, "tenure DOUBLE", first_matching_segment(Segmentation()), cases)


def test_overlapping_segments_all_match_and_first_takes_precedence(spark):
    overlapping = Segmentation((Segment("late", 10), Segment("early", 0, 12)))
    matches = F.struct(
        first_matching_segment(overlapping), matching_segments(overlapping)
    )
    check(
        spark,
        "tenure INT",
        matches,
        [
            (11, ("late", ["late", "early"])),
            (3, ("early", ["early"])),
            (-1, (None, [])),
        ],
    )
    assert overlapping.may_overlap and not Segmentation().may_overlap
