"""Tests for operators that spread a hot key across tasks, checked against simple reference implementations."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from holdfast.operators.joins import (
    as_of_join,
    null_safe_semi_join,
    null_safe_anti_join,
    salted_join,
)
from holdfast.operators.ordered import (
    sort_into_partitions,
    with_previous_non_null,
    with_row_numbers,
    with_running_totals,
)
from tests.support import assert_rows

N_ROWS = 600


@pytest.fixture(scope="module")
def rows():
    """Return sorted (key, step, value) rows with one hot key whose run of null values is longer than a partition."""
    rng = Random(3)
    keys = sorted(
        rng.choices([None, "a", "hot", "z"], [1, 1, 17, 1], k=N_ROWS),
        key=lambda key: key or "",
    )
    return [
        (key, step, None if 100 < step < 400 else rng.choice([None, 1, 5]))
        for step, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def slices(spark, rows):
    df = spark.createDataFrame(
        Random(4).sample(rows, N_ROWS), "key STRING, step INT, value INT"
    )
    return sort_into_partitions(df, "key", "step")


def test_hot_key_is_spread_evenly_across_partitions(slices):
    sizes = [size for _, size in slices.groupBy("_slice").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 0.3 * N_ROWS


def test_row_numbers_are_consecutive_across_partitions(slices):
    assert_rows(
        with_row_numbers(slices, "place").select("step", "place"),
        ((n, n + 1) for n in range(N_ROWS)),
    )


@pytest.mark.parametrize("keys", [["key"], ["value"], []])
def test_running_totals_accumulate_across_partitions(slices, rows, keys):
    groups = [
        tuple({"key": key, "value": value}[name] for name in keys)
        for key, _, value in rows
    ]
    totals, running_totals = Counter(), []
    for step, group in enumerate(groups):
        totals[group] += step
        running_totals.append(totals[group])
    actual = with_running_totals(slices, keys, steps=F.col("step")).select(
        "step", "steps", "steps_total"
    )
    assert_rows(
        actual,
        (
            (step, running_totals[step], totals[group])
            for step, group in enumerate(groups)
        ),
    )


def test_previous_non_null_carries_across_all_null_partitions(slices, rows):
    last_by_key, expected = {}, []
    for key, step, value in rows:
        expected.append((step, last_by_key.get(key)))
        last_by_key[key] = last_by_key.get(key) if value is None else value
    assert_rows(
        with_previous_non_null(slices, "key", "value", "before").select(
            "step", "before"
        ),
        expected,
    )


def test_as_of_join_matches_latest_state_at_or_before_event_time(spark):
    rng = Random(5)
    events = [
        (rng.choice("hhhab"), rng.randrange(30), event_id) for event_id in range(150)
    ]
    states = [
        (rng.choice("hhac"), rng.randrange(30), state_id) for state_id in range(150)
    ] + [("a", None, 999)]

    def get_latest_state_id(key, event_ts):
        candidates = [
            (-1 if ts is None else ts, state_id)
            for state_key, ts, state_id in states
            if state_key == key
        ]
        return max(
            (state for state in candidates if state[0] <= event_ts),
            default=(None, None),
        )[1]

    dfs = (
        spark.createDataFrame(records, "key STRING, at INT, id INT")
        for records in (events, states)
    )
    joined = as_of_join(*dfs, "key", "at", "id", "id").selectExpr(
        "id", "state.id AS state_id"
    )
    assert_rows(
        joined,
        (
            (event_id, get_latest_state_id(key, event_ts))
            for key, event_ts, event_id in events
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, slices, how):
    facts = slices.select("key", "step")
    lookup = spark.createDataFrame(
        [("hot", 0), ("hot", 1), ("a", 2), ("unused", 3), (None, 4)],
        "key STRING, label INT",
    )
    assert_rows(
        salted_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_null_safe_semi_and_anti_joins_match_null_keys(spark):
    left, right = (
        spark.createDataFrame(zip(keys), "key STRING")
        for keys in (["a", "b", None], ["a", "a", None])
    )
    assert_rows(null_safe_semi_join(left, right, ["key"]), [("a",), (None,)])
    assert_rows(null_safe_anti_join(left, right, ["key"]), [("b",)])
