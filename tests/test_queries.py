"""Tests comparing every query expressible in SQL against its DuckDB reference statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from random import Random

import pytest

from holdfast.operators import joins
from holdfast.queries.catalog import QUERIES
from tests.made_up import awkward_tables, add_row_numbers
from tests.support import assert_matches_sql, deliver

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def comparisons(request, spark, samples, awkward):
    """Yield futures for the selected comparisons, run concurrently because one small query leaves most cores idle."""

    def compare(name, tables):
        data_dir = awkward if tables == "awkward" else str(samples / tables)
        return assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, SQL_STATEMENTS[name]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["awkward", "sf0.01"])
def test_query_matches_reference_sql(comparisons, name, tables):
    assert comparisons[name, tables].result() > 0


@pytest.mark.parametrize(
    "name",
    [
        "cleaning_report",
        "segment_coverage",
        "scoring_summary",
        "revenue_at_risk",
        "removed_customers",
    ],
)
def test_reports_keep_fixed_rows_with_no_customers(spark, tmp_path, name):
    deliver(
        tmp_path,
        **awkward_tables() | {"accounts": [], "account_updates": [], "score_log": []},
    )
    assert_matches_sql(
        QUERIES[name](spark, str(tmp_path)), tmp_path, SQL_STATEMENTS[name]
    )


@pytest.mark.parametrize(
    "name", ["stream_ingest_files", "retention_shortlist", "unseen_categories"]
)
def test_results_are_unchanged_with_zero_broadcast_limit(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(QUERIES[name](spark, awkward), awkward, SQL_STATEMENTS[name])


@pytest.mark.parametrize(
    "name",
    [
        "assign_first_segment",
        "segment_range_join",
        "segment_coverage",
        "segment_profile",
    ],
)
def test_query_matches_reference_sql_with_thousands_of_segment_bounds(
    spark, tmp_path, name
):
    rng = Random(1)
    ranges = [
        (low := rng.randint(-9, 1200), low + rng.choice([-1, 0, 3, 64]))
        for _ in range(1998)
    ]
    bounds = [
        {
            "scheme": f"scheme {i % 7}",
            "segment": f"segment {i}",
            "min_tenure": low,
            "max_tenure": high,
        }
        for i, (low, high) in enumerate(
            [*ranges, (-(2**31), 2), (70, None), (2**31 - 1, 2**31 - 1)]
        )
    ]
    deliver(
        tmp_path,
        accounts=awkward_tables()["accounts"],
        segment_bounds=add_row_numbers(bounds, "bound_no"),
    )
    assert (
        assert_matches_sql(
            QUERIES[name](spark, str(tmp_path)), tmp_path, SQL_STATEMENTS[name]
        )
        > 0
    )


def test_empty_segment_bounds_assign_no_customers(spark, tmp_path):
    deliver(tmp_path, accounts=awkward_tables()["accounts"], segment_bounds=[])
    assert QUERIES["assign_first_segment"](spark, str(tmp_path)).isEmpty()
