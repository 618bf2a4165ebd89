"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re
from types import SimpleNamespace

import pytest

from holdfast.learning.model import Ensemble, ModelKey, TreeModel
from holdfast.operators import joins
from holdfast.operators.files import (
    clean_file_rows,
    verify_checksums,
    validate_files,
    filter_verified_files,
)
from holdfast.operators.serving import responses, validate_requests
from holdfast.queries.catalog import QUERIES
from holdfast.session import (
    CHECKPOINT_SETTING,
    materialize,
    new_run_folder,
    ensure_checkpoint_dir,
)
from holdfast.settings import Cleaning
from holdfast.sources import csv_exports
from holdfast.sources.tables import read_table
from tests.made_up import (
    account,
    csv_text,
    landed,
    make_learnable_accounts,
    make_manifest_rows,
)
from tests.support import (
    assert_rows,
    deliver,
    input_table,
    raises_fault,
    recorded_traffic,
)


@pytest.fixture
def plan_of(spark, awkward, capsys, monkeypatch):
    """Return a function that captures the physical plan of a DataFrame or named query, including checkpointed subplans."""
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    def capture_plan(query):
        (QUERIES[query](spark, awkward) if isinstance(query, str) else query).explain()
        return capsys.readouterr().out

    monkeypatch.setattr(dataframe_class, "checkpoint", explain_and_checkpoint)
    return capture_plan


@pytest.mark.parametrize(
    "name",
    [
        "invalid_labels",
        "segment_migration",
        "revenue_at_risk",
        "band_migration",
        "rank_customers",
    ],
)
def test_customers_are_deduplicated_map_side_before_shuffle(plan_of, name):
    assert re.search(
        r"Exchange hashpartitioning\(customer_id.*\n.*WindowGroupLimit .*Partial",
        plan_of(name),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert (
        "ReadSchema: struct<line_no:bigint,customer_id:string,tenure:int,churn:string>"
        in plan_of("segment_profile")
    )
    assert "GreaterThanOrEqual(probability,0.0)" in plan_of("reliability_table")


@pytest.mark.parametrize(
    "name", ["segment_range_join", "assign_first_segment", "view_probabilities"]
)
def test_segmentation_and_scoring_add_no_join_or_shuffle_beyond_deduplication(
    plan_of, name
):
    plan = plan_of(name)
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "name",
    ["coerce_total_charges", "top_importances", "early_stop_round", "model_registry"],
)
def test_row_level_queries_run_in_jvm_without_shuffle(plan_of, name):
    assert not re.search("Exchange|Python", plan_of(name))


@pytest.mark.parametrize(
    "name", ["scoring_summary", "compare_model_folders", "backtest_stored_models"]
)
def test_all_models_are_applied_in_single_python_udf_pass(plan_of, name):
    assert plan_of(name).count("EvalPython") == 1


def test_requests_are_scored_in_single_python_udf_pass_without_shuffle_or_explode(
    spark, awkward, plan_of
):
    ensemble = Ensemble({ModelKey("guest", "profile"): TreeModel(0.0, ())})
    responses_df = responses(
        validate_requests(
            read_table(spark, awkward, "scoring_requests"), ensemble.segments
        ),
        ensemble,
    )
    plan = plan_of(responses_df)
    assert plan.count("EvalPython") == 1 and not re.search("Exchange|Generate", plan)
    assert {
        score for response in responses_df.collect() for score in response.risk_scores
    } == {0.5}


def test_lookup_table_is_broadcast_only_within_size_limit(spark, plan_of, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 500)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts, small_lookup, large_lookup = map(session.range, (1000, 10, 100))
    assert "BroadcastHashJoin" in plan_of(
        facts.join(joins.broadcast_if_small(small_lookup), "id")
    )
    assert "Broadcast" not in plan_of(
        facts.join(joins.broadcast_if_small(large_lookup), "id")
    )
    assert "BroadcastHashJoin" in plan_of(
        joins.lookup_join(facts, small_lookup, ["id"], "left")
    )
    assert re.search(
        r"SortMergeJoin \[id#\w+, _salt",
        plan_of(joins.lookup_join(facts, large_lookup, ["id"], "left")),
    )


def test_small_files_shuffle_once_and_large_file_handling_returns_same_rows(
    spark, tmp_path, monkeypatch
):
    contents = {
        "a.csv": csv_text(make_learnable_accounts(300)),
        "b.csv": csv_text([account("B", churn="?")]),
    }
    files = input_table(spark, "landed_files", landed(contents))
    with recorded_traffic(spark) as metrics:
        cleaned = materialize(
            clean_file_rows(
                validate_files(files, Cleaning(), str(tmp_path / "short")).rows
            )
        )
    assert [n_rows for n_rows in metrics.shuffled if n_rows > 5] == [300]

    monkeypatch.setattr(csv_exports, "LONG_FILE_BYTES", 1000)
    assert_rows(
        clean_file_rows(validate_files(files, Cleaning(), str(tmp_path / "long")).rows),
        cleaned,
    )


def test_large_manifest_does_not_shuffle_file_contents(
    spark, tmp_path, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 500)
    session = spark.newSession()
    contents = {f"{i}.csv": str(i) for i in range(50)}
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    deliver(
        tmp_path,
        landed_files=landed(contents | {"0.csv": "edited"}),
        file_manifest=make_manifest_rows(contents),
    )
    files, manifest = (
        read_table(session, str(tmp_path), name)
        for name in ("landed_files", "file_manifest")
    )
    verified = filter_verified_files(files, verify_checksums(files, manifest))
    assert (
        "Exchange hashpartitioning"
        not in plan_of(verified).rpartition("== Physical Plan ==")[2]
    )
    assert_rows(verified.select("content"), [(str(i),) for i in range(1, 50)])


def test_runs_and_checkpoints_use_configured_directory(spark):
    configured_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert new_run_folder(spark).startswith(configured_dir)
    assert configured_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with raises_fault("SYS-202", CHECKPOINT_SETTING):
        ensure_checkpoint_dir(cluster_session)
