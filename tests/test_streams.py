"""Tests that each streaming job produces the same final table regardless of row order, batching and restarts."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from holdfast.operators import joins
from holdfast.queries import streams_sql
from holdfast.queries.requests_sql import VALIDATE_REQUESTS
from holdfast.session import PARTITIONS_SETTING
from holdfast.sources.incremental import BatchLog
from holdfast.sources.tables import stream_table
from holdfast.streaming.ingest import FileIngest, FirstAccountArrivals
from holdfast.streaming.job import deduplicate_stream
from holdfast.streaming.monitoring import (
    BandCounts,
    HighRiskAlerts,
    LatestRisk,
    WeeklyScoreDrift,
)
from holdfast.streaming.scoring import CustomerScoring, RequestScoring
from tests.made_up import (
    account,
    awkward_tables,
    csv_text,
    landed,
    moment,
    make_manifest_rows,
)
from tests.support import assert_rows, deliver, recorded_traffic, run_sql

FINAL_TABLE_QUERIES = {
    FileIngest: streams_sql.STREAM_INGEST_FILES,
    FirstAccountArrivals: streams_sql.STREAM_FIRST_ACCOUNTS,
    RequestScoring: streams_sql.STREAM_SCORE_REQUESTS,
    CustomerScoring: streams_sql.STREAM_SCORE_CUSTOMERS,
    LatestRisk: streams_sql.STREAM_LATEST_RISK,
    BandCounts: streams_sql.STREAM_BAND_COUNTS,
    HighRiskAlerts: streams_sql.STREAM_HIGH_RISK_ALERTS,
    WeeklyScoreDrift: streams_sql.STREAM_SCORE_DRIFT,
}


@pytest.mark.parametrize("job", FINAL_TABLE_QUERIES, ids=lambda job: job.name)
def test_failure_between_batch_write_and_commit_causes_no_data_loss_or_duplicates(
    spark, settings, job
):
    class FailingJob(job):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped")

    settings = replace(settings, deployed_folder="live")
    tables = awkward_tables()
    deliver(
        settings.input_dir,
        **{name: rows for name, rows in tables.items() if name != job.source},
    )
    first_batch, second_batch, third_batch = (
        {job.source: tables[job.source][offset::3]} for offset in range(3)
    )

    deliver(settings.input_dir, **first_batch)
    deliver(settings.input_dir, **second_batch)
    with pytest.raises(StreamingQueryException, match="stopped"):
        FailingJob(spark, settings).run(files_per_batch=1)
    deliver(settings.input_dir, **third_batch)
    expected = run_sql(settings.input_dir, FINAL_TABLE_QUERIES[job])
    assert_rows(
        job(spark, settings).run(files_per_batch=1).select(expected.column_names),
        expected,
    )


def test_late_rows_insert_update_and_retract_alerts(spark, settings):
    def ingest_and_get_alerts(*scores):
        defaults = {"customer_id": "A", "segment": "guest", "logged_at": moment(99)}
        rows = [
            {**defaults, "score_id": day, "scored_at": moment(day), "p_activity": risk}
            for day, risk in scores
        ]
        deliver(settings.input_dir, score_log=rows)
        return HighRiskAlerts(spark, settings).run().select("score_id", "previous_band")

    assert_rows(
        ingest_and_get_alerts((10, 0.9), (20, 0.9), (30, 0.1), (40, 0.9)),
        [(10, None), (40, "low")],
    )
    assert_rows(
        ingest_and_get_alerts((5, 0.8), (15, 0.1), (35, 0.5), (50, 0.9)),
        [(5, None), (20, "low"), (40, "medium")],
    )


def test_in_order_batch_does_not_read_history_or_shuffle_other_customers(
    spark, settings, monkeypatch
):
    def make_score_rows(day, customer_numbers):
        defaults = {
            "segment": "guest",
            "scored_at": moment(day),
            "logged_at": moment(day),
            "p_activity": day / 10,
        }
        return [
            {**defaults, "score_id": day * 10_000 + number, "customer_id": f"C{number}"}
            for number in customer_numbers
        ]

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    deliver(settings.input_dir, score_log=make_score_rows(1, range(5000)))
    HighRiskAlerts(session, settings).run()

    monkeypatch.delattr(BatchLog, "before")
    deliver(settings.input_dir, score_log=make_score_rows(9, [7]))
    with recorded_traffic(spark) as metrics:
        assert_rows(
            HighRiskAlerts(session, settings)
            .run()
            .select("customer_id", "previous_band"),
            [("C7", "low")],
        )
    assert 0 < max(metrics.checkpointed) <= 2 and 0 < max(metrics.shuffled) <= 2


def test_redelivered_file_is_ingested_only_once(spark, settings):
    files = {
        "good.csv": csv_text([account("A", churn="Yes")]),
        "bad.csv": csv_text([account("B", churn="?")]),
    }
    deliver(settings.input_dir, file_manifest=make_manifest_rows(files))
    for _ in range(2):
        deliver(settings.input_dir, landed_files=landed(files) * 2)
    job = FileIngest(spark, settings)
    assert_rows(
        job.run(files_per_batch=1),
        [("good.csv", "accepted", 1, 1, 0), ("bad.csv", "bad_label", 0, 0, 0)],
    )
    assert_rows(
        job.clean.read().select("customer_id", "churn", "avg_monthly_spend"),
        [("A", 1, 50.0)],
    )
    assert_rows(
        job.errors.read().select("file_path", "error_code"), [("bad.csv", "SYS-102")]
    )


def test_csv_files_are_ingested_incrementally_from_directory(spark, settings, tmp_path):
    files = {
        "june.csv": csv_text([account("A")]),
        "late/july 1.csv": csv_text([account("A"), account("B")]),
    }
    files["empty.csv"] = ""
    deliver(settings.input_dir, file_manifest=make_manifest_rows(files))
    job = FileIngest(spark, replace(settings, csv_dir=str(tmp_path / "drop")))
    for name, content in files.items():
        path = Path(job.settings.csv_dir, name)
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content.encode())
        job.run()
    expected = [
        ("june.csv", "accepted", 1),
        ("late/july 1.csv", "accepted", 2),
        ("empty.csv", "missing_columns", 0),
    ]
    assert_rows(job.result().select("file_path", "status", "rows_written"), expected)


def test_rejected_requests_are_quarantined_with_reason(spark, awkward, settings):
    job = RequestScoring(
        spark, replace(settings, input_dir=awkward, deployed_folder="live")
    )
    job.run()
    expected = run_sql(
        awkward,
        f"SELECT request_id, status FROM ({VALIDATE_REQUESTS}) WHERE status != 'ok'",
    )
    assert_rows(job.quarantine.read().select("request_id", "status"), expected)


def test_stream_partitions_sets_state_partition_count_and_preserves_session_config(
    spark, awkward, settings
):
    original_partitions = spark.conf.get(PARTITIONS_SETTING)
    job = BandCounts(spark, replace(settings, input_dir=awkward, stream_partitions=2))
    job.run()
    assert len(list(Path(job.path("checkpoint"), "state", "0").glob("[0-9]*"))) == 2
    assert spark.conf.get(PARTITIONS_SETTING) == original_partitions


def test_duplicates_within_batch_are_dropped_before_state_store(spark, settings):
    deliver(settings.input_dir, score_log=[{"score_id": 1}] * 5000 + [{"score_id": 2}])
    deduplicated = deduplicate_stream(
        stream_table(spark, settings.input_dir, "score_log"), "score_id"
    )
    query = deduplicated.writeStream.trigger(availableNow=True).start(
        format="noop", checkpointLocation=settings.output_dir
    )
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numRowsUpdated,
        state_operator.customMetrics["numDroppedDuplicateRows"],
    ) == (2, 0)
