"""Tests for batch job outputs, reports and error handling."""

import math
from dataclasses import replace
from pathlib import Path

import pytest
from holdfast.plans.verify import audit_files, verify_files
from holdfast.plans.workspace import load_scoring_models
from holdfast.queries.files import run_files_to_risk_table
from holdfast.settings import Capacity
from tests.made_up import (
    account,
    csv_text,
    landed,
    make_model_file,
    add_row_numbers,
    make_manifest_rows,
    make_tree,
)
from tests.support import (
    assert_rows,
    deliver,
    raises_fault,
    expected_ranking_metrics,
    read_csv_parts,
    read_json_lines,
)

EXPORT = add_row_numbers(
    [
        account("A", churn="Yes", tenure=0, total_charges=" "),
        account("A", churn="Maybe"),
        account("B", churn="Maybe"),
        account("B"),
        account(None),
    ]
)


def test_capacity_limit_applies_only_to_deployed_folder(spark, settings):
    archived_models = [
        make_model_file(f"old-{i}/casual_profile", make_tree([0.0]))
        for i in range(10_001)
    ]
    deliver(
        settings.input_dir,
        model_files=[
            *archived_models,
            make_model_file("live/casual_profile", make_tree([0, 1], tenure=9.0)),
        ],
    )
    settings = replace(settings, deployed_folder="live")
    assert load_scoring_models(
        spark, replace(settings, capacity=Capacity(max_model_leaves=2))
    ).segments == ["casual"]
    with raises_fault("SYS-302", "max_model_leaves"):
        load_scoring_models(
            spark, replace(settings, capacity=Capacity(max_model_leaves=1))
        )


def test_verification_accepts_only_files_matching_manifest_checksum(spark, settings):
    deliver(
        settings.input_dir,
        landed_files=landed({"ok": "é", "edited": "after", "stray": ""}),
        file_manifest=make_manifest_rows({"ok": "é", "edited": "before", "lost": ""}),
    )
    assert_rows(verify_files(spark, settings).verified().select("file_path"), [("ok",)])
    refetch_urls = {
        row["source_url"] for row in read_csv_parts(settings.output("refetch"))
    }
    assert refetch_urls == {"https://example.org/edited", "https://example.org/lost"}
    errors = {
        record["file_path"]: record
        for record in read_json_lines(settings.output("errors", "unverified_files"))
    }
    assert set(errors) == {"edited", "stray", "lost"}
    assert all(
        entry["sha256"] in errors["edited"]["context"]
        for entry in make_manifest_rows({"1": "before", "2": "after"})
    )
    with raises_fault("SYS-103", "1 files differ"):
        verify_files(spark, settings, fail_on_mismatch=True)


def test_empty_file_in_csv_dir_has_checksum_and_is_not_reported_missing(
    spark, settings, tmp_path
):
    files = {"empty.csv": "", "late/é 1%.csv": "", "full.csv": csv_text([])}
    csv_dir = tmp_path / "drop [1] 100%"
    for name, content in files.items():
        Path(csv_dir, name).parent.mkdir(parents=True, exist_ok=True)
        Path(csv_dir, name).write_bytes(content.encode())
    deliver(settings.input_dir, file_manifest=make_manifest_rows(files))
    settings = replace(settings, csv_dir=str(csv_dir))
    checks = verify_files(spark, settings).checks.select(
        "file_path", "status", "size_bytes"
    )
    assert_rows(checks, [(name, "ok", len(content)) for name, content in files.items()])
    errors = audit_files(spark, settings).select("file_path", "error_code")
    assert_rows(errors, [("empty.csv", "SYS-101"), ("late/é 1%.csv", "SYS-101")])


def test_end_to_end_pipeline_exceeds_auc_threshold_on_sample_data(spark, samples):
    risks = run_files_to_risk_table(spark, str(samples / "sf0.01")).toPandas()
    assert risks.customer_id.is_unique and risks.segment.nunique() == 3
    assert all(
        expected_ranking_metrics(group.churn_risk_score, group.label)[0] > 0.73
        for _, group in risks.groupby("segment")
    )
