"""Tests for the CLI, which reads a settings file, returns an exit status and prints a structured error on failure."""

import json
from dataclasses import asdict, replace

import pytest

from holdfast.cli import JOBS, main
from tests.made_up import make_learnable_accounts, moment, add_row_numbers
from tests.support import deliver, read_json


@pytest.fixture
def run(tmp_path, capsys):
    """Provide a function that runs a command with the given settings and returns its error code, or None on success."""

    def run_command(command_line, settings):
        path = tmp_path / "settings.json"
        if settings is not None:
            path.write_text(
                settings if isinstance(settings, str) else json.dumps(asdict(settings))
            )
        exit_code = main([*command_line.split(), str(path)])
        return (
            json.loads(capsys.readouterr().err.splitlines()[-1])["error_code"]
            if exit_code
            else None
        )

    return run_command


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_missing_and_invalid_settings_report_error_codes(run):
    assert run("train", None) == "SYS-201"
    assert run("train", "{") == "SYS-202"


def test_stages_read_upstream_results_from_output_dir(spark, run, settings):
    settings = replace(settings, gate=replace(settings.gate, floors={"roc_auc": 0.5}))
    deliver(settings.input_dir, accounts=make_learnable_accounts(1500))
    assert run("predict", settings) == "SYS-103"
    assert [
        run(job, settings) for job in ("preprocess", "features", "train", "predict")
    ] == [None] * 4
    assert read_json(settings.output("reports", "predict.json"))["scored"] == 1500

    assert [
        run(job, settings)
        for job in ("calibrate --method platt", "predict --calibration platt")
    ] == [None] * 2
    risks = spark.read.parquet(settings.output("risk_table.parquet")).toPandas()
    assert risks.calibrated.mean(skipna=False) == pytest.approx(
        risks.label.mean(), abs=0.04
    )

    assert run("gate", settings) == "SYS-103"
    assert [run(job, settings) for job in ("reproduce", "train", "gate")] == [None] * 3


def test_gate_fails_when_metric_drift_exceeds_tolerance(run, settings):
    base_report = {
        "baseline_run_id": 1,
        "segment": "guest",
        "feature_view": "profile",
        "pr_auc": 0.5,
        "f1": 0.5,
    }
    auc_by_run = {1: 0.8, 2: 0.805, 3: 0.9}
    rows = [
        {**base_report, "run_id": n, "trained_at": moment(n), "roc_auc": auc}
        for n, auc in auc_by_run.items()
    ]
    deliver(settings.output_dir, model_reports=add_row_numbers(rows, "report_id"))
    assert run("gate --run-id 2", settings) is None
    assert run("gate", settings) == "SYS-103"
    assert (
        run("gate", replace(settings, gate=replace(settings.gate, tolerance=0.2)))
        is None
    )


@pytest.mark.parametrize(
    ("line", "output"),
    [
        ("query cleaning_report", "queries/cleaning_report.parquet"),
        (
            "stream latest_risk --files-per-batch 3",
            "streams/latest_risk/risks/snapshots/batch-0000000000",
        ),
        ("score-updates", "update_risks.parquet"),
    ],
)
def test_options_are_passed_to_jobs(spark, run, awkward, settings, line, output):
    settings = replace(settings, input_dir=awkward, deployed_folder="live")
    assert run(line, settings) is None
    assert not spark.read.parquet(settings.output(output)).isEmpty()


def test_verify_fails_on_mismatch_when_flag_is_set(run, awkward, settings):
    assert (
        run("verify --fail-on-mismatch", replace(settings, input_dir=awkward))
        == "SYS-103"
    )
