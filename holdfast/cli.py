"""Command-line interface: `holdfast <job> <settings.json>`.

If a job raises `PipelineFault`, the CLI prints it to stderr as a single JSON line and exits with status 1.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from holdfast.errors import PipelineFault
from holdfast.plans.calibrate import METHODS, fit_calibrator
from holdfast.plans.chain import run_chain, run_table_chain
from holdfast.plans.features import build_training_matrices
from holdfast.plans.gate import enforce_gate, enforce_reproduction, retrain_and_compare
from holdfast.plans.predict import (
    audit_model_coverage,
    publish_risk_table,
    score_latest_states,
    score_table,
)
from holdfast.plans.preprocess import preprocess_export, preprocess_files
from holdfast.plans.refine import train_and_calibrate, train_and_compare
from holdfast.plans.release import promote_runs
from holdfast.plans.serve import answer_requests
from holdfast.plans.train import train_and_publish
from holdfast.plans.tune import search_parameters
from holdfast.plans.upsert import merge_account_updates, merge_risk_updates
from holdfast.plans.verify import audit_files, verify_files
from holdfast.queries.catalog import QUERIES
from holdfast.session import build_session
from holdfast.settings import Settings, load_settings
from holdfast.sources.storage import write_table
from holdfast.sources.tables import read_table
from holdfast.streaming.ingest import FileIngest, FirstAccountArrivals
from holdfast.streaming.monitoring import (
    BandCounts,
    HighRiskAlerts,
    LatestRisk,
    WeeklyScoreDrift,
)
from holdfast.streaming.scoring import CustomerScoring, RequestScoring

STREAMS = {
    job.name: job
    for job in (
        FileIngest,
        FirstAccountArrivals,
        RequestScoring,
        CustomerScoring,
        LatestRisk,
        BandCounts,
        HighRiskAlerts,
        WeeklyScoreDrift,
    )
}


def _write_feature_matrices(spark: SparkSession, settings: Settings) -> None:
    write_table(
        build_training_matrices(spark, settings),
        settings.output("feature_matrices.parquet"),
    )


def _run_quality_gate(
    spark: SparkSession, settings: Settings, run_id: int | None, reports_dir: str | None
) -> None:
    enforce_gate(
        read_table(spark, reports_dir or settings.output_dir, "model_reports"),
        settings.gate,
        run_id,
    )


def _check_reproducibility(spark: SparkSession, settings: Settings) -> None:
    enforce_reproduction(retrain_and_compare(spark, settings))


def _run_stream(
    spark: SparkSession, settings: Settings, name: str, **options: int | str | None
) -> None:
    STREAMS[name](spark, settings).run(**options)


def _run_query(spark: SparkSession, settings: Settings, name: str) -> None:
    query = QUERIES[name]
    options = (
        {"settings": settings}
        if "settings" in inspect.signature(query).parameters
        else {}
    )
    write_table(
        query(spark, settings.input_dir, **options),
        settings.output("queries", f"{name}.parquet"),
    )


# Job name -> (function, help text). Each function takes the Spark session, the settings and its CLI options.
JOBS: dict[str, tuple[Callable[..., object], str]] = {
    "run": (
        run_chain,
        "verify and clean the landed files, train and predict; resumes after a stop",
    ),
    "run-table": (run_table_chain, "clean the account export, train and predict"),
    "verify": (verify_files, "check the landed files against their pinned digests"),
    "audit-files": (
        audit_files,
        "record absent files, missing columns and unknown labels",
    ),
    "preprocess": (preprocess_export, "build the clean table from the account export"),
    "preprocess-files": (
        preprocess_files,
        "build the clean table from the landed CSV files",
    ),
    "features": (
        _write_feature_matrices,
        "store both feature views of every trainable segment",
    ),
    "train": (
        train_and_publish,
        "fit, test and publish one model per segment and view",
    ),
    "train-calibrated": (
        train_and_calibrate,
        "train, calibrate on the val split and publish calibrated risks",
    ),
    "train-compared": (
        train_and_compare,
        "train with tuned parameters, and measure their gain over the defaults",
    ),
    "tune": (search_parameters, "search one model's boosting parameters"),
    "calibrate": (fit_calibrator, "fit a calibration of the score per run and segment"),
    "gate": (
        _run_quality_gate,
        "fail if a run's metrics are too low or have moved from its baseline",
    ),
    "promote": (promote_runs, "put the latest run that passes the gate into service"),
    "reproduce": (
        _check_reproducibility,
        "train again, and fail unless the committed metrics reproduce",
    ),
    "predict": (
        publish_risk_table,
        "score the clean accounts and replace the risk table",
    ),
    "score-table": (
        score_table,
        "score every row of an account table, labelled or not",
    ),
    "audit-models": (
        audit_model_coverage,
        "list whom each folder of deployed models cannot score",
    ),
    "score-updates": (
        score_latest_states,
        "score each customer's latest state in the change feed",
    ),
    "serve": (answer_requests, "answer the JSON scoring requests"),
    "merge-accounts": (
        merge_account_updates,
        "merge the change feed into the current account table",
    ),
    "merge-risks": (
        merge_risk_updates,
        "rescore changed customers into the current risk table",
    ),
    "stream": (
        _run_stream,
        "run a streaming job until it has caught up, or at an interval",
    ),
    "query": (_run_query, "store the result of a ready-made query"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Segment-aware churn scoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    parsers = {
        name: subparsers.add_parser(name, help=text, description=text)
        for name, (_, text) in JOBS.items()
    }
    parsers["stream"].add_argument("name", choices=STREAMS)
    parsers["query"].add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    for job_parser in parsers.values():
        job_parser.add_argument("settings", help="the JSON settings file")
    parsers["verify"].add_argument("--fail-on-mismatch", action="store_true")
    parsers["calibrate"].add_argument("--method", choices=METHODS, default="isotonic")
    parsers["calibrate"].add_argument(
        "--scores-dir",
        help="the folder that holds holdout_scores; by default output_dir",
    )
    for name in ("predict", "score-table"):
        parsers[name].add_argument(
            "--calibration", choices=METHODS, help="also apply this stored calibrator"
        )
    parsers["gate"].add_argument("--run-id", type=int, help="by default the latest run")
    for name in ("gate", "promote"):
        parsers[name].add_argument(
            "--reports-dir",
            help="the folder that holds model_reports; by default output_dir",
        )
    parsers["stream"].add_argument("--files-per-batch", type=int)
    parsers["stream"].add_argument("--interval", help="such as '1 minute'")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    job, _ = JOBS[options.pop("job")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    try:
        settings = load_settings(options.pop("settings"))
        job(
            SparkSession.getActiveSession() or build_session(settings.spark_options),
            settings,
            **options,
        )
    except PipelineFault as error:
        print(json.dumps(error.record()), file=sys.stderr)
        return 1
    return 0
