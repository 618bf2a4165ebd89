"""Queries that score accounts with the deployed models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import MISSING_MODEL, SCORING_FAILED, PipelineFault
from holdfast.functions.risk import RISK_COLUMNS
from holdfast.operators.scoring import (
    backtest,
    band_changes,
    score_summary,
    scored_rows,
    unscored_rows,
    with_scores,
)
from holdfast.operators.segment_bounds import parse_schemes
from holdfast.operators.segmentation import with_every_segment
from holdfast.plans.predict import audit_model_coverage, publish_risk_table, score_table
from holdfast.plans.upsert import merge_risk_updates, get_removal_log
from holdfast.plans.workspace import UNSCORED_TABLE
from holdfast.queries.defaults import (
    CANDIDATE,
    DEFAULTS,
    create_isolated_settings,
    get_live_folder,
    load_live_models,
    create_live_settings,
    read_clean,
    read_segmented,
    write_clean_table,
)
from holdfast.settings import Columns, Segment, Segmentation, Settings
from holdfast.sources.model_store import load_ensembles, build_registry
from holdfast.sources.storage import read_committed_table
from holdfast.sources.tables import read_table

_REMOVAL_SCHEMA = "customer_id STRING, update_id BIGINT, segment STRING, reason STRING"
_LINE_RISK_SCHEMA = "line_no BIGINT, churn_risk_score DOUBLE, risk_band STRING, recommended_action STRING"
# Placeholder for a scheme with no bounds: the inverted range matches no accounts.
_NOBODY = Segmentation((Segment("nobody", 1, 0),))


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model file's segment and feature view, or the reason it is skipped on load."""
    return build_registry(read_table(spark, data_dir, "model_files"))


def predict_risk_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish and return the risk table with each scorable customer's score, risk band and recommended action."""
    settings = create_live_settings(spark, data_dir, settings)
    write_clean_table(spark, settings)
    return publish_risk_table(spark, settings).drop("label")


def score_supplied_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every export row with the candidate models, once per matching `lifecycle` segment.

    Labels are ignored and rows are not deduplicated. For unscored rows, `status` gives the reason.
    """
    bounds = (
        read_table(spark, data_dir, "segment_bounds")
        .filter("scheme = 'lifecycle'")
        .collect()
    )
    segmentation = parse_schemes(bounds).get("lifecycle", _NOBODY)
    candidate_settings = replace(
        DEFAULTS,
        deployed_folder=CANDIDATE,
        columns=Columns(id="line_no"),
        segmentation=segmentation,
    )
    settings = create_live_settings(spark, data_dir, candidate_settings)
    accounts = read_table(spark, data_dir, "accounts").drop("churn")
    try:
        scored = score_table(spark, settings, accounts)
        unscored = read_committed_table(
            spark, settings.output(UNSCORED_TABLE), "score the table again"
        )
    except PipelineFault as exc:
        if exc.code not in (MISSING_MODEL, SCORING_FAILED):
            raise
        scored, segmented = spark.createDataFrame(
            [], _LINE_RISK_SCHEMA
        ), with_every_segment(accounts, segmentation)
        unscored = unscored_rows(segmented, load_live_models(spark, data_dir, settings))
    status = F.coalesce("reason", F.lit("scored")).alias("status")
    return scored.unionByName(unscored, allowMissingColumns=True).select(
        "line_no", "segment", status, *RISK_COLUMNS
    )


def view_probabilities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each account's churn probability per feature view and the mean across views."""
    scored = scored_rows(
        read_segmented(spark, data_dir, settings),
        load_live_models(spark, data_dir, settings),
    )
    return scored.select(
        "line_no",
        "customer_id",
        "segment",
        "p_activity",
        "p_profile",
        "n_views",
        "score",
    )


def unscored_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the customers that each model folder cannot score, with the reason."""
    return audit_model_coverage(
        spark,
        create_isolated_settings(spark, data_dir, settings),
        read_clean(spark, data_dir, settings),
    )


def scoring_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return scored, unscored and risk band counts and the mean score, per segment and overall."""
    return score_summary(
        with_scores(
            read_segmented(spark, data_dir, settings),
            load_live_models(spark, data_dir, settings),
        )
    )


def compare_model_folders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize how deploying the candidate models would move customers between risk bands."""
    live_folder = get_live_folder(settings)
    ensembles = load_ensembles(
        read_table(spark, data_dir, "model_files"),
        [live_folder, CANDIDATE],
        settings.capacity,
    )
    return band_changes(
        read_segmented(spark, data_dir, settings),
        ensembles[live_folder],
        ensembles[CANDIDATE],
    )


def backtest_stored_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the live models against the churn labels, per segment and overall."""
    return backtest(
        read_segmented(spark, data_dir, settings),
        load_live_models(spark, data_dir, settings),
    )


def upsert_risk_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rescore the customers in the change feed, upsert them into the risk table and return the updated table."""
    return merge_risk_updates(spark, create_live_settings(spark, data_dir, settings))


def removed_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return customers removed from the risk table because their latest change feed state cannot be scored."""
    settings = create_live_settings(spark, data_dir, settings)
    merge_risk_updates(spark, settings)
    removal_log = get_removal_log(spark, settings)
    return (
        removal_log.read()
        if removal_log.batch_ids()
        else spark.createDataFrame([], _REMOVAL_SCHEMA)
    )
