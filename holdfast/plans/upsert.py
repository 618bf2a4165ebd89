"""Incrementally upsert the change feed into the account and risk tables.

Each stored row tracks its source update, and only newer updates are merged. The merge is therefore idempotent:
batches can arrive late, out of order or more than once, and an interrupted job can safely be rerun.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import MISSING_COLUMNS, error_record_columns
from holdfast.functions.columns import alias_columns
from holdfast.functions.risk import RISK_COLUMNS, risk_columns
from holdfast.learning.model import Ensemble
from holdfast.operators.cleaning import with_model_inputs
from holdfast.operators.dedup import (
    UPDATE_ORDER,
    deduplicate_accounts_with_id,
    latest_updates,
)
from holdfast.operators.scoring import scoring_status, with_scores
from holdfast.operators.segmentation import with_segment
from holdfast.plans.workspace import load_scoring_models
from holdfast.schema import ACCOUNT_COLUMNS
from holdfast.session import materialize
from holdfast.settings import Settings
from holdfast.sources.incremental import BatchLog, KeyedTable, append_new_rows
from holdfast.sources.tables import read_table


def _get_export_states(accounts: DataFrame) -> DataFrame:
    """Return each customer's state from the export, with null version columns so that any update supersedes it."""
    null_version_columns = {
        "update_id": F.lit(None).cast("bigint"),
        "changed_at": F.lit(None).cast("timestamp_ntz"),
    }
    return (
        deduplicate_accounts_with_id(accounts)
        .drop("line_no")
        .withColumns(null_version_columns)
    )


def _get_newer_updates(
    updates: DataFrame, target: DataFrame, previous_column: str
) -> DataFrame:
    """Return each customer's latest update if newer than any stored row, with its `previous_column` as `previous`."""
    row_version = F.struct(*UPDATE_ORDER)
    # For a small batch this is a broadcast semi-join, which avoids shuffling the whole target table.
    matched = target.join(
        updates.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    stored = matched.select(
        "customer_id",
        row_version.alias("stored"),
        F.col(previous_column).alias("previous"),
    )
    return (
        latest_updates(updates)
        .join(stored, "customer_id", "left")
        .filter(F.isnull("stored") | (row_version > F.col("stored")))
        .drop("stored", "arrived_at")
    )


def _build_missing_id_records(df: DataFrame, source: str, id_column: str) -> DataFrame:
    return df.filter("customer_id IS NULL").select(
        F.lit(source).alias("source"),
        F.col(id_column).alias("row_id"),
        F.to_json(F.struct("*")).alias("content"),
        *error_record_columns(
            F.lit(MISSING_COLUMNS),
            F.format_string(f"{source} row %d has no customer_id", id_column),
        ),
    )


def merge_account_updates(
    spark: SparkSession, settings: Settings, updates: DataFrame | None = None
) -> DataFrame:
    """Upsert updates (by default the whole feed) into the account table, initialized from the export on first call.

    Returns every customer's current state with recomputed model inputs and an `origin` of `export`, `updated` or
    `inserted`. Rows without a customer ID are quarantined.
    """
    updates = (
        read_table(spark, settings.input_dir, "account_updates")
        if updates is None
        else updates
    )
    table = KeyedTable(spark, settings.output("current_accounts"), ["customer_id"])
    export = (
        None
        if table.next_version()
        else read_table(spark, settings.input_dir, "accounts")
    )

    missing_id_records = _build_missing_id_records(
        updates, "account_updates", "update_id"
    ).distinct()
    if export is not None:
        missing_id_records = missing_id_records.unionByName(
            _build_missing_id_records(export, "accounts", "line_no")
        )
    append_new_rows(
        missing_id_records,
        settings.output("errors", "rows_without_id.parquet"),
        ["source", "row_id"],
    )
    if export is not None:
        table.upsert(
            with_model_inputs(_get_export_states(export)).withColumn(
                "origin", F.lit("export")
            ),
            0,
        )

    origin = F.when(F.col("previous").isin("export", "updated"), "updated").otherwise(
        "inserted"
    )
    newer_updates = with_model_inputs(
        _get_newer_updates(updates, table.read(), "origin")
    )
    changes = materialize(newer_updates.withColumn("origin", origin).drop("previous"))
    if not changes.isEmpty():
        table.upsert(changes, table.next_version())
    return table.read()


def _scoring_digest(ensemble: Ensemble, settings: Settings) -> str:
    """Hash the models and segmentation config, which together determine the score of an account state."""
    models = [
        (key, ensemble.models[key].to_document()) for key in sorted(ensemble.models)
    ]
    return hashlib.sha256(
        json.dumps([models, asdict(settings.segmentation)]).encode()
    ).hexdigest()


def _score_states(
    states: DataFrame, ensemble: Ensemble, settings: Settings, digest: str
) -> DataFrame:
    """Score account states, passing through the `previous` status. Each row keeps its raw `state` for rescoring."""
    state_columns = (*ACCOUNT_COLUMNS, settings.segmentation.column, *UPDATE_ORDER)
    packed = states.withColumn(
        "state",
        F.struct(
            *(name for name in dict.fromkeys(state_columns) if name in states.columns)
        ),
    )
    scored = with_scores(
        with_segment(with_model_inputs(packed), settings.segmentation), ensemble
    )
    metadata_columns = alias_columns(
        {"status": scoring_status(ensemble.segments), "scored_with": digest}
    )
    score_columns = ("segment", *risk_columns(F.col("score")))
    return scored.select(
        "customer_id",
        "update_id",
        *score_columns,
        "changed_at",
        *metadata_columns,
        "state",
        "previous",
    )


def get_removal_log(spark: SparkSession, settings: Settings) -> BatchLog:
    """Return the log of customers removed from the risk table by `merge_risk_updates`, with update ID and reason."""
    return BatchLog(spark, settings.output("removed_customers"))


def merge_risk_updates(
    spark: SparkSession, settings: Settings, updates: DataFrame | None = None
) -> DataFrame:
    """Rescore customers with newer updates and upsert them into the risk table, initialized from the export.

    A customer who can no longer be scored is removed and logged (see `get_removal_log`). A tombstone row remains
    so that a late-arriving older update cannot reinsert the customer. If the models or the segmentation config
    have changed since the last call, all customers are rescored first.
    """
    updates = (
        read_table(spark, settings.input_dir, "account_updates")
        if updates is None
        else updates
    )
    ensemble = load_scoring_models(spark, settings)
    digest = _scoring_digest(ensemble, settings)
    table = KeyedTable(spark, settings.output("current_risk"), ["customer_id"])

    def score_and_write(
        states: DataFrame, write: Callable[[DataFrame, int], None]
    ) -> None:
        changes = materialize(_score_states(states, ensemble, settings, digest))
        version = table.next_version()
        if not changes.isEmpty():
            removed = changes.filter(
                "status != 'scored' AND previous = 'scored'"
            ).withColumnRenamed("status", "reason")
            get_removal_log(spark, settings).put(
                removed.select("customer_id", "update_id", "segment", "reason"), version
            )
            write(changes.drop("previous"), version)

    if table.next_version() == 0:
        export_states = _get_export_states(
            read_table(spark, settings.input_dir, "accounts")
        )
        scored = _score_states(
            export_states.withColumn("previous", F.lit(None)),
            ensemble,
            settings,
            digest,
        )
        table.replace(scored.drop("previous"), 0)
    elif not table.read().filter(F.col("scored_with") != digest).isEmpty():
        score_and_write(
            table.read().selectExpr("state.*", "status AS previous"), table.replace
        )
    score_and_write(_get_newer_updates(updates, table.read(), "status"), table.upsert)
    return (
        table.read()
        .filter("status = 'scored'")
        .select("customer_id", "update_id", "segment", *RISK_COLUMNS)
    )
