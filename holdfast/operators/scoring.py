"""Account scoring with per-segment models. An account never falls back to another segment's models."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from holdfast.errors import INVALID_SEGMENT, PipelineFault
from holdfast.functions.columns import explode_variants, alias_columns
from holdfast.functions.risk import (
    BAND_ACTIONS,
    published_score,
    risk_band,
    count_valid_probabilities,
    mean_valid_probability,
)
from holdfast.learning.model import Ensemble
from holdfast.operators.metrics import confusion_curve, curve_metrics
from holdfast.operators.totals import aggregate_with_totals
from holdfast.schema import CATEGORICAL_COLUMNS, FEATURE_VIEWS, NUMERIC_COLUMNS

MODEL_INPUTS = ("customer_id", *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS)
ALL_SEGMENTS = "all"


def has_segment_model(segments: Collection[str]) -> Column:
    """Check whether the row's `segment` is among the `segments` with a model. Returns false for null."""
    segment = F.col("segment")
    return segment.isNotNull() & segment.isin(*sorted(segments))


def scoring_status(segments: Collection[str]) -> Column:
    """Classify each row as `scored`, `no_segment` or `no_model`, given the `segments` with a model."""
    return (
        F.when(has_segment_model(segments), "scored")
        .when(F.isnull("segment"), "no_segment")
        .otherwise("no_model")
    )


def _predict_probability_lists(
    ensemble: Ensemble, batch: pa.RecordBatch
) -> pa.ListArray:
    matrix = ensemble.probabilities(batch)
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def _select_required_inputs(
    ensemble: Ensemble, columns: Mapping[str, Column]
) -> dict[str, Column]:
    """Select `segment` and the columns the ensemble uses, casting numeric columns to double."""
    input_names = sorted(ensemble.features.intersection(MODEL_INPUTS, columns))
    typed_inputs = {
        name: columns[name].cast("double") if name in NUMERIC_COLUMNS else columns[name]
        for name in input_names
    }
    return {"segment": F.col("segment"), **typed_inputs}


def _probabilities_by_view(
    ensemble: Ensemble, probabilities: Column
) -> dict[str, Column]:
    """Map each feature view to its probability from `_predict_probability_lists`, or null if it has no model."""
    null_defaults = dict.fromkeys(FEATURE_VIEWS, F.lit(None).cast("double"))
    return null_defaults | {
        view: F.get(probabilities, index) for index, view in enumerate(ensemble.views)
    }


def with_scores(df: DataFrame, ensemble: Ensemble, prefix: str = "") -> DataFrame:
    """Add `p_<view>` for each feature view, `n_views` and the mean `score`. Scores are null where there is no model.

    `df` must contain `segment` and the model inputs, and may be streaming. All models run in one pass without a
    shuffle, and only the required inputs are serialized to Python. Hundreds of trees would exceed what Catalyst
    can compile, so they are evaluated on Arrow batches.
    """
    inputs = _select_required_inputs(
        ensemble, {name: F.col(name) for name in MODEL_INPUTS if name in df.columns}
    )
    input_names = list(inputs)

    @F.arrow_udf(ArrayType(DoubleType()))
    def predict_probabilities(*columns: pa.Array) -> pa.Array:
        return _predict_probability_lists(
            ensemble, pa.record_batch(list(columns), input_names)
        )

    view_probabilities = _probabilities_by_view(ensemble, F.col("_probabilities"))
    score_cols = {
        **{f"{prefix}p_{view}": view_probabilities[view] for view in FEATURE_VIEWS},
        f"{prefix}n_views": count_valid_probabilities(
            list(view_probabilities.values())
        ),
        f"{prefix}score": mean_valid_probability(list(view_probabilities.values())),
    }
    predictions_df = df.withColumn(
        "_probabilities", predict_probabilities(*inputs.values())
    )
    return predictions_df.withColumns(score_cols).drop("_probabilities")


def with_score_lists(
    df: DataFrame,
    array_col: str,
    get_inputs: Callable[[Column], Mapping[str, Column]],
    ensemble: Ensemble,
) -> DataFrame:
    """Add a `scores` array by scoring `get_inputs(item)` for each item in `array_col`, as `with_scores` would.

    All items use their row's `segment`. The arrays are not exploded, so no regrouping is needed afterwards.
    """

    @F.arrow_udf(ArrayType(ArrayType(DoubleType())))
    def predict_probabilities(inputs: pa.Array) -> pa.Array:
        end_offsets = np.cumsum(inputs.value_lengths().fill_null(0), dtype=np.int32)
        batch = pa.RecordBatch.from_struct_array(inputs.flatten())
        return pa.ListArray.from_arrays(
            np.insert(end_offsets, 0, 0), _predict_probability_lists(ensemble, batch)
        )

    input_structs = F.transform(
        array_col,
        lambda item: F.struct(
            *alias_columns(_select_required_inputs(ensemble, get_inputs(item)))
        ),
    )
    scores = F.transform(
        "scores",
        lambda item: mean_valid_probability(
            list(_probabilities_by_view(ensemble, item).values())
        ),
    )
    return df.withColumn("scores", predict_probabilities(input_structs)).withColumn(
        "scores", scores
    )


def score_as_segment(df: DataFrame, ensemble: Ensemble, segment: str) -> DataFrame:
    """Score all rows with the given segment's models, regardless of tenure. Raises SYS-401 if it has none."""
    if segment not in ensemble.segments:
        raise PipelineFault(
            INVALID_SEGMENT,
            f"there are models for {ensemble.segments}, but none for {segment!r}",
        )
    return with_scores(df.withColumn("segment", F.lit(segment)), ensemble)


def scored_rows(segmented_df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Score and return the rows whose segment has a model."""
    return with_scores(
        segmented_df.where(has_segment_model(ensemble.segments)), ensemble
    )


def unscored_rows(segmented_df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Return the rows that have no segment or no model, with the `reason`."""
    return segmented_df.where(~has_segment_model(ensemble.segments)).withColumn(
        "reason", scoring_status(ensemble.segments)
    )


def unscored_per_folder(
    segmented_df: DataFrame, segments_by_folder: Mapping[str, Collection[str]]
) -> DataFrame:
    """Return one row per model `folder` and account it cannot score, given the segments each folder serves."""
    if not segments_by_folder:
        return segmented_df.selectExpr(
            "*", "string(NULL) AS folder", "string(NULL) AS reason"
        ).where("false")
    statuses = explode_variants(
        {"folder": folder, "reason": scoring_status(segments)}
        for folder, segments in segments_by_folder.items()
    )
    return segmented_df.select("*", statuses).where("reason != 'scored'")


def _band_or_unscored(score: Column) -> Column:
    return F.when(score.isNull(), "unscored").otherwise(risk_band(score))


def score_summary(scored_df: DataFrame) -> DataFrame:
    """Compute scored, unscored and risk band counts and the mean score, per segment (`none` if null) and for `all`."""
    return aggregate_with_totals(
        scored_df.withColumn("band", _band_or_unscored(F.col("score"))).fillna(
            {"segment": "none"}
        ),
        ["segment"],
        F.count("score").alias("n_scored"),
        *(
            F.count_if(F.col("band") == band).alias(f"n_{band}")
            for band in ("unscored", *BAND_ACTIONS)
        ),
        F.avg("score").alias("mean_score"),
    ).fillna({"segment": ALL_SEGMENTS})


def band_changes(
    segmented_df: DataFrame, live: Ensemble, candidate: Ensemble
) -> DataFrame:
    """Count accounts by segment, live band and candidate band, with the mean and maximum absolute score change."""
    scored_df = with_scores(
        with_scores(segmented_df.where("segment IS NOT NULL"), live, "live_"),
        candidate,
        "candidate_",
    )
    bands = (
        _band_or_unscored(F.col(f"{version}_score")).alias(f"{version}_band")
        for version in ("live", "candidate")
    )
    abs_change = F.abs(F.col("live_score") - F.col("candidate_score"))
    return scored_df.groupBy("segment", *bands).agg(
        F.count("*").alias("n_accounts"),
        F.avg(abs_change).alias("mean_abs_change"),
        F.max(abs_change).alias("max_abs_change"),
    )


def with_pooled_segment(df: DataFrame) -> DataFrame:
    """Emit each row twice: once with its own `segment` and once with the segment `all`."""
    return df.withColumn("segment", F.explode(F.array("segment", F.lit(ALL_SEGMENTS))))


def backtest(segmented_df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Evaluate the ensemble's published scores against churn labels, per segment and pooled."""
    scores_df = scored_rows(segmented_df, ensemble).select(
        "segment",
        F.col("churn").alias("label"),
        published_score(F.col("score")).alias("score"),
    )
    metrics_df = curve_metrics(
        confusion_curve(with_pooled_segment(scores_df), ["segment"]), ["segment"]
    )
    return metrics_df.selectExpr(
        "segment", "n AS n_accounts", "roc_auc", "pr_auc", "brier"
    )
