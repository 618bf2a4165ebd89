"""Queries that evaluate and calibrate models using holdout predictions from their training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.holdout import (
    MODEL_KEYS,
    decile_gains,
    build_ensemble_predictions,
    ensemble_metrics,
    model_metrics,
    paired_view_errors,
    reliability_bins,
    select_best_thresholds,
    filter_valid_scores,
)
from holdfast.operators.metrics import (
    confusion_curve,
    estimated_ranking_metrics,
    operating_points,
)
from holdfast.operators.splits import leaked_customers
from holdfast.plans.calibrate import (
    calibrate_test_cases,
    compare_calibrators,
    fit_calibrator,
)
from holdfast.queries.defaults import DEFAULTS, create_isolated_settings
from holdfast.sources.tables import read_table


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact confusion matrix, F1, Brier score, ROC-AUC and average precision on the test set."""
    return model_metrics(_read_holdout_scores(spark, data_dir))


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC (within 0.005) and average precision (within 0.01) per model and split from binned scores."""
    metrics_df = estimated_ranking_metrics(
        filter_valid_scores(_read_holdout_scores(spark, data_dir)),
        [*MODEL_KEYS, "split_name"],
    )
    return metrics_df.withColumnRenamed("n", "n_rows")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves on the test set."""
    test_df = filter_valid_scores(_read_holdout_scores(spark, data_dir)).filter(
        "split_name = 'test'"
    )
    return operating_points(confusion_curve(test_df, MODEL_KEYS), MODEL_KEYS)


def evaluate_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics for the ensemble (averaged) score, per run and segment."""
    return ensemble_metrics(
        build_ensemble_predictions(_read_holdout_scores(spark, data_dir), "test")
    )


def view_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two feature views' test errors. Averaging helps when they misclassify different customers."""
    return paired_view_errors(_read_holdout_scores(spark, data_dir))


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect data leakage by finding customers in more than one split or segment of a run."""
    return leaked_customers(_read_holdout_scores(spark, data_dir))


def goal_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a threshold per business goal on the validation set and evaluate it on the test set."""
    return select_best_thresholds(
        build_ensemble_predictions(_read_holdout_scores(spark, data_dir), "val", "test")
    )


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains (the share of churners captured) by risk decile for each segment."""
    return decile_gains(
        build_ensemble_predictions(_read_holdout_scores(spark, data_dir), "test")
    )


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted risk with the observed churn rate per score bin."""
    return reliability_bins(
        build_ensemble_predictions(_read_holdout_scores(spark, data_dir), "test")
    )


def calibrate_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibrator per run and segment and return the saved step functions."""
    return fit_calibrator(
        spark, create_isolated_settings(spark, data_dir, DEFAULTS), "isotonic", data_dir
    )


def calibrate_platt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling per run and segment and return the saved coefficients."""
    return fit_calibrator(
        spark, create_isolated_settings(spark, data_dir, DEFAULTS), "platt", data_dir
    )


def calibrated_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test customer's score and risk band before and after isotonic calibration."""
    return calibrate_test_cases(
        spark, create_isolated_settings(spark, data_dir, DEFAULTS), "isotonic", data_dir
    )


def compare_calibrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test Brier scores before and after each calibration method, to help choose one per segment."""
    return compare_calibrators(
        spark, create_isolated_settings(spark, data_dir, DEFAULTS), data_dir
    )
