"""Evaluation of the holdout predictions written by training runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import alias_columns
from holdfast.functions.distributions import score_bin
from holdfast.functions.numbers import is_probability, ratio_or_zero, round_half_even
from holdfast.functions.risk import predicts_churn, published_score
from holdfast.operators.metrics import confusion_curve, curve_metrics
from holdfast.operators.ordered import sort_into_partitions, with_running_totals

SEGMENT_KEYS = ("run_tag", "segment")
MODEL_KEYS = (*SEGMENT_KEYS, "feature_view")
REPORTED_METRICS = (
    "positive_rate",
    "precision",
    "recall",
    "f1",
    "brier",
    "roc_auc",
    "pr_auc",
)
METRIC_DECIMALS = 6

# Maps each business goal to the validation metric to maximise and the constraint a threshold must satisfy.
THRESHOLD_OBJECTIVES = {
    "balanced": ("val_f1", "true"),
    "capture_all": ("val_recall", "val_precision >= 0.5"),
    "high_surety": ("val_precision", "val_recall >= 0.5"),
}


def filter_valid_scores(holdout_df: DataFrame) -> DataFrame:
    """Keep rows with a valid probability and a 0/1 label, and rename `probability` to `score`."""
    valid_df = holdout_df.filter(is_probability(F.col("probability"))).filter(
        "label IN (0, 1)"
    )
    return valid_df.withColumnRenamed("probability", "score")


def build_ensemble_predictions(holdout_df: DataFrame, *split_names: str) -> DataFrame:
    """Average the probabilities into one published score per run, segment, split, customer and label.

    Only distinct probabilities are averaged, so duplicate rows do not bias the mean.
    """
    return (
        filter_valid_scores(holdout_df)
        .filter(F.isnotnull("customer_id") & F.col("split_name").isin(*split_names))
        .groupBy(*SEGMENT_KEYS, "split_name", "customer_id", "label")
        .agg(published_score(F.expr("avg(DISTINCT score)")).alias("score"))
    )


def model_metrics(holdout_df: DataFrame) -> DataFrame:
    """Compute each model's confusion counts and rounded metrics on the test split, plus its validation row count."""
    valid_df = filter_valid_scores(holdout_df)
    test_metrics_df = curve_metrics(
        confusion_curve(valid_df.filter("split_name = 'test'"), MODEL_KEYS), MODEL_KEYS
    )
    val_counts_df = (
        valid_df.filter("split_name = 'val'")
        .groupBy(*MODEL_KEYS)
        .agg(F.count("*").alias("n_val"))
    )
    rounded_metrics = (
        round_half_even(F.col(metric), METRIC_DECIMALS).alias(metric)
        for metric in REPORTED_METRICS
    )
    return (
        test_metrics_df.join(val_counts_df, list(MODEL_KEYS), "left")
        .fillna({"n_val": 0})
        .select(
            *MODEL_KEYS,
            "n_val",
            F.col("n").alias("n_test"),
            "tp",
            "fp",
            "fn",
            "tn",
            *rounded_metrics,
        )
    )


def ensemble_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute ensemble metrics per run and segment, with the Brier score of a base-rate baseline."""
    metric_names = ("positive_rate", "mean_score", "roc_auc", "pr_auc", "f1", "brier")
    return curve_metrics(
        confusion_curve(predictions_df, SEGMENT_KEYS), SEGMENT_KEYS
    ).selectExpr(
        *SEGMENT_KEYS,
        "n AS n_test",
        *metric_names,
        "positive_rate * (1 - positive_rate) AS base_rate_brier",
    )


def paired_view_errors(holdout_df: DataFrame) -> DataFrame:
    """Count each view's correct predictions and correlate their probabilities, for test customers with both views."""

    def get_first_for_view(view: str, value: Column) -> Column:
        return F.min_by(
            value, F.when(F.col("feature_view") == view, F.col("holdout_id"))
        )

    score = F.col("score")
    is_correct = predicts_churn(score) == (F.col("label") == 1)
    pairs_df = (
        filter_valid_scores(holdout_df)
        .filter("split_name = 'test' AND customer_id IS NOT NULL")
        .groupBy(*SEGMENT_KEYS, "customer_id")
        .agg(
            *(
                get_first_for_view(view, score).alias(view)
                for view in ("activity", "profile")
            ),
            *(
                get_first_for_view(view, is_correct).alias(f"{view}_right")
                for view in ("activity", "profile")
            ),
        )
        .filter("activity IS NOT NULL AND profile IS NOT NULL")
    )
    activity_correct = F.col("activity_right")
    profile_correct = F.col("profile_right")
    # `corr` would fail the job on a view whose probabilities are constant.
    pearson = F.expr(
        "try_divide(covar_pop(activity, profile), stddev_pop(activity) * stddev_pop(profile))"
    )
    both_have_variance = F.expr(
        "min(activity) < max(activity) AND min(profile) < max(profile)"
    )
    return pairs_df.groupBy(*SEGMENT_KEYS).agg(
        F.count("*").alias("n_pairs"),
        F.count_if(activity_correct & profile_correct).alias("both_right"),
        F.count_if(activity_correct & ~profile_correct).alias("only_activity_right"),
        F.count_if(~activity_correct & profile_correct).alias("only_profile_right"),
        F.count_if(~activity_correct & ~profile_correct).alias("both_wrong"),
        F.when(both_have_variance, pearson).alias("correlation"),
    )


def _evaluate_thresholds(predictions_df: DataFrame) -> DataFrame:
    """Compute validation and test precision, recall and F1 with each validation score as `threshold`, in one pass."""
    count_exprs, metrics = {}, {}
    for split in ("val", "test"):
        predicted_pos, true_pos, actual_pos = (
            f"{split}_{name}" for name in ("flagged", "caught", "caught_total")
        )
        label = F.when(F.col("split_name") == split, F.col("label"))
        count_exprs |= {predicted_pos: F.count(label), true_pos: F.sum(label)}
        metrics[f"{split}_precision"] = ratio_or_zero(
            F.col(true_pos), F.col(predicted_pos)
        )
        metrics[f"{split}_recall"] = ratio_or_zero(F.col(true_pos), F.col(actual_pos))
        metrics[f"{split}_f1"] = ratio_or_zero(
            2 * F.col(true_pos), F.col(predicted_pos) + F.col(actual_pos)
        )
    counts_df = predictions_df.groupBy(
        *SEGMENT_KEYS, F.col("score").alias("threshold")
    ).agg(*alias_columns(count_exprs))
    thresholds_df = counts_df.withColumn("is_candidate", F.col("val_flagged") > 0)
    sorted_df = sort_into_partitions(thresholds_df, *SEGMENT_KEYS, F.desc("threshold"))
    cumulative_df = with_running_totals(
        sorted_df, SEGMENT_KEYS, **{name: F.col(name) for name in count_exprs}
    )
    return cumulative_df.filter("is_candidate").withColumns(metrics)


def select_best_thresholds(predictions_df: DataFrame) -> DataFrame:
    """Select the best validation threshold for each goal in `THRESHOLD_OBJECTIVES` and report its test metrics."""
    threshold_metrics = F.struct(
        "threshold", "val_precision", "val_recall", "test_precision", "test_recall"
    )
    best_per_goal = (
        F.max_by(
            threshold_metrics, F.when(F.expr(constraint), F.struct(metric, "threshold"))
        ).alias(goal)
        for goal, (metric, constraint) in THRESHOLD_OBJECTIVES.items()
    )
    best_df = (
        _evaluate_thresholds(predictions_df).groupBy(*SEGMENT_KEYS).agg(*best_per_goal)
    )
    return best_df.unpivot(
        SEGMENT_KEYS, list(THRESHOLD_OBJECTIVES), "goal", "choice"
    ).select(*SEGMENT_KEYS, "goal", "choice.*")


def decile_gains(predictions_df: DataFrame) -> DataFrame:
    """Compute the churn count, cumulative gain and lift for each segment's score deciles, highest risk first."""
    sorted_df = sort_into_partitions(
        predictions_df, *SEGMENT_KEYS, F.desc("score"), "customer_id", "label"
    )
    deciles_df = (
        with_running_totals(sorted_df, SEGMENT_KEYS, place=F.lit(1))
        .groupBy(
            *SEGMENT_KEYS,
            F.expr("int((10 * place + place_total - 1) DIV place_total)").alias(
                "decile"
            ),
        )
        .agg(
            F.count("*").alias("n_cases"),
            F.sum("label").alias("n_churned"),
            F.min("score").alias("min_score"),
        )
    )
    segment_window = Window.partitionBy(*SEGMENT_KEYS)
    total_churned, total_cases = (
        F.sum(name).over(segment_window) for name in ("n_churned", "n_cases")
    )
    return deciles_df.withColumns(
        {
            "captured": F.try_divide(
                F.sum("n_churned").over(segment_window.orderBy("decile")), total_churned
            ),
            "lift": F.try_divide(
                F.col("n_churned") / F.col("n_cases"), total_churned / total_cases
            ),
        }
    )


def reliability_bins(predictions_df: DataFrame) -> DataFrame:
    """Compute mean score and churn rate in ten equal-width bins, and each group's expected calibration error."""
    bins_df = predictions_df.groupBy(
        *SEGMENT_KEYS, score_bin(F.col("score")).alias("score_bin")
    ).agg(
        F.count("*").alias("n_cases"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("churn_rate"),
    )
    segment_window = Window.partitionBy(*SEGMENT_KEYS)
    weighted_error = F.col("n_cases") * F.abs(F.col("mean_score") - F.col("churn_rate"))
    return bins_df.withColumn(
        "calibration_error",
        F.sum(weighted_error).over(segment_window)
        / F.sum("n_cases").over(segment_window),
    )
