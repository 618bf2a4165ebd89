"""DuckDB reference SQL for the training run and tuning trial queries."""

from holdfast.queries.defaults_sql import round_half_even


def _weighted_average(metric_col: str) -> str:
    valid_filter = f"FILTER (n_test > 0 AND isfinite({metric_col}))"
    return round_half_even(
        f"sum({metric_col} * n_test) {valid_filter} / sum(n_test) {valid_filter}", 6
    )


METRICS_GATE = """
    WITH pairs AS (SELECT DISTINCT run_id, baseline_run_id FROM model_reports WHERE baseline_run_id IS NOT NULL),
    figures AS (
        SELECT run_id AS source, segment, feature_view, metric, if(isnan(figure), NULL, figure) AS figure
        FROM (SELECT DISTINCT ON (run_id, segment, feature_view) * FROM model_reports
              ORDER BY trained_at DESC, report_id DESC)
        UNPIVOT INCLUDE NULLS (figure FOR metric IN (roc_auc, pr_auc, f1))),
    rated AS (
        SELECT run_id, baseline_run_id, segment, feature_view, metric, fresh.figure AS new_value,
               baseline.figure AS committed_value,
               CASE WHEN new_value IS NULL THEN 'missing'
                    WHEN new_value < CASE metric WHEN 'roc_auc' THEN 0.7 WHEN 'pr_auc' THEN 0.3 ELSE 0.35 END
                        THEN 'below_floor'
                    WHEN committed_value IS NULL THEN 'no_baseline'
                    WHEN abs(new_value - committed_value) > 0.01 THEN 'drifted' ELSE 'pass' END AS verdict
        FROM (FROM pairs JOIN figures ON source = run_id) fresh
        FULL JOIN (FROM pairs JOIN figures ON source = baseline_run_id) baseline
        USING (run_id, baseline_run_id, segment, feature_view, metric))
    SELECT *, bool_and(verdict = 'pass') OVER (PARTITION BY run_id, baseline_run_id) AS run_passed FROM rated"""

PROMOTE_GATED_RUNS = """
    WITH pairs AS (
        SELECT DISTINCT run_id AS run, baseline_run_id AS baseline FROM model_reports WHERE baseline IS NOT NULL),
    unreproduced AS (
        SELECT run FROM (FROM pairs JOIN model_reports ON run_id = run) a
        FULL JOIN (FROM pairs JOIN model_reports ON run_id = baseline) b USING (run, baseline, segment, feature_view)
        WHERE (abs(a.roc_auc - b.roc_auc) <= 0.01 AND abs(a.pr_auc - b.pr_auc) <= 0.01 AND abs(a.f1 - b.f1) <= 0.01)
              IS NOT TRUE),
    runs AS (
        SELECT run_id, max(trained_at) AS trained_at,
               bool_and((roc_auc >= 0.7 AND pr_auc >= 0.3 AND f1 >= 0.35 AND NOT isnan(roc_auc + pr_auc + f1)) IS TRUE)
                   AND run_id NOT IN (FROM unreproduced) AS passed
        FROM model_reports GROUP BY run_id)
    SELECT run_id, trained_at, passed, passing[-1] AS serving_run_id, passing[-2] AS rollback_run_id
    FROM (SELECT *, list(run_id) FILTER (passed) OVER (ORDER BY trained_at, run_id) AS passing FROM runs)"""

WEIGHTED_SUMMARY = f"""
    SELECT run_id, count(*) AS models_trained, sum(greatest(n_test, 0))::BIGINT AS total_test_rows,
           {_weighted_average("roc_auc")} AS roc_auc, {_weighted_average("pr_auc")} AS pr_auc, {_weighted_average("f1")} AS f1
    FROM model_reports GROUP BY run_id"""

TOP_IMPORTANCES = f"""
    SELECT report_id,
           (row_number() OVER (PARTITION BY report_id ORDER BY entry.importance DESC, place DESC))::INT AS feature_rank,
           run_id, segment, feature_view, entry.feature, {round_half_even("entry.importance", 4)} AS importance
    FROM (SELECT *, unnest(importances) AS entry, generate_subscripts(importances, 1) AS place FROM model_reports)
    WHERE isfinite(entry.importance) QUALIFY feature_rank <= 5"""

EARLY_STOP_ROUND = """
    WITH points AS (
        SELECT report_id, len(val_auc) AS recorded, unnest(val_auc) AS auc, generate_subscripts(val_auc, 1) - 1 AS place
        FROM model_reports),
    new_highs AS (
        FROM points WHERE isfinite(auc)
        WINDOW earlier AS (PARTITION BY report_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        QUALIFY (auc > max(auc) OVER earlier) IS NOT FALSE),
    unbeaten AS (
        FROM new_highs QUALIFY (lead(place) OVER (PARTITION BY report_id ORDER BY place) <= place + 50) IS NOT TRUE)
    SELECT DISTINCT ON (report_id) report_id, place::INT AS best_iteration, auc AS best_auc,
           least(recorded, place + 51)::INT AS rounds_run, place + 51 < recorded AS stopped_early
    FROM unbeaten ORDER BY place"""

RUN_LEDGER = f"""
    WITH entries AS (
        SELECT *, unnest(['roc_auc', 'pr_auc', 'f1', 'n_test']) AS metric,
               unnest([roc_auc, pr_auc, f1, n_test]) AS figure
        FROM model_reports)
    SELECT run_id, report_id, metric, segment || '_' || feature_view AS run_name, figure AS metric_value,
           trained_at AS logged_at
    FROM entries WHERE isfinite(figure)
    UNION ALL
    SELECT run_id, NULL, 'mean_' || metric, 'churn-ensemble', {_weighted_average("figure")} AS mean, max(trained_at)
    FROM entries WHERE metric != 'n_test' GROUP BY run_id, metric HAVING mean IS NOT NULL"""

LEDGER_RUNS = """
    SELECT run_id || '/' || report_id AS run_key, run_id::VARCHAR AS parent_key, run_id, report_id,
           segment || '_' || feature_view AS run_name, trained_at AS logged_at
    FROM model_reports
    UNION ALL
    SELECT run_id::VARCHAR, NULL, run_id, NULL, 'churn-ensemble', max(trained_at) FROM model_reports GROUP BY run_id"""

SELECT_BEST_TRIAL = """
    WITH rated AS (
        SELECT *, CASE WHEN len([v FOR v IN [val_precision, val_recall, val_f1] IF v BETWEEN 0 AND 1]) < 3 THEN 'failed'
                       WHEN least(val_precision, val_recall) < 0.5 THEN 'pruned' ELSE 'complete' END AS state
        FROM tuning_trials)
    FROM (SELECT study_id, count(*) FILTER (state = 'failed') AS n_failed,
                 count(*) FILTER (state = 'pruned') AS n_pruned, count(*) FILTER (state = 'complete') AS n_complete
          FROM rated GROUP BY study_id)
    LEFT JOIN (SELECT DISTINCT ON (study_id) study_id, trial_id AS best_trial_id, val_f1, iterations, learning_rate,
                      depth, l2_leaf_reg, random_strength
               FROM rated WHERE state = 'complete' ORDER BY val_f1 DESC, trial_id) USING (study_id)"""
