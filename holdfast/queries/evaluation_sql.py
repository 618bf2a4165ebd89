"""DuckDB SQL reference implementations of the evaluation queries."""

from holdfast.queries.defaults_sql import round_half_even, ranking_metrics

_MODEL = "run_tag, segment, feature_view"
_VALID_SCORES = """usable AS (
    SELECT *, probability AS score FROM holdout_scores WHERE probability BETWEEN 0 AND 1 AND label IN (0, 1))"""
ENSEMBLE_SCORES = f"""{_VALID_SCORES},
    cases AS (
        SELECT run_tag, segment, split_name, customer_id, label, {round_half_even("avg(DISTINCT probability)", 6)} AS score
        FROM usable WHERE customer_id IS NOT NULL GROUP BY ALL),
    test_cases AS (FROM cases WHERE split_name = 'test')"""

EVALUATE_MODELS = f"""
    WITH {_VALID_SCORES},
    tested AS (FROM usable WHERE split_name = 'test'),
    counts AS (
        SELECT {_MODEL}, count(*) AS n_test, avg(label) AS rate, avg((score - label) ^ 2) AS squared_error,
               count(*) FILTER (score >= 0.5 AND label = 1) AS tp, count(*) FILTER (score >= 0.5 AND label = 0) AS fp,
               count(*) FILTER (score < 0.5 AND label = 1) AS fn, count(*) FILTER (score < 0.5 AND label = 0) AS tn
        FROM tested GROUP BY ALL)
    SELECT {_MODEL}, n_val, n_test, tp, fp, fn, tn, {round_half_even("rate", 6)} AS positive_rate,
           {round_half_even("tp / greatest(tp + fp, 1)", 6)} AS precision,
           {round_half_even("tp / greatest(tp + fn, 1)", 6)} AS recall,
           {round_half_even("2 * tp / greatest(2 * tp + fp + fn, 1)", 6)} AS f1, {round_half_even("squared_error", 6)} AS brier,
           {round_half_even("roc_auc", 6)} AS roc_auc, {round_half_even("pr_auc", 6)} AS pr_auc
    FROM counts JOIN {ranking_metrics("tested", _MODEL)} USING ({_MODEL})
    JOIN (SELECT {_MODEL}, count(*) FILTER (split_name = 'val') AS n_val FROM usable GROUP BY ALL) USING ({_MODEL})"""

THRESHOLD_SWEEP = f"""
    WITH {_VALID_SCORES}
    SELECT DISTINCT {_MODEL}, score AS threshold, (sum(label) OVER above)::BIGINT AS tp,
           (sum(1 - label) OVER above)::BIGINT AS fp, avg(label) OVER above AS precision,
           sum(label) OVER above / nullif(sum(label) OVER model, 0) AS recall,
           sum(1 - label) OVER above / nullif(sum(1 - label) OVER model, 0) AS false_positive_rate
    FROM usable WHERE split_name = 'test'
    WINDOW model AS (PARTITION BY {_MODEL}), above AS (PARTITION BY {_MODEL} ORDER BY score DESC)"""

EVALUATE_ENSEMBLE = f"""
    WITH {ENSEMBLE_SCORES}
    SELECT run_tag, segment, count(*) AS n_test, avg(label) AS positive_rate, avg(score) AS mean_score, roc_auc, pr_auc,
           2 * count(*) FILTER (score >= 0.5 AND label = 1)
               / greatest(count(*) FILTER (score >= 0.5) + sum(label), 1) AS f1,
           avg((score - label) ^ 2) AS brier, var_pop(label) AS base_rate_brier
    FROM test_cases JOIN {ranking_metrics("test_cases", "run_tag, segment")} USING (run_tag, segment) GROUP BY ALL"""

VIEW_AGREEMENT = f"""
    WITH {_VALID_SCORES},
    firsts AS (
        SELECT DISTINCT ON ({_MODEL}, customer_id) *, (score >= 0.5) = (label = 1) AS is_right
        FROM usable WHERE split_name = 'test' ORDER BY holdout_id)
    SELECT run_tag, segment, count(*) AS n_pairs, count(*) FILTER (a.is_right AND p.is_right) AS both_right,
           count(*) FILTER (a.is_right > p.is_right) AS only_activity_right,
           count(*) FILTER (a.is_right < p.is_right) AS only_profile_right,
           count(*) FILTER (NOT a.is_right AND NOT p.is_right) AS both_wrong,
           if(least(count(DISTINCT a.score), count(DISTINCT p.score)) > 1, corr(a.score, p.score), NULL) AS correlation
    FROM firsts a JOIN firsts p USING (run_tag, segment, customer_id)
    WHERE a.feature_view = 'activity' AND p.feature_view = 'profile' GROUP BY ALL"""

SPLIT_OVERLAP = """
    SELECT run_tag, customer_id, list_sort(list(DISTINCT split_name)) AS split_names,
           list_sort(list(DISTINCT segment)) AS segments, count(*) AS n_rows
    FROM holdout_scores WHERE customer_id IS NOT NULL
    GROUP BY run_tag, customer_id HAVING count(DISTINCT (split_name, segment)) > 1"""

GOAL_THRESHOLDS = f"""
    WITH {ENSEMBLE_SCORES},
    candidates AS (
        SELECT DISTINCT run_tag, segment, score AS threshold, avg(label) OVER above AS val_precision,
               sum(label) OVER above / greatest(sum(label) OVER whole, 1) AS val_recall,
               2 * sum(label) OVER above / (count(*) OVER above + sum(label) OVER whole) AS val_f1
        FROM cases WHERE split_name = 'val'
        WINDOW whole AS (PARTITION BY run_tag, segment), above AS (PARTITION BY run_tag, segment ORDER BY score DESC)),
    rated AS (
        SELECT *, unnest(['balanced', 'capture_all', 'high_surety']) AS goal,
               unnest([val_f1, if(val_precision >= 0.5, val_recall, NULL), if(val_recall >= 0.5, val_precision, NULL)])
                   AS merit
        FROM candidates),
    chosen AS (
        SELECT DISTINCT ON (run_tag, segment, goal) * FROM rated WHERE merit IS NOT NULL
        ORDER BY merit DESC, threshold DESC),
    applied AS (
        SELECT run_tag, segment, goal, threshold, val_precision, val_recall,
               coalesce(avg(label) FILTER (score >= threshold), 0) AS test_precision,
               coalesce(avg((score >= threshold)::INT) FILTER (label = 1), 0) AS test_recall
        FROM chosen LEFT JOIN test_cases USING (run_tag, segment) GROUP BY ALL)
    FROM (SELECT DISTINCT run_tag, segment, goal FROM rated) LEFT JOIN applied USING (run_tag, segment, goal)"""

GAINS_BY_DECILE = f"""
    WITH {ENSEMBLE_SCORES},
    ranked AS (
        SELECT *, ceil(10 * row_number() OVER riskiest_first / count(*) OVER whole)::INT AS decile,
               sum(label) OVER riskiest_first / nullif(sum(label) OVER whole, 0) AS reached,
               nullif(avg(label) OVER whole, 0) AS base_rate
        FROM test_cases
        WINDOW whole AS (PARTITION BY run_tag, segment),
               riskiest_first AS (PARTITION BY run_tag, segment ORDER BY score DESC, customer_id, label))
    SELECT run_tag, segment, decile, count(*) AS n_cases, sum(label)::BIGINT AS n_churned, min(score) AS min_score,
           max(reached) AS captured, avg(label) / max(base_rate) AS lift
    FROM ranked GROUP BY ALL"""

RELIABILITY_TABLE = f"""
    WITH {ENSEMBLE_SCORES},
    bins AS (
        SELECT run_tag, segment, least(floor(10 * score), 9)::INT AS score_bin, count(*) AS n_cases,
               avg(score) AS mean_score, avg(label) AS churn_rate
        FROM test_cases GROUP BY ALL)
    SELECT *, sum(n_cases * abs(mean_score - churn_rate)) OVER whole / sum(n_cases) OVER whole AS calibration_error
    FROM bins WINDOW whole AS (PARTITION BY run_tag, segment)"""
