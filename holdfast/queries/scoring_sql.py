"""DuckDB reference SQL for the scoring queries."""

from holdfast.queries.defaults_sql import (
    BAND,
    CLEAN_ACCOUNTS,
    CURRENT_STATES,
    MODELS,
    RISK_COLUMNS,
    SEGMENT,
    round_half_even,
    model_inputs,
    model_scores,
    ranking_metrics,
)

_SCORED = f"{CLEAN_ACCOUNTS}, {MODELS}, scored AS (FROM clean LEFT JOIN {model_scores('clean', 'line_no')} USING (line_no))"

MODEL_REGISTRY = rf"""
    WITH {MODELS}
    SELECT file_path,
           CASE WHEN NOT regexp_full_match(file_path, '[^/]*/[^/]*/model\.cb') THEN 'ignored'
                WHEN NOT contains(split_part(file_path, '/', 2), '_') THEN 'bad_name'
                WHEN folder IS NULL THEN 'unreadable' ELSE 'loaded' END AS status,
           folder, segment, feature_view, len(trees)::INT AS n_trees,
           list_sort(list_distinct(flatten([[split.feature FOR split IN tree.splits] FOR tree IN trees]))) AS features
    FROM (SELECT file_path FROM model_files) LEFT JOIN models USING (file_path)"""

PREDICT_RISK_TABLE = f"WITH {_SCORED} SELECT customer_id, segment, {RISK_COLUMNS} FROM scored WHERE n_views > 0"

SCORE_SUPPLIED_TABLE = f"""
    WITH {MODELS},
    routes AS (
        SELECT DISTINCT line_no, segment FROM accounts JOIN segment_bounds
        ON scheme = 'lifecycle' AND tenure BETWEEN min_tenure AND coalesce(max_tenure, tenure)),
    placed AS (FROM (SELECT * EXCLUDE (segment) FROM {model_inputs("accounts")}) LEFT JOIN routes USING (line_no)),
    risks AS (SELECT line_no, segment, {RISK_COLUMNS} FROM {model_scores("placed", "line_no, segment", "candidate")})
    SELECT line_no, segment, if(segment IS NULL, 'no_segment', if(risk_band IS NULL, 'no_model', 'scored')) AS status,
           churn_risk_score, risk_band, recommended_action
    FROM placed LEFT JOIN risks USING (line_no, segment)"""

VIEW_PROBABILITIES = f"""
    WITH {_SCORED}
    SELECT line_no, customer_id, segment, p_activity, p_profile, n_views, score FROM scored WHERE n_views > 0"""

UNSCORED_CUSTOMERS = f"""
    WITH {CLEAN_ACCOUNTS}, {MODELS}
    SELECT folder, line_no, customer_id, tenure, segment, if(segment IS NULL, 'no_segment', 'no_model') AS reason
    FROM (SELECT *, unnest((SELECT list(DISTINCT folder) FROM models)) AS folder FROM clean)
    ANTI JOIN models USING (folder, segment)"""

SCORING_SUMMARY = f"""
    WITH {_SCORED}
    SELECT coalesce(name, 'all') AS segment, count(score) AS n_scored, count(*) - count(score) AS n_unscored,
           count(*) FILTER (score >= 0.7) AS n_high, count(*) FILTER (score >= 0.4 AND score < 0.7) AS n_medium,
           count(*) FILTER (score < 0.4) AS n_low, avg(score) AS mean_score
    FROM (SELECT coalesce(segment, 'none') AS name, score FROM scored) GROUP BY ROLLUP (name)"""

COMPARE_MODEL_FOLDERS = f"""
    WITH {CLEAN_ACCOUNTS}, {MODELS},
    live AS (SELECT line_no, score, {BAND} AS band FROM {model_scores("clean", "line_no")}),
    candidate AS (SELECT line_no, score, {BAND} AS band FROM {model_scores("clean", "line_no", "candidate")})
    SELECT segment, coalesce(live.band, 'unscored') AS live_band,
           coalesce(candidate.band, 'unscored') AS candidate_band, count(*) AS n_accounts,
           avg(abs(live.score - candidate.score)) AS mean_abs_change,
           max(abs(live.score - candidate.score)) AS max_abs_change
    FROM clean LEFT JOIN live USING (line_no) LEFT JOIN candidate USING (line_no)
    WHERE segment IS NOT NULL GROUP BY ALL"""

BACKTEST_STORED_MODELS = f"""
    WITH {_SCORED},
    pooled AS (
        SELECT unnest([segment, 'all']) AS segment, label, {round_half_even("score", 6)} AS score
        FROM scored WHERE n_views > 0)
    SELECT segment, count(*) AS n_accounts, roc_auc, pr_auc, avg((score - label) ^ 2) AS brier
    FROM pooled JOIN {ranking_metrics("pooled", "segment")} USING (segment) GROUP BY ALL"""

UPSERT_RISK_TABLE = f"""
    WITH {CURRENT_STATES}, {MODELS}
    SELECT customer_id, update_id, segment, {RISK_COLUMNS}
    FROM states JOIN {model_scores("states", "customer_id")} USING (customer_id)"""

REMOVED_CUSTOMERS = f"""
    WITH {CURRENT_STATES}, {MODELS}, live AS (FROM models WHERE folder = 'live')
    SELECT customer_id, update_id, segment, if(segment IS NULL, 'no_segment', 'no_model') AS reason
    FROM states ANTI JOIN live USING (segment)
    WHERE customer_id IN (SELECT customer_id FROM kept WHERE {SEGMENT} IN (SELECT segment FROM live))"""
