"""DuckDB reference SQL for the output of the streaming jobs after all available input is processed."""

from holdfast.queries.defaults_sql import (
    BAND,
    CURRENT_SCORINGS,
    CUSTOMER_SCORINGS,
    MODELS,
    RISK_COLUMNS,
    SCORINGS,
    ROUNDED_SCORE,
    parse_amount,
    model_inputs,
    model_scores,
    psi_term,
)
from holdfast.queries.files_sql import VALIDATED_FILES
from holdfast.queries.requests_sql import SCORED_ROWS

STREAM_INGEST_FILES = f"""
    WITH {VALIDATED_FILES},
    rated AS (
        SELECT file_path,
               CASE WHEN sha256(content) IS DISTINCT FROM sha256 THEN 'unverified'
                    WHEN error_code = 'SYS-101' THEN 'missing_columns'
                    WHEN error_code = 'SYS-102' THEN 'bad_label' ELSE 'accepted' END AS status
        FROM landed_files LEFT JOIN file_manifest USING (file_path) LEFT JOIN refused USING (file_path))
    SELECT rated.file_path, status, count(row_no) AS rows_written, count(*) FILTER (churn = 'Yes') AS n_churned,
           count(row_no) - count({parse_amount("total_charges")}) AS n_imputed
    FROM rated LEFT JOIN first_in_file ON first_in_file.file_path = rated.file_path AND status = 'accepted'
    GROUP BY ALL"""

STREAM_FIRST_ACCOUNTS = f"""
    SELECT DISTINCT ON (customer_id) customer_id, update_id, arrived_at, tenure, contract, monthly_charges,
           coalesce({parse_amount("total_charges")}, 0) AS total_charges
    FROM account_updates ORDER BY arrived_at, update_id"""

STREAM_SCORE_REQUESTS = f"WITH {SCORED_ROWS} FROM scored_rows"

STREAM_SCORE_CUSTOMERS = f"""
    WITH {MODELS}, arrivals AS {model_inputs("(SELECT DISTINCT * FROM account_updates)")}
    SELECT update_id, customer_id,
           CASE WHEN segment IS NULL THEN 'no_segment' WHEN risk_band IS NULL THEN 'no_model' ELSE 'scored' END
               AS status,
           segment, churn_risk_score, risk_band, recommended_action
    FROM arrivals LEFT JOIN (SELECT update_id, {RISK_COLUMNS} FROM {model_scores("arrivals", "update_id")}) USING (update_id)"""

STREAM_LATEST_RISK = f"""
    WITH {CURRENT_SCORINGS} SELECT customer_id, score_id, scored_at, segment, {RISK_COLUMNS} FROM current_scorings"""

STREAM_BAND_COUNTS = f"""
    WITH {SCORINGS}
    SELECT scored_at::DATE AS score_date, segment, {BAND} AS risk_band, count(*) AS n_scores,
           count(*) FILTER (logged_at > scored_at + INTERVAL 1 HOUR) AS n_late, avg(score) AS mean_score
    FROM scorings WHERE score IS NOT NULL GROUP BY ALL"""

STREAM_HIGH_RISK_ALERTS = f"""
    WITH {CUSTOMER_SCORINGS}
    SELECT score_id, customer_id, segment, scored_at, {ROUNDED_SCORE},
           lag({BAND}) OVER (PARTITION BY customer_id ORDER BY scored_at, score_id) AS previous_band
    FROM customer_scorings QUALIFY score >= 0.7 AND previous_band IS DISTINCT FROM 'high'"""

STREAM_SCORE_DRIFT = f"""
    WITH {SCORINGS},
    outputs AS (
        SELECT date_trunc('week', scored_at)::DATE AS week_start, segment,
               unnest(['activity', 'profile']) AS feature_view, unnest([p_activity, p_profile]) AS probability
        FROM scorings
        UNION ALL
        SELECT NULL, segment, feature_view, probability FROM holdout_scores WHERE split_name = 'test'),
    shares AS (
        SELECT week_start, segment, feature_view, bucket, count(*) AS n_scores,
               avg((least(floor(10 * probability), 9) = bucket)::INT) AS share
        FROM (SELECT *, unnest(range(10)) AS bucket FROM outputs WHERE probability BETWEEN 0 AND 1) GROUP BY ALL)
    SELECT weekly.week_start, segment, feature_view, weekly.n_scores,
           sum({psi_term("weekly.share", "baseline.share")}) FILTER (baseline.share IS NOT NULL) AS psi
    FROM (FROM shares WHERE week_start IS NOT NULL) weekly
    LEFT JOIN (FROM shares WHERE week_start IS NULL) baseline USING (segment, feature_view, bucket)
    GROUP BY ALL"""
