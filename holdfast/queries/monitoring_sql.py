"""DuckDB SQL reference implementations of the monitoring queries."""

from holdfast.queries.defaults_sql import (
    ACTION,
    BAND,
    CATEGORIES,
    CLEAN_ACCOUNTS,
    CURRENT_SCORINGS,
    CUSTOMER_SCORINGS,
    DEDUPED_ACCOUNTS,
    SCORINGS,
    SEGMENT,
    ROUNDED_SCORE,
    psi_term,
)

_MONTHLY_BANDS = f"""{CUSTOMER_SCORINGS},
    monthly AS (
        SELECT DISTINCT ON (customer_id, month_start) *, {BAND} AS risk_band FROM customer_scorings
        ORDER BY scored_at DESC, score_id DESC)"""

BAND_LOGGED_SCORES = f"""
    WITH {SCORINGS}
    SELECT score_id, customer_id, segment, len(usable)::INT AS n_views, {ROUNDED_SCORE},
           (score >= 0.5)::INT AS predicted_label, {BAND} AS risk_band, {ACTION} AS recommended_action
    FROM scorings"""

RANK_CUSTOMERS = f"""
    WITH {CURRENT_SCORINGS}
    SELECT *, row_number() OVER (ORDER BY churn_risk_score DESC, customer_id) AS overall_rank,
           row_number() OVER (PARTITION BY segment ORDER BY churn_risk_score DESC, customer_id) AS segment_rank
    FROM (SELECT customer_id, segment, {ROUNDED_SCORE} FROM current_scorings)"""

RETENTION_SHORTLIST = f"""
    WITH {CURRENT_SCORINGS}, {DEDUPED_ACCOUNTS},
    at_risk AS (
        SELECT segment, customer_id, {ROUNDED_SCORE}
        FROM current_scorings ANTI JOIN (FROM account_updates WHERE churn = 'Yes') USING (customer_id)
        WHERE score >= 0.7)
    SELECT segment,
           (row_number() OVER (PARTITION BY segment ORDER BY churn_risk_score DESC, customer_id))::INT AS call_order,
           customer_id, churn_risk_score, contract, monthly_charges
    FROM at_risk LEFT JOIN kept USING (customer_id) QUALIFY call_order <= 25"""

REVENUE_AT_RISK = f"""
    WITH {CURRENT_SCORINGS}, {DEDUPED_ACCOUNTS}
    SELECT segment, risk_band, count(*) AS n_customers, count(price) AS n_priced,
           coalesce(sum(price), 0) AS monthly_charges
    FROM (SELECT segment, {BAND} AS risk_band, if(isfinite(monthly_charges), monthly_charges, NULL) AS price
          FROM current_scorings LEFT JOIN kept USING (customer_id))
    GROUP BY ROLLUP (segment, risk_band)"""

BAND_OUTCOMES = f"""
    WITH {_MONTHLY_BANDS}
    SELECT month_start, segment, risk_band, count(*) AS n_customers,
           count(*) FILTER (changed_at <= scored_at + INTERVAL 60 DAY) AS n_left, n_left / n_customers AS left_rate
    FROM monthly ASOF LEFT JOIN (FROM account_updates WHERE churn = 'Yes') leaver
    ON leaver.customer_id = monthly.customer_id AND scored_at < changed_at
    GROUP BY month_start, segment, risk_band"""

BAND_MIGRATION = f"""
    WITH {_MONTHLY_BANDS},
    moves AS (
        SELECT now.month_start, coalesce(before.risk_band, 'none') AS from_band, now.risk_band AS to_band,
               count(*) AS n_customers
        FROM monthly now LEFT JOIN monthly before
        ON before.customer_id = now.customer_id AND before.month_start + INTERVAL 1 MONTH = now.month_start
        GROUP BY ALL)
    SELECT *, n_customers / sum(n_customers) OVER (PARTITION BY month_start, from_band) AS from_share FROM moves"""

AUDIT_SCORE_ROUTING = f"""
    WITH {SCORINGS}, {DEDUPED_ACCOUNTS},
    changes AS (SELECT DISTINCT ON (customer_id, changed_at) * FROM account_updates ORDER BY update_id DESC),
    audited AS (
        SELECT score_id, scorings.customer_id, segment, update_id, line_no,
               if(update_id IS NULL, kept.tenure, changes.tenure) AS tenure
        FROM scorings
        ASOF LEFT JOIN changes ON changes.customer_id = scorings.customer_id AND scored_at >= changed_at
        LEFT JOIN kept ON kept.customer_id = scorings.customer_id
        WHERE scorings.customer_id IS NOT NULL)
    SELECT score_id, customer_id, segment, update_id, tenure, {SEGMENT} AS expected_segment,
           CASE WHEN update_id IS NULL AND line_no IS NULL THEN 'unknown_customer'
                WHEN expected_segment IS NULL THEN 'no_segment'
                WHEN segment = expected_segment THEN 'ok' ELSE 'misrouted' END AS verdict
    FROM audited"""

SCORE_DRIFT = f"""
    WITH {SCORINGS},
    shares AS (
        SELECT segment, month_start, bucket, count(*) AS n_scores, avg(score) AS mean_score,
               avg((least(floor(10 * score), 9) = bucket)::INT) AS share
        FROM (SELECT *, unnest(range(10)) AS bucket FROM scorings WHERE score IS NOT NULL) GROUP BY ALL)
    SELECT segment, month_start, n_scores, any_value(mean_score) AS mean_score,
           sum({psi_term("share", "first_share")}) AS psi
    FROM (SELECT *, arg_min(share, month_start) OVER (PARTITION BY segment, bucket) AS first_share FROM shares)
    GROUP BY ALL"""

FEATURE_DRIFT = f"""
    WITH {CLEAN_ACCOUNTS},
    arrivals AS (SELECT DISTINCT *, date_trunc('month', changed_at)::DATE AS month_start FROM account_updates),
    bucketed AS (
        SELECT month_start, {CATEGORIES}, senior_citizen::VARCHAR AS senior_citizen,
               floor(tenure / 6)::VARCHAR AS tenure,
               if(isfinite(monthly_charges), floor(monthly_charges / 10) + 0.0, NULL)::VARCHAR AS monthly_charges
        FROM (FROM arrivals UNION ALL BY NAME SELECT * EXCLUDE (total_charges) FROM clean)),
    shares AS (
        SELECT month_start, feature, bucket, count(*) AS n,
               count(*) / sum(count(*)) OVER (PARTITION BY month_start, feature) AS share
        FROM bucketed
        UNPIVOT INCLUDE NULLS (bucket FOR feature IN ({CATEGORIES}, senior_citizen, tenure, monthly_charges))
        GROUP BY month_start, feature, bucket),
    paired AS (
        SELECT month_start, feature, max(n) AS n, max(share) AS share, max(trained_share) AS trained_share
        FROM (FROM shares WHERE month_start IS NOT NULL
              UNION ALL BY NAME
              SELECT unnest((SELECT list(DISTINCT month_start) FROM arrivals)) AS month_start, feature, bucket,
                     share AS trained_share
              FROM shares WHERE shares.month_start IS NULL)
        GROUP BY month_start, feature, bucket)
    SELECT month_start, feature, sum(n)::BIGINT AS n_updates, count(*) - count(trained_share) AS n_new_buckets,
           sum({psi_term("share", "trained_share")}) AS psi
    FROM paired GROUP BY ALL"""

UNSEEN_CATEGORIES = f"""
    WITH {CLEAN_ACCOUNTS},
    arrivals AS (SELECT DISTINCT *, {SEGMENT} AS segment FROM account_updates WHERE tenure >= 0)
    SELECT segment, feature, category, count(*) AS n_updates, count(DISTINCT customer_id) AS n_customers,
           min(changed_at) AS first_changed_at
    FROM (FROM arrivals UNPIVOT (category FOR feature IN ({CATEGORIES})))
    ANTI JOIN (FROM clean UNPIVOT (category FOR feature IN ({CATEGORIES}))) USING (segment, feature, category)
    GROUP BY ALL"""
