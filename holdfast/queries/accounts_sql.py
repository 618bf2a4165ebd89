"""DuckDB SQL reference implementations of the account queries."""

from holdfast.queries.defaults_sql import (
    CLEAN_ACCOUNTS,
    CURRENT_STATES,
    DEDUPED_ACCOUNTS,
    SERVICES,
    parse_amount,
)

_AMOUNT = parse_amount("total_charges")

PREPROCESS_ACCOUNTS = f"WITH {CLEAN_ACCOUNTS} SELECT * EXCLUDE (segment, label) REPLACE (label AS churn) FROM clean"

INVALID_LABELS = f"""
    WITH {DEDUPED_ACCOUNTS}
    SELECT churn, count(*) AS n_rows, min(line_no) AS first_line_no, 'SYS-102' AS error_code
    FROM kept WHERE churn IS NULL OR churn NOT IN ('Yes', 'No') GROUP BY churn"""

BAD_LABEL_RECORDS = f"""
    WITH {DEDUPED_ACCOUNTS}
    SELECT line_no, customer_id, churn, 'SYS-102' AS error_code, 'SchemaValidationFault' AS error_type,
           'Schema mapping violation detected' AS message,
           'line ' || line_no || ' has ' || coalesce('the label "' || churn || '"', 'no label') AS context
    FROM kept WHERE churn IS NULL OR churn NOT IN ('Yes', 'No')"""

COERCE_TOTAL_CHARGES = rf"""
    SELECT line_no, coalesce(parsed, 0) AS total_charges,
           CASE WHEN parsed IS NOT NULL THEN 'parsed'
                WHEN regexp_matches(text, '[^\t-\r\x{{85}}\pZ]') THEN 'unreadable' ELSE 'blank' END AS status
    FROM (SELECT line_no, total_charges AS text, {_AMOUNT} AS parsed FROM accounts)"""

DUPLICATE_ACCOUNTS = f"""
    WITH {DEDUPED_ACCOUNTS},
    ids AS (
        SELECT count(*) AS n_rows, min(line_no) AS line_no,
               count(DISTINCT row(*COLUMNS(* EXCLUDE line_no))) AS n_versions,
               count(DISTINCT churn) FILTER (churn IN ('Yes', 'No')) = 2 AS label_conflict
        FROM accounts GROUP BY customer_id)
    SELECT customer_id, n_rows, line_no AS kept_line_no, churn AS kept_churn, n_versions, label_conflict
    FROM ids JOIN kept USING (line_no) WHERE n_rows > 1"""

CLEANING_REPORT = f"""
    WITH {CLEAN_ACCOUNTS}
    SELECT count(*) AS rows_read, count(*) - count({_AMOUNT}) AS charges_imputed,
           count(*) - (SELECT count(*) FROM kept) AS duplicates_dropped,
           (SELECT count(*) FROM kept) - (SELECT count(*) FROM clean) AS labels_rejected,
           (SELECT count(*) FROM clean) AS rows_written, (SELECT avg(label) FROM clean) AS positive_rate
    FROM accounts"""

ACCOUNT_QUALITY_FAULTS = f"""
    WITH {DEDUPED_ACCOUNTS},
    checked AS (
        SELECT line_no,
               unnest([if(customer_id IS NULL, 'no_id', NULL),
                       if(tenure >= 0, NULL, 'bad_tenure'),
                       if(isfinite(monthly_charges) AND monthly_charges >= 0, NULL, 'bad_monthly_charges'),
                       if(tenure > 0 AND {_AMOUNT} IS NULL, 'billed_without_amount', NULL),
                       if({_AMOUNT} < 0, 'negative_total', NULL),
                       if(list_count([{SERVICES}]) < 9, 'null_service', NULL)]) AS fault,
               customer_id
        FROM kept)
    FROM checked WHERE fault IS NOT NULL"""

UPSERT_ACCOUNT_UPDATES = f"""
    WITH {CURRENT_STATES}
    SELECT customer_id, origin, update_id, tenure, contract, monthly_charges, total_charges, avg_monthly_spend,
           services_subscribed
    FROM states"""
