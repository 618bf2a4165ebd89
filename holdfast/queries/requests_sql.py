"""DuckDB SQL reference implementations of the request queries."""

from holdfast.queries.defaults_sql import (
    CATEGORIES,
    DECLINED_SERVICE_COUNT,
    DEDUPED_ACCOUNTS,
    MODELS,
    RISK_COLUMNS,
    SEGMENT,
    AVG_MONTHLY_SPEND,
    field_name,
    model_scores,
)

_NUMERIC_COLUMNS = ["senior_citizen", "tenure", "monthly_charges", "total_charges"]
_COLUMNS = [*_NUMERIC_COLUMNS, "customer_id", *CATEGORIES.split(", ")]
_JSON_PATHS = [f"$.{field_name(column)}" for column in _COLUMNS]
_VALUES = ", ".join(
    f"try_cast(cells[{index}] ->> '$' AS {'DOUBLE' if column in _NUMERIC_COLUMNS else 'VARCHAR'}) AS {column}"
    for index, column in enumerate(_COLUMNS, 1)
)

_FEATURE_ROWS = f"""
    bodies AS (
        SELECT DISTINCT request_id, caller, content_type, if(json_valid(body), body, 'null')::JSON AS document
        FROM scoring_requests),
    requests AS (
        SELECT *, document -> '$.features' AS features,
               if(json_type(document, '$.segment') = 'VARCHAR', document ->> '$.segment', NULL) AS segment,
               list_distinct([json_array_length(sent) FOR sent IN json_extract(features, {_JSON_PATHS})]) AS lengths
        FROM bodies),
    untyped AS (
        SELECT request_id, row_no, json_type(item) = 'OBJECT' AS is_row, json_extract(item, {_JSON_PATHS}) AS cells
        FROM (SELECT request_id, unnest(features -> '$[*]') AS item,
                     generate_subscripts(features -> '$[*]', 1) AS row_no
              FROM requests WHERE json_type(features) = 'ARRAY')
        UNION ALL
        SELECT request_id, place + 1, true, [json_extract(sent, place) FOR sent IN json_extract(features, {_JSON_PATHS})]
        FROM (SELECT *, unnest(range(lengths[1]::INT)) AS place
              FROM requests WHERE json_type(features) = 'OBJECT' AND len(lengths) = 1)),
    sent AS (
        SELECT request_id, row_no::INT AS row_no, caller, segment, {_VALUES}
        FROM untyped JOIN requests USING (request_id) WHERE content_type = 'application/json'
        QUALIFY bool_and(
            is_row
            AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], [json_type(cell) FOR cell IN cells[:4]])
            AND list_has_all(['NULL', 'VARCHAR'], [json_type(cell) FOR cell IN cells[5:]])
        ) OVER (PARTITION BY request_id)),
    feature_rows AS (SELECT *, {AVG_MONTHLY_SPEND}, (9 - {DECLINED_SERVICE_COUNT})::INT AS services_subscribed FROM sent)"""

SCORED_ROWS = f"""{_FEATURE_ROWS}, {MODELS},
    scored_rows AS (
        SELECT request_id, row_no, customer_id, segment, {RISK_COLUMNS}
        FROM feature_rows JOIN {model_scores("feature_rows", "request_id, row_no")} USING (request_id, row_no))"""

PARSE_REQUESTS = f"""
    WITH {_FEATURE_ROWS}
    SELECT request_id, row_no, segment, customer_id, tenure, internet_service, contract, payment_method,
           monthly_charges, total_charges, avg_monthly_spend, services_subscribed
    FROM feature_rows"""

VALIDATE_REQUESTS = f"""
    WITH {_FEATURE_ROWS}, {MODELS}
    SELECT request_id, caller,
           CASE WHEN content_type IS DISTINCT FROM 'application/json' THEN 'bad_content_type'
                WHEN json_type(document) != 'OBJECT' THEN 'bad_json'
                WHEN (document ->> '$.segment') IS NULL THEN 'no_segment'
                WHEN NOT EXISTS (FROM models WHERE folder = 'live' AND segment = requests.segment) THEN 'no_model'
                WHEN n IS NULL THEN 'bad_features' ELSE 'ok' END AS status,
           if(segment IN (SELECT segment FROM models WHERE folder = 'live'), n, NULL) AS n_rows
    FROM requests LEFT JOIN (SELECT request_id, count(*)::INT AS n FROM sent GROUP BY ALL) USING (request_id)"""

SERVE_SCORE_REQUESTS = f"""
    WITH {SCORED_ROWS},
    answers AS (
        SELECT request_id, segment, list(churn_risk_score ORDER BY row_no) AS risk_scores,
               list(risk_band ORDER BY row_no) AS risk_bands,
               list(recommended_action ORDER BY row_no) AS recommended_actions
        FROM scored_rows GROUP BY ALL)
    SELECT request_id, segment IS NOT NULL AS answered, segment, risk_scores, risk_bands, recommended_actions
    FROM bodies LEFT JOIN answers USING (request_id)"""

REQUEST_SKEW = f"""
    WITH {_FEATURE_ROWS}, {DEDUPED_ACCOUNTS}
    SELECT caller, count(*) AS n_rows, count(*) FILTER (is_right IS NOT TRUE) AS n_wrong_segment,
           count(line_no) AS n_known,
           count(line_no) FILTER (online.tenure IS DISTINCT FROM kept.tenure) AS n_tenure_differs,
           count(line_no) FILTER (online.monthly_charges IS DISTINCT FROM kept.monthly_charges) AS n_charges_differ,
           count(line_no) FILTER (online.contract IS DISTINCT FROM kept.contract) AS n_contract_differs
    FROM (SELECT *, segment = {SEGMENT} AS is_right FROM sent) online LEFT JOIN kept USING (customer_id)
    GROUP BY caller"""
