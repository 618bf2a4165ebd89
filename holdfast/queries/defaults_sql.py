"""Shared DuckDB SQL fragments. They share no code or constants with the Spark implementation."""

SERVICES = (
    "phone_service, multiple_lines, internet_service, online_security, online_backup, device_protection, "
    "tech_support, streaming_tv, streaming_movies"
)
CATEGORIES = f"gender, partner, dependents, {SERVICES}, contract, paperless_billing, payment_method"

SEGMENT = """CASE WHEN tenure BETWEEN 0 AND 4 THEN 'guest' WHEN tenure BETWEEN 5 AND 24 THEN 'casual'
                  WHEN tenure >= 25 THEN 'power_user' END"""
BAND = (
    "CASE WHEN score >= 0.7 THEN 'high' WHEN score >= 0.4 THEN 'medium' ELSE 'low' END"
)
ACTION = """CASE WHEN score >= 0.7 THEN 'priority_retention_outreach' WHEN score >= 0.4 THEN 'targeted_offer'
                 ELSE 'monitor' END"""


def parse_amount(expr: str) -> str:
    """Return a SQL expression that parses a string as DOUBLE, or yields null if it is not numeric."""
    number_pattern = (
        r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))"
    )
    whitespace = r"[\t-\r\x{85}\pZ]*"
    return f"try_cast(regexp_extract({expr}, '^{whitespace}({number_pattern}){whitespace}$', 1) AS DOUBLE)"


def round_half_even(expr: str, decimals: int) -> str:
    """Return a SQL expression that scales a double by 10^decimals, rounds half to even and scales it back."""
    scaled = f"(({expr}) * 1e{decimals})"
    return f"(if(abs({scaled} - trunc({scaled})) = 0.5, 2 * round({scaled} / 2), round({scaled})) / 1e{decimals})"


def psi_term(share: str, baseline_share: str) -> str:
    """Return a SQL expression for one bucket's contribution to the population stability index (PSI)."""
    actual, expected = (
        f"greatest(coalesce({expr}, 0), 1e-4)" for expr in (share, baseline_share)
    )
    return f"({actual} - {expected}) * ln({actual} / {expected})"


def ranking_metrics(relation: str, group_keys: str) -> str:
    """Return a subquery that computes ROC-AUC (from the rank sum of positives) and average precision per group."""
    return f"""(
        SELECT {group_keys},
               (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
                   / nullif(sum(label) * sum(1 - label), 0) AS roc_auc,
               avg(precision_here) FILTER (label = 1) AS pr_auc
        FROM (SELECT *,
                     (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
                     avg(label) OVER (PARTITION BY {group_keys} ORDER BY score DESC) AS precision_here
              FROM {relation} WINDOW rising AS (PARTITION BY {group_keys} ORDER BY score))
        GROUP BY ALL)"""


ROUNDED_SCORE = f"{round_half_even('score', 6)} AS churn_risk_score"
RISK_COLUMNS = f"{ROUNDED_SCORE}, {BAND} AS risk_band, {ACTION} AS recommended_action"
AVG_MONTHLY_SPEND = f"{round_half_even('total_charges / if(tenure < 1, 1, tenure)', 4)} AS avg_monthly_spend"
DECLINED_SERVICE_COUNT = f"len([s FOR s IN [{SERVICES}] IF s IN ('No', 'No phone service', 'No internet service')])"


def model_inputs(relation: str) -> str:
    """Return a subquery that parses total charges and adds derived features and the segment to raw accounts."""
    return f"""(
        SELECT *, {AVG_MONTHLY_SPEND}, (9 - {DECLINED_SERVICE_COUNT})::INT AS services_subscribed, {SEGMENT} AS segment
        FROM (SELECT * REPLACE (coalesce({parse_amount("total_charges")}, 0) AS total_charges) FROM {relation}))"""


DEDUPED_ACCOUNTS = "kept AS (FROM accounts WHERE line_no IN (SELECT min(line_no) FROM accounts GROUP BY customer_id))"
CLEAN_ACCOUNTS = f"""{DEDUPED_ACCOUNTS},
    clean AS (SELECT *, (churn = 'Yes')::INT AS label FROM {model_inputs("kept")} WHERE churn IN ('Yes', 'No'))"""
LATEST_UPDATES = """latest_updates AS (
    SELECT DISTINCT ON (customer_id) * FROM account_updates WHERE customer_id IS NOT NULL
    ORDER BY changed_at DESC, update_id DESC)"""
CURRENT_STATES = f"""{DEDUPED_ACCOUNTS}, {LATEST_UPDATES},
    raw_states AS (
        SELECT *, if(EXISTS (FROM kept WHERE kept.customer_id = u.customer_id), 'updated', 'inserted') AS origin
        FROM latest_updates u
        UNION ALL BY NAME
        SELECT *, 'export' AS origin FROM kept ANTI JOIN latest_updates USING (customer_id)
        WHERE customer_id IS NOT NULL),
    states AS {model_inputs("raw_states")}"""

MODELS = r"""models AS (
    SELECT file_path, bias, trees,
           unnest(regexp_extract(file_path, '^([^/]*)/([^/]*)_([^/_]*)/', ['folder', 'segment', 'feature_view']))
    FROM model_files
    WHERE regexp_full_match(file_path, '[^/]*/[^/]*_[^/]*/model\.cb') AND bias IS NOT NULL AND trees IS NOT NULL)"""

_NUMERIC_COLUMNS = "senior_citizen, tenure, monthly_charges, total_charges, avg_monthly_spend, services_subscribed"


def _feature_lookup(columns: str, sql_type: str) -> str:
    branches = " ".join(
        f"WHEN '{column}' THEN {column}::{sql_type}" for column in columns.split(", ")
    )
    return f"CASE split.feature {branches} END"


def model_scores(relation: str, keys: str, folder: str = "live") -> str:
    """Return a subquery with per-view probabilities and `score` for rows whose segment has a model in `folder`.

    Requires the `MODELS` CTE.
    """
    number = _feature_lookup(_NUMERIC_COLUMNS, "DOUBLE")
    text = _feature_lookup(f"customer_id, {CATEGORIES}", "VARCHAR")
    split_condition = f"if(split.threshold IS NULL, {text} = split.category, {number} > split.threshold AND NOT isnan({number}))"
    return f"""(
        WITH forest AS (
            SELECT segment, feature_view, bias, unnest(trees) AS tree, unnest(range(greatest(len(trees), 1))) AS tree_no
            FROM models WHERE folder = '{folder}'),
        levels AS (
            SELECT segment, feature_view, tree_no, unnest(tree.splits) AS split,
                   unnest(range(greatest(len(tree.splits), 1))) AS level
            FROM forest),
        reached AS (
            SELECT {keys}, segment, feature_view, tree_no, sum(if({split_condition}, 1 << level, 0))::INT AS leaf
            FROM {relation} JOIN levels USING (segment) GROUP BY ALL),
        by_view AS (
            SELECT {keys}, feature_view, 1 / (1 + exp(-any_value(bias) - sum(coalesce(tree.leaves[leaf + 1], 0)))) AS p
            FROM reached JOIN forest USING (segment, feature_view, tree_no) GROUP BY ALL)
        SELECT {keys}, max(p) FILTER (feature_view = 'activity') AS p_activity,
               max(p) FILTER (feature_view = 'profile') AS p_profile, count(*)::INT AS n_views, avg(p) AS score
        FROM by_view GROUP BY ALL)"""


SCORINGS = """scorings AS (
    SELECT DISTINCT *, [p FOR p IN [p_activity, p_profile] IF p BETWEEN 0 AND 1] AS usable,
           list_sum(usable) / len(usable) AS score, date_trunc('month', scored_at)::DATE AS month_start
    FROM score_log)"""
CUSTOMER_SCORINGS = f"""{SCORINGS},
    customer_scorings AS (FROM scorings WHERE score IS NOT NULL AND customer_id IS NOT NULL)"""
CURRENT_SCORINGS = f"""{CUSTOMER_SCORINGS},
    current_scorings AS (
        SELECT DISTINCT ON (customer_id) * FROM customer_scorings ORDER BY scored_at DESC, score_id DESC)"""


def field_name(column: str) -> str:
    """Map an account column to its field name in CSV headers and JSON requests."""
    overrides = {
        "customer_id": "customerID",
        "gender": "gender",
        "tenure": "tenure",
        "streaming_tv": "StreamingTV",
    }
    return overrides.get(column, column.title().replace("_", ""))
