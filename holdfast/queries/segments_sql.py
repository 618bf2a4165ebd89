"""DuckDB reference SQL for the segment queries."""

from holdfast.queries.defaults_sql import (
    CATEGORIES,
    CLEAN_ACCOUNTS,
    DEDUPED_ACCOUNTS,
    LATEST_UPDATES,
    SEGMENT,
)

_TENURE_IN_RANGE = (
    "min_tenure <= tenure AND (max_tenure IS NULL OR tenure <= max_tenure)"
)
_MATCHES = f"""{DEDUPED_ACCOUNTS},
    matches AS (
        SELECT line_no, scheme, customer_id, tenure, count(*) FILTER ({_TENURE_IN_RANGE}) AS n_bounds,
               arg_min(segment, bound_no) FILTER ({_TENURE_IN_RANGE}) AS first_match
        FROM (SELECT *, unnest((SELECT list(b) FROM segment_bounds b), recursive := true) FROM kept)
        GROUP BY ALL)"""

ASSIGN_FIRST_SEGMENT = f"""
    WITH {_MATCHES}
    SELECT line_no, scheme, customer_id, tenure, coalesce(first_match, 'guest') AS segment,
           n_bounds > 0 AS is_matched
    FROM matches"""

SEGMENT_RANGE_JOIN = f"""
    WITH {DEDUPED_ACCOUNTS}
    SELECT DISTINCT line_no, scheme, segment, customer_id, tenure FROM kept JOIN segment_bounds ON {_TENURE_IN_RANGE}"""

SEGMENT_COVERAGE = f"""
    WITH {_MATCHES}
    SELECT scheme, count(line_no) AS n_accounts, count(*) FILTER (n_bounds = 0) AS n_unassigned,
           count(*) FILTER (n_bounds = 1) AS n_single, count(*) FILTER (n_bounds > 1) AS n_multiple,
           list_sort(list_distinct(list(if(n_bounds = 0, tenure, NULL)))) AS gap_tenures,
           list_sort(list_distinct(list(if(n_bounds > 1, tenure, NULL)))) AS overlap_tenures,
           n_single = n_accounts AS is_partition
    FROM (SELECT DISTINCT scheme FROM segment_bounds) LEFT JOIN matches USING (scheme) GROUP BY scheme"""

SEGMENT_PROFILE = f"""
    WITH {CLEAN_ACCOUNTS}
    SELECT scheme, segment_bounds.segment, count(DISTINCT line_no) AS n_accounts,
           count(DISTINCT line_no) FILTER (label = 1) AS n_churned, n_churned / nullif(n_accounts, 0) AS churn_rate,
           CASE WHEN n_accounts = 0 THEN 'empty' WHEN n_accounts < 200 THEN 'too_small' ELSE 'trainable' END AS status
    FROM segment_bounds LEFT JOIN clean ON {_TENURE_IN_RANGE} GROUP BY scheme, segment_bounds.segment"""

SEGMENT_MIGRATION = f"""
    WITH {DEDUPED_ACCOUNTS}, {LATEST_UPDATES}
    SELECT coalesce(before, 'new') AS from_segment, coalesce(after, before) AS to_segment,
           count(*) AS n_customers, count(after) AS n_updated
    FROM (SELECT customer_id, coalesce({SEGMENT}, 'none') AS before FROM kept WHERE customer_id IS NOT NULL)
    FULL JOIN (SELECT customer_id, coalesce({SEGMENT}, 'none') AS after FROM latest_updates) USING (customer_id)
    GROUP BY ALL"""

CHURN_BY_TENURE = f"""
    WITH {CLEAN_ACCOUNTS}
    SELECT tenure, count(*) AS n_accounts, sum(label)::BIGINT AS n_churned, avg(label) AS churn_rate,
           (SELECT avg(label) FROM clean WHERE tenure BETWEEN 0 AND c.tenure) AS rate_up_to,
           (SELECT avg(label) FROM clean WHERE tenure > c.tenure) AS rate_above
    FROM clean c WHERE tenure >= 0 GROUP BY tenure"""

CHURN_BY_CATEGORY = f"""
    WITH {CLEAN_ACCOUNTS}
    SELECT segment, feature, category, count(*) AS n_accounts, sum(label)::BIGINT AS n_churned,
           avg(label) AS churn_rate, avg(label) / nullif(any_value(base_rate), 0) AS lift
    FROM clean UNPIVOT INCLUDE NULLS (category FOR feature IN ({CATEGORIES}))
    JOIN (SELECT segment, avg(label) AS base_rate FROM clean GROUP BY segment) USING (segment)
    GROUP BY ALL"""
