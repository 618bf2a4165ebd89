"""DuckDB reference SQL for the training queries that do not fit a model."""

from holdfast.queries.defaults_sql import CLEAN_ACCOUNTS, SERVICES

_TRAINABLE = f"""{CLEAN_ACCOUNTS},
    trainable AS (FROM clean WHERE segment IS NOT NULL QUALIFY count(*) OVER (PARTITION BY segment) >= 200)"""

BUILD_FEATURE_MATRICES = f"""
    WITH {_TRAINABLE}
    SELECT line_no, 'activity' AS feature_view, customer_id, segment,
           [tenure, monthly_charges, total_charges, avg_monthly_spend, services_subscribed]::DOUBLE[] AS numbers,
           [contract, paperless_billing, payment_method] AS categories, label
    FROM trainable
    UNION ALL
    SELECT line_no, 'profile', customer_id, segment, [senior_citizen], [gender, partner, dependents, {SERVICES}], label
    FROM trainable"""

SPLIT_CLASS_WEIGHTS = f"""
    WITH {_TRAINABLE},
    sizes AS (
        SELECT segment, count(*) AS n, sum(label)::BIGINT AS p, ceil(n / 5)::BIGINT AS n_test,
               ceil((n - n_test) / 4)::BIGINT AS n_val, ceil(n_test * p / n - 0.5)::BIGINT AS test_positives,
               ceil(n_val * (p - test_positives) / (n - n_test) - 0.5)::BIGINT AS val_positives
        FROM trainable GROUP BY segment)
    SELECT segment, n - n_test - n_val AS n_train, n_val, n_test,
           p - test_positives - val_positives AS train_positives, val_positives, test_positives,
           greatest(n_train - greatest(train_positives, 1), 1) / greatest(train_positives, 1) AS scale_pos_weight
    FROM sizes"""
