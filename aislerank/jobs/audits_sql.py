"""DuckDB SQL reference queries for the ``audits`` jobs."""

from aislerank.plans.shared_sql import (
    is_nan,
    metrics,
    missing_values,
    moment,
    normalized,
    union,
)

CHECK_SOURCE_TABLES = union(
    *(
        f"""
        SELECT '{table}' AS table_name, column_name,
               replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
               row_count, (count(*) OVER ())::INT AS column_count, null_count, null_pct
        FROM ({missing_values(table)}) JOIN (DESCRIBE {table}) USING (column_name)"""
        for table in (
            "interactions_export",
            "products_export",
            "users_export",
            "shop_events",
            "shop_products",
            "shop_users",
            "clickstream",
        )
    )
)

_METRICS_SQL = f"""
FROM (
    SELECT count(*) AS total_rows, count(DISTINCT user_id) AS unique_users,
           count(DISTINCT product_id) AS unique_products, count(DISTINCT (user_id, product_id)) AS rows_after_dedup,
           rows_after_dedup * 4 // 5 AS train_size, rows_after_dedup - train_size AS test_size,
           count(DISTINCT user_id) FILTER (user_id NOT IN (SELECT user_id FROM users_export)) AS orphan_users
    FROM interactions_export
), (
    SELECT count(*) AS total_users, count(*) FILTER (interests IS DISTINCT FROM '[]') AS users_with_interests,
           count(*) FILTER (age IS NULL OR {is_nan("age")}) AS age_nulls, count(*) - count(gender) AS gender_nulls
    FROM users_export
)"""
AUDIT_EXPORT = union(
    metrics(_METRICS_SQL, "BIGINT"),
    "SELECT 'event_type:' || event_type, count(*) FROM interactions_export WHERE event_type IS NOT NULL GROUP BY ALL",
)

VALIDATE_SHOP_EVENTS = f"""
FROM (
    SELECT event_id, unnest([
        CASE WHEN user_id IS NULL THEN 'missing_user'
             WHEN user_id NOT IN (SELECT user_id FROM shop_users) THEN 'unknown_user' END,
        CASE WHEN product_id IS NULL THEN 'missing_product'
             WHEN product_id NOT IN (SELECT product_id FROM shop_products) THEN 'unknown_product' END,
        CASE WHEN event_timestamp IS NULL THEN 'missing_time'
             WHEN {moment("event_timestamp")} IS NULL THEN 'bad_time' END,
        CASE WHEN coalesce({normalized("event_type")}, '') NOT IN ('view', 'wishlist', 'cart', 'purchase')
             THEN 'unknown_type' END,
        CASE WHEN copies > 1 THEN 'repeated' END
    ]) AS problem, copies
    FROM (SELECT *, count(*) AS copies FROM shop_events GROUP BY ALL)
) WHERE problem IS NOT NULL
"""
