"""DuckDB SQL equivalents of the queries in ``profiling``."""

from aislerank.plans.shared_sql import (
    DUMPS,
    is_nan,
    metrics,
    missing_values,
    union,
    whole_days,
)


def _shape(table: str, suffix: str = "") -> str:
    column_count_sql = f"(SELECT count(*) FROM (DESCRIBE {table}))"
    return metrics(
        f'SELECT count(*) AS "rows{suffix}", {column_count_sql} AS "columns{suffix}" FROM {table}'
    )


def _missing_percentages(table: str) -> str:
    return (
        f"SELECT 'missing_pct:' || column_name, null_pct FROM ({missing_values(table)})"
    )


PROFILE_CLICKSTREAM = f"""
SELECT CASE WHEN grouping(event) = 1 THEN 'all' ELSE 'event' END AS scope, event, count(*) AS events,
       count(*) / nullif((SELECT count(*) FROM clickstream), 0) AS share,
       count(DISTINCT visitorid) AS unique_users, count(DISTINCT itemid) AS unique_products,
       count(*) / nullif(unique_users, 0) AS events_per_user,
       epoch_ms(min(epoch_ms)) AS first_time, epoch_ms(max(epoch_ms)) AS last_time,
       {whole_days("first_time", "last_time")} AS total_days
FROM clickstream GROUP BY ROLLUP (event)
"""

_ORDER_METRICS = union(
    *(
        _shape(table, f":{table}")
        for table in ("orders", "lineitem", "part", "customer")
    ),
    _missing_percentages("part"),
    _missing_percentages("lineitem"),
    metrics("SELECT count(DISTINCT o_custkey) AS unique_customers FROM orders"),
    metrics(
        "SELECT count(DISTINCT l_partkey) AS unique_products, count(*) AS total_purchases FROM lineitem"
    ),
)
PROFILE_ORDERS = union(
    f"SELECT *, NULL::TIMESTAMP AS moment FROM ({_ORDER_METRICS})",
    "SELECT 'first_order', NULL, min(o_orderdate) FROM orders",
    "SELECT 'last_order', NULL, max(o_orderdate) FROM orders",
)

PROFILE_CHURN_TABLE = union(
    _shape("users_export"),
    _missing_percentages("users_export"),
    metrics(
        "SELECT count(churn) AS labelled, coalesce(sum(churn), 0) AS churned, avg(churn) AS churn_rate "
        "FROM users_export"
    ),
)

VALUE_COUNTS = union(
    *(
        f"""
        SELECT '{source}' AS source, row_number() OVER (ORDER BY count(*) DESC, {source} NULLS LAST) AS rank,
               {source} AS value, count(*) AS frequency, count(*) / sum(count(*)) OVER () AS share
        FROM {source.split(".")[0]} GROUP BY {source}"""
        for source in (
            "interactions_export.event_type",
            "products_export.category",
            "users_export.category",
            "users_export.gender",
            "shop_products.brand",
            "shop_users.city",
        )
    )
)

DISTINCT_CATEGORIES = """
SELECT category, count(id) > 0 AS has_products, count(user_id) > 0 AS chosen_by_users
FROM (FROM products_export UNION ALL BY NAME FROM users_export) GROUP BY category
"""

WEIGHT_BY_EVENT_TYPE = f"""
WITH {DUMPS} SELECT event_type, interaction_weight AS weight, count(*) AS events FROM dump_events GROUP BY ALL
"""

_MEASURES = {
    "price": "SELECT price FROM shop_products",
    "rating": "SELECT rating FROM shop_products",
    "events_per_user": "SELECT count(*)::DOUBLE FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id",
    "events_per_product": "SELECT count(*)::DOUBLE FROM shop_events WHERE product_id IS NOT NULL GROUP BY product_id",
}
DESCRIBE_NUMERIC = union(
    *(
        f"""
        SELECT '{measure}' AS measure, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
               quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
               max(x) AS maximum
        FROM ({query}) AS measured(x) WHERE NOT {is_nan("x")}"""
        for measure, query in _MEASURES.items()
    )
)

ACTIVITY_THRESHOLDS = union(
    *(
        f"""
        SELECT '{table}' AS source, {threshold} AS threshold, count(*) AS active_users,
               count(*) FILTER (n >= {threshold}) AS users_reaching, users_reaching / nullif(active_users, 0) AS share
        FROM (SELECT count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY {key})"""
        for table, key in (
            ("interactions_export", "user_id"),
            ("shop_events", "user_id"),
            ("clickstream", "visitorid"),
        )
        for threshold in (3, 5)
    )
)

REFERENTIAL_COVERAGE = union(
    *(
        f"""
        SELECT '{facts}.{key}' AS link, * FROM (
            SELECT count(*) AS events, count(*) FILTER ({key} IN (SELECT {dim_key} FROM {dim})) AS matched_events,
                   avg(coalesce({key} IN (SELECT {dim_key} FROM {dim}), false)::INT) AS match_share
            FROM {facts}
        ), (
            SELECT count(*) FILTER (is_active) AS active_keys, count(*) - active_keys AS idle_keys
            FROM (SELECT DISTINCT {dim_key}, {dim_key} IN (SELECT {key} FROM {facts}) AS is_active FROM {dim})
        )"""
        for facts, key, dim, dim_key in (
            ("interactions_export", "user_id", "users_export", "user_id"),
            ("interactions_export", "product_id", "products_export", "id"),
            ("shop_events", "user_id", "shop_users", "user_id"),
            ("shop_events", "product_id", "shop_products", "product_id"),
        )
    )
)

ORPHAN_KEYS = """
SELECT 'user' AS side, user_id AS entity_id, count(*) AS events, max(interaction_timestamp) AS last_seen
FROM interactions_export ANTI JOIN users_export USING (user_id) WHERE user_id IS NOT NULL GROUP BY user_id
UNION ALL
SELECT 'item', product_id, count(*), max(interaction_timestamp)
FROM interactions_export ANTI JOIN products_export ON product_id = id GROUP BY product_id
"""

CATALOG_SIZE_CURVE = """
WITH ranked AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, product_id) AS n, product_id, count(*) AS events,
           count(DISTINCT user_id) AS users
    FROM shop_events WHERE product_id IS NOT NULL GROUP BY product_id
),
entries AS (
    SELECT min(n) AS n FROM shop_events JOIN ranked USING (product_id) WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT *, pairs / nullif(users_left, 0) / n AS coverage FROM (
    SELECT n, product_id, events, sum(events) OVER (ORDER BY n) / (SELECT count(*) FROM shop_events) AS event_share,
           (sum(users) OVER (ORDER BY n))::BIGINT AS pairs,
           (SELECT count(*) FROM entries WHERE entries.n <= ranked.n) AS users_left
    FROM ranked
)
"""

ITEM_PROPERTY_PROFILE = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, property))::INT AS rank, property, count(*) AS frequency,
       count(DISTINCT itemid) AS n_items, (SELECT count(DISTINCT itemid) FROM item_properties) AS all_items
FROM item_properties GROUP BY property QUALIFY rank <= 10
"""
