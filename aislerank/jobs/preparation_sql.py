"""DuckDB SQL equivalents of the ``preparation`` jobs."""

from aislerank.plans.shared_sql import DUMPS, FEED, metrics, union

CLEAN_SHOP_EVENTS = f"WITH {DUMPS} SELECT * EXCLUDE event_id FROM dump_events"

_METRICS_SQL = """
FROM (
    SELECT count(*) AS events, (SELECT count(*) FROM shop_events) - count(*) AS rejected_events,
           (SELECT count(*) FROM dump_products) AS products, (SELECT count(*) FROM dump_users) AS users,
           count(DISTINCT user_id) AS event_users, count(DISTINCT product_id) AS event_products,
           avg(coalesce(product_id IN (SELECT product_id FROM dump_products), false)::INT) AS product_match,
           avg(coalesce(user_id IN (SELECT user_id FROM dump_users), false)::INT) AS user_match
    FROM dump_events
), (
    SELECT avg(n) AS mean_events_per_user,
           count(*) FILTER (n >= 3) AS users_with_3, count(*) FILTER (n >= 5) AS users_with_5
    FROM (SELECT count(*) AS n FROM dump_events WHERE user_id IS NOT NULL GROUP BY user_id)
)"""
_FREQUENCIES = (
    f"SELECT '{name}:' || {name}, count(*) FROM {table} WHERE {name} IS NOT NULL GROUP BY {name}"
    for table, name in (
        ("dump_events", "event_type"),
        ("dump_products", "category"),
        ("dump_products", "price_range"),
        ("dump_products", "rating_band"),
        ("dump_users", "tenure_band"),
    )
)
_WEIGHTS = "SELECT DISTINCT 'weight:' || event_type, interaction_weight FROM dump_events WHERE event_type IS NOT NULL"
PREPARE_DATASET = (
    f"WITH {DUMPS} FROM ({union(metrics(_METRICS_SQL), *_FREQUENCIES, _WEIGHTS)})"
)

PRUNE_CATALOG = f"""
WITH {DUMPS},
kept AS (
    SELECT product_id FROM dump_events WHERE product_id IS NOT NULL
    GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 200
)
SELECT count(DISTINCT product_id) AS products_kept, (SELECT count(*) FROM dump_events) AS events_total,
       count(*) AS events_kept, count(*) / nullif((SELECT count(*) FROM dump_events), 0) AS event_share,
       (SELECT count(*) FROM shop_products SEMI JOIN kept USING (product_id)) AS product_rows_kept,
       count(DISTINCT user_id) AS users_left,
       count(DISTINCT (user_id, product_id)) FILTER (user_id IS NOT NULL) / nullif(users_left, 0)
           AS mean_products_per_user,
       mean_products_per_user / 200 AS coverage
FROM dump_events SEMI JOIN kept USING (product_id)
"""

STANDARDIZE_CLICKSTREAM = """
SELECT visitorid AS user_id, itemid AS product_id, event AS interaction_type, epoch_ms AS timestamp_ms, transactionid,
       epoch_ms(epoch_ms) AS interaction_timestamp,
       CASE event WHEN 'view' THEN 1 WHEN 'addtocart' THEN 2 WHEN 'transaction' THEN 3 END AS interaction_weight
FROM clickstream
"""

INGEST_PRODUCT_FEED = f"WITH {FEED} SELECT * EXCLUDE fetched_at FROM feed"
