"""DuckDB SQL equivalents of the queries in ``preparation``."""

from aislerank.plans.shared_sql import (
    DUMPS,
    FEATURES,
    PRODUCTS,
    SPLIT,
    USERS,
    normalized,
)

CLEAN_SHOP_PRODUCTS = f"WITH {DUMPS} FROM dump_products"

CLEAN_SHOP_USERS = f"WITH {DUMPS} FROM dump_users"

CLEAN_PRODUCTS = f"WITH {PRODUCTS} FROM products"

CLEAN_USERS = f"WITH {USERS} FROM users"

ORDER_INTERACTIONS = """
SELECT o_custkey AS user_id, l_partkey AS product_id, count(*) AS purchases, 5 * count(*) AS weight,
       count(DISTINCT o_orderkey) AS n_orders, max(o_orderdate) AS last_purchase
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL
GROUP BY ALL
"""

FEATURE_VOCABULARY = f"""
WITH {FEATURES}
SELECT 'item' AS side, token, count(*) AS carriers FROM product_tokens GROUP BY token
UNION ALL
SELECT 'user', token, count(DISTINCT user_id)
FROM (FROM known_user_tokens UNION ALL SELECT NULL, 'interest:' || category FROM products)
GROUP BY token
"""

INTEREST_VOCABULARY = f"""
WITH {FEATURES}
SELECT *, interest IN (SELECT category FROM products) AS is_category FROM (
    SELECT replace({normalized("written")}, '-', ' ') AS interest, count(*) AS mentions,
           count(DISTINCT user_id) AS n_users
    FROM (SELECT user_id, unnest(interests_parsed) AS written FROM users)
    GROUP BY ALL
)
"""

ITEM_FEATURES = f"WITH {FEATURES} FROM item_features"

USER_FEATURES = f"WITH {FEATURES} FROM user_features"

DROPPED_INTERESTS = f"""
WITH {FEATURES}
SELECT token AS feature, count(*) AS mentions FROM user_tokens ANTI JOIN known_user_tokens USING (token) GROUP BY ALL
"""

LATEST_INTERACTIONS = f"WITH {SPLIT} FROM latest"

LAST_BY_ARRIVAL = """
FROM shop_events QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_id DESC) = 1
"""

TEMPORAL_SPLIT = f"""
WITH {SPLIT} SELECT user_id, product_id, interaction_id, interaction_timestamp, row_no, split FROM pairs
"""

SPLIT_LEAKAGE_REPORT = f"""
WITH {SPLIT},
sides AS (
    SELECT 'latest' AS protocol, split, user_id, product_id, interaction_timestamp FROM pairs
    UNION ALL
    SELECT 'raw',
           CASE WHEN 5 * row_number() OVER (ORDER BY interaction_timestamp NULLS LAST, interaction_id)
                     <= 4 * count(*) OVER () THEN 'train' ELSE 'test' END,
           user_id, product_id, interaction_timestamp
    FROM interactions_export WHERE user_id IS NOT NULL
),
marked AS (SELECT *, count(DISTINCT split) OVER (PARTITION BY protocol, user_id) AS user_sides FROM sides),
shared AS (SELECT protocol FROM sides GROUP BY protocol, user_id, product_id HAVING count(DISTINCT split) = 2)
SELECT protocol, split, count(user_id) AS events, count(DISTINCT user_id) AS n_users,
       count(DISTINCT product_id) AS n_products,
       min(interaction_timestamp) AS first_time, max(interaction_timestamp) AS last_time,
       (SELECT count(*) FROM shared WHERE shared.protocol = wanted.protocol) AS shared_pairs,
       count(DISTINCT user_id) FILTER (user_sides = 1) AS users_only_here
FROM (VALUES ('raw', 'train'), ('raw', 'test'), ('latest', 'train'), ('latest', 'test')) wanted(protocol, split)
LEFT JOIN marked USING (protocol, split)
GROUP BY wanted.protocol, wanted.split
"""

_INDEXES = f"""{SPLIT},
user_index AS (SELECT user_id, row_number() OVER (ORDER BY min(row_no)) - 1 AS user_idx FROM pairs GROUP BY 1),
item_index AS (SELECT product_id, row_number() OVER (ORDER BY min(row_no)) - 1 AS item_idx FROM pairs GROUP BY 1)"""

ID_INDEX = f"""
WITH {_INDEXES}
SELECT 'user' AS side, user_id AS entity_id, user_idx AS idx FROM user_index
UNION ALL SELECT 'item', product_id, item_idx FROM item_index
"""

INTERACTION_MATRIX = f"""
WITH {_INDEXES}
SELECT user_idx, item_idx, split, weight FROM pairs JOIN user_index USING (user_id) JOIN item_index USING (product_id)
"""

USER_HISTORIES = f"""
WITH {SPLIT}
SELECT user_id, count(*) FILTER (split = 'train') AS n_seen,
       coalesce(list(product_id ORDER BY product_id) FILTER (split = 'train'), []) AS seen,
       coalesce(list(product_id ORDER BY product_id) FILTER (split = 'test'), []) AS held_out
FROM pairs GROUP BY user_id
"""
