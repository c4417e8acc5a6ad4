"""DuckDB SQL fragments shared by the ``_sql`` modules.

The reference queries compute each result as directly as possible, by brute force where needed, over views named
after the input tables. They define their own constants so that they validate the Spark code independently.
"""

from __future__ import annotations

WEIGHT = "CASE event_type WHEN 'wishlist' THEN 2 WHEN 'cart' THEN 3 WHEN 'purchase' THEN 5 ELSE 1 END"
PRICE_BANDS = "budget low_mid mid high_mid premium"
RATING_BANDS = "poor average good great excellent"
TENURE_BANDS = "new early growing established loyal"


def stripped(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return (
        rf"regexp_replace({expr}, '^[\s\v\x{{85}}\pZ]+|[\s\v\x{{85}}\pZ]+$', '', 'g')"
    )


def normalized(expr: str) -> str:
    """Return SQL that trims and lowercases a string."""
    return f"lower({stripped(expr)})"


def moment(expr: str) -> str:
    """Return SQL that parses an ISO-8601 string to a UTC timestamp, or null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"
    local_ts = rf"try_cast(regexp_replace({stripped(expr)}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    offset = rf"coalesce(try_cast(ltrim(regexp_extract({stripped(expr)}, '[+-]\d\d:\d\d$'), '+') AS INTERVAL), '0s')"
    return f"CASE WHEN regexp_full_match({stripped(expr)}, '{pattern}') THEN {local_ts} - {offset} END"


def whole_days(start: str, end: str) -> str:
    """Return SQL for the number of 24-hour periods between two timestamps, rounded toward negative infinity."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


def is_nan(expr: str) -> str:
    """Return a NaN predicate. DuckDB may optimize ``isnan`` away based on Parquet statistics, which ignore NaN."""
    return f"({expr}::VARCHAR LIKE '%nan')"


def band(expr: str, edges: str, labels: str) -> str:
    """Return SQL that buckets a value into a labeled band, given space-separated edges and labels."""
    bounds = [f"'{edge}'::DOUBLE" for edge in edges.split()]
    cases = (
        f"WHEN {expr} > {lower} AND {expr} <= {upper} THEN '{label}'"
        for lower, upper, label in zip(bounds, bounds[1:], labels.split())
    )
    return f"CASE WHEN {is_nan(expr)} THEN 'nan' {' '.join(cases)} ELSE 'nan' END"


def missing_values(table: str) -> str:
    """Return a query for the ``null_count`` and ``null_pct`` of each ``column_name`` in a table."""
    counts_query = f"""
    SELECT column_name, (SELECT count(*) FROM {table}) AS row_count,
           (SELECT count(*) FROM {table}) - count(cell) FILTER (column_type <> 'DOUBLE' OR cell NOT LIKE '%nan')
               AS null_count
    FROM (DESCRIBE {table}) LEFT JOIN (
        UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE cell
    ) USING (column_name) GROUP BY column_name"""
    return f"SELECT *, round_even(10000 * null_count / nullif(row_count, 0), 0) / 100 AS null_pct FROM ({counts_query})"


def metrics(query: str, value_type: str = "DOUBLE") -> str:
    """Return a query that unpivots a single-row query into ``metric`` and ``value`` columns."""
    return (
        f"SELECT metric, value FROM (SELECT COLUMNS(*)::{value_type} FROM ({query})) "
        "UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))"
    )


def union(*queries: str) -> str:
    """Combine queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def best(query: str, partition_by: str, order_by: str, n: int = 10) -> str:
    """Return a query for the top ``n`` rows per group, with their ``rank``."""
    rank = f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT"
    return f"SELECT *, {rank} AS rank FROM ({query}) QUALIFY rank <= {n}"


def quantize_score(score: str) -> str:
    """Return SQL that quantizes a score, preserving order, so sums that differ only by floating-point noise tie."""
    return f"round(({score}) * 2 ** 38)"


def order_by_score(score: str, tiebreaker: str) -> str:
    """Return the ``ORDER BY`` expressions for a ranking: quantized score descending, then the tiebreaker."""
    return f"{quantize_score(score)} DESC, {tiebreaker}"


SCORE = "u.bias + p.bias + list_dot_product(u.factors::DOUBLE[], p.factors::DOUBLE[])"


def top_ten(users: str, products: str, seen: str | None = None) -> str:
    """Return a query for each user's top ten products, excluding the ``seen`` user-product pairs."""
    scores = (
        f"SELECT user_id, product_id, {SCORE} AS score FROM {users} u, {products} p"
    )
    if seen:
        scores += f" WHERE NOT EXISTS (FROM {seen} s WHERE s.user_id = u.user_id AND s.product_id = p.product_id)"
    return f"SELECT user_id, rank, product_id, score FROM ({best(scores, 'user_id', order_by_score('score', 'product_id'))})"


def _embedding_sql(features: str, key: str, identity_factors: str) -> str:
    return f"""
    SELECT {key}, any_value(bias) AS bias, list(factor ORDER BY place) AS factors FROM (
        SELECT f.{key}, place, sum(weight * coalesce(own.bias, t.bias, 0)) AS bias,
               sum(weight * coalesce(own.factors[place], t.factors[place], 0)) AS factor
        FROM {features} f
        LEFT JOIN {identity_factors} own ON own.{key} = f.{key} AND feature = 'identity'
        LEFT JOIN token_factors t ON token = feature,
        (SELECT DISTINCT generate_subscripts(factors, 1) AS place FROM product_factors)
        GROUP BY ALL
    ) GROUP BY {key}"""


# Common table expressions (CTEs) for use in a WITH clause.
SPLIT = f"""
latest AS (
    SELECT user_id, product_id, interaction_id, event_type, interaction_timestamp, {WEIGHT} AS weight
    FROM interactions_export WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, product_id ORDER BY interaction_timestamp DESC NULLS FIRST, interaction_id DESC
    ) = 1
),
pairs AS (
    SELECT *, row_number() OVER (ORDER BY interaction_timestamp NULLS LAST, interaction_id) AS row_no,
           CASE WHEN row_no * 5 <= 4 * count(*) OVER () THEN 'train' ELSE 'test' END AS split
    FROM latest
),
train AS (FROM pairs WHERE split = 'train')"""

RANKING = f"""
ranking AS (
    SELECT row_number() OVER (ORDER BY sum({WEIGHT}) DESC, product_id) AS rank, product_id,
           sum({WEIGHT})::BIGINT AS total_score,
           count(*) FILTER (event_type = 'view') AS view_count,
           count(*) FILTER (event_type = 'cart') AS cart_count,
           count(*) FILTER (event_type = 'wishlist') AS wishlist_count,
           count(*) FILTER (event_type = 'purchase') AS purchase_count,
           count(DISTINCT user_id) AS unique_users
    FROM interactions_export GROUP BY product_id
)"""

PRODUCTS = f"""
products AS (
    SELECT id AS product_id, title,
           {normalized("coalesce(category, 'other')")} AS category,
           {normalized("coalesce(brand, 'unknown')")} AS brand, price, rating,
           {band("price", "0 20 50 100 300 inf", PRICE_BANDS)} AS price_range,
           {band("rating", "0 2.9 3.3 4 4.5 5", RATING_BANDS)} AS rating_band
    FROM products_export
),
product_tokens AS (
    SELECT product_id, unnest(
        ['category:' || category, 'brand:' || brand, 'price:' || price_range, 'rating:' || rating_band]
    ) AS token
    FROM products
)"""

_QUOTED = """(''[^'']*''|"[^"]*")"""
USERS = rf"""
users AS (
    SELECT user_id, gender, {whole_days("registered_at", "today")} AS tenure_days,
           {band("tenure_days", "0 15 30 90 270 inf", TENURE_BANDS)} AS tenure_band,
           {band("age", "0 25 35 45 60 inf", "18_25 26_35 36_45 46_60 60+")} AS age_group,
           CASE WHEN regexp_full_match(interests, '\s*\[\s*{_QUOTED}(\s*,\s*{_QUOTED})*\s*\]\s*')
                THEN [quoted[2:-2] FOR quoted IN regexp_extract_all(interests, '{_QUOTED}')]
                ELSE [] END AS interests_parsed
    FROM (SELECT *, {moment("registration_date")} AS registered_at FROM users_export),
         (SELECT max(interaction_timestamp) AS today FROM interactions_export)
),
user_tokens AS (
    SELECT user_id, unnest(
        ['gender:' || coalesce(gender, 'nan'), 'tenure:' || tenure_band, 'age:' || age_group]
        || ['interest:' || interest FOR interest IN interests_parsed]
    ) AS token
    FROM users
)"""

FEATURES = f"""{PRODUCTS}, {USERS},
known_user_tokens AS (
    FROM user_tokens WHERE token NOT LIKE 'interest:%' OR token IN (SELECT 'interest:' || category FROM products)
),
active AS (SELECT DISTINCT user_id, product_id FROM interactions_export WHERE user_id IS NOT NULL),
item_features AS (
    SELECT product_id, token AS feature, 1 / count(*) OVER (PARTITION BY product_id) AS weight FROM (
        FROM product_tokens SEMI JOIN active USING (product_id)
        UNION ALL SELECT DISTINCT product_id, 'identity' FROM active
    )
),
user_features AS (
    SELECT user_id, token AS feature, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS weight FROM (
        FROM known_user_tokens SEMI JOIN active USING (user_id)
        UNION ALL SELECT DISTINCT user_id, 'identity' FROM active
    ) GROUP BY user_id, token
)"""

HYBRID_VECTORS = f"""{FEATURES},
hybrid_users AS ({_embedding_sql("user_features", "user_id", "user_factors")}),
hybrid_products AS ({_embedding_sql("item_features", "product_id", "product_factors")})"""

CATALOG_VECTORS = "catalog_vectors AS (FROM product_factors WHERE product_id IN (SELECT id FROM products_export))"

SPLIT_VECTORS = f"""{SPLIT},
split_users AS (FROM user_factors SEMI JOIN pairs USING (user_id)),
split_products AS (FROM product_factors SEMI JOIN pairs USING (product_id))"""

DUMPS = f"""
dump_events AS (
    SELECT *, {WEIGHT} AS interaction_weight FROM (
        SELECT event_id, user_id, product_id, {normalized("event_type")} AS event_type,
               {moment("event_timestamp")} AS event_timestamp
        FROM shop_events raw WHERE raw.event_timestamp IS NULL OR {moment("raw.event_timestamp")} IS NOT NULL
    )
),
dump_products AS (
    SELECT product_id, {normalized("category")} AS category, {normalized("brand")} AS brand, price, rating,
           {band("price", "0 50 150 300 600 inf", PRICE_BANDS)} AS price_range,
           {band("rating", "0 2.5 3.5 4 4.5 5", RATING_BANDS)} AS rating_band
    FROM shop_products
),
dump_users AS (
    SELECT *, {whole_days("signup_date", "TIMESTAMP '2025-11-14'")} AS tenure_days,
           {band("tenure_days", "0 30 90 180 365 inf", TENURE_BANDS)} AS tenure_band
    FROM (SELECT user_id, city, {moment("signup_date")} AS signup_date FROM shop_users)
)"""


def _json_number(key: str, sql_type: str) -> str:
    is_number = f"json_type(entry, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN (entry->>'{key}')::{sql_type} END AS {key}"


FEED = f"""
feed AS (
    SELECT response_id, fetched_at, entry_no::INT AS entry_no, {_json_number("id", "BIGINT")},
           entry->>'title' AS title, entry->>'description' AS description, entry->>'category' AS category,
           {_json_number("price", "DOUBLE")}, {_json_number("rating", "DOUBLE")}, {_json_number("stock", "BIGINT")},
           entry->>'brand' AS brand, entry->>'$.images[0]' AS image_link
    FROM (
        SELECT response_id, fetched_at, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no FROM (
            SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.products[*]') AS entries
            FROM product_feed WHERE status_code = 200
        )
    )
)"""
