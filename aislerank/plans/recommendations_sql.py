"""DuckDB SQL equivalents of the queries in ``recommendations``."""

from aislerank.plans.shared_sql import (
    CATALOG_VECTORS,
    HYBRID_VECTORS,
    PRODUCTS,
    SCORE,
    SPLIT,
    USERS,
    best,
    order_by_score,
    top_ten,
    whole_days,
)


def _token_means(token_table: str, key: str) -> str:
    return f"""
    SELECT {key}, any_value(bias) AS bias, list(factor ORDER BY place) AS factors FROM (
        SELECT {key}, place, coalesce(avg(bias), 0) AS bias, coalesce(avg(factors[place]), 0) AS factor
        FROM {token_table} ANTI JOIN interactions_export USING ({key}) LEFT JOIN token_factors USING (token),
             (SELECT DISTINCT generate_subscripts(factors, 1) AS place FROM product_factors)
        GROUP BY ALL
    ) GROUP BY {key}"""


RECOMMEND_NOT_PURCHASED = f"""
WITH {CATALOG_VECTORS}, purchases AS (FROM interactions_export WHERE event_type = 'purchase')
{top_ten("user_factors", "catalog_vectors", "purchases")}
"""

HYBRID_PAIR_SCORES = f"""
WITH {HYBRID_VECTORS}
SELECT user_id, product_id, u.bias AS user_bias, p.bias AS item_bias, {SCORE} AS score
FROM active JOIN hybrid_users u USING (user_id) JOIN hybrid_products p USING (product_id)
"""

HYBRID_RECOMMENDATIONS = f"""
WITH {SPLIT}, {HYBRID_VECTORS}
SELECT lists.*, title, category, brand, price, rating
FROM ({top_ten("hybrid_users", "hybrid_products", "train")}) lists JOIN products USING (product_id)
"""

COLD_START_RECOMMENDATIONS = f"""
WITH {USERS}, {CATALOG_VECTORS}, newcomers AS ({_token_means("user_tokens", "user_id")})
{top_ten("newcomers", "catalog_vectors")}
"""

NEW_PRODUCT_AUDIENCES = f"""
WITH {PRODUCTS}, untouched AS ({_token_means("product_tokens", "product_id")}),
scores AS (SELECT product_id, user_id, {SCORE} AS score FROM untouched p, user_factors u)
SELECT product_id, rank, user_id, score
FROM ({best("FROM scores", "product_id", order_by_score("score", "user_id"), 100)})
"""

WINBACK_RECOMMENDATIONS = f"""
WITH {CATALOG_VECTORS},
lapsed AS (
    SELECT user_id, {whole_days("max(interaction_timestamp)", "today")} AS days_inactive
    FROM interactions_export, (SELECT max(interaction_timestamp) AS today FROM interactions_export)
    WHERE user_id IS NOT NULL GROUP BY user_id, today HAVING days_inactive >= 30
),
vectors AS (
    SELECT user_id, coalesce(bias, 0) AS bias, coalesce(factors, [0 FOR place IN range(16)]) AS factors
    FROM lapsed LEFT JOIN user_factors USING (user_id)
)
SELECT user_id, days_inactive, coalesce(list(product_id ORDER BY rank) FILTER (rank > 0), []) AS offers
FROM lapsed LEFT JOIN ({top_ten("vectors", "catalog_vectors", "interactions_export")}) USING (user_id)
GROUP BY user_id, days_inactive
"""

SIMILAR_PRODUCTS = f"""
WITH {CATALOG_VECTORS},
vectors AS (SELECT product_id, factors::DOUBLE[] AS v FROM catalog_vectors WHERE list_dot_product(v, v) > 0),
cosines AS (
    SELECT a.product_id, b.product_id AS similar_id, list_cosine_similarity(a.v, b.v) AS similarity
    FROM vectors a JOIN vectors b ON a.product_id <> b.product_id
)
SELECT product_id, rank, similar_id, similarity
FROM ({best("FROM cosines", "product_id", order_by_score("similarity", "similar_id"))})
"""
