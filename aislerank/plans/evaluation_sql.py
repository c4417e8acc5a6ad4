"""DuckDB SQL equivalents of the queries in ``evaluation``."""

from aislerank.plans.shared_sql import (
    HYBRID_VECTORS,
    SCORE,
    SPLIT,
    SPLIT_VECTORS,
    quantize_score,
    top_ten,
)


def _user_metrics_sql(scores_sql: str) -> str:
    """Build the per-user metric CTEs from a query that scores every user-candidate pair."""
    return f"""
    labelled AS (SELECT user_id, score, split FROM ({scores_sql}) LEFT JOIN pairs USING (user_id, product_id)),
    placed AS (
        SELECT *, count(*) FILTER (split IS NULL) OVER at_least AS untouched_ahead,
               count(*) FILTER (split IS DISTINCT FROM 'train') OVER at_least AS untrained_ahead
        FROM labelled WINDOW at_least AS (PARTITION BY user_id ORDER BY score DESC)
    ),
    per_user AS (
        SELECT user_id, count(*) FILTER (split = 'train') AS trains, count(*) FILTER (split = 'test') AS tests,
               count(*) FILTER (split IS NULL) AS untouched,
               count(*) FILTER (split = 'test' AND untrained_ahead <= 10) AS hits,
               coalesce(1 - avg(untouched_ahead) FILTER (split = 'test') / nullif(untouched, 0), 0.5) AS test_auc,
               coalesce(1 - avg(untrained_ahead) FILTER (split = 'train') / nullif(untouched + tests, 0), 0.5)
                   AS train_auc
        FROM placed GROUP BY user_id
    )"""


_SAVED_MODEL_METRICS = f"""{SPLIT_VECTORS},
{_user_metrics_sql(f"SELECT user_id, product_id, {SCORE} AS score FROM split_users u, split_products p")}"""
_MEAN_METRICS = """count(*) AS n_users, avg(test_auc) AS test_auc,
avg(hits / 10) AS precision_at_10, avg(hits / tests) AS recall_at_10"""

RANKING_AUC = f"""
WITH {_SAVED_MODEL_METRICS}
SELECT user_id, 'train' AS split, trains AS positives, untouched + tests AS negatives, train_auc AS auc
FROM per_user WHERE trains > 0
UNION ALL SELECT user_id, 'test', tests, untouched, test_auc FROM per_user WHERE tests > 0
"""

PRECISION_RECALL_AT_10 = f"""
WITH {_SAVED_MODEL_METRICS}
SELECT user_id, tests AS positives, hits, hits / 10 AS precision_at_10, hits / tests AS recall_at_10
FROM per_user WHERE tests > 0
"""

EVALUATE_SAVED_MODEL = f"""
WITH {SPLIT}, {HYBRID_VECTORS},
{_user_metrics_sql(f"SELECT user_id, product_id, {quantize_score(SCORE)} AS score FROM hybrid_users u, hybrid_products p")}
SELECT segment, {_MEAN_METRICS} FROM (
    SELECT *, unnest([
        'all', CASE WHEN trains = 0 THEN '0' WHEN trains < 3 THEN '1_2' WHEN trains < 5 THEN '3_4' ELSE '5_plus' END
    ]) AS segment
    FROM per_user WHERE tests > 0
) GROUP BY segment
"""

POPULARITY_BASELINE = f"""
WITH {SPLIT},
popularity AS (SELECT product_id, coalesce(sum(weight) FILTER (split = 'train'), 0) AS score FROM pairs GROUP BY ALL),
{_user_metrics_sql("FROM (SELECT DISTINCT user_id FROM pairs), popularity")}
SELECT {_MEAN_METRICS} FROM per_user WHERE tests > 0
"""

RECOMMENDATION_EXPOSURE = f"""
WITH {SPLIT_VECTORS}, shown AS ({top_ten("split_users", "split_products", "train")})
SELECT product_id, count(rank) AS lists, avg(rank) AS mean_rank, count(split) AS hits,
       (SELECT count(*) FROM train WHERE train.product_id = split_products.product_id) AS train_users
FROM split_products LEFT JOIN shown USING (product_id) LEFT JOIN pairs USING (user_id, product_id)
GROUP BY split_products.product_id
"""
