"""DuckDB SQL equivalents of the ``serving`` jobs."""

from aislerank.plans.shared_sql import RANKING, SPLIT_VECTORS, top_ten

BATCH_RECOMMENDATIONS = f"""
WITH {SPLIT_VECTORS}, {RANKING},
strangers AS (
    (SELECT user_id FROM pairs UNION SELECT user_id FROM users_export) EXCEPT SELECT user_id FROM split_users
)
SELECT lists.*, title FROM (
    SELECT *, 'model' AS source FROM ({top_ten("split_users", "split_products", "train")})
    UNION ALL
    SELECT user_id, rank::INT, product_id, total_score, 'popular' FROM strangers, ranking WHERE rank <= 10
) lists JOIN products_export ON product_id = id
"""
