"""DuckDB SQL reference queries for the ``popularity`` jobs."""

from aislerank.plans.shared_sql import RANKING

REFRESH_POPULARITY = f"""
WITH {RANKING}
SELECT ranking.*, title, category, brand, price, rating FROM ranking LEFT JOIN products_export ON product_id = id
"""
