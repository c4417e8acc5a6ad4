"""Publish the popularity ranking and distinct user counts per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aislerank.operators.combining import enrich_with_catalog
from aislerank.operators.ordering import number_rows
from aislerank.operators.popularity import (
    SERVED_PRODUCTS,
    popularity_order,
    product_popularity,
)
from aislerank.operators.sketches import monthly_user_sketches, unique_users_by_period
from aislerank.plans.inputs import ShopExport
from aislerank.profiles import EVENT_WEIGHTS
from aislerank.session import run_concurrently
from aislerank.sources.conforming import cast_keys
from aislerank.sources.releases import Release, publishing


def publish_top_products(
    ranking: DataFrame, release: Release, n: int = SERVED_PRODUCTS
) -> DataFrame:
    """Write the top ``n`` product IDs in rank order to ``top_products`` for the storefront."""
    top_products = ranking.filter(col("rank") <= n).select("rank", "product_id")
    return release.write("top_products", top_products.orderBy("rank").limit(n))


def publish_popularity(shop: ShopExport, release: Release) -> DataFrame:
    """Write the popularity ranking, top products and run metadata to a release, and return the stored ranking."""
    interactions, products = (
        cast_keys(df, {"product_id": "bigint"})
        for df in (shop.interactions, shop.raw_products)
    )
    totals = product_popularity(interactions)
    ranked, total_products = number_rows(totals, popularity_order(), "rank")
    ranking = release.write(
        "popularity",
        enrich_with_catalog(ranked.select("rank", *totals.columns), products),
    )
    run_concurrently(
        shop.spark,
        lambda: release.write_csv("popularity", ranking, ["rank"]),
        lambda: publish_top_products(ranking, release),
    )
    run_metadata = {
        "top_n": SERVED_PRODUCTS,
        "weight_map": EVENT_WEIGHTS,
        "total_products": total_products,
        "scoring": "weighted sum: "
        + ", ".join(f"{event}={weight}" for event, weight in EVENT_WEIGHTS.items()),
    }
    release.write_record("popularity_run", run_metadata)
    return ranking


def refresh_popularity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all products by weighted interactions for the non-personalized list shown to every visitor.

    Publishes ``popularity`` as Parquet and sorted CSV, along with ``top_products`` and the ``popularity_run`` metadata.
    """
    with publishing(spark, output_dir) as release:
        return publish_popularity(ShopExport(spark, input_dir), release)


def approx_unique_users(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each product's distinct user count per month and overall.

    Publishes ``monthly_user_sketches``, which ``unique_users_between`` can query for any range of months.
    """
    with publishing(spark, output_dir) as release:
        sketches = monthly_user_sketches(ShopExport(spark, input_dir).interactions)
        return unique_users_by_period(release.write("monthly_user_sketches", sketches))
