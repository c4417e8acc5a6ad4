"""Maintain all-time and seven-day product popularity from a stream of interactions.

Totals are kept in Spark's state store, which emits those that a batch changed. Scores never decrease, so the new
top products can be computed from the previous top products and those updates, without reading any other product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    current_timestamp,
    explode,
    isnotnull,
    isnull,
    lit,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from aislerank.functions.numbers import event_weight
from aislerank.operators.combining import (
    PAIR_KEYS,
    enrich_with_catalog,
    restrict_to_active,
    union_tables,
)
from aislerank.operators.ordering import top_per_group, with_global_rank
from aislerank.operators.popularity import (
    SERVED_PRODUCTS,
    popularity_order,
    product_scores,
    top_products,
    type_counts,
)
from aislerank.operators.splitting import TIME
from aislerank.sources.table_sets import TableSet
from aislerank.streaming.batches import build_batch_writer

PRODUCT_TOTALS = "product_totals"
TOP_PRODUCTS = "top_products"
WINDOW_TOTALS = "window_totals"
TRENDING = "trending"


def _merge_scores(existing: DataFrame, changed: DataFrame, *keys: str) -> DataFrame:
    return (
        union_tables(existing, changed)
        .groupBy(*keys, "product_id")
        .agg(F.max("total_score").alias("total_score"))
    )


def _aggregate_product_totals(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per product, summing new users and taking the maximum (latest) of each running total."""
    running_totals = (
        F.max(name).alias(name)
        for name in rows.columns
        if name not in ("product_id", "unique_users")
    )
    return rows.groupBy("product_id").agg(
        *running_totals, F.sum("unique_users").alias("unique_users")
    )


def _write_totals(tables: TableSet, updates: DataFrame) -> None:
    changed = tables.merge(
        PRODUCT_TOTALS,
        _aggregate_product_totals(updates),
        ["product_id"],
        _aggregate_product_totals,
    )
    candidates = _merge_scores(tables.read(TOP_PRODUCTS, like=changed), changed)
    tables.replace(TOP_PRODUCTS, top_products(candidates, SERVED_PRODUCTS))


def stream_popularity(interactions: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain ``product_totals`` and the ``top_products`` serving table."""
    # One aggregation tracks product totals (under a null user_id) and each user-product pair's first and last batch.
    # Streaming does not support distinct counts, so count the new pairs: those whose first batch is also their last.
    user_keys = explode(array_distinct(array("user_id", lit(None)))).alias("user_id")
    events = interactions.select(
        "product_id", "event_type", user_keys, current_timestamp().alias("batch")
    )
    is_new_pair = isnotnull("user_id") & (F.min("batch") == F.max("batch"))
    totals = events.groupBy(*PAIR_KEYS).agg(
        F.sum(event_weight()).alias("total_score"),
        *type_counts(),
        is_new_pair.cast("bigint").alias("unique_users"),
    )
    updates = totals.filter(isnull("user_id") | (col("unique_users") > 0))
    return build_batch_writer(updates.drop("user_id"), folder, _write_totals)


def get_current_ranking(tables: TableSet, products: DataFrame) -> DataFrame:
    """Return the full product ranking from the latest ``stream_popularity`` totals, with titles from the catalog."""
    return enrich_with_catalog(
        with_global_rank(tables.read(PRODUCT_TOTALS), popularity_order()),
        products,
        ["title"],
    )


def _upsert_trending_windows(tables: TableSet, changed: DataFrame) -> None:
    tables.upsert(WINDOW_TOTALS, changed, ["window_start", "product_id"])
    existing = restrict_to_active(
        tables.read(TRENDING, like=changed), changed, "window_start"
    )
    candidates = _merge_scores(existing, changed, "window_start")
    top_per_window = top_per_group(
        candidates, ["window_start"], popularity_order(), SERVED_PRODUCTS
    )
    tables.upsert(TRENDING, top_per_window, ["window_start"])


def stream_trending_products(interactions: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain ``window_totals`` and ``trending`` (the top 20) for seven-day windows starting at each UTC midnight."""
    totals = product_scores(interactions, window(TIME, "7 days", "1 day"))
    window_totals = totals.select(
        col("window.start").alias("window_start"), "product_id", "total_score"
    )
    return build_batch_writer(window_totals, folder, _upsert_trending_windows)
