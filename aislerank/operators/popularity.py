"""Rank products by the summed weight of their events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    explode,
    lag,
    lead,
    sequence,
    size,
    sort_array,
    when,
)

from aislerank.functions.numbers import event_weight
from aislerank.functions.times import utc_month
from aislerank.operators.combining import enrich_ranking, global_aggregate
from aislerank.operators.ordering import top_n, top_per_group
from aislerank.profiles import EVENT_WEIGHTS
from aislerank.sources.scratch import checkpoint

COUNTED_TYPES = ("view", "cart", "wishlist", "purchase")
SERVED_PRODUCTS = 20


def popularity_order() -> list[Column]:
    """Return the ranking sort order: score descending, with ties broken by ascending product ID."""
    return [desc("total_score"), asc("product_id")]


def product_scores(interactions: DataFrame, *group_by: Column | str) -> DataFrame:
    """Sum event weights into a ``total_score`` per product, optionally grouped by additional columns."""
    return interactions.groupBy(*group_by, "product_id").agg(
        F.sum(event_weight()).alias("total_score")
    )


def type_counts() -> list[Column]:
    """Return a count aggregate for each event type in ``COUNTED_TYPES``."""
    return [
        count_if(col("event_type") == name).alias(f"{name}_count")
        for name in COUNTED_TYPES
    ]


def product_popularity(
    interactions: DataFrame, weights: Mapping[str, int] = EVENT_WEIGHTS
) -> DataFrame:
    """Compute each product's score, counts by event type and distinct users from all rows, including guest events."""
    return interactions.groupBy("product_id").agg(
        F.sum(event_weight(weights=weights)).alias("total_score"),
        *type_counts(),
        count_distinct("user_id").alias("unique_users"),
    )


def top_products(scores: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` products by ``total_score``."""
    return top_n(scores.select("product_id", "total_score"), popularity_order(), n)


def popular_products(scores: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products with catalog details. Products missing from the catalog leave gaps in the ranks."""
    return enrich_ranking(top_products(scores, n), products)


def category_popularity(
    scores: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products per category, with their share of the category's total score."""
    scored = scores.join(products.select("product_id", "category"), "product_id")
    totals = scored.groupBy("category").agg(
        F.sum("total_score").alias("category_score")
    )
    share = col("total_score") / col("category_score")
    top_by_category = top_per_group(scored, ["category"], popularity_order(), n)
    return top_by_category.join(totals, "category").select(
        *top_by_category.columns, share.alias("category_share")
    )


def _monthly_top_products(events: DataFrame, n: int) -> DataFrame:
    """For each month with events, return the top ``n`` products over all prior months and flag new entries."""
    monthly_scores = checkpoint(product_scores(events, "month_start"))
    product_window = Window.partitionBy("product_id").orderBy("month_start")
    # Forward-fill each product's cumulative score into later months, up to and including its next month with events.
    cumulative_scores = monthly_scores.select(
        "product_id",
        F.sum("total_score").over(product_window).alias("total_score"),
        col("month_start").alias("since"),
        lead("month_start").over(product_window).alias("until"),
    ).withColumn(
        "months",
        global_aggregate(monthly_scores, sort_array(collect_set("month_start"))),
    )
    start_index = array_position("months", col("since"))
    end_index = coalesce(array_position("months", col("until")), size("months"))
    filled_scores = cumulative_scores.withColumn(
        "month_no", explode(sequence(start_index, end_index))
    ).filter(col("month_no") > start_index)
    month_start = element_at("months", col("month_no").cast("int")).alias("month_start")
    rankings = top_per_group(
        filled_scores.select(month_start, "month_no", "product_id", "total_score"),
        ["month_start"],
        popularity_order(),
        n,
    )
    is_new = ~lag("month_no").over(product_window).eqNullSafe(col("month_no") - 1)
    return checkpoint(
        rankings.select("month_start", "product_id", is_new.alias("is_new"))
    )


def popularity_backtest(interactions: DataFrame, n: int = SERVED_PRODUCTS) -> DataFrame:
    """Backtest a monthly refresh of the top ``n`` products, counting event and user hits for each month."""
    events = interactions.filter(col("interaction_timestamp").isNotNull()).withColumn(
        "month_start", utc_month("interaction_timestamp")
    )
    rankings = _monthly_top_products(events, n)
    # The rankings are safe to broadcast: they hold at most n rows per calendar month.
    per_user = (
        events.join(broadcast(rankings), ["month_start", "product_id"], "left")
        .groupBy("month_start", "user_id")
        .agg(count("*").alias("events"), count("is_new").alias("hits"))
    )
    monthly_hits = per_user.groupBy("month_start").agg(
        F.sum("events").alias("events"),
        F.sum("hits").alias("events_hit"),
        count("user_id").alias("n_users"),
        count(when(col("hits") > 0, col("user_id"))).alias("users_hit"),
    )
    turnover = rankings.groupBy("month_start").agg(
        count_if("is_new").alias("new_entries")
    )
    return monthly_hits.join(turnover, "month_start", "left").fillna({"new_entries": 0})
