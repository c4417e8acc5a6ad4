"""Prune the catalog to its most popular products to increase user-item matrix density."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    try_divide,
)

from aislerank.operators.combining import PAIR_KEYS, global_aggregate, user_history
from aislerank.operators.ordering import with_global_rank, with_running_totals
from aislerank.operators.profiling import most_frequent_keys
from aislerank.sources.scratch import checkpoint

DEFAULT_CATALOG_SIZE = 200


def top_products_by_events(
    events: DataFrame, n: int = DEFAULT_CATALOG_SIZE
) -> DataFrame:
    """Return the top ``n`` products by unweighted event count."""
    return checkpoint(most_frequent_keys(events, "product_id", n))


def restrict_to_products(df: DataFrame, top_products: DataFrame) -> DataFrame:
    """Filter rows to the ``top_products_by_events``, which are small enough to broadcast. Duplicates are kept."""
    return df.join(broadcast(top_products), "product_id", "left_semi").select(
        *df.columns
    )


def head_coverage(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return a single row with the count and share of events covered by the ``top_products_by_events``."""
    head = products.agg(
        count("*").alias("products_kept"),
        coalesce(F.sum("events"), lit(0)).alias("events_kept"),
    )
    return head.withColumn("events_total", global_aggregate(events, count("*"))).select(
        "products_kept",
        "events_total",
        "events_kept",
        try_divide("events_kept", "events_total").alias("event_share"),
    )


def user_catalog_coverage(
    pruned_events: DataFrame, n: int = DEFAULT_CATALOG_SIZE
) -> DataFrame:
    """Return a single row with the user count after pruning and their mean coverage of an ``n``-product catalog."""
    per_user = user_history(pruned_events).groupBy("user_id").count()
    return per_user.agg(
        count("*").alias("users_left"),
        avg("count").alias("mean_products_per_user"),
        (avg("count") / n).alias("coverage"),
    )


def catalog_size_curve(events: DataFrame) -> DataFrame:
    """For every ``n``, compute the events, pairs and users retained when pruning to the top ``n`` products.

    A user is retained once ``n`` includes their highest-ranked product, so running totals cover all catalog sizes.
    """
    pairs = checkpoint(
        events.filter(col("product_id").isNotNull()).groupBy(*PAIR_KEYS).count()
    )
    products = pairs.groupBy("product_id").agg(
        F.sum("count").alias("events"), count("user_id").alias("users")
    )
    ranked = with_global_rank(products, [desc("events"), "product_id"], "n")
    new_users_by_rank = (
        pairs.filter(col("user_id").isNotNull())
        .join(ranked, "product_id")
        .groupBy("user_id")
        .agg(F.min("n").alias("n"))
        .groupBy("n")
        .agg(count("*").alias("newcomers"))
    )
    increments = ranked.join(new_users_by_rank, "n", "left").fillna({"newcomers": 0})
    curve = with_running_totals(
        increments, ["n"], events_kept="events", pairs="users", users_left="newcomers"
    )
    return curve.select(
        "n",
        "product_id",
        "events",
        (col("events_kept") / global_aggregate(events, count("*"))).alias(
            "event_share"
        ),
        "pairs",
        "users_left",
        (try_divide("pairs", "users_left") / col("n")).alias("coverage"),
    )
