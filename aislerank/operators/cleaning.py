"""Clean raw events, products and users for analysis and training."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, transform

from aislerank.functions.bands import age_group, price_range, rating_band, tenure_band
from aislerank.functions.numbers import event_weight
from aislerank.functions.text import (
    normalize_interests,
    normalize_text,
    parse_interests,
    strip,
)
from aislerank.functions.times import (
    elapsed_days,
    from_epoch_millis,
    is_unreadable_time,
    parse_timestamp,
)
from aislerank.operators.combining import attach_as_of, with_optimizer_barrier
from aislerank.profiles import (
    CATALOG_DEFAULTS,
    CLICK_WEIGHTS,
    EVENT_WEIGHTS,
    TRAIN_FEATURES,
    FeatureConfig,
)
from aislerank.sources.conforming import rename_and_select_columns

# Maps raw clickstream columns to their standard names.
CLICK_COLUMNS = {
    "visitorid": "user_id",
    "itemid": "product_id",
    "event": "interaction_type",
    "epoch_ms": "timestamp_ms",
}


def clean_events(
    events: DataFrame, weights: Mapping[str, int] = EVENT_WEIGHTS
) -> DataFrame:
    """Parse timestamps, normalize event types and add ``interaction_weight``.

    Rows with an unparseable timestamp are dropped (see ``rejected_events``); rows with a null timestamp are kept.
    """
    time_columns = {
        "_is_timeless": isnull("event_timestamp"),
        "event_timestamp": parse_timestamp("event_timestamp"),
    }
    # The barrier blocks predicate pushdown, which would parse each timestamp twice.
    valid_events = with_optimizer_barrier(events.withColumns(time_columns)).filter(
        col("_is_timeless") | isnotnull("event_timestamp")
    )
    normalized = valid_events.drop("_is_timeless").withColumn(
        "event_type", normalize_text("event_type")
    )
    return normalized.withColumn("interaction_weight", event_weight(weights=weights))


def rejected_events(events: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean_events`` drops because their timestamp cannot be parsed."""
    return events.filter(is_unreadable_time("event_timestamp"))


def fill_defaults(
    df: DataFrame, defaults: dict[str, str] = CATALOG_DEFAULTS
) -> DataFrame:
    """Replace nulls with a default per column. Empty strings are preserved."""
    return df.fillna(defaults)


def clean_products(
    products: DataFrame, config: FeatureConfig = TRAIN_FEATURES
) -> DataFrame:
    """Normalize category and brand, and add ``price_range`` and ``rating_band``."""
    return (fill_defaults(products) if config.fill_catalog else products).withColumns(
        {
            "category": normalize_text("category"),
            "brand": normalize_text("brand"),
            "price_range": price_range(col("price"), config),
            "rating_band": rating_band(col("rating"), config),
        }
    )


def with_tenure(
    users: DataFrame,
    start_col: str,
    config: FeatureConfig,
    interactions: DataFrame | None = None,
) -> DataFrame:
    """Parse ``start_col`` as a timestamp, and add ``tenure_days`` and ``tenure_band``."""
    return (
        attach_as_of(users, interactions, config.as_of)
        .withColumn(start_col, parse_timestamp(start_col))
        .withColumn("tenure_days", elapsed_days(start_col, "as_of"))
        .withColumn("tenure_band", tenure_band(col("tenure_days"), config))
        .drop("as_of")
    )


def user_interests(config: FeatureConfig) -> Column:
    """Parse the ``interests`` column into an array, cleaned according to ``config.user_text``."""
    interests = parse_interests("interests")
    if config.user_text == "normalized":
        return normalize_interests(interests)
    return transform(interests, strip) if config.user_text == "stripped" else interests


def clean_users(
    users: DataFrame,
    interactions: DataFrame | None,
    config: FeatureConfig = TRAIN_FEATURES,
) -> DataFrame:
    """Add ``age_group``, ``interests_parsed`` and tenure as of ``config.as_of`` (default: the latest interaction)."""
    return with_tenure(users, "registration_date", config, interactions).withColumns(
        {
            "gender": (
                strip("gender") if config.user_text == "stripped" else col("gender")
            ),
            "age_group": age_group(col("age"), config),
            "interests_parsed": user_interests(config),
        }
    )


def standardize_clickstream(clicks: DataFrame) -> DataFrame:
    """Standardize clickstream column names and add timestamps and weights. Unknown event types get a null weight."""
    renamed = rename_and_select_columns(
        clicks, CLICK_COLUMNS, keep=[*CLICK_COLUMNS.values(), "transactionid"]
    )
    return renamed.withColumns(
        {
            "interaction_timestamp": from_epoch_millis("timestamp_ms"),
            "interaction_weight": event_weight(
                "interaction_type", CLICK_WEIGHTS, default=None
            ),
        }
    )


def order_interactions(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Aggregate orders into one weighted row per customer and product, counting each line item as a purchase."""
    per_order = (
        line_items.filter(col("l_partkey").isNotNull())
        .groupBy(
            col("l_orderkey").alias("o_orderkey"), col("l_partkey").alias("product_id")
        )
        .count()
    )
    return (
        per_order.join(orders.filter(col("o_custkey").isNotNull()), "o_orderkey")
        .groupBy(col("o_custkey").alias("user_id"), "product_id")
        .agg(
            F.sum("count").alias("purchases"),
            (F.sum("count") * EVENT_WEIGHTS["purchase"]).alias("weight"),
            count("*").alias("n_orders"),
            F.max("o_orderdate").alias("last_purchase"),
        )
    )
