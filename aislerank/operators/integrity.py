"""Check the referential integrity of an event log against its user and product tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    size,
    try_divide,
    when,
)

from aislerank.functions.text import normalize_text
from aislerank.functions.times import is_unreadable_time
from aislerank.operators.combining import (
    with_optimizer_barrier,
    skew_join,
    union_tables,
)
from aislerank.profiles import EVENT_WEIGHTS


def referential_coverage(
    facts: DataFrame, dimension: DataFrame, key: str, row_weight: Column | int = 1
) -> DataFrame:
    """Return a one-row summary of the facts that match the dimension, and the dimension keys with and without facts.

    Null keys never match, and duplicate dimension keys match only once. For pre-aggregated facts,
    ``row_weight`` is the number of source rows that each row represents.
    """
    combined = union_tables(
        facts.select(key, lit(row_weight).alias("rows")),
        dimension.select(key, lit(0).alias("rows")).dropna(),
    )
    per_key = combined.groupBy(key).agg(
        bool_or(col("rows") == 0).alias("known"), F.sum("rows").alias("rows")
    )
    row_count = col("rows")
    in_dimension = col("known")
    event_count = coalesce(F.sum(row_count), lit(0))
    matched_count = coalesce(F.sum(when(in_dimension, row_count)), lit(0))
    return per_key.agg(
        event_count.alias("events"),
        matched_count.alias("matched_events"),
        try_divide(matched_count, event_count).alias("match_share"),
        count_if(in_dimension & (row_count > 0)).alias("active_keys"),
        count_if(in_dimension & (row_count == 0)).alias("idle_keys"),
    )


def orphan_keys(interactions: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the keys that have interactions but no dimension row, with their event count and latest timestamp."""
    activity = (
        interactions.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            count("*").alias("events"),
            F.max("interaction_timestamp").alias("last_seen"),
        )
    )
    return activity.join(dimension.select(key), key, "left_anti")


def flag_events(events: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Return the distinct invalid raw events, with their row count (``copies``) and failed checks (``problems``)."""
    distinct_events = events.groupBy(*events.columns).agg(count("*").alias("copies"))
    for key, dimension in (("user_id", users), ("product_id", products)):
        dimension_keys = (
            dimension.select(key).distinct().withColumn(f"known_{key}", lit(True))
        )
        distinct_events = skew_join(distinct_events, dimension_keys, key, "left")
    checks = {
        "missing_user": isnull("user_id"),
        "missing_product": isnull("product_id"),
        "missing_time": isnull("event_timestamp"),
        "unknown_user": isnotnull("user_id") & isnull("known_user_id"),
        "unknown_product": isnotnull("product_id") & isnull("known_product_id"),
        "bad_time": is_unreadable_time("event_timestamp"),
        "unknown_type": isnull("event_type")
        | ~normalize_text("event_type").isin(*EVENT_WEIGHTS),
        "repeated": col("copies") > 1,
    }
    failed_checks = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    return with_optimizer_barrier(
        distinct_events.select(
            *events.columns, "copies", failed_checks.alias("problems")
        )
    ).filter(size("problems") > 0)
