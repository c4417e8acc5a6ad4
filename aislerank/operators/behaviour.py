"""User behaviour over time: sessions, funnels, carts, retention and inactivity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    lit,
    months_between,
    timestamp_micros,
    unix_micros,
    when,
)

from aislerank.functions.numbers import event_weight
from aislerank.functions.times import (
    DAY_MICROS,
    HOUR_MICROS,
    MINUTE_MS,
    elapsed_days,
    from_epoch_millis,
    parse_timestamp,
    floor_div,
    utc_month,
)
from aislerank.operators.combining import (
    PAIR_KEYS,
    global_aggregate,
    skew_join,
    union_tables,
)
from aislerank.operators.splitting import TIME
from aislerank.operators.timelines import join_as_of
from aislerank.profiles import CLICK_WEIGHTS
from aislerank.sources.scratch import checkpoint

INACTIVE_DAYS = 30
SESSION_GAP_MS = 30 * MINUTE_MS
CART_TIMEOUT_MICROS = DAY_MICROS


def timed_user_events(interactions: DataFrame) -> DataFrame:
    """Filter to interactions with a non-null user id and timestamp."""
    return interactions.filter(col("user_id").isNotNull() & col(TIME).isNotNull())


def days_inactive(events: DataFrame) -> DataFrame:
    """Return each user's ``last_event`` and the number of full days between it and the latest event in the log."""
    last_events = (
        timed_user_events(events)
        .groupBy("user_id")
        .agg(F.max(TIME).alias("last_event"))
    )
    with_as_of = last_events.withColumn("today", global_aggregate(events, F.max(TIME)))
    return with_as_of.select(
        "user_id",
        "last_event",
        elapsed_days("last_event", "today").alias("days_inactive"),
    )


def inactivity_churn(events: DataFrame, days: int = INACTIVE_DAYS) -> DataFrame:
    """Flag users inactive for at least ``days`` days as churned, and add the overall churn rate to every row."""
    users = checkpoint(
        days_inactive(events).withColumn("churned", col("days_inactive") >= days)
    )
    return users.withColumn(
        "churn_rate", global_aggregate(users, avg(col("churned").cast("int")))
    )


def conversion_funnel(interactions: DataFrame) -> DataFrame:
    """Count the users who viewed each product, then added it to the cart, then purchased it."""
    events = timed_user_events(interactions)
    event_type = col("event_type")
    viewed = checkpoint(
        events.filter(event_type.isin("view", "purchase"))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min(when(event_type == "view", col(TIME))).alias("first_view"),
            F.max(when(event_type == "purchase", col(TIME))).alias("last_purchase"),
        )
        .filter(col("first_view").isNotNull())
    )
    carted = (
        events.filter(event_type == "cart")
        .select(*PAIR_KEYS, TIME)
        .distinct()
        .join(viewed, PAIR_KEYS)
        .filter(col(TIME) >= col("first_view"))
        .select(
            *PAIR_KEYS,
            when(col(TIME) <= col("last_purchase"), 3).otherwise(2).alias("step"),
        )
    )
    steps = union_tables(viewed.select(*PAIR_KEYS, lit(1).alias("step")), carted)
    furthest_steps = steps.groupBy(*PAIR_KEYS).agg(F.max("step").alias("step"))
    counts = furthest_steps.groupBy("product_id").agg(
        count("*").alias("viewers"),
        count_if(col("step") >= 2).alias("carters"),
        count_if(col("step") == 3).alias("buyers"),
    )
    return counts.withColumn("conversion", col("buyers") / col("viewers"))


def retention_cohorts(users: DataFrame, interactions: DataFrame) -> DataFrame:
    """Compute the fraction of each monthly registration cohort that is active in that month and each later one."""
    registered = users.withColumn(
        "registered_at", parse_timestamp("registration_date")
    ).dropna(subset="registered_at")
    cohorts = registered.select("user_id", utc_month("registered_at").alias("cohort"))
    active_months = (
        timed_user_events(interactions)
        .select("user_id", utc_month(TIME).alias("month"))
        .distinct()
    )
    active_counts = (
        active_months.join(cohorts, "user_id")
        .filter(col("month") >= col("cohort"))
        .groupBy(
            "cohort", months_between("month", "cohort").cast("int").alias("month_no")
        )
        .agg(count("*").alias("active_users"))
    )
    sizes = cohorts.groupBy("cohort").agg(count("*").alias("cohort_users"))
    return active_counts.join(sizes, "cohort").withColumn(
        "retention", col("active_users") / col("cohort_users")
    )


def session_pieces(clicks: DataFrame) -> DataFrame:
    """Pre-aggregate clicks by visitor, item and time slot. A slot is too short to contain a session timeout."""
    return clicks.groupBy(
        "visitorid", floor_div(col("epoch_ms"), SESSION_GAP_MS).alias("slot"), "itemid"
    ).agg(
        F.min("epoch_ms").alias("first_ms"),
        F.max("epoch_ms").alias("last_ms"),
        count("*").alias("events"),
        F.sum(event_weight("event", CLICK_WEIGHTS, default=0)).alias("engagement"),
    )


def visitor_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Sessionize the output of ``session_pieces``. A session ends after more than 30 minutes of inactivity.

    Each visitor's window partition has one row per slot, so the time range bounds its size, even for a crawler.
    """
    slots = partial_sessions.groupBy("visitorid", "slot").agg(
        F.min("first_ms").alias("opens"), F.max("last_ms").alias("closes")
    )
    window = Window.partitionBy("visitorid").orderBy("slot")
    is_same_session = coalesce(
        col("opens") - lag("closes").over(window) <= SESSION_GAP_MS, lit(False)
    )
    slot_sessions = slots.withColumn(
        "start_ms", when(~is_same_session, col("opens"))
    ).select(
        "visitorid",
        "slot",
        from_epoch_millis(F.max("start_ms").over(window)).alias("session_start"),
    )
    return (
        skew_join(partial_sessions, slot_sessions, ["visitorid", "slot"])
        .groupBy("visitorid", "session_start")
        .agg(
            from_epoch_millis(F.max("last_ms")).alias("session_end"),
            F.sum("events").alias("events"),
            count_distinct("itemid").alias("n_items"),
            F.sum("engagement").alias("engagement"),
        )
    )


def activity_spans(interactions: DataFrame, days: int = INACTIVE_DAYS) -> DataFrame:
    """Return each user's first and last event time, in microseconds, per time slot of ``days`` days.

    A slot is too short to contain a full inactivity period.
    """
    event_us = unix_micros(TIME)
    return (
        timed_user_events(interactions)
        .groupBy("user_id", floor_div(event_us, days * DAY_MICROS).alias("slot"))
        .agg(F.min(event_us).alias("first_us"), F.max(event_us).alias("last_us"))
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge the ``activity_spans`` of several event batches into one row per user and slot."""
    return spans.groupBy("user_id", "slot").agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us")
    )


def find_inactivity_periods(
    spans: DataFrame, end_us: Column, days: int = INACTIVE_DAYS
) -> DataFrame:
    """Find each user's activity gaps of at least ``days`` days up to the end of the log, with any return time."""
    min_gap_us = days * DAY_MICROS
    gaps = spans.withColumn(
        "next_us", lead("first_us").over(Window.partitionBy("user_id").orderBy("slot"))
    )
    return gaps.filter(
        coalesce("next_us", end_us) - col("last_us") >= min_gap_us
    ).select(
        "user_id",
        timestamp_micros("last_us").alias("last_seen"),
        timestamp_micros(col("last_us") + min_gap_us).alias("lapsed_at"),
        timestamp_micros("next_us").alias("returned_at"),
    )


def cart_events(interactions: DataFrame) -> DataFrame:
    """Return the distinct cart events with a non-null user id and timestamp."""
    carts = timed_user_events(interactions).filter(col("event_type") == "cart")
    return carts.select(
        "interaction_id", *PAIR_KEYS, col(TIME).alias("carted_at")
    ).distinct()


def purchase_events(interactions: DataFrame) -> DataFrame:
    """Return purchase events deduplicated by user, product and timestamp."""
    purchases = timed_user_events(interactions).filter(col("event_type") == "purchase")
    return purchases.select(*PAIR_KEYS, col(TIME).alias("purchased_at")).distinct()


def cart_outcomes(carts: DataFrame, purchases: DataFrame, end_us: Column) -> DataFrame:
    """Classify each cart as ``bought`` within a day, ``abandoned``, or still ``open`` at the end of the log."""
    # Negate the timestamps so that the backward as-of join matches the next purchase.
    matched = join_as_of(
        carts.withColumn("tick", -unix_micros("carted_at")),
        purchases.withColumn("tick", -unix_micros("purchased_at")),
        PAIR_KEYS,
        "tick",
        HOUR_MICROS,
    )
    deadline = unix_micros("carted_at") + CART_TIMEOUT_MICROS
    is_converted = unix_micros("purchased_at") <= deadline
    return matched.select(
        *carts.columns,
        when(is_converted, col("purchased_at")).alias("purchased_at"),
        when(is_converted, "bought")
        .when(end_us > deadline, "abandoned")
        .otherwise("open")
        .alias("status"),
    )
