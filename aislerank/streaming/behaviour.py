"""Streaming jobs for sessionisation, cart abandonment and user inactivity.

A late-arriving row can merge two sessions, mark an abandoned cart as purchased or retract an inactivity alert. Each
job therefore stores a summary of the events and recomputes only the results that a batch can affect. Stored
summaries are read from the earliest affected time onwards, so older files are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from aislerank.functions.times import DAY_MICROS, from_epoch_millis
from aislerank.operators import behaviour
from aislerank.operators.behaviour import (
    CART_TIMEOUT_MICROS,
    INACTIVE_DAYS,
    SESSION_GAP_MS,
)
from aislerank.operators.combining import PAIR_KEYS, skew_join, union_tables
from aislerank.operators.splitting import TIME
from aislerank.sources.scratch import checkpoint
from aislerank.sources.table_sets import TableSet
from aislerank.streaming.batches import build_batch_writer

SESSIONS = "sessions"
SESSION_PIECES = "session_pieces"
CARTS, PURCHASES = "carts", "purchases"
ALERTS, ACTIVITY = "alerts", "activity"


def _min_since_literal(visitors: DataFrame) -> Column:
    """Return the minimum ``since_ms`` as a literal, to allow predicate pushdown to the file scan."""
    return lit(visitors.agg(F.min("since_ms")).first()[0]).cast("bigint")


def _update_sessions(tables: TableSet, clicks: DataFrame) -> None:
    partial_sessions = tables.append(SESSION_PIECES, behaviour.session_pieces(clicks))
    if SESSIONS not in tables:
        tables.replace(SESSIONS, behaviour.visitor_sessions(partial_sessions))
        return
    # Recompute each visitor's sessions, starting from the first one that a new click can extend.
    first_clicks = partial_sessions.groupBy("visitorid").agg(
        F.min("first_ms").alias("since_ms")
    )
    is_extendable = unix_millis("session_end") >= col("since_ms") - SESSION_GAP_MS
    cutoff = from_epoch_millis(_min_since_literal(first_clicks) - SESSION_GAP_MS)
    sessions = tables.read(SESSIONS).filter(col("session_end") >= cutoff)
    stale = checkpoint(sessions.join(first_clicks, "visitorid").filter(is_extendable))
    starts = union_tables(
        first_clicks,
        stale.select("visitorid", unix_millis("session_start").alias("since_ms")),
    )
    recompute_from = starts.groupBy("visitorid").agg(
        F.min("since_ms").alias("since_ms")
    )
    recent = tables.read(SESSION_PIECES).filter(
        col("first_ms") >= _min_since_literal(starts)
    )
    affected = checkpoint(
        skew_join(recent, recompute_from, "visitorid").filter(
            col("first_ms") >= col("since_ms")
        )
    )
    tables.upsert(
        SESSIONS,
        behaviour.visitor_sessions(affected),
        ["visitorid", "session_start"],
        stale,
    )


def stream_visitor_sessions(clicks: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain the ``sessions`` table from a clickstream, including sessions that are still open."""
    return build_batch_writer(clicks, folder, _update_sessions)


def _advance_event_time(tables: TableSet, events: DataFrame) -> tuple[int, int, int]:
    """Update the stream's maximum event time. Return (batch minimum, previous maximum, new maximum) in microseconds."""
    batch_min_us, batch_max_us = events.agg(
        unix_micros(F.min(TIME)), unix_micros(F.max(TIME))
    ).first()
    end_times = [
        end_us
        for end_us in (tables.notes.get("end_us"), batch_max_us)
        if end_us is not None
    ]
    if not end_times:
        return 0, 0, 0
    tables.notes["end_us"] = max(end_times)
    return (
        end_times[0] if batch_min_us is None else batch_min_us,
        end_times[0],
        max(end_times),
    )


def _update_carts(tables: TableSet, events: DataFrame) -> None:
    batch_min_us, prev_end_us, end_us = _advance_event_time(tables, events)
    cutoff = timestamp_micros(lit(min(batch_min_us, prev_end_us) - CART_TIMEOUT_MICROS))
    carts = behaviour.cart_events(events)
    new_purchases = tables.append(PURCHASES, behaviour.purchase_events(events))
    if CARTS in tables:
        recent_carts = tables.read(CARTS).filter(col("carted_at") >= cutoff)
        matched_carts = skew_join(
            recent_carts,
            new_purchases.select(*PAIR_KEYS).distinct(),
            PAIR_KEYS,
            "left_semi",
        )
        carts = (
            union_tables(
                carts, matched_carts, recent_carts.filter(col("status") == "open")
            )
            .select(*carts.columns)
            .distinct()
        )
    purchases = tables.read(PURCHASES).filter(col("purchased_at") >= cutoff)
    tables.upsert(
        CARTS,
        behaviour.cart_outcomes(checkpoint(carts), purchases, lit(end_us)),
        ["interaction_id"],
    )


def stream_abandoned_carts(interactions: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain the ``carts`` table, which marks each cart event as purchased within a day, abandoned or open."""
    return build_batch_writer(
        behaviour.timed_user_events(interactions), folder, _update_carts
    )


def _update_alerts(tables: TableSet, events: DataFrame) -> None:
    _, prev_end_us, end_us = _advance_event_time(tables, events)
    timeout_us = INACTIVE_DAYS * DAY_MICROS
    changed = tables.merge(
        ACTIVITY,
        behaviour.activity_spans(events),
        ["slot", "user_id"],
        behaviour.merge_spans,
    )
    # Users with no new events can also become inactive as event time advances.
    slots = tables.spark.range(
        prev_end_us // timeout_us - 1, end_us // timeout_us, numPartitions=1
    ).toDF("slot")
    timed_out = tables.read_keys(ACTIVITY, slots).filter(
        col("last_us").between(prev_end_us - timeout_us, end_us - timeout_us)
    )
    users = checkpoint(union_tables(changed, timed_out).select("user_id").distinct())
    tables.upsert(
        ALERTS,
        behaviour.find_inactivity_periods(
            tables.read_keys(ACTIVITY, users), lit(end_us)
        ),
        ["user_id"],
        stale=users,
    )


def stream_inactivity_alerts(interactions: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain the ``alerts`` table, which records each time a user is inactive for 30 days and when they return."""
    return build_batch_writer(
        behaviour.timed_user_events(interactions), folder, _update_alerts
    )
