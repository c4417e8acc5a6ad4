"""Incremental table of daily score, event count and distinct user count per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from aislerank.functions.numbers import event_weight
from aislerank.functions.times import utc_date
from aislerank.operators.combining import union_tables
from aislerank.operators.splitting import TIME
from aislerank.sources.table_sets import TableSet

DAILY = "daily_popularity"
COUNTED_EVENTS = "counted_events"
COUNTED_USERS = "counted_users"
_DAILY_KEY = ["event_date", "product_id"]


def _aggregate_daily_totals(rows: DataFrame) -> DataFrame:
    sums = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("total_score", "events", "unique_users")
    )
    return rows.groupBy(*_DAILY_KEY).agg(*sums)


def add_interactions(tables: TableSet, delivery: DataFrame) -> None:
    """Add unprocessed interactions to the daily totals by event date, no matter how late they arrive."""
    enriched = delivery.withColumns(
        {"event_date": utc_date(TIME), "total_score": event_weight()}
    )
    events = enriched.select("interaction_id", *_DAILY_KEY, "user_id", "total_score")
    with tables.batch():
        new_events = tables.append_new(
            COUNTED_EVENTS, events.distinct(), ["interaction_id"]
        )
        daily_users = (
            new_events.dropna(subset="user_id")
            .select(*_DAILY_KEY, "user_id")
            .distinct()
        )
        new_daily_users = tables.append_new(
            COUNTED_USERS, daily_users, daily_users.columns
        )
        increments = union_tables(
            new_events.withColumn("events", lit(1)),
            new_daily_users.withColumn("unique_users", lit(1)),
        )
        tables.merge(
            DAILY,
            _aggregate_daily_totals(increments),
            _DAILY_KEY,
            _aggregate_daily_totals,
        )
