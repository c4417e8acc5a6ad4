"""Incremental table of the latest event per user-product pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from aislerank.operators.combining import PAIR_KEYS
from aislerank.operators.splitting import TIME, event_sort_key, last_per_key
from aislerank.sources.table_sets import TableSet

LATEST_TABLE = "latest_interactions"


def _get_latest_interactions(events: DataFrame) -> DataFrame:
    return last_per_key(
        events, PAIR_KEYS, event_sort_key(), first_seen=F.min("first_seen")
    )


def merge_interactions(tables: TableSet, delivery: DataFrame) -> None:
    """Upsert the latest event per user-product pair. Older, late-arriving events can only update ``first_seen``."""
    events = delivery.filter(isnotnull("user_id")).select(
        *PAIR_KEYS, "interaction_id", "event_type", TIME
    )
    with tables.batch():
        tables.merge(
            LATEST_TABLE,
            _get_latest_interactions(events.withColumn("first_seen", col(TIME))),
            PAIR_KEYS,
            _get_latest_interactions,
        )
