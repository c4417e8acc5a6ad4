"""Ingest and clean raw shop events as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from aislerank.functions.times import utc_date
from aislerank.operators.cleaning import clean_events, rejected_events
from aislerank.sources.table_sets import TableSet
from aislerank.streaming.batches import deduplicate_stream, build_batch_writer

EVENTS = "events"
REJECTED_EVENTS = "rejected_events"


def _write_events(tables: TableSet, raw: DataFrame) -> None:
    event_date = utc_date("event_timestamp").alias("event_date")
    tables.append(
        EVENTS, clean_events(raw).select(*raw.columns, event_date, "interaction_weight")
    )
    tables.append(REJECTED_EVENTS, rejected_events(raw))


def stream_ingest_shop_events(events: DataFrame, folder: str) -> DataStreamWriter:
    """Deduplicate events with no time limit, and append each to either ``events`` or ``rejected_events``."""
    return build_batch_writer(
        deduplicate_stream(events, ["event_id"]), folder, _write_events
    )
