"""Skew-resistant lag and as-of join operators for time-ordered rows.

A window partitioned by key alone would send all rows of a hot key (a crawler or a best seller) to one task. These
operators partition by key and time slot, then link the slots through the one or two boundary rows of each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from aislerank.functions.times import HOUR_MS, floor_div
from aislerank.operators.combining import skew_join, union_tables


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slot_width: int = HOUR_MS,
) -> DataFrame:
    """Add a ``previous`` struct of the ``order_by`` columns, lagged per key. The first column must be the time."""
    sort_key = struct(*order_by)
    slot_window = Window.partitionBy(*keys, "_slot").orderBy(*order_by)
    lagged = df.withColumn(
        "_slot", floor_div(col(order_by[0]), slot_width)
    ).withColumns(
        {
            "previous": lag(sort_key).over(slot_window),
            "_is_last": lead(order_by[0]).over(slot_window).isNull(),
        }
    )
    # Move each slot's first and last rows into one null slot per key, so the second lag crosses slot boundaries.
    is_boundary = col("previous").isNull() | col("_is_last")
    return (
        lagged.withColumn("_slot", when(~is_boundary, col("_slot")))
        .withColumn("previous", coalesce("previous", lag(sort_key).over(slot_window)))
        .drop("_slot", "_is_last")
    )


def join_as_of(
    events: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    slot_width: int = HOUR_MS,
) -> DataFrame:
    """Join each event to the latest non-null value, at or before its time, of each value column in ``updates``.

    Timestamps must be integers. If several updates share a timestamp, the maximum value is used.
    """
    value_cols = [name for name in updates.columns if name not in (*keys, time_col)]
    timeline = (
        union_tables(events.select(*keys, time_col, lit(True).alias("_asked")), updates)
        .groupBy(*keys, time_col)
        .agg(*(F.max(name).alias(name) for name in ("_asked", *value_cols)))
        .withColumn("_slot", floor_div(col(time_col), slot_width))
    )
    slotted_updates = updates.withColumn("_slot", floor_div(col(time_col), slot_width))
    event_slots = events.select(
        *keys, floor_div(col(time_col), slot_width).alias("_slot")
    )
    slot_end_values = (
        union_tables(event_slots, slotted_updates)
        .groupBy(*keys, "_slot")
        .agg(
            *(
                F.max(when(isnotnull(name), struct(time_col, name)))[name].alias(name)
                for name in value_cols
            )
        )
    )
    prior_slots = (
        Window.partitionBy(*keys)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = slot_end_values.withColumns(
        {name: last(name, ignorenulls=True).over(prior_slots) for name in value_cols}
    )
    # Seed rows carry values from prior slots. Their null timestamps sort first, so they start the forward fill.
    fill_window = (
        Window.partitionBy(*keys, "_slot")
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = union_tables(
        timeline, seeds.dropna(how="all", subset=value_cols)
    ).withColumns(
        {name: last(name, ignorenulls=True).over(fill_window) for name in value_cols}
    )
    joined = skew_join(
        events,
        filled.filter("_asked").select(*keys, time_col, *value_cols),
        [*keys, time_col],
    )
    return joined.select(*events.columns, *value_cols)
