"""Track item properties over time from repeated key-value snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from aislerank.functions.times import HOUR_MS, floor_div
from aislerank.operators.timelines import join_as_of

_SERIES_KEYS = ("itemid", "property")


def with_item_state(
    clicks: DataFrame, snapshots: DataFrame, properties: Sequence[str]
) -> DataFrame:
    """Add the item's point-in-time value of each property to each click, using an as-of join.

    Later snapshots are ignored, so no future data leaks into training. An explicit null overwrites an older value.
    """
    # Wrap values in a struct to distinguish an explicit null from a missing snapshot.
    value_cols = (
        when(col("property") == name, struct("property_value")).alias(name)
        for name in properties
    )
    property_values = snapshots.filter(col("property").isin(*properties)).select(
        "itemid", "epoch_ms", *value_cols
    )
    joined = join_as_of(clicks, property_values, ["itemid"], "epoch_ms")
    return joined.withColumns(
        {name: col(name)["property_value"] for name in properties}
    )


def _merge_periods(periods: DataFrame) -> DataFrame:
    """Within each ``slot``, merge every open-ended period with the next one if their values are equal."""
    slot_window = Window.partitionBy(*_SERIES_KEYS, "slot").orderBy("from_ms")
    previous_is_open = lag(col("to_ms").isNull(), default=False).over(slot_window)
    extends_previous = previous_is_open & lag("property_value").over(
        slot_window
    ).eqNullSafe(col("property_value"))
    return (
        periods.withColumns(
            {
                "starts": ~extends_previous,
                "ends_ms": coalesce("to_ms", lead("from_ms").over(slot_window)),
            }
        )
        .withColumn("period_no", count_if("starts").over(slot_window))
        .groupBy(*_SERIES_KEYS, "slot", "period_no", "property_value")
        .agg(
            F.min("from_ms").alias("from_ms"),
            max_by("ends_ms", "from_ms").alias("to_ms"),
            F.sum("reports").alias("reports"),
        )
    )


def property_history(snapshots: DataFrame) -> DataFrame:
    """Collapse snapshots into validity periods (SCD Type 2); the current period has a null ``to_ms``.

    Snapshots are merged within each hour first to limit skew from frequently reported items. Only an hour's first
    and last periods can cross its boundaries, so only those are shuffled to one task per item and property.
    """
    deduplicated = snapshots.groupBy(
        *_SERIES_KEYS, col("epoch_ms").alias("from_ms")
    ).agg(
        F.max("property_value").alias("property_value"),
        lit(None).cast("bigint").alias("to_ms"),
        lit(1).alias("reports"),
    )
    hourly = _merge_periods(
        deduplicated.withColumn("slot", floor_div(col("from_ms"), HOUR_MS))
    )
    is_interior = (col("period_no") > 1) & col("to_ms").isNotNull()
    merged = _merge_periods(hourly.withColumn("slot", when(is_interior, col("slot"))))
    return merged.select(*_SERIES_KEYS, "from_ms", "to_ms", "property_value", "reports")
