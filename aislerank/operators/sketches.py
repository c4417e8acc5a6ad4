"""Approximate aggregations using mergeable sketches, for logs where exact counts would need a large shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from aislerank.functions.times import utc_month
from aislerank.operators.combining import union_tables
from aislerank.operators.ordering import top_n
from aislerank.operators.profiling import activity_counts

# 2 ** 14 HyperLogLog (HLL) registers give a standard error of 0.8%.
_REGISTER_BITS = 14
PERCENTS = (25, 50, 75, 90, 99)


def monthly_user_sketches(interactions: DataFrame) -> DataFrame:
    """Count known users' events and build an HLL user sketch per product and month. Null times get a null month."""
    return (
        interactions.filter(col("user_id").isNotNull())
        .groupBy("product_id", utc_month("interaction_timestamp").alias("month"))
        .agg(
            count("*").alias("events"),
            hll_sketch_agg("user_id", _REGISTER_BITS).alias("users"),
        )
    )


def unique_users_between(
    sketches: DataFrame, month_range: tuple[date, date] | None = None
) -> DataFrame:
    """Estimate distinct users per product over an inclusive range of month start dates, or over all events."""
    filtered = (
        sketches.filter(col("month").between(*month_range)) if month_range else sketches
    )
    return filtered.groupBy("product_id").agg(
        F.sum("events").alias("events"),
        hll_sketch_estimate(hll_union_agg("users")).alias("unique_users"),
    )


def unique_users_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per product for each month (e.g. ``2025-03``) and overall (``all``)."""
    monthly = sketches.filter(col("month").isNotNull()).select(
        "product_id",
        date_format("month", "yyyy-MM").alias("period"),
        "events",
        hll_sketch_estimate("users").alias("unique_users"),
    )
    return union_tables(
        monthly, unique_users_between(sketches).withColumn("period", lit("all"))
    )


def activity_quantiles(
    events: DataFrame, key: str, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of the event count per key, with a rank error of at most ``n / 10_000`` for ``n`` keys."""
    estimates = percentile_approx(
        "events", [percentile / 100 for percentile in percentiles], accuracy=10_000
    )
    summary = activity_counts(events, key).agg(
        count("*").alias("n"), estimates.alias("estimates")
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return summary.select(
        "n", explode(by_percentile).alias("percent", "events")
    ).select("percent", "n", "events")


def frequent_items(
    events: DataFrame, key: str, n: int, error: float = 1e-4
) -> DataFrame:
    """Estimate the ``n`` most frequent keys and their ``events`` counts, to within ``error`` times the row count.

    Each task shuffles only a Misra-Gries summary: its m largest counts, each reduced by the (m + 1)th largest. This
    undercounts any key by at most task rows / (m + 1). Zero counts are retained so there are always keys to return.
    """
    capacity = max(n, ceil(1 / error))

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = []
        for batch in batches:
            counts = pa.table(pc.value_counts(batch[key]).flatten(), [key, "rows"])
            merged = (
                pa.concat_tables([*summary, counts])
                .group_by(key, use_threads=False)
                .aggregate([("rows", "sum")])
            )
            top_indices = pc.select_k_unstable(
                merged, capacity + 1, [("rows_sum", "descending"), (key, "ascending")]
            )
            ranked = merged.take(top_indices)
            decrement = ranked["rows_sum"][capacity] if len(ranked) > capacity else 0
            summary = [
                pa.table(
                    {
                        key: ranked[key],
                        "rows": pc.subtract(ranked["rows_sum"], decrement),
                    }
                )[:capacity]
            ]
        for table in summary:
            yield from table.to_batches()

    keys = events.select(key).dropna()
    summaries = keys.mapInArrow(
        summarise_partition, f"{key} {keys.dtypes[0][1]}, rows bigint"
    )
    estimates = summaries.groupBy(key).agg(
        greatest(F.sum("rows"), lit(1)).alias("events")
    )
    return top_n(estimates, [desc("events"), key], n)
