"""Ranks, running totals, top-k and sampling, without sorting a whole table in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from aislerank.functions.numbers import integer_array
from aislerank.operators.combining import with_optimizer_barrier
from aislerank.sources.scratch import checkpoint

SortOrder = Sequence[Column | str]

# The low bits of ``monotonically_increasing_id`` hold the row index within a partition.
_IDS_PER_PARTITION = 1 << 33
# Up to this row count, a top-k finds any position more cheaply than a distributed sort.
TOP_K_ROWS = 20_000


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and sort the rows, adding each row's partition ID and index within the partition.

    Range boundaries are sampled, so the result is checkpointed to keep them stable across downstream actions.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = monotonically_increasing_id() % _IDS_PER_PARTITION
    return checkpoint(
        partitioned.withColumns({"_range": spark_partition_id(), "_place": row_index})
    )


def _partition_offset(totals: Mapping[int, int]) -> Column:
    """Return the sum of the totals of all partitions that precede the row's partition."""
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return integer_array(offsets)[col("_range")]


def number_rows(df: DataFrame, order_by: SortOrder, name: str) -> tuple[DataFrame, int]:
    """Add a one-based global row number in the given order, and return the result with its row count.

    End ``order_by`` with a unique key to make the numbering deterministic and spread ties across partitions.
    """
    partitioned = _range_partition_and_sort(df, order_by)
    partition_sizes = dict(partitioned.groupBy("_range").count().collect())
    row_number = _partition_offset(partition_sizes) + col("_place") + 1
    return partitioned.withColumn(name, row_number).drop("_range", "_place"), sum(
        partition_sizes.values()
    )


def with_global_rank(
    df: DataFrame, order_by: SortOrder, name: str = "rank"
) -> DataFrame:
    """Add a consecutive, one-based global rank as the first column."""
    return number_rows(df, order_by, name)[0].select(name, *df.columns)


def with_running_totals(df: DataFrame, order_by: SortOrder, **totals: str) -> DataFrame:
    """Add the running sums of integer columns over the whole table, given as ``result_name="column"``."""
    partitioned = _range_partition_and_sort(df, order_by)
    partition_sums = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(source).alias(name) for name, source in totals.items()))
        .collect()
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: _partition_offset({row["_range"]: row[name] for row in partition_sums})
        + F.sum(source).over(running_window)
        for name, source in totals.items()
    }
    return partitioned.withColumns(running_totals).drop("_range", "_place")


def nth_smallest(df: DataFrame, n: int, size: int) -> Row:
    """Return the ``n``-th row (one-based) when sorted by all columns. ``size`` is the row count of ``df``."""
    if size <= TOP_K_ROWS:
        return df.orderBy(*df.columns).offset(n - 1).first()
    cumulative_counts = with_running_totals(
        df.groupBy(*df.columns).count(), df.columns, through="count"
    )
    return (
        cumulative_counts.filter(col("through") >= n)
        .orderBy("through")
        .select(*df.columns)
        .first()
    )


def top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``rank``, merging only the local top ``n`` of each partition."""
    top_rows = with_optimizer_barrier(
        df.orderBy(*order_by).limit(n).withColumn("_list", lit(0))
    )
    return top_per_group(top_rows, ["_list"], order_by, n).drop("_list")


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank``.

    Spark also applies the window group limit before the shuffle, so a skewed group shuffles only ``n`` rows per task.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= n).select(
        *group_by, "rank", *(name for name in df.columns if name not in group_by)
    )


def rank_per_user(scores: DataFrame, n: int = 10) -> DataFrame:
    """Return each user's top ``n`` products from a table of ``user_id``, ``product_id`` and ``score``."""
    return top_per_group(scores, ["user_id"], [desc("score"), "product_id"], n)


def sample_share(df: DataFrame, share: float, key: str, seed: int = 42) -> DataFrame:
    """Sample approximately the fraction ``share`` of rows by a seeded hash of ``key``, independent of row order."""
    return df.filter(xxhash64(lit(seed), key) / 2.0**64 + 0.5 <= share)


def sample_rows(
    df: DataFrame, n: int, key: str | None = None, seed: int = 42
) -> DataFrame:
    """Sample exactly ``n`` rows, or ``n`` distinct values of ``key``, without replacement.

    Sampling uses a seeded hash, so it does not depend on row order or partitioning.
    """
    population = df.select(key).distinct() if key else df
    return population.orderBy(
        xxhash64(lit(seed), *population.columns), *population.columns
    ).limit(n)
