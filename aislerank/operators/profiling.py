"""Data profiling operators for assessing whether a table is suitable for training a recommender."""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    grouping,
    inline,
    isnan,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from aislerank.functions.numbers import rounded_ratio
from aislerank.functions.times import elapsed_days
from aislerank.operators.combining import (
    PAIR_KEYS,
    global_aggregate,
    union_tables,
    union_with_label,
)
from aislerank.operators.ordering import top_n, with_global_rank, with_running_totals
from aislerank.operators.splitting import TRAIN_FRACTION
from aislerank.sources.conforming import quoted_col

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
ACTIVITY_THRESHOLDS = (3, 5)


def unpivot_metrics(metrics: DataFrame, value_type: str = "double") -> DataFrame:
    """Unpivot a single-row DataFrame into ``metric`` and ``value`` rows."""
    typed = metrics.select(
        *(quoted_col(name).cast(value_type).alias(name) for name in metrics.columns)
    )
    return typed.unpivot([], None, "metric", "value")


def labelled_metrics(
    df: DataFrame, prefix: str, label_col: str, value_col: str
) -> DataFrame:
    """Return a metric named ``prefix:label`` for each row with a non-null label."""
    metric = concat(lit(f"{prefix}:"), label_col).alias("metric")
    return df.filter(col(label_col).isNotNull()).select(
        metric, col(value_col).alias("value")
    )


def is_missing(df: DataFrame, name: str) -> Column:
    """Return a predicate that is true where the column is null or NaN. Empty strings do not count as missing."""
    column = quoted_col(name)
    return (
        column.isNull() | isnan(column)
        if dict(df.dtypes)[name] in ("float", "double")
        else column.isNull()
    )


def null_profile(
    df: DataFrame,
    only_missing: bool = False,
    most_first: bool = False,
    copies: str | None = None,
) -> DataFrame:
    """Return one row per column with its type, missing value count and the table's shape, in a single pass.

    ``most_first`` sorts by missing count, descending. For pre-aggregated input, ``copies`` names the row count column.
    """
    profiled_dtypes = [(name, dtype) for name, dtype in df.dtypes if name != copies]

    def count_rows(condition: Column) -> Column:
        return (
            coalesce(F.sum(when(condition, col(copies))), lit(0))
            if copies
            else count_if(condition)
        )

    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
            count_rows(is_missing(df, name)).alias("null_count"),
        )
        for name, dtype in profiled_dtypes
    )
    counts = df.agg(
        count_rows(lit(True)).alias("row_count"), array(*column_stats).alias("columns")
    )
    profile = counts.select("row_count", inline("columns")).select(
        "column_name",
        "data_type",
        "row_count",
        lit(len(profiled_dtypes)).alias("column_count"),
        "null_count",
        rounded_ratio(col("null_count"), col("row_count"), 2, scale=100).alias(
            "null_pct"
        ),
    )
    filtered = profile.filter(col("null_count") > 0) if only_missing else profile
    return (
        filtered.orderBy(desc("null_count"), "column_name") if most_first else filtered
    )


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the ``null_profile`` of each table, labelled by table name."""
    return union_with_label(
        "table_name", {name: null_profile(df) for name, df in tables.items()}
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the number of ``rows`` and ``columns``."""
    return df.agg(F.count("*").alias("rows"), lit(len(df.columns)).alias("columns"))


def distinct_values(df: DataFrame, name: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(name).distinct()


def distinct_counts(df: DataFrame, **columns: str) -> DataFrame:
    """Return a single row of exact distinct counts, excluding nulls. Pass columns as ``result_name="column"``."""
    return df.agg(
        *(
            count_distinct(source_col).alias(name)
            for name, source_col in columns.items()
        )
    )


def time_range(df: DataFrame, time_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the earliest and latest timestamps and the whole days between them, overall or per group."""
    bounds = df.groupBy(*by).agg(
        F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time")
    )
    return bounds.withColumn("total_days", elapsed_days("first_time", "last_time"))


def activity_counts(df: DataFrame, key: str) -> DataFrame:
    """Count the rows for each non-null key as ``events``."""
    return (
        df.filter(col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("events"))
    )


def most_frequent_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the ``n`` most frequent non-null keys, breaking ties by ascending key."""
    return top_n(activity_counts(df, key), [desc("events"), key], n)


def value_counts(
    columns: Mapping[str, DataFrame], order: Literal["count", "value"] = "count"
) -> DataFrame:
    """Build a full, ranked frequency table per named single-column DataFrame. Nulls count and rank last in ties."""
    values = union_with_label(
        "source", {name: df.toDF("value") for name, df in columns.items()}
    )
    counts = values.groupBy("source", "value").agg(F.count("*").alias("frequency"))
    count_order = [desc("frequency")] if order == "count" else []
    ranked = with_global_rank(counts, ["source", *count_order, asc_nulls_last("value")])
    source_totals = ranked.groupBy("source").agg(
        F.min("rank").alias("first_rank"), F.sum("frequency").alias("rows")
    )
    # Safe to broadcast: one row per input DataFrame.
    return ranked.join(broadcast(source_totals), "source").select(
        "source",
        (col("rank") - col("first_rank") + 1).alias("rank"),
        "value",
        "frequency",
        (col("frequency") / col("rows")).alias("share"),
    )


def _quantile(fraction: float) -> Column:
    """Build an aggregate over the distinct values that computes a quantile by linear interpolation."""
    position = (col("n") - 1) * fraction
    cumulative_count = col("through") - col("in_earlier_measures")
    lower = F.min(when(cumulative_count > floor(position), col("value")))
    upper = F.min(when(cumulative_count > ceil(position), col("value")))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.min(position - floor(position))
    )


def describe_numeric(measures: Mapping[str, DataFrame]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per named single-column DataFrame.

    Spark's ``percentile`` collects all distinct values in one task. This uses a distributed sort with a
    cumulative count instead, so a regular aggregate can find the values on either side of each quartile.
    """
    value, count = col("value"), col("count")
    values = union_with_label(
        "measure", {name: df.toDF("value") for name, df in measures.items()}
    )
    frequencies = (
        values.withColumn("value", value.cast("double"))
        .dropna()
        .groupBy("measure", "value")
        .count()
    )
    cumulative = with_running_totals(frequencies, ["measure", "value"], through="count")
    totals = cumulative.groupBy("measure").agg(
        F.sum(count).alias("n"),
        (F.sum(value * count) / F.sum(count)).alias("mean"),
        F.min(col("through") - count).alias("in_earlier_measures"),
    )
    sum_of_squares = F.sum((value - col("mean")) ** 2 * count)
    # Safe to broadcast: the totals have one row per measure.
    summary = (
        cumulative.join(broadcast(totals), "measure")
        .groupBy("measure", "n", "mean")
        .agg(
            sqrt(try_divide(sum_of_squares, col("n") - 1)).alias("std"),
            F.min(value).alias("minimum"),
            *(_quantile(fraction).alias(name) for name, fraction in QUARTILES.items()),
            F.max(value).alias("maximum"),
        )
    )
    names = values.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(measures))).alias("measure")
    )
    return names.join(summary, "measure", "left").fillna({"n": 0})


def activity_thresholds(
    events: DataFrame,
    key: str = "user_id",
    thresholds: Sequence[int] = ACTIVITY_THRESHOLDS,
) -> DataFrame:
    """For each threshold, count the active users with at least that many events."""
    stats = (
        struct(
            lit(threshold).alias("threshold"),
            count_if(col("events") >= threshold).alias("users_reaching"),
        )
        for threshold in thresholds
    )
    counts = activity_counts(events, key).agg(
        F.count("*").alias("active_users"), array(*stats).alias("rows")
    )
    return counts.select("active_users", inline("rows")).select(
        "threshold",
        "active_users",
        "users_reaching",
        try_divide("users_reaching", "active_users").alias("share"),
    )


def weight_by_event_type(events: DataFrame) -> DataFrame:
    """Return the assigned weight and row count for each event type in the cleaned events."""
    return events.groupBy("event_type").agg(
        F.min("interaction_weight").alias("weight"), F.count("*").alias("events")
    )


def churn_rate(customers: DataFrame, label_col: str = "churn") -> DataFrame | None:
    """Return one row with labelled and churned counts and the churn rate. Warn and return None without the column."""
    if label_col not in customers.columns:
        warnings.warn(
            f"The table has no column {label_col!r}, so it has no churn rate",
            stacklevel=2,
        )
        return None
    label_value = when(~is_missing(customers, label_col), col(label_col).cast("double"))
    return customers.agg(
        F.count(label_value).alias("labelled"),
        coalesce(F.sum(label_value), lit(0.0)).alias("churned"),
        avg(label_value).alias("churn_rate"),
    )


def log_volumes(interactions: DataFrame) -> DataFrame:
    """Return one row with row, user and distinct pair counts and split sizes. Pair counts treat guests as one user."""
    per_pair = interactions.groupBy(*PAIR_KEYS).count()
    per_user = per_pair.groupBy("user_id").agg(
        F.sum("count").alias("rows"), F.count("*").alias("pairs")
    )
    pair_count = coalesce(F.sum("pairs"), lit(0))
    train_size = floor(pair_count * lit(Decimal(str(TRAIN_FRACTION))))
    return per_user.agg(
        coalesce(F.sum("rows"), lit(0)).alias("total_rows"),
        F.count("user_id").alias("unique_users"),
        pair_count.alias("rows_after_dedup"),
        train_size.alias("train_size"),
        (pair_count - train_size).alias("test_size"),
    )


def user_completeness(users: DataFrame) -> DataFrame:
    """Return a single row with the user count and profile completeness metrics."""
    return users.agg(
        F.count("*").alias("total_users"),
        count_if(~col("interests").eqNullSafe("[]")).alias("users_with_interests"),
        count_if(is_missing(users, "age")).alias("age_nulls"),
        count_if(is_missing(users, "gender")).alias("gender_nulls"),
    )


def event_profile(events: DataFrame) -> DataFrame:
    """Compute event, user and product counts and the time range of a standardized log, per event type and overall."""
    scope = when(grouping("event") == 1, "all").otherwise("event")
    rollup = (
        events.withColumnRenamed("interaction_type", "event")
        .rollup("event")
        .agg(
            scope.alias("scope"),
            F.count("*").alias("events"),
            count_distinct("user_id").alias("unique_users"),
            count_distinct("product_id").alias("unique_products"),
            F.min("interaction_timestamp").alias("first_time"),
            F.max("interaction_timestamp").alias("last_time"),
        )
    )
    # A rollup over empty input produces no grand total row, so add one for that case.
    empty_total = events.agg(
        lit("all").alias("scope"), F.count("*").alias("events")
    ).filter(col("events") == 0)
    return (
        union_tables(rollup, empty_total)
        .fillna(0, ["unique_users", "unique_products"])
        .select(
            "scope",
            "event",
            "events",
            try_divide("events", global_aggregate(events, F.count("*"))).alias("share"),
            "unique_users",
            "unique_products",
            try_divide("events", "unique_users").alias("events_per_user"),
            "first_time",
            "last_time",
            elapsed_days("first_time", "last_time").alias("total_days"),
        )
    )


def item_property_profile(properties: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent properties in a key-value table, with per-property and total item counts."""
    counts = properties.groupBy("property").agg(
        F.count("*").alias("frequency"), count_distinct("itemid").alias("n_items")
    )
    top_properties = top_n(counts, [desc("frequency"), "property"], n)
    return top_properties.withColumn(
        "all_items", global_aggregate(properties, count_distinct("itemid"))
    )
