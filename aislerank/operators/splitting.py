"""Deduplicate an interaction log, split it by time and index it."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    create_map,
    desc,
    desc_nulls_first,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from aislerank.functions.numbers import event_weight
from aislerank.functions.times import DAY_MICROS, floor_div
from aislerank.operators.combining import PAIR_KEYS, global_aggregate
from aislerank.operators.ordering import (
    nth_smallest,
    number_rows,
    top_per_group,
    with_global_rank,
)
from aislerank.session import run_concurrently
from aislerank.sources.conforming import require_columns
from aislerank.sources.scratch import checkpoint

TIME = "interaction_timestamp"
TRAIN, TEST = "train", "test"
TRAIN_FRACTION = 0.8
_MAX_TIMESTAMP = 2**63 - 1


def event_sort_key() -> Column:
    """Return a sort key that orders events by timestamp (nulls last), then by arrival order."""
    return struct(
        coalesce(unix_micros(TIME), lit(_MAX_TIMESTAMP)).alias("tick"), "interaction_id"
    )


def is_held_out() -> Column:
    """Return a predicate that is true for rows in the test set."""
    return col("split") == TEST


def train_pairs(split: DataFrame) -> DataFrame:
    """Return the training rows of a split."""
    return split.filter(~is_held_out())


def last_per_key(
    df: DataFrame, keys: Sequence[str], sort_key: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``sort_key`` per key, plus any ``extra_aggs`` over all of that key's rows.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in extra_aggs
    ]
    last_row = max_by(struct(*value_cols), sort_key).alias("_last")
    grouped = df.groupBy(*keys).agg(
        last_row, *(agg.alias(name) for name, agg in extra_aggs.items())
    )
    return grouped.select(*keys, "_last.*", *extra_aggs)


def _identified_events(interactions: DataFrame) -> DataFrame:
    """Drop events with a null user or product. If ``interaction_id`` is absent, use a row hash as the tiebreaker."""
    valid = interactions.filter(isnotnull("user_id") & isnotnull("product_id"))
    return (
        valid
        if "interaction_id" in valid.columns
        else valid.withColumn("interaction_id", xxhash64("*"))
    )


def latest_interactions(interactions: DataFrame) -> DataFrame:
    """Return the latest event per known user and product, with that event's ``weight`` rather than the maximum."""
    latest_first = [desc_nulls_first(TIME), desc("interaction_id")]
    latest = top_per_group(_identified_events(interactions), PAIR_KEYS, latest_first, 1)
    return latest.drop("rank").withColumn("weight", event_weight())


def max_weight_per_pair(interactions: DataFrame) -> DataFrame:
    """Return the maximum event ``weight`` per user-product pair, excluding null users."""
    return (
        interactions.filter(isnotnull("user_id"))
        .groupBy(*PAIR_KEYS)
        .agg(F.max(event_weight()).alias("weight"))
    )


def last_by_arrival(
    events: DataFrame, keys: Sequence[str] = PAIR_KEYS, arrival_col: str = "event_id"
) -> DataFrame:
    """Deduplicate by key, keeping the last row to arrive regardless of event time. Null keys form their own group."""
    require_columns(events, [arrival_col])
    return last_per_key(events, keys, arrival_col).select(*events.columns)


def train_size(row_count: int, train_fraction: float = TRAIN_FRACTION) -> int:
    """Return the number of training rows, using exact arithmetic to avoid floating-point error."""
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"train_fraction must lie between 0 and 1, not {train_fraction}"
        )
    return int(row_count * Fraction(str(train_fraction)))


def _find_train_cutoff(events: DataFrame, train_fraction: float) -> tuple[Column, int]:
    """Return the ``event_sort_key`` of the last training row and the number of training rows.

    Daily row counts locate the day containing the cutoff, so only that day's rows need sorting.
    """
    sort_keys = events.select(event_sort_key().alias("at")).select("at.*")
    day = floor_div(col("tick"), DAY_MICROS)
    daily_counts = sorted(sort_keys.groupBy(day).count().collect())
    train_count = remaining = train_size(
        sum(row_count for _, row_count in daily_counts), train_fraction
    )
    cutoff_micros = cutoff_id = -_MAX_TIMESTAMP
    for epoch_day, row_count in daily_counts:
        if 0 < remaining <= row_count:
            cutoff_micros, cutoff_id = nth_smallest(
                sort_keys.filter(day == epoch_day), remaining, row_count
            )
        remaining -= row_count
    return (
        expr(f"named_struct('tick', {cutoff_micros}L, 'interaction_id', {cutoff_id}L)"),
        train_count,
    )


def temporal_split(
    events: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Mark an exact share of distinct events, the earliest, as ``split = 'train'`` and the others as ``'test'``."""
    events = checkpoint(events)
    cutoff, _ = _find_train_cutoff(events, train_fraction)
    return events.withColumn(
        "split", when(event_sort_key() <= cutoff, TRAIN).otherwise(TEST)
    )


def numbered_split(
    events: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Split like ``temporal_split`` and add a chronological ``row_no``, which requires a global sort."""
    numbered, row_count = number_rows(
        events, [asc_nulls_last(TIME), "interaction_id"], "row_no"
    )
    is_train = col("row_no") <= train_size(row_count, train_fraction)
    return numbered.withColumn("split", when(is_train, TRAIN).otherwise(TEST))


def split_by_last_time(
    events: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Split the user-product pairs of a log with no arrival order, numbering them by latest timestamp, then key."""
    last_time = when(bool_and(isnotnull(TIME)), F.max(TIME)).alias(TIME)
    pairs = (
        events.dropna(subset=PAIR_KEYS)
        .groupBy(*PAIR_KEYS)
        .agg(last_time, F.max(event_weight()).alias("weight"))
    )
    numbered, row_count = number_rows(
        pairs, [asc_nulls_last(TIME), *PAIR_KEYS], "interaction_id"
    )
    is_train = col("interaction_id") <= train_size(row_count, train_fraction)
    return numbered.withColumn("split", when(is_train, TRAIN).otherwise(TEST))


def split_with_repeats(
    interactions: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Split known users' events by time without deduplicating them. Each row represents ``copies`` events.

    Duplicates of one event may straddle the cutoff, so they are allocated by count rather than by row number.
    """
    events = _identified_events(interactions)
    sort_key = event_sort_key()
    cutoff, train_count = _find_train_cutoff(events, train_fraction)
    label = when(sort_key < cutoff, TRAIN).otherwise(TEST)
    assigned = events.filter(sort_key != cutoff).select(
        *PAIR_KEYS, TIME, label.alias("split"), lit(1).alias("copies")
    )
    at_cutoff = events.filter(sort_key == cutoff).groupBy(*PAIR_KEYS, TIME).count()
    at_cutoff = at_cutoff.withColumn(
        TEST, global_aggregate(events, count_if(sort_key <= cutoff)) - train_count
    )
    split_counts = create_map(
        lit(TRAIN), col("count") - col(TEST), lit(TEST), col(TEST)
    )
    return assigned.union(
        at_cutoff.select(*PAIR_KEYS, TIME, explode(split_counts))
    ).filter(col("copies") > 0)


def split_overlap(split: DataFrame) -> DataFrame:
    """Return one row each for train and test, even if empty, with its size, time range and overlap with the other."""
    copies = col("copies") if "copies" in split.columns else lit(1)
    sizes = split.groupBy("split").agg(
        F.sum(copies).alias("events"),
        count_distinct("product_id").alias("n_products"),
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
    )
    pairs = split.groupBy(*PAIR_KEYS).agg(
        bool_or(~is_held_out()).alias(TRAIN), bool_or(is_held_out()).alias(TEST)
    )
    users = pairs.groupBy("user_id").agg(
        count_if(col(TRAIN) & col(TEST)).alias("shared"),
        *(bool_or(name).alias(name) for name in (TRAIN, TEST)),
    )
    split_stats = (
        struct(
            lit(split_name).alias("split"),
            count_if(split_name).alias("n_users"),
            F.sum("shared").alias("shared_pairs"),
            count_if(~col(other_split)).alias("users_only_here"),
        )
        for split_name, other_split in ((TRAIN, TEST), (TEST, TRAIN))
    )
    report = (
        users.agg(array(*split_stats).alias("sides"))
        .select(inline("sides"))
        .join(sizes, "split", "left")
    )
    return report.fillna(0).select(
        "split",
        "events",
        "n_users",
        "n_products",
        "first_time",
        "last_time",
        "shared_pairs",
        "users_only_here",
    )


def build_id_index(split: DataFrame, key: str) -> DataFrame:
    """Assign each distinct value of ``key`` a zero-based ``idx``, in order of first appearance in the split."""
    first_seen = (
        split.groupBy(key)
        .agg(F.min(event_sort_key()).alias("first"))
        .select(key, "first.*")
    )
    return with_global_rank(first_seen, ["tick", "interaction_id"]).select(
        key, (col("rank") - 1).alias("idx")
    )


def build_id_indexes(split: DataFrame) -> list[DataFrame]:
    """Build the user and product indexes concurrently."""
    return run_concurrently(
        split.sparkSession, *(partial(build_id_index, split, key) for key in PAIR_KEYS)
    )


def interaction_matrix(
    split: DataFrame, user_index: DataFrame, item_index: DataFrame
) -> DataFrame:
    """Return the train and test pairs as entries of two sparse matrices with the same shape."""
    return (
        split.join(user_index.withColumnRenamed("idx", "user_idx"), "user_id")
        .join(item_index.withColumnRenamed("idx", "item_idx"), "product_id")
        .select("user_idx", "item_idx", "split", "weight")
    )


def user_histories(split: DataFrame) -> DataFrame:
    """Collect each user's train products (``seen``) and test products (``held_out``) into sorted arrays.

    Pairs are unique within a split, so array length is bounded by the catalog size even for very active users.
    """

    def collect_products(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col("product_id"))))

    return split.groupBy("user_id").agg(
        count_if(~is_held_out()).alias("n_seen"),
        collect_products(~is_held_out()).alias("seen"),
        collect_products(is_held_out()).alias("held_out"),
    )
