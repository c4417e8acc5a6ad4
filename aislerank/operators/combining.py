"""Joins, unions and scalar subqueries shared by the other operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

PAIR_KEYS = ["user_id", "product_id"]
CATALOG_DETAILS = ("title", "category", "brand", "price", "rating")


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables, prepending a ``label_col`` column with the name of each row's source table."""
    return union_tables(
        *(df.select(lit(name).alias(label_col), "*") for name, df in tables.items())
    )


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a whole-table aggregate as a scalar subquery that can be used in any DataFrame."""
    return df.agg(aggregate).scalar()


def with_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator to block predicate pushdown and partitioning propagation."""
    return df.select(inline(array(struct("*"))))


def skew_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup table that was aggregated by the join key.

    Adaptive query execution splits a skewed partition across tasks, but only if both sides come directly from a
    shuffle. Without the barrier, the join would reuse the aggregate's partitioning and prevent the split.
    """
    return facts.join(
        with_optimizer_barrier(lookup), on if isinstance(on, str) else list(on), how
    )


def restrict_to_active(
    dimension: DataFrame, facts: DataFrame, join_key: str
) -> DataFrame:
    """Return the dimension rows whose key appears in the fact table."""
    return dimension.join(facts.select(join_key).distinct(), join_key, "left_semi")


def restrict_to_inactive(
    dimension: DataFrame, facts: DataFrame, join_key: str
) -> DataFrame:
    """Return the dimension rows whose key does not appear in the fact table."""
    return dimension.join(facts.select(join_key).distinct(), join_key, "left_anti")


def user_history(
    interactions: DataFrame,
    user_ids: Sequence | None = None,
    event_types: Sequence[str] | None = None,
) -> DataFrame:
    """Return distinct (user, product) pairs with a non-null user id, optionally filtered by user or event type."""
    events = interactions.filter(col("user_id").isNotNull())
    if user_ids is not None:
        events = events.filter(col("user_id").isin(list(user_ids)))
    if event_types is not None:
        events = events.filter(col("event_type").isin(list(event_types)))
    return events.select(*PAIR_KEYS).distinct()


def exclude_seen(
    candidates: DataFrame, history: DataFrame, event_types: Sequence[str] | None = None
) -> DataFrame:
    """Remove the candidate pairs that appear in the interaction history."""
    return candidates.join(
        user_history(history, event_types=event_types), PAIR_KEYS, "left_anti"
    )


def enrich_with_catalog(
    df: DataFrame, products: DataFrame, columns: Sequence[str] = CATALOG_DETAILS
) -> DataFrame:
    """Left join catalog columns. Unmatched products are kept with nulls."""
    return df.join(
        products.select("product_id", *columns), "product_id", "left"
    ).select(*df.columns, *columns)


def enrich_ranking(
    ranked: DataFrame,
    dimension: DataFrame,
    columns: Sequence[str] = CATALOG_DETAILS,
    join_key: str = "product_id",
) -> DataFrame:
    """Inner join dimension columns to a ranking. Unmatched rows are dropped, leaving gaps in the ranks."""
    return ranked.join(dimension.select(join_key, *columns), join_key).select(
        *ranked.columns, *columns
    )


def attach_as_of(
    df: DataFrame, interactions: DataFrame | None, as_of: datetime | None = None
) -> DataFrame:
    """Add an ``as_of`` column with the given timestamp, defaulting to the latest interaction timestamp."""
    if as_of is None and interactions is None:
        raise ValueError("Pass either interactions or a fixed moment")
    return df.withColumn(
        "as_of",
        (
            lit(as_of)
            if as_of
            else global_aggregate(interactions, F.max("interaction_timestamp"))
        ),
    )
