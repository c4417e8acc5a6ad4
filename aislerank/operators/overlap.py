"""Exact item co-occurrence counts: how many users, or baskets, two items have in common.

A self-join is quadratic in group size, so a single bot can make it prohibitively expensive.
Two optimizations avoid this. First, an item's largest group is excluded from pair generation and only looked up
afterwards for the pairs found elsewhere. Second, the other groups are multiplied as sparse matrices, in blocks
of bounded size, and only the aggregated counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    size,
    struct,
    when,
)

from aislerank.functions.arrays import (
    flatten,
    list_lengths,
    index_positions,
    concat_ranges,
    sorted_unique,
)
from aislerank.functions.numbers import explode_buckets, hash_bucket
from aislerank.operators.combining import (
    exclude_seen,
    global_aggregate,
    skew_join,
    union_tables,
    user_history,
)
from aislerank.operators.ordering import rank_per_user, top_per_group
from aislerank.session import get_parallelism
from aislerank.sources.scratch import checkpoint

ITEMS_PER_CHUNK = 1024
_PRODUCTS_PER_STEP = 1 << 22


def _sparse_product(blocks: pa.RecordBatch) -> pa.RecordBatch:
    """Return the nonzero off-diagonal entries of ``left.T @ right``, where both are binary block-by-item matrices."""
    block_indices, left = flatten(blocks["left"])
    right = flatten(blocks["right"])[1]
    lengths = list_lengths(blocks["right"])
    items = sorted_unique(pa.concat_arrays([left, right]))
    right_indices = index_positions(right, items)[
        concat_ranges(
            (np.cumsum(lengths) - lengths)[block_indices], lengths[block_indices]
        )
    ]
    pair_codes = (
        np.repeat(index_positions(left, items) * len(items), lengths[block_indices])
        + right_indices
    )
    unique_codes, counts = np.unique(pair_codes, return_counts=True)
    item_indices, partner_indices = np.divmod(unique_codes, len(items))
    pair_counts = pa.record_batch(
        {
            "item": items.take(item_indices),
            "partner": items.take(partner_indices),
            "shared": counts,
        }
    )
    return pair_counts.filter(item_indices != partner_indices)


def _multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_ids = (
            np.cumsum(list_lengths(batch["left"]) * list_lengths(batch["right"]))
            // _PRODUCTS_PER_STEP
        )
        for start, length in zip(
            *np.unique(slice_ids, return_index=True, return_counts=True)[1:]
        ):
            yield _sparse_product(batch.slice(start, length))


class Memberships:
    """Group memberships for co-occurrence counting, built from distinct ``(group, item)`` rows.

    Attributes:
        members: The input rows, with the ``size`` of each group.
        items: Each item's group count (``groups``) and the ID of its ``largest`` group.
    """

    def __init__(self, rows: DataFrame, piece_items: int = ITEMS_PER_CHUNK) -> None:
        rows = rows.toDF("group", "item")
        self._piece_items = piece_items
        self.members = checkpoint(
            skew_join(
                rows, rows.groupBy("group").agg(count("*").alias("size")), "group"
            )
        )
        largest_group = F.max(struct("size", "group"))["group"].alias("largest")
        self.items = checkpoint(
            self.members.groupBy("item").agg(count("*").alias("groups"), largest_group)
        )

    def _cells(self) -> DataFrame:
        """Chunk each group into blocks of ``left`` (items whose largest group is another) and ``right`` (all items)."""
        chunks = checkpoint(
            self.members.filter(col("size") > 1)
            .join(self.items, "item")
            .withColumn("pieces", ceil(col("size") / self._piece_items))
            .groupBy(
                "group", "pieces", hash_bucket(col("pieces"), "item").alias("piece")
            )
            .agg(
                collect_list(when(col("group") != col("largest"), col("item"))).alias(
                    "left"
                ),
                collect_list("item").alias("right"),
            )
        )
        num_partitions = get_parallelism(chunks.sparkSession)
        is_split = col("pieces") > 1
        nonempty_chunks = chunks.filter(size("left") > 0)
        left_chunks = (
            nonempty_chunks.filter(is_split)
            .repartition(num_partitions)
            .withColumn("piece", explode_buckets(col("pieces")))
        )
        right_chunks = chunks.filter(is_split).select("group", "piece", "right")
        blocks = union_tables(
            nonempty_chunks.filter(~is_split),
            left_chunks.drop("right").join(right_chunks, ["group", "piece"]),
        )
        return blocks.select("left", "right").repartition(num_partitions)

    def overlaps(self, also: DataFrame | None = None) -> DataFrame:
        """Return exact co-occurrence counts as ``item``, ``partner``, ``shared``, ``groups`` and ``partner_groups``.

        The result includes every pair that shares a group other than the item's largest, plus the pairs in ``also``.
        """
        item_type = dict(self.members.dtypes)["item"]
        counts = self._cells().mapInArrow(
            _multiply_batches, f"item {item_type}, partner {item_type}, shared bigint"
        )
        if also is not None:
            counts = union_tables(counts, also.withColumn("shared", lit(0)))
        memberships = self.members.select("group", "item", lit(1)).toDF(
            "largest", "partner", "in_largest"
        )
        largest_group_members = skew_join(
            memberships, self.items.select("largest").distinct(), "largest", "left_semi"
        )
        partners = self.items.select(
            col("item").alias("partner"), col("groups").alias("partner_groups")
        )
        return (
            counts.groupBy("item", "partner")
            .agg(F.sum("shared").alias("elsewhere"))
            .join(self.items, "item")
            .join(largest_group_members, ["largest", "partner"], "left")
            .join(partners, "partner")
            .withColumn("shared", col("elsewhere") + coalesce("in_largest", lit(0)))
            .select("item", "partner", "shared", "groups", "partner_groups")
        )


def product_neighbours(
    interactions: DataFrame, n: int = 10, piece_items: int = ITEMS_PER_CHUNK
) -> DataFrame:
    """Return each product's ``n`` nearest neighbours by the Jaccard similarity of their user sets."""
    memberships = Memberships(user_history(interactions), piece_items)
    # Among products that share only a product's most active user, those with the fewest users are the most
    # similar. That user's n + 1 least popular products are therefore the only extra candidates for the top n.
    least_popular = top_per_group(
        memberships.members.join(memberships.items, "item"),
        ["group"],
        ["groups", "item"],
        n + 1,
    )
    extra_candidates = skew_join(
        memberships.items,
        least_popular.select("group", "item").toDF("largest", "partner"),
        "largest",
    )
    pairs = memberships.overlaps(
        also=extra_candidates.select("item", "partner").filter(
            col("item") != col("partner")
        )
    )
    scored = pairs.select(
        col("item").alias("product_id"),
        col("partner").alias("neighbour_id"),
        col("shared").alias("shared_users"),
        (col("shared") / (col("groups") + col("partner_groups") - col("shared"))).alias(
            "similarity"
        ),
    )
    return top_per_group(
        scored, ["product_id"], [desc("similarity"), "neighbour_id"], n
    )


def recommend_by_neighbours(
    history: DataFrame, neighbours: DataFrame, n: int = 10
) -> DataFrame:
    """Return each user's top ``n`` unseen products, ranked by total similarity to the products in their history."""
    candidates = skew_join(
        history,
        neighbours.select("product_id", "neighbour_id", "similarity"),
        "product_id",
    )
    # Sum as decimals so that the result is order-independent and floating-point error cannot break ties.
    score = (
        F.sum(col("similarity").cast("decimal(10, 9)")).cast("double").alias("score")
    )
    scores = candidates.groupBy("user_id", col("neighbour_id").alias("product_id")).agg(
        score
    )
    return rank_per_user(exclude_seen(scores, history), n)


def bought_together(
    clicks: DataFrame, min_baskets: int = 2, piece_items: int = ITEMS_PER_CHUNK
) -> DataFrame:
    """Return the item pairs bought together in at least ``min_baskets`` transactions, with their lift."""
    if min_baskets < 2:
        raise ValueError(
            "min_baskets must be at least 2; a single basket is no evidence"
        )
    purchases = clicks.filter(
        (col("event") == "transaction") & col("transactionid").isNotNull()
    )
    baskets = Memberships(
        purchases.select("transactionid", "itemid").distinct(), piece_items
    )
    pairs = baskets.overlaps().filter(
        (col("item") < col("partner")) & (col("shared") >= min_baskets)
    )
    total_baskets = global_aggregate(baskets.members, count_distinct("group"))
    return pairs.select(
        col("item").alias("item_a"),
        col("partner").alias("item_b"),
        col("shared").alias("baskets"),
        col("groups").alias("baskets_a"),
        col("partner_groups").alias("baskets_b"),
        (col("shared") / col("groups") * total_baskets / col("partner_groups")).alias(
            "lift"
        ),
    )
