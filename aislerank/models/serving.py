"""Exact top-n lists from vector tables: products for users, users for products, and similar products."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    transform,
)

from aislerank.functions.arrays import to_contiguous_array, to_matrix, to_numpy
from aislerank.functions.numbers import dot
from aislerank.models.tiles import (
    Targets,
    Tile,
    TileConfig,
    apply_in_slices,
    score_matrix,
)
from aislerank.operators.combining import PAIR_KEYS, global_aggregate, union_tables
from aislerank.operators.ordering import top_per_group
from aislerank.operators.popularity import top_products

DEFAULT_TOP_N = 10
# Output scores are rounded to this many significant bits so that floating-point error does not break ties.
_SCORE_BITS = 40
_GROUPS_PER_RANK = 16


def _top_n_lower_bound(scores: np.ndarray, n: int) -> np.ndarray:
    """Return a close lower bound on the ``n``-th highest score in each row.

    The maxima of ``n`` column groups are ``n`` distinct entries, so only the group maxima need a partial sort.
    """
    num_groups = _GROUPS_PER_RANK * n
    if scores.shape[1] >= 2 * num_groups:
        scores = (
            scores[:, : scores.shape[1] // num_groups * num_groups]
            .reshape(len(scores), -1, num_groups)
            .max(axis=1)
        )
    kth = max(0, scores.shape[1] - n)
    return np.partition(scores, kth, axis=1)[:, kth]


def best_in_tile(queries: pa.Table, tile: Tile, n: int) -> pa.RecordBatch:
    """Return each query's top ``n`` targets in a tile, excluding its ``marks``. Ties go to the smaller id."""
    scores = score_matrix(to_matrix(queries["factors"]), tile.matrix)
    scores[tile.marked_cells(queries)] = -np.inf
    lower_bound = _top_n_lower_bound(scores, n)
    cutoff = np.maximum(
        lower_bound - np.ldexp(np.abs(lower_bound), 1 - _SCORE_BITS),
        np.finfo(float).min,
    )
    rows, columns = np.divmod(np.flatnonzero(scores >= cutoff[:, None]), len(tile))
    mantissas, exponents = np.frexp(scores[rows, columns])
    rounded_scores = np.ldexp(
        np.rint(np.ldexp(mantissas, _SCORE_BITS)), exponents - _SCORE_BITS
    )
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
    top_indices = np.lexsort((columns, -rounded_scores, rows))[rank <= n]
    return pa.record_batch(
        {
            "query": to_contiguous_array(queries["query"]).take(rows[top_indices]),
            "rank": rank[rank <= n].astype(np.int32),
            "target": tile.ids.take(columns[top_indices]),
            "score": rounded_scores[top_indices]
            + to_numpy(queries["bias"])[rows[top_indices]],
        }
    )


def top_n_schema(queries: DataFrame, targets: DataFrame) -> str:
    """Return the output schema of ``best_in_tile`` for two vector tables."""
    return f"query {queries.dtypes[0][1]}, rank int, target {targets.dtypes[0][1]}, score double"


def merge_top_n(tile_rankings: DataFrame, n: int) -> DataFrame:
    """Merge per-tile rankings into one top-n list per query."""
    return top_per_group(
        tile_rankings.drop("rank"), ["query"], [desc("score"), "target"], n
    )


def top_n_targets(
    queries: DataFrame,
    targets: DataFrame,
    n: int,
    exclude: DataFrame | None,
    tiling: TileConfig,
) -> DataFrame:
    """Return the top ``n`` (query, rank, target, score) rows per query, skipping the pairs in ``exclude``."""
    tiled_targets = Targets(targets, tiling)
    tile_rankings = tiled_targets.scan(
        queries.toDF("query", "bias", "factors"),
        None if exclude is None else exclude.toDF("query", "target"),
        partial(best_in_tile, n=n),
        top_n_schema(queries, targets),
    )
    return tile_rankings if tiled_targets.tiles == 1 else merge_top_n(tile_rankings, n)


def recommend(
    users: DataFrame,
    products: DataFrame,
    seen: DataFrame | None = None,
    n: int = DEFAULT_TOP_N,
    tiling: TileConfig = TileConfig(),
) -> DataFrame:
    """Return each user's top ``n`` products not in ``seen``, which may contain duplicates and null user ids."""
    exclude = None if seen is None else seen.select(*PAIR_KEYS)
    return top_n_targets(users, products, n, exclude, tiling).toDF(
        "user_id", "rank", "product_id", "score"
    )


def recommend_with_fallback(
    users: DataFrame,
    products: DataFrame,
    seen: DataFrame | None,
    audience: DataFrame,
    popularity: DataFrame,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return ``model`` recommendations for users with a vector and ``popular`` ones for the rest of the audience.

    A null ``user_id`` in the audience represents a guest.
    """
    entry = struct(
        "rank", "product_id", col("total_score").cast("double").alias("score")
    )
    cold_users = (
        audience.select("user_id")
        .distinct()
        .join(users.select("user_id"), "user_id", "left_anti")
    )
    fallback = cold_users.withColumn(
        "entries", global_aggregate(top_products(popularity, n), collect_list(entry))
    )
    return union_tables(
        recommend(users, products, seen, n).withColumn("source", lit("model")),
        fallback.select("user_id", inline("entries"), lit("popular").alias("source")),
    )


def top_n_targets_broadcast(
    queries: DataFrame, targets: DataFrame, n: int, tiling: TileConfig
) -> DataFrame:
    """Compute ``top_n_targets``, broadcasting the queries if they fit in one tile to avoid shuffling the targets."""
    tiled_queries = Targets(queries, tiling)
    if tiled_queries.tiles > 1:
        return top_n_targets(tiled_queries.rows, targets, n, None, tiling)
    queries_bc = targets.sparkSession.sparkContext.broadcast(
        tiled_queries.rows.withColumnRenamed("target", "query").toArrow()
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from apply_in_slices(
                partial(best_in_tile, n=n), queries_bc.value, Tile(pa.table(batch))
            )

    return merge_top_n(
        targets.toDF("target", "bias", "factors").mapInArrow(
            score_partition, top_n_schema(queries, targets)
        ),
        n,
    )


def top_users_per_product(
    products: DataFrame, users: DataFrame, n: int, tiling: TileConfig = TileConfig()
) -> DataFrame:
    """Return the top ``n`` users for each product."""
    return top_n_targets_broadcast(products, users, n, tiling).toDF(
        "product_id", "rank", "user_id", "score"
    )


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalize the factors and zero the biases so that scores are cosine similarities. Zero vectors are dropped."""
    nonzero_vectors = vectors.withColumn(
        "length", sqrt(dot("factors", "factors"))
    ).filter(col("length") > 0)
    unit_factors = transform("factors", lambda x: x / col("length"))
    return nonzero_vectors.select(
        vectors.columns[0], lit(0.0).alias("bias"), unit_factors.alias("factors")
    )


def as_similarities(rankings: DataFrame, key: str) -> DataFrame:
    """Rename the columns of rankings scored on ``normalize_vectors`` output, clamping the similarity to [-1, 1]."""
    cosine = greatest(lit(-1.0), least(lit(1.0), "score"))
    return rankings.withColumn("score", cosine).toDF(
        key, "rank", "similar_id", "similarity"
    )


def most_similar(
    vectors: DataFrame, n: int = DEFAULT_TOP_N, tiling: TileConfig = TileConfig()
) -> DataFrame:
    """Return each entity's ``n`` nearest neighbours by cosine similarity, excluding itself."""
    key = vectors.columns[0]
    normalized = normalize_vectors(vectors)
    return as_similarities(
        top_n_targets(normalized, normalized, n, normalized.select(key, key), tiling),
        key,
    )
