"""Approximate nearest-neighbour search by cosine similarity, for vector tables too large to compare all pairs.

Vectors are assigned to cells, and each query probes only its nearest cells. A cell is a sum of one centroid from
each of several codebooks (residual quantization), so a few small codebooks can describe any number of cells.
The probe count is calibrated against the exact neighbours of a small sample of vectors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import ceil, log, prod, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    explode,
    floor,
    transform,
)

from aislerank.functions.arrays import (
    to_contiguous_array,
    flatten,
    from_matrix,
    to_matrix,
    to_numpy,
)
from aislerank.functions.numbers import explode_buckets, hash_bucket, integer_array
from aislerank.models.clusters import fit_kmeans, squared_distances
from aislerank.models.serving import (
    DEFAULT_TOP_N,
    as_similarities,
    best_in_tile,
    top_n_targets_broadcast,
    normalize_vectors,
    top_n_schema,
    merge_top_n,
)
from aislerank.models.tiles import Tile, TileConfig, apply_in_slices, apply_per_cell
from aislerank.operators.combining import union_tables
from aislerank.operators.ordering import sample_rows, sample_share, top_per_group
from aislerank.session import cores, configure_worker_allocator, get_parallelism
from aislerank.sources.scratch import checkpoint

SAMPLES_PER_CENTROID = 24
CALIBRATION_QUERIES = 200
# Regions vary in size. A region is split only if it exceeds this many tiles.
SKEW_THRESHOLD_TILES = 2
_QUERIES_PER_SLICE = 16_384


@dataclass(frozen=True)
class AnnIndexConfig:
    """Index settings: target recall, typical cell size, and maximum number of centroids per codebook."""

    recall: float = 0.92
    cell_rows: int = 1000
    codebook_rows: int = 1024


def _learn_codebooks(
    vectors: DataFrame, count: int, index: AnnIndexConfig
) -> list[np.ndarray]:
    """Train codebooks on a sample that scales with the codebook size rather than the table size."""
    n_cells = max(2, ceil(count / min(index.cell_rows, 2 * sqrt(count))))
    levels = ceil(log(n_cells, index.codebook_rows))
    n_centroids = ceil(n_cells ** (1 / levels))
    sample = (
        sample_share(vectors, n_centroids * SAMPLES_PER_CENTROID / count, "query")
        .toArrow()
        .sort_by("query")
    )
    residuals = to_matrix(sample["factors"])
    codebooks = []
    for _ in range(levels):
        centroids, labels = fit_kmeans(residuals, n_centroids)
        codebooks.append(centroids)
        residuals = residuals - centroids[labels]
    return codebooks


def _nearest_cells(
    factors: pa.Array, codebooks: list[np.ndarray], probes: int
) -> np.ndarray:
    """Return the ids of each vector's nearest cells, nearest first, using beam search over the codebooks."""

    def beam_search(points: np.ndarray) -> np.ndarray:
        rows = np.arange(len(points))[:, None]
        cells = np.zeros_like(rows)
        residuals = points[:, None, :]
        for centroids in codebooks:
            distances = squared_distances(residuals, centroids).reshape(len(points), -1)
            nearest = np.argpartition(
                distances, min(probes, distances.shape[1]) - 1, axis=1
            )[:, :probes]
            beam, code = np.divmod(
                nearest[rows, np.argsort(distances[rows, nearest], axis=1)],
                len(centroids),
            )
            cells = cells[rows, beam] * len(centroids) + code
            residuals = residuals[rows, beam] - centroids[code]
        return cells

    return np.concatenate(
        [
            beam_search(batch)
            for batch in np.array_split(to_matrix(factors), 1 + len(factors) // 128)
        ]
    )


def _exact_neighbours(
    queries: DataFrame, vectors: DataFrame, n: int, tiling: TileConfig
) -> DataFrame:
    candidates = top_n_targets_broadcast(queries, vectors, n + 1, tiling)
    return merge_top_n(candidates.filter(col("query") != col("target")), n)


def _estimate_probe_count(
    vectors: DataFrame, codebooks: list[np.ndarray], n: int, recall: float
) -> int:
    """Estimate how many cells to probe to reach the target recall, using a sample of queries."""
    queries = checkpoint(sample_rows(vectors, CALIBRATION_QUERIES))
    # Safe to broadcast: at most CALIBRATION_QUERIES * n rows.
    ground_truth = broadcast(
        _exact_neighbours(queries, vectors, n, TileConfig()).join(queries, "query")
    )
    pairs = (
        vectors.selectExpr("query AS target", "factors AS neighbour")
        .join(ground_truth, "target")
        .toArrow()
    )
    probes = 1
    while True:
        probed_cells, target_cells = (
            _nearest_cells(pairs[name], codebooks, probes)
            for name in ("factors", "neighbour")
        )
        if (probed_cells == target_cells[:, :1]).any(axis=1).mean() >= min(recall, 1):
            return probes
        probes = ceil(1.25 * probes)


def _build_region_mapper(
    codebooks: list[np.ndarray], n_regions: int
) -> Callable[[Column], Column]:
    """Build a function that maps cells to about ``n_regions`` regions by clustering their first-level centroids."""
    labels = fit_kmeans(codebooks[0], n_regions)[1]
    cells_per_centroid = prod(map(len, codebooks[1:]))
    splits = max(1, n_regions // len(labels))
    return (
        lambda cell: integer_array(labels)[floor(cell / cells_per_centroid).cast("int")]
        * splits
        + cell % splits
    )


def _top_n_in_region(queries: pa.Table, tile: Tile, n: int) -> pa.RecordBatch:
    """Kernel: return each query's top ``n`` among the targets whose ``cell`` is in its probed ``cells``."""
    query_rows, cells = flatten(queries["cells"])
    cells = to_numpy(cells)
    target_cells = to_numpy(tile.rows["cell"])
    query_vectors = queries.select(["bias", "factors"]).append_column(
        "query", pa.array(np.arange(len(queries)))
    )
    target_vectors = tile.rows.select(["bias", "factors"]).append_column(
        "target", pa.array(np.arange(len(tile)))
    )
    query_vectors = query_vectors.combine_chunks()
    candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    # A target scoring below the n-th result of any cell cannot be in the query's overall top n.
    thresholds = np.full(len(queries), -np.inf)
    for cell in np.intersect1d(cells, target_cells):
        members = Tile(target_vectors.filter(target_cells == cell))
        for batch in apply_in_slices(
            partial(best_in_tile, n=n),
            query_vectors.take(query_rows[cells == cell]),
            members,
        ):
            query, rank, target, score = map(to_numpy, batch.columns)
            np.maximum.at(thresholds, query[rank == n], score[rank == n])
            eligible = score >= thresholds[query]
            candidates.append((query[eligible], target[eligible], score[eligible]))
    query, target, score = map(np.concatenate, zip(*candidates))
    eligible = np.flatnonzero(score >= thresholds[query])
    order = eligible[np.lexsort((target[eligible], -score[eligible], query[eligible]))]
    rank = np.arange(len(order)) - np.searchsorted(query[order], query[order]) + 1
    top_indices = order[rank <= n]
    return pa.record_batch(
        {
            "query": to_contiguous_array(queries["query"]).take(query[top_indices]),
            "rank": rank[rank <= n].astype(np.int32),
            "target": tile.ids.take(target[top_indices]),
            "score": score[top_indices],
        }
    )


def _search_cells(
    indexed: DataFrame,
    codebooks: list[np.ndarray],
    count: int,
    n: int,
    tiling: TileConfig,
) -> DataFrame:
    """Find each vector's top ``n`` neighbours within its probed ``cells``, excluding itself.

    Nearby cells are grouped into regions of about one tile. Each query is shuffled once to every region it probes,
    which returns one candidate list. Skewed regions are split into query blocks and target tiles.
    """
    cell_to_region = _build_region_mapper(codebooks, ceil(count / tiling.tile_rows))
    block_rows = min(tiling.block_rows, ceil(count / cores(indexed.sparkSession)))
    # Identical vectors tie, so only the n + 1 smallest ids among them can appear in any result.
    members = top_per_group(
        indexed.withColumn("cell", col("cells")[0]).drop("cells"),
        ["factors"],
        ["query"],
        n + 1,
    )
    members = members.selectExpr("query AS target", "bias", "factors", "cell")
    members = members.withColumn("region", cell_to_region(col("cell")))
    routed = indexed.withColumn("regions", transform("cells", cell_to_region))
    region_queries = routed.withColumn("region", explode(array_distinct("regions")))
    region_cells = F.filter("cells", lambda _, i: col("regions")[i] == col("region"))
    region_queries = region_queries.select(
        "query", "bias", "factors", "region", region_cells.alias("cells")
    )
    tiles, blocks = col("tiles"), col("blocks")
    region_sizes = checkpoint(
        union_tables(
            members.select("region", "target"), region_queries.select("region", "query")
        )
        .groupBy("region")
        .agg(
            F.ceil(F.count("target") / (SKEW_THRESHOLD_TILES * tiling.tile_rows)).alias(
                "tiles"
            ),
            F.ceil(F.count("query") / block_rows).alias("blocks"),
        )
        .filter(tiles > 0)
    )
    # Safe to broadcast: one row per region.
    region_sizes = broadcast(region_sizes)
    queries = region_queries.join(region_sizes, "region").select(
        *region_queries.columns,
        hash_bucket(blocks, "query").alias("block"),
        explode_buckets(tiles).alias("tile"),
    )
    targets = members.join(region_sizes, "region").select(
        *members.columns,
        hash_bucket(tiles, "target").alias("tile"),
        explode_buckets(blocks).alias("block"),
    )
    kernel = partial(_top_n_in_region, n=n + 1)
    schema = top_n_schema(indexed, indexed)
    group_keys = ["region", "block", "tile"]
    candidates = apply_per_cell(
        queries,
        targets.toDF(*targets.columns),
        group_keys,
        kernel,
        schema,
        _QUERIES_PER_SLICE,
    )
    return merge_top_n(candidates.filter(col("query") != col("target")), n)


def approx_most_similar(
    vectors: DataFrame,
    n: int = DEFAULT_TOP_N,
    index: AnnIndexConfig = AnnIndexConfig(),
    tiling: TileConfig = TileConfig(),
) -> DataFrame:
    """Approximate ``most_similar``: similarities are exact, but some nearest neighbours may be missed.

    The rare vector whose cells hold fewer than ``n`` others falls back to exact search, so every list is full.
    """
    configure_worker_allocator(vectors.sparkSession)
    key = vectors.columns[0]
    n_partitions = get_parallelism(vectors.sparkSession)
    normalized = checkpoint(
        normalize_vectors(vectors)
        .toDF("query", "bias", "factors")
        .repartition(n_partitions, "query")
    )
    count = normalized.count()
    if count < 2:
        return as_similarities(
            vectors.sparkSession.createDataFrame(
                [], top_n_schema(normalized, normalized)
            ),
            key,
        )
    codebooks = _learn_codebooks(normalized, count, index)
    probes = _estimate_probe_count(normalized, codebooks, n, index.recall)

    def assign_cells(factors: pa.Array) -> pa.Array:
        return from_matrix(_nearest_cells(factors, codebooks, probes))

    indexed = checkpoint(
        normalized.withColumn(
            "cells", arrow_udf(assign_cells, "array<bigint>")("factors")
        )
    )
    neighbours = checkpoint(_search_cells(indexed, codebooks, count, n, tiling))
    incomplete = checkpoint(
        normalized.join(neighbours.filter(col("rank") == n), "query", "left_anti")
    )
    if not incomplete.isEmpty():
        neighbours = union_tables(
            neighbours.join(incomplete, "query", "left_anti"),
            _exact_neighbours(incomplete, normalized, n, tiling),
        )
    return as_similarities(neighbours, key)
