"""Approximate alternatives to the all-pairs scoring jobs. Fewer candidates are scored, but scores stay exact."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil, log, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_set,
    count,
    lit,
    struct,
)

from aislerank.functions.arrays import to_matrix, to_numpy
from aislerank.functions.numbers import explode_buckets, hash_bucket
from aislerank.models.clusters import fit_kmeans, squared_distances
from aislerank.models.metrics import (
    RankingBatch,
    count_at_least,
    mean_metrics,
    rank_counts_by_vectors,
    user_metrics,
)
from aislerank.models.serving import (
    DEFAULT_TOP_N,
    best_in_tile,
    top_n_targets,
    top_n_schema,
    merge_top_n,
)
from aislerank.models.tiles import Tile, TileConfig, apply_per_cell, score_matrix
from aislerank.operators.combining import (
    PAIR_KEYS,
    restrict_to_active,
    skew_join,
    union_tables,
)
from aislerank.operators.ordering import sample_rows
from aislerank.operators.splitting import is_held_out
from aislerank.sources.scratch import checkpoint

MAX_CLUSTERS = 64
CLUSTER_SAMPLE_SIZE = 8192
CALIBRATION_USERS = 1024


@dataclass(frozen=True)
class UserClusterIndex:
    """User clusters, each with a candidate set: the products whose ``promise`` is at least ``least_promise``.

    A product's scores within a cluster have a mean and a standard deviation. ``promise`` is the arctangent of that
    mean's z-score relative to the cluster's entry in ``bars``, the typical score needed to reach a top-N list.
    """

    centres: np.ndarray
    variances: np.ndarray
    bars: np.ndarray
    least_promise: float = -np.inf

    def taste_of(self, factors: np.ndarray) -> np.ndarray:
        """Return the ID of each user's nearest cluster."""
        return squared_distances(factors, self.centres).argmin(axis=1).astype(np.int32)

    def promise(self, targets: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return the candidate selection scores, with one row per cluster and one column per product."""
        factors = to_matrix(targets["factors"])
        means = score_matrix(
            self.centres, np.column_stack([factors, to_numpy(targets["bias"])])
        )
        # arctan2 preserves the z-score ordering and stays finite when the variance is zero.
        return np.arctan2(
            means - self.bars[:, None], np.sqrt(self.variances @ (factors**2).T)
        ).round(9)


def _build_calibrated_index(
    sample: pa.Table, num_clusters: int, top_n: pa.Table, recall: float
) -> UserClusterIndex:
    """Cluster a user sample and calibrate the candidate threshold to reach ``recall`` on the exact ``top_n`` lists."""
    points = to_matrix(sample["factors"])
    centres, labels = fit_kmeans(points, num_clusters)
    squared_deviations = (points - centres[labels]) ** 2
    # Smooth with the global variance as one pseudo-observation, so small clusters do not get zero variance.
    sums = np.array(
        [
            squared_deviations[labels == cluster_id].sum(axis=0)
            for cluster_id in range(len(centres))
        ]
    )
    variances = (sums + points.var(axis=0)) / (np.bincount(labels)[:, None] + 1)
    index = UserClusterIndex(centres, variances, np.zeros(len(centres)))
    if not len(top_n):
        return index
    clusters = index.taste_of(to_matrix(top_n["tastes"]))
    scores = to_numpy(top_n["score"])
    cutoffs = (np.bincount(clusters, scores, len(centres)) + scores.mean()) / (
        np.bincount(clusters, minlength=len(centres)) + 1
    )
    index = replace(index, bars=cutoffs)
    selection_scores = index.promise(top_n)[clusters, np.arange(len(top_n))]
    return replace(
        index, least_promise=np.quantile(selection_scores, 1 - recall, method="lower")
    )


def _search_shortlists(
    queries: DataFrame,
    targets: DataFrame,
    seen: DataFrame | None,
    index: UserClusterIndex,
    n: int,
    tiling: TileConfig,
) -> DataFrame:
    """Return each query's top ``n`` among its cluster's candidates. Large clusters are split into blocks and tiles."""

    def assign_clusters(factors: pa.Array) -> pa.Array:
        return pa.array(index.taste_of(to_matrix(factors)))

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cluster_id, mask in enumerate(
                index.promise(batch) >= index.least_promise
            ):
                yield batch.filter(mask).append_column(
                    "taste", pa.array(np.full(mask.sum(), cluster_id, np.int32))
                )

    clustered = checkpoint(
        queries.withColumn("taste", arrow_udf(assign_clusters, "int")("factors"))
    )
    candidates = checkpoint(
        targets.mapInArrow(
            select_candidates, targets.withColumn("taste", lit(0)).schema.toNullable()
        )
    )
    tiles, blocks = col("tiles"), col("blocks")
    sizes = (
        union_tables(
            candidates.select("taste", "target"), clustered.select("taste", "query")
        )
        .groupBy("taste")
        .agg(
            F.ceil(count("target") / tiling.tile_rows).alias("tiles"),
            F.ceil(count("query") / tiling.block_rows).alias("blocks"),
        )
    )
    # Safe to broadcast: one row per cluster.
    cluster_sizes = broadcast(checkpoint(sizes.where((tiles > 0) & (blocks > 0))))
    query_cells = clustered.join(cluster_sizes, "taste").select(
        *clustered.columns,
        hash_bucket(blocks, "query").alias("block"),
        explode_buckets(tiles).alias("tile"),
    )
    tiled_targets = candidates.join(cluster_sizes, "taste").withColumn(
        "tile", hash_bucket(tiles, "target")
    )
    if seen is not None:
        clustered_seen = skew_join(seen, clustered.select("query", "taste"), "query")
        seen_targets = skew_join(
            clustered_seen,
            tiled_targets.select("taste", "target", "tile"),
            ["taste", "target"],
        )
        exclusions = seen_targets.groupBy("query", "tile").agg(
            collect_set(struct("target")).alias("marks")
        )
        query_cells = query_cells.join(exclusions, ["query", "tile"], "left")
    target_cells = tiled_targets.select(
        *candidates.columns, "tile", explode_buckets(blocks).alias("block")
    )
    kernel = partial(best_in_tile, n=n)
    schema = top_n_schema(queries, targets)
    tile_top_n = apply_per_cell(
        query_cells,
        target_cells.toDF(*target_cells.columns),
        ["taste", "block", "tile"],
        kernel,
        schema,
    )
    return merge_top_n(tile_top_n, n)


def recommend_approximately(
    users: DataFrame,
    products: DataFrame,
    seen: DataFrame | None = None,
    n: int = DEFAULT_TOP_N,
    tiling: TileConfig = TileConfig(),
    recall: float = 0.96,
) -> DataFrame:
    """Approximate ``recommend``, with full lists and exact scores but missing about ``1 - recall`` of the top products.

    Each user is scored only against their cluster's candidates. The candidate threshold is calibrated on the exact
    top-N lists of a user sample. Users left with fewer than ``n`` results fall back to exact search.
    """
    queries = checkpoint(users.toDF("query", "bias", "factors"))
    targets = checkpoint(products.toDF("target", "bias", "factors"))
    seen = seen and checkpoint(
        seen.select(*PAIR_KEYS).toDF("query", "target").dropna().distinct()
    )
    top_n = users.sparkSession.createDataFrame([], top_n_schema(users, products))
    if num_queries := queries.count():
        calibration_queries = checkpoint(sample_rows(queries, CALIBRATION_USERS))
        vectors = calibration_queries.select(
            "query", col("bias").alias("own_bias"), col("factors").alias("tastes")
        )
        # Safe to broadcast: at most CALIBRATION_USERS * n rows.
        ground_truth = broadcast(
            top_n_targets(calibration_queries, targets, n, seen, tiling).join(
                vectors, "query"
            )
        )
        exact_top_n = (
            targets.join(ground_truth, "target")
            .withColumn("score", col("score") - col("own_bias"))
            .toArrow()
        )
        sample = sample_rows(queries, CLUSTER_SAMPLE_SIZE, seed=1).toArrow()
        sorted_top_n = exact_top_n.sort_by(
            [("query", "ascending"), ("rank", "ascending")]
        )
        index = _build_calibrated_index(
            sample, min(MAX_CLUSTERS, ceil(sqrt(num_queries) / 4)), sorted_top_n, recall
        )
        top_n = checkpoint(_search_shortlists(queries, targets, seen, index, n, tiling))
    incomplete = checkpoint(
        queries.join(top_n.where(col("rank") == n), "query", "left_anti")
    )
    if not incomplete.isEmpty():
        top_n = union_tables(
            top_n.join(incomplete, "query", "left_anti"),
            top_n_targets(incomplete, targets, n, seen, tiling),
        )
    return top_n.toDF("user_id", "rank", "product_id", "score")


def _estimate_negatives_ahead(
    queries: pa.Table, tile: Tile, contest: RankingBatch, draws: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate ``untouched_ahead`` by sampling negative products, seeded by a hash of the user ID."""
    vectors = np.column_stack([to_matrix(queries["factors"]), np.ones(len(queries))])
    seeds = pd.util.hash_array(to_numpy(queries["query"]))[:, None] + np.arange(
        draws, dtype=np.uint64
    )
    hashes = (
        (pd.util.hash_array(seeds.ravel()) >> 1).astype(np.int64).reshape(seeds.shape)
    )
    # Index the negative cells across the whole matrix, sample within each row, then shift past the observed pairs.
    num_negatives = len(tile) - np.bincount(contest.rows, minlength=len(vectors))
    sampled = (np.cumsum(num_negatives) - num_negatives)[:, None] + hashes % np.maximum(
        num_negatives, 1
    )[:, None]
    observed = np.sort(contest.rows * len(tile) + contest.columns)
    columns = (
        sampled
        + np.searchsorted(observed - np.arange(len(observed)), sampled, side="right")
    ) % len(tile)
    scores = np.sort(np.einsum("ik,ijk->ij", vectors, tile.matrix[columns]), axis=1)
    num_ahead = count_at_least(
        scores.ravel(),
        contest.owners * draws,
        (contest.owners + 1) * draws,
        contest.bars,
    )
    return num_ahead / draws * num_negatives[contest.owners], np.zeros(len(num_ahead))


def estimate_test_auc(
    users: DataFrame,
    products: DataFrame,
    split: DataFrame,
    max_error: float = 0.01,
    tiling: TileConfig = TileConfig(),
) -> DataFrame:
    """Return one row with the number of test users and their mean AUC, estimated by per-user negative sampling.

    The sample size follows from Hoeffding's inequality: the error exceeds ``max_error`` with probability below 1e-9.
    """
    test_pairs = split.where(is_held_out()).join(products, "product_id", "left_semi")
    test_users = checkpoint(restrict_to_active(users, test_pairs, "user_id"))
    draws = ceil(log(2e9) / (2 * max_error**2) / max(1, test_users.count()))
    rank_counts = rank_counts_by_vectors(
        test_users,
        products,
        split,
        tiling,
        partial(_estimate_negatives_ahead, draws=draws),
    )
    return mean_metrics(user_metrics(rank_counts)).select("n_users", "test_auc")
