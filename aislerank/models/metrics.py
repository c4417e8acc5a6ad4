"""Ranking metrics for a split: AUC, precision and recall, per user and averaged.

All three are derived from a *rank counts* table, which has one row per pair in the split:

- ``held_out``: whether it is a test pair;
- ``candidates``: the number of products scored for the user;
- ``untouched_ahead``: the number of products the user has not interacted with that score at least as high;
- ``held_out_ahead``: the number of the user's test products that score at least as high, including the pair's own.

Ties therefore count against the model. Rank counts can be computed from vectors, from one score per product, or
from a table of pair scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    inline,
    isnull,
    lit,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from aislerank.functions.arrays import (
    to_contiguous_array,
    flatten,
    concat_ranges,
    to_matrix,
    to_numpy,
)
from aislerank.functions.numbers import hash_bucket
from aislerank.models.serving import DEFAULT_TOP_N
from aislerank.models.tiles import (
    TIE_TOLERANCE,
    SCORES_PER_SLICE,
    Targets,
    Tile,
    TileConfig,
    apply_to_pairs,
    pair_scores,
    score_matrix,
    tie_bars,
    append_ones_column,
)
from aislerank.operators.combining import (
    PAIR_KEYS,
    global_aggregate,
    restrict_to_active,
    skew_join,
)
from aislerank.operators.ordering import with_running_totals
from aislerank.operators.splitting import TEST, TRAIN, is_held_out

AUC_WITHOUT_NEGATIVES = 0.5
CONTEST_USERS = 8192
# Comparison flags are summed eight at a time as the bytes of a uint64. To avoid overflowing a byte, a strip (one
# block of the score matrix) holds at most 255 words of products.
STRIP_USERS, STRIP_PRODUCTS = 256, 255 * 8
# Number of thresholds compared against a strip at once, chosen to keep the results in the CPU cache.
STRIP_BARS = 192
COMPARED_BARS = 96


@dataclass(frozen=True)
class RankingBatch:
    """The score-matrix positions of a batch of users' pairs, and the scores to rank against that matrix.

    Attributes:
        rows: The matrix row of each pair, ascending; ``columns`` and ``held_out`` are parallel arrays.
        owners: The matrix row of each score to rank, ascending.
        bars: The threshold a product must reach to rank ahead of each score.
    """

    rows: np.ndarray
    columns: np.ndarray
    held_out: np.ndarray
    owners: np.ndarray
    bars: np.ndarray

    def among(self, users: np.ndarray) -> tuple[RankingBatch, np.ndarray]:
        """Return the reindexed sub-batch for the given matrix rows, and the indices of its scores in this batch."""

        def select_entries(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            starts, stops = np.searchsorted(rows, [users, users + 1])
            return np.repeat(np.arange(len(users)), stops - starts), concat_ranges(
                starts, stops - starts
            )

        (rows, pairs), (score_rows, indices) = select_entries(
            self.rows
        ), select_entries(self.owners)
        return (
            RankingBatch(
                rows,
                self.columns[pairs],
                self.held_out[pairs],
                score_rows,
                self.bars[indices],
            ),
            indices,
        )


def count_at_least(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, bars: np.ndarray
) -> np.ndarray:
    """Count the ascending ``values[start:stop]`` at or above each threshold, using a vectorized binary search."""
    lower = starts.copy()
    for bit in reversed(range(int((stops - starts).max(initial=0)).bit_length())):
        probe = lower + (1 << bit)
        lower = np.where(
            (probe <= stops) & (values.take(probe - 1, mode="clip") < bars),
            probe,
            lower,
        )
    return stops - lower


def _ahead_by_sorting(
    factors: np.ndarray, targets: np.ndarray, contest: RankingBatch
) -> np.ndarray:
    scores = score_matrix(factors, targets)
    score_rows = contest.owners
    width = len(targets)
    scores[contest.rows, contest.columns] = -np.inf
    scores.sort(axis=1)
    return count_at_least(
        scores.ravel(), score_rows * width, (score_rows + 1) * width, contest.bars
    )


def _equal_length_batches(score_rows: np.ndarray) -> Iterator[tuple[slice, slice, int]]:
    """Yield (row slice, threshold slice, thresholds per user) for small batches of users with equal threshold counts."""
    sizes, offset = np.bincount(score_rows), 0
    for first, last in pairwise(
        [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]
    ):
        n_thresholds = int(sizes[first])
        for start in range(first, last, STRIP_BARS // n_thresholds):
            n_users = min(STRIP_BARS // n_thresholds, last - start)
            yield slice(start, start + n_users), slice(
                offset, offset + n_users * n_thresholds
            ), n_thresholds
            offset += n_users * n_thresholds


def _count_ahead_by_comparison(
    factors: np.ndarray, targets: np.ndarray, contest: RankingBatch
) -> np.ndarray:
    """Count products ahead by comparing each strip of scores with all of a user's thresholds while it is in cache.

    Users should be sorted by threshold count so that they can be batched efficiently.
    """
    batches = list(_equal_length_batches(contest.owners))
    ahead = np.zeros(len(contest.bars), np.int64)
    for start in range(0, len(targets), STRIP_PRODUCTS):
        scores = score_matrix(factors, targets[start : start + STRIP_PRODUCTS])
        in_strip = contest.columns // STRIP_PRODUCTS == start // STRIP_PRODUCTS
        width = scores.shape[1]
        scores[contest.rows[in_strip], contest.columns[in_strip] - start] = -np.inf
        words = np.zeros((STRIP_BARS, ceil(width / 8)), np.uint64)
        sums = np.empty(len(ahead), np.uint64)
        with np.errstate():
            # Shrink the ufunc buffer, as NumPy copies rows into it if several fit. errstate restores the size on exit.
            np.setbufsize(64)
            for users, indices, n_thresholds in batches:
                thresholds, flag_words = (
                    contest.bars[indices].reshape(-1, n_thresholds, 1),
                    words[: indices.stop - indices.start],
                )
                flags = flag_words.view(bool).reshape(
                    len(thresholds), n_thresholds, -1
                )[..., :width]
                np.greater_equal(scores[users, None], thresholds, out=flags)
                np.add.reduce(flag_words, axis=1, out=sums[indices])
        ahead += sums.view(np.uint8).reshape(-1, 8).sum(axis=1, dtype=np.int64)
    return ahead


def count_ahead(
    factors: np.ndarray, targets: np.ndarray, contest: RankingBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the exact ``untouched_ahead`` and ``held_out_ahead`` for each score in a ranking batch.

    Sorting a user's scores is only worthwhile when there are many thresholds to rank against them.
    """
    test_rows = contest.rows[contest.held_out]
    test_scores = apply_to_pairs(
        pair_scores, factors, targets, test_rows, contest.columns[contest.held_out]
    )
    test_scores = test_scores[np.lexsort((test_scores, test_rows))]
    test_starts = np.searchsorted(test_rows, np.arange(len(factors) + 1))

    score_rows = contest.owners
    sizes = np.bincount(contest.owners)
    users_by_size = np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]
    heavy_users, light_users = np.split(
        users_by_size, [np.count_nonzero(sizes > COMPARED_BARS)]
    )
    untouched_ahead = np.zeros(len(score_rows), np.int64)
    for method, users, batch_size in (
        (_ahead_by_sorting, heavy_users, max(1, SCORES_PER_SLICE // len(targets))),
        (_count_ahead_by_comparison, light_users, STRIP_USERS),
    ):
        for start in range(0, len(users), batch_size):
            batch_users = users[start : start + batch_size]
            batch, indices = contest.among(batch_users)
            untouched_ahead[indices] = method(factors[batch_users], targets, batch)
    return untouched_ahead, count_at_least(
        test_scores, test_starts[score_rows], test_starts[score_rows + 1], contest.bars
    )


RankCounter = Callable[[pa.Table, Tile, RankingBatch], tuple[np.ndarray, np.ndarray]]


def _count_exactly(
    queries: pa.Table, tile: Tile, contest: RankingBatch
) -> tuple[np.ndarray, np.ndarray]:
    return count_ahead(to_matrix(queries["factors"]), tile.matrix, contest)


def _rank_counts_in_tile(
    queries: pa.Table, tile: Tile, counter: RankCounter, train_auc: bool
) -> pa.RecordBatch:
    """Kernel: count the products in the tile that rank ahead of each of the users' pairs."""
    rows, columns = tile.marked_cells(queries)
    interactions = flatten(queries["marks"])[1]
    held_out = to_numpy(interactions.field("held_out"))
    should_rank = held_out | train_auc
    if "scored" in queries.column_names:
        score_rows, ranked = flatten(queries["scored"])
        thresholds = to_numpy(ranked.field("bar"))
    else:
        score_rows = rows[should_rank]
        ranked = interactions.filter(should_rank)
        thresholds = apply_to_pairs(
            tie_bars,
            to_matrix(queries["factors"]),
            tile.matrix,
            score_rows,
            columns[should_rank],
        )
    ahead = counter(
        queries, tile, RankingBatch(rows, columns, held_out, score_rows, thresholds)
    )
    unranked = interactions.filter(~should_rank)
    null_padding = pa.nulls(len(unranked), pa.float64())
    return pa.record_batch(
        {
            "user_id": to_contiguous_array(queries["query"]).take(
                np.concatenate([score_rows, rows[~should_rank]])
            ),
            "product_id": pa.concat_arrays(
                [ranked.field("target"), unranked.field("target")]
            ),
            "held_out": pa.concat_arrays(
                [ranked.field("held_out"), unranked.field("held_out")]
            ),
            "untouched_ahead": pa.concat_arrays(
                [pa.array(ahead[0].astype(np.float64)), null_padding]
            ),
            "held_out_ahead": pa.concat_arrays(
                [pa.array(ahead[1].astype(np.float64)), null_padding]
            ),
        }
    )


def _with_pair_thresholds(
    queries: DataFrame, marks: DataFrame, targets: Targets, chunk_rows: int
) -> DataFrame:
    """Attach each user's pair thresholds for tiles that do not hold those products. Long lists are chunked."""
    pairs = (
        targets.restrict(marks)
        .select("query", "target", "held_out")
        .toDF(*PAIR_KEYS, "held_out")
    )
    chunk_counts = pairs.groupBy("user_id").agg(
        F.ceil(F.count("*") / chunk_rows).alias("pieces")
    )
    user_factors = queries.select(
        col("query").alias("user_id"), col("factors").alias("tastes")
    )
    products = targets.rows.toDF("product_id", "bias", "factors")
    joined = skew_join(
        skew_join(pairs, user_factors, "user_id"), products, "product_id"
    )
    weighted = zip_with("tastes", "factors", lambda x, y: x.cast("double") * y)
    terms = array_append(weighted, col("bias"))
    threshold = aggregate(
        terms, lit(0.0), lambda acc, term: acc + (term - TIE_TOLERANCE * F.abs(term))
    )
    scored = joined.select(*pairs.columns, threshold.alias("bar"))
    threshold_lists = (
        skew_join(scored, chunk_counts, "user_id")
        .groupBy(
            col("user_id").alias("query"), hash_bucket(col("pieces"), "product_id")
        )
        .agg(
            collect_list(
                struct(col("product_id").alias("target"), "held_out", "bar")
            ).alias("scored")
        )
    )
    return queries.join(threshold_lists.select("query", "scored"), "query")


def rank_counts_by_vectors(
    users: DataFrame,
    products: DataFrame,
    split: DataFrame,
    tiling: TileConfig = TileConfig(),
    counter: RankCounter = _count_exactly,
    train_auc: bool = True,
) -> DataFrame:
    """Compute rank counts from user and product vectors. Pairs whose user or product has no vector are dropped.

    If ``train_auc`` is false, only users with a test pair are returned, and the counts for their train pairs are null.
    """
    targets = Targets(products, tiling)
    queries = users.toDF("query", "bias", "factors")
    interactions = split.select(*PAIR_KEYS, is_held_out()).toDF(
        "query", "target", "held_out"
    )
    schema = (
        f"user_id {users.dtypes[0][1]}, product_id {products.dtypes[0][1]}, "
        "held_out boolean, untouched_ahead double, held_out_ahead double"
    )
    if targets.tiles > 1:
        queries = _with_pair_thresholds(
            queries,
            interactions if train_auc else interactions.filter("held_out"),
            targets,
            tiling.tile_rows,
        )
    elif not train_auc:
        queries = restrict_to_active(
            queries, targets.restrict(interactions.filter("held_out")), "query"
        )
    kernel = partial(_rank_counts_in_tile, counter=counter, train_auc=train_auc)
    # The exact counter never materializes the full score matrix, so it can process many users at once.
    rank_counts = targets.scan(
        queries,
        interactions,
        kernel,
        schema,
        CONTEST_USERS if counter is _count_exactly else None,
    )
    if targets.tiles > 1:
        totals = (
            F.sum(name).alias(name) for name in ("untouched_ahead", "held_out_ahead")
        )
        rank_counts = rank_counts.groupBy(*PAIR_KEYS, "held_out").agg(*totals)
    return rank_counts.withColumn("candidates", lit(targets.size).cast("bigint"))


def rank_counts_by_product_scores(scores: DataFrame, split: DataFrame) -> DataFrame:
    """Compute rank counts when each product has the same ``score`` for all users, as in a popularity model.

    The products ahead of each score are counted once; each user's own pairs are then subtracted.
    """
    score_counts = with_running_totals(
        scores.groupBy("score").count(), [desc("score")], ahead="count"
    )
    pairs = skew_join(
        split.select(*PAIR_KEYS, is_held_out().alias("held_out")),
        scores.join(score_counts, "score"),
        "product_id",
    )
    score_window = Window.partitionBy("user_id").orderBy(desc("score"))
    user_counts = (
        pairs.groupBy("user_id", "score")
        .agg(F.count("*").alias("pairs"), count_if("held_out").alias("tests"))
        .withColumns(
            {
                "own_ahead": F.sum("pairs").over(score_window),
                "held_out_ahead": F.sum("tests").over(score_window),
            }
        )
    )
    return skew_join(pairs, user_counts, ["user_id", "score"]).select(
        *PAIR_KEYS,
        "held_out",
        (col("ahead") - col("own_ahead")).alias("untouched_ahead"),
        "held_out_ahead",
        global_aggregate(score_counts, F.sum("count")).alias("candidates"),
    )


def rank_counts_by_pair_scores(scores: DataFrame, split: DataFrame) -> DataFrame:
    """Compute rank counts within any model's short candidate lists of ``user_id``, ``product_id`` and ``score``."""
    labelled = scores.join(
        split.select(*PAIR_KEYS, is_held_out().alias("held_out")), PAIR_KEYS, "left"
    )
    user_window = Window.partitionBy("user_id")
    score_window = user_window.orderBy(desc("score"))
    return labelled.select(
        *PAIR_KEYS,
        "held_out",
        count_if(isnull("held_out")).over(score_window).alias("untouched_ahead"),
        count_if("held_out").over(score_window).alias("held_out_ahead"),
        F.count("*").over(user_window).alias("candidates"),
    ).dropna(subset="held_out")


def _auc(positives: Column, negatives: Column, misranked: Column) -> Column:
    comparisons = positives * negatives
    auc = try_divide(comparisons - misranked, comparisons)
    return when(misranked.isNotNull(), coalesce(auc, lit(AUC_WITHOUT_NEGATIVES)))


def user_metrics(rank_counts: DataFrame, k: int = DEFAULT_TOP_N) -> DataFrame:
    """Compute each user's train and test AUC, and precision and recall at ``k``. A split without pairs gets nulls.

    Test products are ranked against products the user has not interacted with, since train products are never
    recommended again. Train products are ranked against all non-train products.
    """
    held_out = col("held_out")
    ahead = col("untouched_ahead") + col("held_out_ahead")
    user_counts = rank_counts.groupBy("user_id").agg(
        count_if(~held_out).alias("train_pairs"),
        count_if(held_out).alias("test_pairs"),
        (F.max("candidates") - F.count("*")).alias("untouched"),
        count_if(held_out & (ahead <= k)).alias("hits"),
        F.sum(when(~held_out, ahead)).alias("train_losses"),
        F.sum(when(held_out, col("untouched_ahead"))).alias("test_losses"),
    )
    n_test = col("test_pairs")
    n_unobserved = col("untouched")
    return user_counts.withColumns(
        {
            "train_auc": _auc(
                col("train_pairs"), n_unobserved + n_test, col("train_losses")
            ),
            "test_auc": _auc(n_test, n_unobserved, col("test_losses")),
            f"precision_at_{k}": when(n_test > 0, col("hits") / k),
            f"recall_at_{k}": try_divide("hits", n_test),
        }
    ).drop("train_losses", "test_losses")


def ranking_auc(rank_counts: DataFrame) -> DataFrame:
    """Return the positive count, negative count and AUC for each user and split (train or test) that has a pair."""
    negatives = {TRAIN: col("untouched") + col("test_pairs"), TEST: col("untouched")}
    split_structs = (
        struct(
            lit(split_name).alias("split"),
            col(f"{split_name}_pairs").alias("positives"),
            count.alias("negatives"),
            col(f"{split_name}_auc").alias("auc"),
        )
        for split_name, count in negatives.items()
    )
    return (
        user_metrics(rank_counts)
        .select("user_id", inline(array(*split_structs)))
        .filter(col("positives") > 0)
    )


def auc_with_tie_credit(
    users: DataFrame, products: DataFrame, split: DataFrame, tie_credit: float
) -> DataFrame:
    """Compute ``ranking_auc`` from user and product vectors, counting each tie as ``tie_credit`` of a correct ranking.

    Ties are the comparisons that neither the model nor its score-negated copy ranks strictly correctly.
    """
    strict_auc = ranking_auc(rank_counts_by_vectors(users, products, split))
    if not tie_credit:
        return strict_auc
    negated = products.withColumns(
        {"bias": -col("bias"), "factors": transform("factors", lambda value: -value)}
    )
    negated_auc = ranking_auc(rank_counts_by_vectors(users, negated, split)).selectExpr(
        "user_id", "split", "auc AS lost"
    )
    adjusted_auc = col("auc") + tie_credit * (1 - col("auc") - col("lost"))
    return (
        strict_auc.join(negated_auc, ["user_id", "split"])
        .withColumn("auc", adjusted_auc)
        .drop("lost")
    )


def precision_recall_at_k(rank_counts: DataFrame, k: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the positive count, top-``k`` hits, precision and recall for each user with a test pair."""
    test_users = (
        user_metrics(rank_counts, k)
        .withColumnRenamed("test_pairs", "positives")
        .filter(col("positives") > 0)
    )
    return test_users.select(
        "user_id", "positives", "hits", f"precision_at_{k}", f"recall_at_{k}"
    )


def mean_metrics(per_user: DataFrame, *by: str) -> DataFrame:
    """Average the test metrics from ``user_metrics`` over users with a test pair, overall or per group."""
    metric_columns = [
        name
        for name in per_user.columns
        if name.startswith(("test_auc", "precision_at_", "recall_at_"))
    ]
    test_users = per_user.filter(col("test_pairs") > 0)
    return test_users.groupBy(*by).agg(
        F.count("*").alias("n_users"),
        *(avg(name).alias(name) for name in metric_columns),
    )


def metrics_by_history(per_user: DataFrame) -> DataFrame:
    """Compute ``mean_metrics`` for ``all`` users and bucketed by train pair count, to show cold-start quality."""
    pairs = col("train_pairs")
    history_bucket = (
        when(pairs == 0, "0")
        .when(pairs <= 2, "1_2")
        .when(pairs <= 4, "3_4")
        .otherwise("5_plus")
    )
    return mean_metrics(
        per_user.withColumn("segment", explode(array(lit("all"), history_bucket))),
        "segment",
    )


def product_exposure(recommendations: DataFrame, split: DataFrame) -> DataFrame:
    """Return the recommendation count, mean rank, hits and train user count for each product in a split."""
    test_pairs = split.filter(is_held_out()).select(
        *PAIR_KEYS, lit(True).alias("is_hit")
    )
    exposure = (
        recommendations.join(test_pairs, PAIR_KEYS, "left")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("lists"),
            avg("rank").alias("mean_rank"),
            F.count("is_hit").alias("hits"),
        )
    )
    train_counts = split.groupBy("product_id").agg(
        count_if(~is_held_out()).alias("train_users")
    )
    return exposure.join(train_counts, "product_id", "right").fillna(
        0, ["lists", "hits"]
    )
