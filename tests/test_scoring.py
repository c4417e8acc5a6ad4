"""Tests for vector-based recommendations and metrics against brute-force results, using broadcast and grid tiling."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, posexplode

from aislerank.models import approximate, metrics, serving
from aislerank.models.factors import vector_width
from aislerank.models.least_squares import (
    fold_in_users,
    fit_implicit_als,
    assign_chunks,
)
from aislerank.models.lookalikes import AnnIndexConfig, approx_most_similar
from aislerank.models.segments import user_segments
from aislerank.models.tiles import TileConfig
from aislerank.operators.splitting import max_weight_per_pair
from aislerank.profiles import EVENT_WEIGHTS
from aislerank.sources.schemas import INTERACTIONS
from tests.comparing import assert_rows_equal, collect_rows

SPLIT_SCHEMA = "user_id bigint, product_id bigint, split string"
GRID_TILING = TileConfig(tile_rows=8, block_rows=9)
parametrize_tilings = pytest.mark.parametrize(
    "tiling", [TileConfig(), GRID_TILING], ids=["broadcast", "grid"]
)


@pytest.fixture(scope="module")
def vectors(table):
    """Return a factory that builds a vector DataFrame from a matrix, with column 0 as the bias and row indices as IDs."""

    def create_vectors_df(key_col, matrix):
        rows = [(row_id, row[0], row[1:]) for row_id, row in enumerate(matrix.tolist())]
        return table(f"{key_col} bigint, bias double, factors array<float>", rows)

    return create_vectors_df


def compute_scores(users, products):
    return users[:, :1] + products[:, 0] + users[:, 1:] @ products[:, 1:].T


def make_quantized_vectors(count, seed):
    """Generate coarsely quantized vectors so that many scores tie. The first vector is all zeros."""
    matrix = np.random.default_rng(seed).integers(-1, 2, (count, 4)) / 2
    matrix[0] = 0
    return matrix


def clustered(count, seed):
    """Generate realistic 16-factor vectors clustered around 12 centroids."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(12, 17))
    return (
        (centroids[rng.integers(12, size=count)] + rng.normal(size=(count, 17)))
        .astype(np.float32)
        .astype(float)
    )


USERS = make_quantized_vectors(20, 1)
PRODUCTS = make_quantized_vectors(30, 2)
# 0 = no interaction, 1 = train, 2 = test. User 1 interacted with every product, user 2 with almost all, user 3 with none.
SPLIT_MATRIX = np.random.default_rng(3).choice(3, (20, 30), p=[0.7, 0.2, 0.1])
SPLIT_MATRIX[1], SPLIT_MATRIX[2, 3:], SPLIT_MATRIX[3] = 1 + np.arange(30) % 2, 1, 0
PAIRS = [
    (int(u), int(p), ("train", "test")[SPLIT_MATRIX[u, p] - 1])
    for u, p in zip(*SPLIT_MATRIX.nonzero())
]


def expected_top_n(scores, n):
    return [
        (query, rank, int(target), float(row[target]))
        for query, row in enumerate(scores)
        for rank, target in enumerate(np.argsort(-row, kind="stable")[:n], 1)
        if row[target] > -np.inf
    ]


@parametrize_tilings
def test_recommend_excludes_seen_products_and_breaks_ties_by_id(table, vectors, tiling):
    seen_df = table(SPLIT_SCHEMA, PAIRS + PAIRS[:9] + [(None, 1, None), (4, 999, None)])
    recs_df = serving.recommend(
        vectors("user_id", USERS), vectors("product_id", PRODUCTS), seen_df, 10, tiling
    )
    assert_rows_equal(
        recs_df,
        expected_top_n(
            np.where(SPLIT_MATRIX > 0, -np.inf, compute_scores(USERS, PRODUCTS)), 10
        ),
    )


@parametrize_tilings
def test_recommend_supports_string_keys(vectors, tiling):
    users, products = (
        vectors(key_col, matrix).withColumn(key_col, format_string("é%02d", key_col))
        for key_col, matrix in (("user_id", USERS), ("product_id", PRODUCTS))
    )
    expected = [
        (f"é{u:02d}", rank, f"é{p:02d}", score)
        for u, rank, p, score in expected_top_n(compute_scores(USERS, PRODUCTS), 3)
    ]
    assert_rows_equal(serving.recommend(users, products, None, 3, tiling), expected)


@parametrize_tilings
def test_top_users_per_product_matches_brute_force(vectors, tiling):
    top_users_df = serving.top_users_per_product(
        vectors("product_id", PRODUCTS),
        vectors("user_id", USERS).repartition(3),
        7,
        tiling,
    )
    assert_rows_equal(top_users_df, expected_top_n(compute_scores(PRODUCTS, USERS), 7))


@parametrize_tilings
def test_most_similar_excludes_self_matches_and_zero_vectors(vectors, tiling):
    norms = np.linalg.norm(PRODUCTS[:, 1:], axis=1)
    normalized = PRODUCTS[:, 1:] / np.maximum(norms, 1e-9)[:, None]
    cosines = np.where(
        (np.outer(norms, norms) > 0) & ~np.eye(30, dtype=bool),
        (normalized @ normalized.T).round(12),
        -np.inf,
    )
    assert_rows_equal(
        serving.most_similar(vectors("product_id", PRODUCTS), 4, tiling),
        expected_top_n(cosines, 4),
    )


def test_vector_width_rejects_mismatched_dimensions(vectors):
    with pytest.raises(ValueError, match="2 to 3 factors"):
        vector_width(vectors("user_id", USERS), vectors("product_id", PRODUCTS[:, :-1]))


def expected_metrics(scores, k):
    def auc(positives, negatives):
        if len(positives):
            return (
                float((positives[:, None] > negatives).mean())
                if len(negatives)
                else 0.5
            )

    for user, (row, splits) in enumerate(zip(scores, SPLIT_MATRIX)):
        if splits.any():
            hits = sum(
                int((row[splits != 1] >= score).sum() <= k)
                for score in row[splits == 2]
            )
            yield user, auc(row[splits == 1], row[splits != 1]), auc(
                row[splits == 2], row[splits == 0]
            ), hits


def actual_metrics(rank_counts_df, k):
    return metrics.user_metrics(rank_counts_df, k).select(
        "user_id", "train_auc", "test_auc", "hits"
    )


@parametrize_tilings
def test_metrics_from_vectors(table, vectors, tiling):
    split_df = table(SPLIT_SCHEMA, [*PAIRS, (4, 999, "test"), (999, 1, "test")])
    rank_counts_df = metrics.rank_counts_by_vectors(
        vectors("user_id", USERS), vectors("product_id", PRODUCTS), split_df, tiling
    )
    assert_rows_equal(
        actual_metrics(rank_counts_df, 5),
        list(expected_metrics(compute_scores(USERS, PRODUCTS), 5)),
    )


@parametrize_tilings
@pytest.mark.parametrize("scale", [1e-7, 1, 1e3])
def test_only_identical_product_vectors_tie_at_any_scale(table, vectors, tiling, scale):
    users, distinct_products = (
        (clustered(count, count) * scale).astype(np.float32).astype(float)
        for count in (20, 10)
    )
    users[:, 0] = distinct_products[:, 0] = 0
    scores = np.tile(compute_scores(users, distinct_products), 3)
    vector_dfs = vectors("user_id", users), vectors(
        "product_id", np.tile(distinct_products, (3, 1))
    )
    rank_counts_df = metrics.rank_counts_by_vectors(
        *vector_dfs, table(SPLIT_SCHEMA, PAIRS), tiling
    )
    assert_rows_equal(
        actual_metrics(rank_counts_df, 5), list(expected_metrics(scores, 5))
    )
    assert_rows_equal(
        serving.recommend(*vector_dfs, None, 5, tiling), expected_top_n(scores, 5)
    )


def test_auc_supports_half_credit_for_ties(table, vectors):
    input_dfs = (
        vectors("user_id", USERS),
        vectors("product_id", PRODUCTS),
        table(SPLIT_SCHEMA, PAIRS),
    )
    auc_df = (
        metrics.auc_with_tie_credit(*input_dfs, 0.5)
        .where("split = 'train'")
        .select("user_id", "auc")
    )
    margins = (
        row[splits == 1, None] - row[splits != 1]
        for row, splits in zip(compute_scores(USERS, PRODUCTS), SPLIT_MATRIX)
    )
    assert_rows_equal(
        auc_df,
        [
            (user, float(np.sign(margin).mean() + 1) / 2)
            for user, margin in enumerate(margins)
            if margin.size
        ],
    )


def test_metrics_from_product_scores(table, like_a_cluster):
    popularity = np.arange(30) % 7
    scores_df = table(
        "product_id bigint, score bigint", list(enumerate(popularity.tolist()))
    )
    rank_counts_df = metrics.rank_counts_by_product_scores(
        scores_df, table(SPLIT_SCHEMA, PAIRS)
    )
    assert_rows_equal(
        actual_metrics(rank_counts_df, 5),
        list(expected_metrics(np.tile(popularity, (20, 1)), 5)),
    )


def test_metrics_from_pair_scores_match_hand_computed_values(table):
    scores = [
        (user, product, 1 - product / 10)
        for user in (1, 2, 3)
        for product in range(1, 7)
    ]
    split_df = table(
        SPLIT_SCHEMA,
        [
            (1, 1, "train"),
            (1, 2, "test"),
            (1, 5, "test"),
            (2, 1, "test"),
            (3, 2, "train"),
        ],
    )
    scores_df = table("user_id bigint, product_id bigint, score double", scores)
    rank_counts_df = metrics.rank_counts_by_pair_scores(scores_df, split_df)
    assert_rows_equal(
        metrics.precision_recall_at_k(rank_counts_df, 2),
        [(1, 2, 1, 0.5, 0.5), (2, 1, 1, 0.5, 1.0)],
    )
    assert_rows_equal(
        metrics.mean_metrics(metrics.user_metrics(rank_counts_df, 2)),
        [(2, 5 / 6, 0.5, 0.75)],
    )


@parametrize_tilings
def test_fold_in_users_matches_weighted_least_squares_solution(table, vectors, tiling):
    events = [
        (1, 3, "view"),
        (1, 3, "purchase"),
        (1, 999, "cart"),
        (None, 3, "cart"),
        (5, 999, "view"),
    ]
    events += [(2, product, "cart") for product in range(30)] + [(1, 8, None)]
    interactions_df = table(
        INTERACTIONS.ddl,
        [(n, *event, datetime(2025, 1, 1)) for n, event in enumerate(events)],
    )
    folded_in_df = fold_in_users(
        max_weight_per_pair(interactions_df),
        vectors("product_id", PRODUCTS),
        tiling=tiling,
    )
    actual = {user: rest for user, *rest in collect_rows(folded_in_df)}
    assert set(actual) == {1, 2}
    for user, (count, factors) in actual.items():
        weights = np.zeros(30)
        for _, product, event_type in (
            event for event in events if event[0] == user and event[1] < 30
        ):
            weights[product] = max(weights[product], EVENT_WEIGHTS.get(event_type, 1))
        sqrt_confidence = np.sqrt(1 + weights)
        design = np.vstack([sqrt_confidence[:, None] * PRODUCTS[:, 1:], np.eye(3)])
        targets = np.r_[sqrt_confidence * (weights > 0), 0, 0, 0]
        assert count == np.count_nonzero(weights)
        assert factors == pytest.approx(np.linalg.lstsq(design, targets)[0], abs=1e-10)


def test_als_splits_hot_key_into_bounded_chunks_without_changing_result(spark):
    pairs_df = spark.range(1200).selectExpr(
        "id div 2 AS user_id", "if(id % 2 = 0, 0, 1 + id % 37) AS product_id"
    )
    split_df = pairs_df.selectExpr("*", "'train' AS split", "1 AS weight")
    assert (
        assign_chunks(split_df, "product_id", 50)
        .groupBy("product_id", "piece")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 80
    )
    unchunked_df, chunked_df = (
        fit_implicit_als(split_df, width=3, sweeps=1, tiling=tiling)[1].select(
            "product_id", posexplode("factors")
        )
        for tiling in (TileConfig(), TileConfig(tile_rows=50))
    )
    assert_rows_equal(chunked_df, collect_rows(unchunked_df))


def shapeless(count, seed):
    """Generate vectors with 64 independent factors, the worst case for an ANN index."""
    return (
        np.random.default_rng(seed)
        .normal(size=(count, 65))
        .astype(np.float32)
        .astype(float)
    )


@pytest.mark.parametrize(
    ("make", "tiling"),
    [
        (clustered, TileConfig()),
        (clustered, TileConfig(tile_rows=100, block_rows=20)),
        (shapeless, TileConfig()),
    ],
    ids=["whole_clusters", "grid", "shapeless"],
)
def test_approximate_recommendations_are_complete_with_exact_scores_and_high_recall(
    table, vectors, make, tiling
):
    users, products = make(2000, 1), make(3000, 2)
    scores = compute_scores(users, products)
    # User 0 has seen all but four products; user 1 has seen their 900 highest-scoring products.
    seen = [(0, product, None) for product in range(4, 3000)]
    seen += [(1, int(p), None) for p in np.argsort(-scores[1])[:900]]
    scores[tuple(np.array([pair[:2] for pair in seen]).T)] = -np.inf
    recs_pdf = approximate.recommend_approximately(
        vectors("user_id", users),
        vectors("product_id", products),
        table(SPLIT_SCHEMA, seen),
        10,
        tiling,
    ).toPandas()
    assert (
        recs_pdf.groupby("user_id").product_id.nunique().tolist() == [4] + [10] * 1999
    )
    assert recs_pdf.score.to_numpy() == pytest.approx(
        scores[recs_pdf.user_id, recs_pdf.product_id]
    )
    assert (
        recs_pdf.score >= np.sort(scores)[recs_pdf.user_id, -10] - 1e-9
    ).mean() >= 0.9


@pytest.mark.parametrize(
    "tiling", [TileConfig(), TileConfig(tile_rows=1100)], ids=["broadcast", "grid"]
)
def test_auc_estimate_is_accurate_and_deterministic(table, vectors, tiling):
    users = clustered(1500, 1)
    products = clustered(2000, 2)
    ranked_products = np.argsort(
        -compute_scores(users, products)
        + np.random.default_rng(4).normal(0, 20, (1500, 2000))
    )
    splits = ["test"] * 2 + ["train"] * 4
    pairs = [
        (user, int(product), split)
        for user in range(1500)
        for product, split in zip(ranked_products[user], splits)
    ]
    split_df = table(
        SPLIT_SCHEMA, pairs + [(0, int(p), "train") for p in ranked_products[0, 6:]]
    )
    vector_dfs = vectors("user_id", users), vectors("product_id", products)
    exact = metrics.mean_metrics(
        metrics.user_metrics(metrics.rank_counts_by_vectors(*vector_dfs, split_df))
    ).first()
    estimate = approximate.estimate_test_auc(
        *vector_dfs, split_df, tiling=tiling
    ).first()
    assert (
        estimate.n_users == 1500 and 0 < abs(estimate.test_auc - exact.test_auc) < 0.01
    )
    assert_rows_equal(
        approximate.estimate_test_auc(
            *vector_dfs, split_df.repartition(3), tiling=tiling
        ),
        [tuple(estimate)],
    )


@pytest.mark.parametrize(
    ("index", "tiling", "recall"),
    [
        (AnnIndexConfig(), TileConfig(), 0.8),
        (
            AnnIndexConfig(codebook_rows=16),
            TileConfig(tile_rows=50, block_rows=900),
            0.8,
        ),
        (AnnIndexConfig(cell_rows=3, recall=0), TileConfig(), 0.5),
    ],
    ids=["one_codebook", "crowded_cells", "nearly_empty_cells"],
)
def test_approximate_neighbours_are_complete_with_exact_similarities_and_minimum_recall(
    vectors, index, tiling, recall
):
    users = clustered(3000, 5)
    users[2000:] = users[2000]
    normalized = users[:, 1:] / np.linalg.norm(users[:, 1:], axis=1, keepdims=True)
    cosines = normalized @ normalized.T - 9 * np.eye(3000)
    similar_pdf = approx_most_similar(
        vectors("user_id", np.vstack([users, np.zeros(17)])), 10, index, tiling
    ).toPandas()
    assert (
        similar_pdf.groupby("user_id").similar_id.nunique().tolist() == [10] * 3000
        and len(similar_pdf) == 30_000
    )
    assert similar_pdf.similarity.to_numpy() == pytest.approx(
        cosines[similar_pdf.user_id, similar_pdf.similar_id]
    )
    is_true_neighbour = (
        similar_pdf.similarity >= np.sort(cosines)[similar_pdf.user_id, -10] - 1e-6
    )
    assert is_true_neighbour[similar_pdf.user_id < 2000].mean() >= recall


def test_segments_are_compact_and_stable(vectors):
    users = clustered(600, 6)
    segments_pdf = (
        user_segments(vectors("user_id", users)).toPandas().sort_values("user_id")
    )
    points = users[:, 1:]
    labels = segments_pdf.segment.to_numpy()
    distances = (
        (points[:, None] - [points[labels == label].mean(axis=0) for label in range(8)])
        ** 2
    ).sum(axis=2)
    assert segments_pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(600), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        segments_pdf.distance.sum()
        <= 0.88 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    ("distinct", "count"), [(1, 1), (2, 3), (1, 300), (3, 300), (9, 300)]
)
def test_segment_count_matches_distinct_vector_count_up_to_limit(
    vectors, distinct, count
):
    vector_ids = np.minimum(np.arange(count), distinct - 1)
    users = (0.01 ** np.arange(distinct))[vector_ids, None] * np.ones(4)
    segments_pdf = user_segments(vectors("user_id", users)).toPandas()
    assert segments_pdf.segment.nunique() == min(8, distinct)
    assert (
        segments_pdf.groupby(vector_ids[segments_pdf.user_id]).segment.nunique().max()
        == 1
    )
