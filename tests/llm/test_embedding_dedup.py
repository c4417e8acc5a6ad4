"""Test sorted-projection deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np

from aislerank.llm import queries
from aislerank.llm.embedding_dedup import (
    candidate_mask,
    near_duplicate_vectors,
    passes_needed,
    max_hamming_distance,
)
from tests.comparing import assert_rows_equal
from tests.llm import plain

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_deduplicate(rows):
    ids = [row[0] for row in rows]
    matrix = np.array([row[1] for row in rows], np.float64)
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = (matrix @ matrix.T / np.outer(norms, norms) >= 0.95) & ~np.eye(
        len(ids), dtype=bool
    )
    component_ids = plain.find_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    return [
        (vec_id, int(degree), component_ids[vec_id], vec_id == component_ids[vec_id])
        for vec_id, degree in zip(ids, adjacency.sum(1))
    ]


def test_clusters_larger_than_window_and_tile_keep_all_edges(table, with_clashes):
    rng = np.random.default_rng(4)

    def make_cluster(count, stddev):
        return rng.standard_normal(32) + stddev * rng.standard_normal((count, 32))

    chain = np.pad(
        [(math.cos(step / 4), math.sin(step / 4)) for step in range(8)],
        ((0, 0), (0, 30)),
    )
    clusters = [
        make_cluster(200, 0.05),
        make_cluster(100, 0.22),
        make_cluster(40, 0),
        chain,
        *(make_cluster(2, 0.2) for _ in range(30)),
    ]
    matrix = np.concatenate([*clusters, rng.standard_normal((200, 32))])
    rows = list(zip(rng.permutation(len(matrix)).tolist(), matrix.tolist()))
    embeddings = with_clashes(table(EMBEDDINGS_SCHEMA, rows))
    actual = near_duplicate_vectors(
        embeddings, window=16, recall=0.9999, passes_per_job=20, tile_rows=64
    )
    assert_rows_equal(actual, brute_force_deduplicate(rows))


def test_finds_pairs_just_above_threshold_among_many_singletons(table):
    rng = np.random.default_rng(7)
    planes = np.linalg.qr(rng.standard_normal((300, 32, 2)))[0]
    near_duplicates = planes @ [0.9501, math.sqrt(1 - 0.9501**2)]
    rows = list(
        enumerate(
            np.concatenate(
                [planes[:, :, 0], near_duplicates, rng.standard_normal((2400, 32))]
            ).tolist()
        )
    )
    actual = near_duplicate_vectors(
        table(EMBEDDINGS_SCHEMA, rows), window=32, recall=0.9999, passes_per_job=20
    )
    assert_rows_equal(actual, brute_force_deduplicate(rows))


def test_finds_pairs_in_dense_cluster_containing_one_third_of_rows(table):
    rng = np.random.default_rng(9)

    def rotate_randomly(vectors, cosine):
        orthogonal = rng.standard_normal(vectors.shape)
        orthogonal -= (orthogonal * vectors).sum(1, keepdims=True) * vectors
        return cosine * vectors + math.sqrt(
            1 - cosine**2
        ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)

    similar_vectors = rotate_randomly(np.full((700, 64), 1 / 8), math.sqrt(0.89))
    dense_cluster = [
        similar_vectors,
        rotate_randomly(similar_vectors[:300], 0.951),
        np.repeat(similar_vectors[:1], 100, 0),
    ]
    matrix = np.concatenate([*dense_cluster, rng.standard_normal((2200, 64))])
    rows = list(zip(rng.permutation(len(matrix)).tolist(), matrix.tolist()))
    actual = near_duplicate_vectors(
        table(EMBEDDINGS_SCHEMA, rows),
        window=4,
        recall=0.9999,
        passes_per_job=30,
        tile_rows=128,
    )
    assert_rows_equal(actual, brute_force_deduplicate(rows))


def test_candidates_require_similar_key_or_truncated_window():
    high, low = np.random.default_rng(8).integers(1 << 63, size=(2, 100))
    high[[23, 44]], low[[23, 44]] = high[[20, 40]], low[[20, 40]] ^ 0b111
    ranks = np.delete(np.arange(101), 70)
    is_candidate = candidate_mask(ranks, [high, low], 3, max_hamming_distance(0.95))
    assert np.flatnonzero(is_candidate).tolist() == [
        0,
        1,
        2,
        20,
        23,
        *range(67, 73),
        97,
        98,
        99,
    ]
    assert all(
        candidate_mask(ranks[:size], [high[:size], low[:size]], 3, 0).all()
        for size in range(7)
    )


def test_invalid_vectors_are_unmatched_and_threshold_is_inclusive(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    rows = list(enumerate(invalid_vectors + invalid_vectors))
    rows += [
        (20, [1.0, 0, 0, 0, 0]),
        (21, [19.0, 6, 1, 1, 1]),
        (21, [19.0, 6, 1, 1, 1]),
        (21, None),
        (22, [1.0, 0, 0]),
    ]
    rows += [(23, [1e300, 1e300]), (24, [1e-300, 1e-300]), (None, [1.0, 1.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(14), 22)]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (23, 1, 23, True),
        (24, 1, 23, False),
    ]
    assert_rows_equal(
        near_duplicate_vectors(table(EMBEDDINGS_SCHEMA, rows), passes_per_job=3),
        expected,
    )


def test_empty_table_returns_no_rows(table):
    assert near_duplicate_vectors(table(EMBEDDINGS_SCHEMA, [])).count() == 0


def test_pass_count_increases_with_table_size():
    empty_passes, medium_passes, large_passes = (
        passes_needed(num_vectors, 0.95, 128, 0.999)
        for num_vectors in (0, 10**5, 10**9)
    )
    assert empty_passes < medium_passes < large_passes


def test_near_duplicate_query_matches_brute_force(spark, small_shop):
    rows = plain.read_rows(small_shop, "embeddings", "vec_id", "embedding")
    assert_rows_equal(
        queries.near_duplicate_embeddings(spark, small_shop),
        brute_force_deduplicate(rows),
    )
