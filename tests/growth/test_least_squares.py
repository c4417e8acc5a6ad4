"""Cell-partitioned ALS limits shuffle volume and still solves the full least-squares problem."""

import numpy as np
import pyarrow as pa
import pytest

from aislerank.functions.arrays import list_lengths, pack_table
from aislerank.models.least_squares import _compute_cell_partials, fit_implicit_als
from aislerank.models.tiles import TileConfig


@pytest.mark.parametrize(("users", "sent"), [(1, 4), (2, 8), (3, 12), (20_000, 12)])
def test_cell_emits_at_most_one_matrix_per_product(users, sent):
    ids = np.arange(users)
    pairs = pa.table(
        {
            "user_id": ids,
            "product_id": 0 * ids,
            "weight": np.ones(users),
            "whole_user": ids >= 0,
        }
    )
    vectors = pa.table({"user_id": ids, "factors": np.ones((users, 3)).tolist()})
    partials = _compute_cell_partials(
        vectors,
        pa.table({"cell": [0], "packed": pack_table(pairs)}),
        "product_id",
        np.eye(3),
        0.3,
    )
    assert list_lengths(partials["values"]).tolist() == [sent]


@pytest.mark.parametrize(
    "tiling",
    [TileConfig(), TileConfig(tile_rows=15)],
    ids=["whole_users", "robot_in_pieces"],
)
def test_user_factors_solve_normal_equations(table, tiling):
    weights = np.random.default_rng(0).choice([0, 1, 5], (60, 40), p=[0.8, 0.1, 0.1])
    weights[0], weights[:, 0] = 2, 3
    rows = [
        (int(user), int(item), "train", int(weights[user, item]))
        for user, item in zip(*weights.nonzero())
    ]
    split_df = table(
        "user_id bigint, product_id bigint, split string, weight int", rows
    )
    user_factors, product_factors = (
        np.array([row.factors for row in sorted(vectors.collect())])
        for vectors in fit_implicit_als(split_df, width=3, sweeps=1, tiling=tiling)
    )
    for actual, user_weights in zip(user_factors, weights, strict=True):
        weighted_factors = product_factors.T * (1 + 4 * user_weights)
        normal_matrix = weighted_factors @ product_factors + 0.3 * np.count_nonzero(
            user_weights
        ) * np.eye(3)
        assert actual == pytest.approx(
            np.linalg.solve(normal_matrix, weighted_factors @ (user_weights > 0)),
            abs=1e-10,
        )
