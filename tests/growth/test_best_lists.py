"""Test that top-k selection is exact even though only a small subset of each user's scores is sorted."""

import numpy as np
import pyarrow as pa

from aislerank.functions.arrays import from_matrix
from aislerank.models.serving import best_in_tile
from aislerank.models.tiles import Tile


def test_top_k_handles_ties_and_exclusions_without_sorting_full_rows(monkeypatch):
    rng = np.random.default_rng(0)
    users = rng.integers(-9, 10, (40, 3)) / 2
    products = rng.integers(-9, 10, (1111, 3)) / 2
    users[0], excluded = (
        0,
        rng.random((40, 1111)) < np.linspace(0, 1, 40)[:, None] ** 0.1,
    )
    tile = Tile(
        pa.table(
            {
                "target": np.arange(1111),
                "bias": np.zeros(1111),
                "factors": from_matrix(products),
            }
        )
    )
    exclusions = [
        [{"target": target} for target in np.flatnonzero(row)] for row in excluded
    ]
    queries = pa.table(
        {
            "query": np.arange(40),
            "bias": np.zeros(40),
            "factors": from_matrix(users),
            "marks": exclusions,
        }
    )
    original_partition, widths = np.partition, []
    monkeypatch.setattr(
        np,
        "partition",
        lambda rows, k, axis: widths.append(rows.shape[1])
        or original_partition(rows, k, axis),
    )

    expected = [
        {"query": user, "rank": rank, "target": target, "score": scores[target]}
        for user, scores in enumerate(users @ products.T)
        for rank, target in enumerate(
            sorted(np.flatnonzero(~excluded[user]), key=lambda i: -scores[i])[:10],
            start=1,
        )
    ]
    assert best_in_tile(queries, tile, 10).to_pylist() == expected
    assert max(widths) < len(tile) / 5
