"""Searching a region of cells returns a single top-N list per query."""

import numpy as np
import pyarrow as pa

from aislerank.models.lookalikes import _top_n_in_region
from aislerank.models.tiles import Tile


def test_top_n_spans_all_probed_cells_and_breaks_ties_by_id():
    rng = np.random.default_rng(0)
    ids = np.arange(200)
    factors = rng.integers(-2, 3, (200, 3)) / 2
    assigned_cells = np.append(rng.integers(8, size=199), 8)
    probed_cells = [[9], [8, 9]] + [
        rng.permutation(10)[:4].tolist() for _ in range(198)
    ]
    vectors = {"bias": np.zeros(200), "factors": factors.tolist()}
    tile = Tile(pa.table({"target": ids, **vectors, "cell": assigned_cells}))
    actual = _top_n_in_region(
        pa.table({"query": ids, **vectors, "cells": probed_cells}), tile, 5
    )
    assert [tuple(row.values()) for row in actual.to_pylist()] == [
        (query, rank, target, scores[target])
        for query, scores in enumerate(factors @ factors.T)
        for rank, target in enumerate(
            sorted(
                ids[np.isin(assigned_cells, probed_cells[query])],
                key=lambda n: -scores[n],
            )[:5],
            1,
        )
    ]
