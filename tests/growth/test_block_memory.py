"""Test that a task uses little memory per pair beyond the packed block itself."""

import tracemalloc

import numpy as np
import pyarrow as pa

from aislerank.models import descent

USERS, PRODUCTS, EACH = 20_000, 40, 20


def large_block():
    """Build a sample and a block with no tokens, in which each user has interacted with half of the products."""
    pair_indices = np.arange(USERS * EACH, dtype=np.int32)
    arrays = {}
    for side, count in (("user", USERS), ("item", PRODUCTS)):
        arrays[f"{side}_features"] = np.array([f"id:{i}" for i in range(count)], object)
        arrays[f"{side}_own_weights"], arrays[f"{side}_weights"] = np.ones(
            count, "f4"
        ), np.ones(0, "f4")
        arrays[f"{side}_starts"], arrays[f"{side}_tokens"] = np.zeros(
            count + 1, "i4"
        ), np.zeros(0, "i4")
    arrays.update(pair_users=pair_indices // EACH, pair_items=pair_indices % PRODUCTS)
    arrays.update(
        pair_weights=np.ones(len(pair_indices), "f4"),
        pair_held_out=pair_indices % 35 == 0,
    )
    return pa.table(
        {
            name: [row if name.startswith("item") else row[:0], row]
            for name, row in arrays.items()
        }
    )


def test_unpacking_and_scoring_block_uses_under_16_bytes_per_pair(monkeypatch):
    packed = large_block()
    state = np.random.default_rng(0).random((USERS + PRODUCTS, 7), np.float32)
    monkeypatch.setattr(descent, "CONTEST_USERS", USERS)
    unchunked_result = descent.Block(packed).tally(state)
    monkeypatch.setattr(descent, "CONTEST_USERS", 256)
    tracemalloc.start()
    try:
        assert descent.Block(packed).tally(state) == unchunked_result
        assert tracemalloc.get_traced_memory()[1] < 16 * USERS * EACH
    finally:
        tracemalloc.stop()
