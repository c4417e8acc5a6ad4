"""Packing a block never holds all of its rows in memory as strings."""

import pyarrow as pa
import pytest

from aislerank.models import blocks

COLUMNS = {
    "part": "int8",
    "entity": "string",
    "feature": "string",
    "weight": "float",
    "held_out": "bool",
}


def make_record_batch(rows):
    return pa.record_batch(list(map(list, zip(*rows))), schema=pa.schema(COLUMNS))


def test_long_keys_are_indexed_incrementally():
    users, items = (
        [f"id:{prefix * 100}{index:03}" for index in range(300)] for prefix in "up"
    )
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []
    batch_sizes = []

    def generate_batches():
        for user in reversed(users):
            batch = make_record_batch(
                [(2, user, item, 1, item == items[0]) for item in reversed(items)]
            )
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            batch_sizes.append(batch.nbytes)
            yield batch
        for part, keys in enumerate((users, items)):
            yield make_record_batch([(part, key, "identity", 1, None) for key in keys])

    (packed,) = blocks._pack_block((pa.scalar(0),), generate_batches())
    (row,) = packed.to_pylist()
    assert max(allocated_bytes) < sum(batch_sizes) / 5
    assert (row["user_features"], row["item_features"]) == (users, items)
    pairs = list(zip(row["pair_users"], row["pair_items"], row["pair_held_out"]))
    assert pairs == [
        (user, item, item == 0) for user in range(300) for item in range(300)
    ]


def test_pair_without_features_raises_with_missing_key():
    batch = make_record_batch(
        [(0, "id:1", "identity", 1, None), (2, "id:1", "id:7", 1, False)]
    )
    with pytest.raises(KeyError, match="id:7"):
        list(blocks._pack_block((pa.scalar(0),), iter([batch])))
