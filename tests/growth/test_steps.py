"""Block-level optimizations match the unoptimized results."""

import numpy as np
import pytest

from aislerank.models import descent
from tests.test_descent import make_block, make_random_state


@pytest.mark.parametrize(
    "size", [0, 1, 20, 5000], ids=["empty", "single", "sparse", "dense"]
)
def test_integer_set_membership_is_exact(size):
    members = np.random.default_rng(size).integers(100_000, size=size)
    candidates = np.arange(100_000).reshape(-1, 10)
    assert (
        descent.IntegerSet(members, 100_000).holds(candidates)
        == np.isin(candidates, members)
    ).all()


def test_evaluation_without_train_auc_ranks_only_test_pairs(monkeypatch):
    original_count_ahead = descent.count_ahead
    pair_counts = []
    monkeypatch.setattr(
        descent,
        "count_ahead",
        lambda *args: pair_counts.append(len(args[-1].bars))
        or original_count_ahead(*args),
    )
    full_totals, test_only_totals = (
        make_block([0, 1], [False, True]).tally(make_random_state(), train_auc)
        for train_auc in (True, False)
    )
    assert pair_counts == [2, 1] and test_only_totals[2:] == full_totals[2:]
