"""Ranking a few scores in a large catalog requires no sort, and train pairs are ranked only on demand."""

import numpy as np

from aislerank.models import metrics
from tests.comparing import assert_rows_equal
from tests.test_scoring import (
    PAIRS,
    PRODUCTS,
    SPLIT_SCHEMA,
    USERS,
    parametrize_tilings,
    actual_metrics,
    expected_metrics,
    compute_scores,
)


def test_sorts_scores_only_for_users_with_many_pairs(monkeypatch):
    rng = np.random.default_rng(0)
    users = rng.integers(-2, 3, (1500, 3)) / 2
    products = rng.integers(-2, 3, (700, 4)) / 2
    split_codes = rng.choice(3, (1500, 700), p=[0.994, 0.004, 0.002])
    split_codes[7], users[8] = rng.integers(3, size=700), 0
    scores, (rows, columns) = (
        users @ products[:, :3].T + products[:, 3],
        split_codes.nonzero(),
    )
    batch = metrics.RankingBatch(
        rows, columns, split_codes[rows, columns] == 2, rows, scores[rows, columns]
    )
    original_sort = metrics._ahead_by_sorting
    sort_sizes = []
    monkeypatch.setattr(
        metrics,
        "_ahead_by_sorting",
        lambda subset, *args: sort_sizes.append(len(subset))
        or original_sort(subset, *args),
    )

    meets_threshold = scores[rows] >= batch.bars[:, None]
    for split_code, counts in zip((0, 2), metrics.count_ahead(users, products, batch)):
        assert (
            counts.tolist()
            == (meets_threshold & (split_codes[rows] == split_code))
            .sum(axis=1)
            .tolist()
        )
    assert sort_sizes == [1]


@parametrize_tilings
def test_held_out_metrics_do_not_require_train_rank_counts(table, tiling):
    users, products = (
        table(
            f"{key} bigint, bias double, factors array<float>",
            [(n, r[0], r[1:]) for n, r in enumerate(rows)],
        )
        for key, rows in (
            ("user_id", USERS.tolist()),
            ("product_id", PRODUCTS.tolist()),
        )
    )
    split_df = table(
        SPLIT_SCHEMA, [*PAIRS, (3, 1, "train"), (3, 999, "test"), (999, 1, "test")]
    )
    rank_counts = metrics.rank_counts_by_vectors(
        users, products, split_df, tiling, train_auc=False
    )
    full_metrics = expected_metrics(compute_scores(USERS, PRODUCTS), 5)
    assert_rows_equal(
        actual_metrics(rank_counts, 5),
        [
            (user, None, auc, hits)
            for user, _, auc, hits in full_metrics
            if auc is not None
        ],
    )
