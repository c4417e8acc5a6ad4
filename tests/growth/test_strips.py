"""Rank counts for users with dozens of pairs are exact across strip boundaries and require no sort."""

import numpy as np
import pytest

from aislerank.models import metrics


@pytest.mark.parametrize("catalog", [61, 2040, 4099])
def test_ranks_dozens_of_thresholds_without_sorting(catalog, monkeypatch):
    rng = np.random.default_rng(catalog)
    split_codes = np.zeros((120, catalog), int)
    users = rng.integers(-2, 3, (120, 3)) / 2
    products = rng.integers(-2, 3, (catalog, 4)) / 2
    for user, row in enumerate(split_codes):
        row[rng.choice(catalog, user // 2, replace=False)] = rng.integers(
            1, 3, user // 2
        )
    products[-1, -1], split_codes[1, -1] = -99, 2
    scores, (rows, columns) = (
        users @ products[:, :3].T + products[:, 3],
        split_codes.nonzero(),
    )
    batch = metrics.RankingBatch(
        rows, columns, split_codes[rows, columns] == 2, rows, scores[rows, columns]
    )
    monkeypatch.setattr(
        metrics, "_ahead_by_sorting", lambda *args: pytest.fail("Scores were sorted")
    )

    meets_threshold = scores[rows] >= batch.bars[:, None]
    buffer_size = np.getbufsize()
    for split_code, counts in zip((0, 2), metrics.count_ahead(users, products, batch)):
        assert (
            counts.tolist()
            == (meets_threshold & (split_codes[rows] == split_code))
            .sum(axis=1)
            .tolist()
        )
    assert np.getbufsize() == buffer_size
