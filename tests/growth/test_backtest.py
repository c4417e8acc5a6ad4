"""Test that a backtest computes only the metrics it reports."""

import pytest

from aislerank.jobs import backtests
from aislerank.plans.inputs import ShopExport
from aislerank.profiles import TRAIN_PARAMS


def test_backtest_skips_train_auc(spark, table, tmp_path, monkeypatch):
    def fake_fit(data, params, train_auc=True):
        raise InterruptedError(f"train_auc={train_auc}")

    export = ShopExport(spark, str(tmp_path))
    export.split = export.training_set = table(
        "user_id bigint, product_id bigint, split string", [(1, 1, "train")]
    )
    monkeypatch.setattr(backtests, "fit_early_stopping", fake_fit)
    with pytest.raises(InterruptedError, match="train_auc=False"):
        backtests._backtest_quarter(export, export.split, TRAIN_PARAMS)
