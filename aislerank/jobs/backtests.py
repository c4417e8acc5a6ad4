"""Backtest quarterly retraining to measure the model's out-of-time performance."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import trunc

from aislerank.functions.times import utc_date
from aislerank.models.metrics import (
    mean_metrics,
    rank_counts_by_product_scores,
    rank_counts_by_vectors,
    user_metrics,
)
from aislerank.models.training import fit_early_stopping
from aislerank.operators.combining import (
    PAIR_KEYS,
    restrict_to_active,
    union_with_label,
    user_history,
)
from aislerank.operators.splitting import TEST, TIME, TRAIN, train_pairs
from aislerank.plans.inputs import ShopExport
from aislerank.profiles import TRAIN_PARAMS, RankerParams
from aislerank.session import run_concurrently
from aislerank.sources.releases import publishing
from aislerank.sources.scratch import checkpoint
from aislerank.sources.tables import records_to_dataframe

_RESULT_SCHEMA = (
    "quarter_start date, train_pairs bigint, n_users bigint, "
    "model_auc double, model_precision double, popular_auc double, popular_precision double"
)
_STOPPING_SCHEMA = "quarter_start date, best_epoch int, validation_auc double"


def _quarter() -> Column:
    return trunc(utc_date(TIME), "quarter")


def _build_backtest_split(known_pairs: DataFrame, test_events: DataFrame) -> DataFrame:
    """Build a split with all known pairs as train, and new pairs of known users and products as test."""
    new_pairs = user_history(test_events).join(known_pairs, PAIR_KEYS, "left_anti")
    for key in PAIR_KEYS:
        new_pairs = restrict_to_active(new_pairs, known_pairs, key)
    return checkpoint(
        union_with_label(
            "split", {TRAIN: known_pairs.select(*PAIR_KEYS), TEST: new_pairs}
        )
    )


def _backtest_quarter(
    past: ShopExport, log: DataFrame, params: RankerParams
) -> dict | None:
    """Return metrics for the quarter starting at the export's cutoff, or None if there is no training data."""
    num_train_pairs = train_pairs(past.split).count()
    if not num_train_pairs:
        return None
    search = fit_early_stopping(past.training_set, params, train_auc=False)
    split = _build_backtest_split(past.split, log.filter(_quarter() == past.before))
    popularity = restrict_to_active(past.product_scores, past.split, "product_id").toDF(
        "product_id", "score"
    )
    rank_counts = {
        "model": rank_counts_by_vectors(
            *past.training_set.embedded_by(search.model), split, train_auc=False
        ),
        "popular": rank_counts_by_product_scores(popularity, split),
    }
    metrics = {
        "quarter_start": past.before,
        "train_pairs": num_train_pairs,
        "best_epoch": search.winner.best_epoch,
        "validation_auc": search.winner.best.test_auc,
    }
    for name, df in rank_counts.items():
        means = mean_metrics(user_metrics(df)).first()
        metrics |= {
            "n_users": means.n_users,
            f"{name}_auc": means.test_auc,
            f"{name}_precision": means.precision_at_10,
        }
    return metrics


def backtest_retraining(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: RankerParams = TRAIN_PARAMS,
) -> DataFrame:
    """For each quarter, train on all earlier data and evaluate the model and a popularity baseline on that quarter.

    The latest 20% of earlier pairs are held out for early stopping. Publishes the results as ``backtest``, and each
    quarter's best epoch and validation AUC as ``stopping``. Rows without a timestamp are ignored.
    """
    log = ShopExport(spark, input_dir).interactions
    quarters = sorted(
        start
        for (start,) in log.select(_quarter().alias("start"))
        .dropna()
        .distinct()
        .collect()
    )
    tasks = (
        partial(
            _backtest_quarter, ShopExport(spark, input_dir, before=start), log, params
        )
        for start in quarters
    )
    metrics = list(filter(None, run_concurrently(spark, *tasks)))
    with publishing(spark, output_dir) as release:
        release.write(
            "stopping", records_to_dataframe(spark, metrics, _STOPPING_SCHEMA)
        )
        return release.write(
            "backtest", records_to_dataframe(spark, metrics, _RESULT_SCHEMA)
        )
