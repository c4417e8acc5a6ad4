"""Integration tests for jobs chained through their output directories."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from aislerank.incremental.catalog import read_catalog
from aislerank.jobs import backtests, dumps, preparation
from aislerank.operators.cleaning import clean_products
from aislerank.operators.splitting import split_by_last_time
from aislerank.profiles import RankerParams
from aislerank.sources.releases import get_current_release
from aislerank.sources.schemas import INTERACTIONS, PRODUCTS, USERS
from aislerank.sources.tables import read_table
from tests.comparing import assert_rows_equal, collect_rows


@pytest.fixture
def without_log(spark, odd_shop, tmp_path):
    """Return a directory containing only the products and users tables from `odd_shop`."""
    for spec in (PRODUCTS, USERS):
        read_table(spark, odd_shop, spec).write.parquet(
            f"{tmp_path}/static/{spec.name}.parquet"
        )
    return f"{tmp_path}/static"


def test_feed_ingestion_keeps_latest_entry_per_product(spark, odd_shop, tmp_path):
    entries_df = preparation.ingest_product_feed(spark, odd_shop, tmp_path).orderBy(
        "response_id", "entry_no"
    )
    latest_by_id = {
        row[0]: row
        for row in collect_rows(entries_df.select(*PRODUCTS.columns))
        if row[0] is not None
    }
    assert_rows_equal(read_catalog(spark, tmp_path), list(latest_by_id.values()))


def test_split_without_arrival_order_uses_latest_timestamp_and_keys(table):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 2, 1)
    events = [
        ("b", "x", early),
        ("a", "y", early),
        ("a", "y", None),
        ("a", "x", late),
        ("B", "x", late),
    ]
    events += [("c", "x", early), ("c", "x", late), (None, "x", early)]
    events_df = table(
        "user_id string, product_id string, interaction_timestamp timestamp", events
    )
    split_df = split_by_last_time(events_df.withColumn("event_type", lit("view")), 0.6)
    expected = [
        ("b", "x", "train"),
        ("B", "x", "train"),
        ("a", "x", "train"),
        ("c", "x", "test"),
        ("a", "y", "test"),
    ]
    assert_rows_equal(split_df.select("user_id", "product_id", "split"), expected)


def test_training_on_raw_dumps_generates_recommendations_for_all_users(
    spark, large_shop, tmp_path
):
    recs = dumps.train_on_pruned_catalog(spark, large_shop, tmp_path).toPandas()
    release_dir = get_current_release(spark, tmp_path).folder
    prepared, pruned, model = (
        get_current_release(spark, f"{release_dir}/{name}")
        for name in ("prepared", "pruned", "model")
    )
    all_users = {
        user
        for name in ("events", "users")
        for (user,) in collect_rows(prepared.read(name).select("user_id"))
    }
    assert set(recs.user_id) == all_users - {None}

    events = pruned.read("events").toPandas()
    scores = (
        events.groupby("product_id")
        .interaction_weight.sum()
        .sort_values(ascending=False, kind="stable")
    )
    popular = recs[recs.source == "popular"]
    assert set(zip(popular["rank"], popular.product_id, popular.score)) == set(
        zip(range(1, 11), scores.index, scores)
    )

    train = model.read("train_pairs").toPandas()
    train_pairs = set(zip(train.user_id, train.product_id))
    test_pairs = {
        pair for pair in zip(events.user_id, events.product_id) if pair[0] is not None
    } - train_pairs
    assert (
        len(train_pairs)
        == model.read_record("training_run")["train_pairs"]
        == (len(train_pairs) + len(test_pairs)) * 4 // 5
    )
    popularity_ranking = train.product_id.value_counts().index
    rec_pairs = set(zip(recs.user_id, recs.product_id))
    baseline_hits = sum(
        product
        in [item for item in popularity_ranking if (user, item) not in train_pairs][:10]
        for user, product in test_pairs
    )
    assert (
        not rec_pairs & train_pairs
        and len(rec_pairs & test_pairs) >= 0.85 * baseline_hits
    )


def test_backtest_matches_hand_computed_metrics(spark, table, without_log):
    q2_pairs = [(1, 1), (2, 1), (2, 2), (3, 3), (3, 1), (None, 2), (None, 2)]
    q3_pairs = [(1, 1), (1, 3), (3, 2), (3, 9), (4, 1)]
    events = [
        (*pair, datetime(2025, 6, 30, 23, 59, i)) for i, pair in enumerate(q2_pairs)
    ]
    events += [(*pair, datetime(2025, 7, 1)) for pair in q3_pairs] + [(2, 3, None)]
    events_df = table(
        INTERACTIONS.ddl,
        [
            (i, user, product, "view", ts)
            for i, (user, product, ts) in enumerate(events)
        ],
    )
    events_df.write.parquet(f"{without_log}/{INTERACTIONS.name}.parquet")
    result_df = backtests.backtest_retraining(
        spark, without_log, params=RankerParams(no_components=2, epochs=1)
    )
    assert_rows_equal(
        result_df.drop("model_auc"), [(date(2025, 7, 1), 4, 2, 0.1, 0.25, 0.1)]
    )


def test_retraining_outperforms_popularity_baseline(spark, large_shop, tmp_path):
    quarterly_metrics = backtests.backtest_retraining(
        spark, large_shop, tmp_path
    ).toPandas()
    large_folds = quarterly_metrics[quarterly_metrics.train_pairs >= 50_000]
    assert (
        len(large_folds)
        and (large_folds.model_auc >= large_folds.popular_auc + 0.05).all()
    )
    assert get_current_release(spark, tmp_path).read("stopping").where(
        "best_epoch > 0"
    ).count() == len(quarterly_metrics)
