"""Tests for distributed training on synthetic data in which users mostly interact with products from their own group."""

from dataclasses import asdict, replace
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, avg, col, posexplode

from aislerank.models import epochs, training
from aislerank.models.blocks import BlockConfig, TrainingSet, build_blocks
from aislerank.models.descent import POOL_PRODUCTS, Block
from aislerank.models.factors import HybridModel
from aislerank.models.training import (
    load_best_model,
    continue_fit,
    fit,
    fit_early_stopping,
    mean_scores,
)
from aislerank.operators.features import weighted_features
from aislerank.profiles import RankerParams
from aislerank.sources.scratch import checkpoint
from tests.comparing import assert_rows_equal, collect_rows

PAIRS_SCHEMA = "user_id string, product_id bigint, split string, weight int"
PARAMS = RankerParams(no_components=8, learning_rate=0.1, epochs=5, patience=2)
NUM_GROUPS = 5
EIGHT_WAY_BLOCKING = BlockConfig(min_pairs=1)


@pytest.fixture(scope="module")
def planted(table):
    """Build the synthetic training set. Users 380 and up have only test pairs; ``robot`` interacts with every product."""
    rng = Random(8)
    rows = [("robot", product, "train", 1) for product in range(100)]
    for user in range(400):
        products = rng.sample(range(user % NUM_GROUPS, 100, NUM_GROUPS), 10)
        rows += [
            (f"u{user}", p, "train" if n < 8 and user < 380 else "test", 1)
            for n, p in enumerate(products)
        ]
    pairs_df = table(PAIRS_SCHEMA, rows)
    user_features_df = table(
        "user_id string, feature string",
        [(f"u{user}", f"group:{user % NUM_GROUPS}") for user in range(400)],
    )
    product_features_df = table(
        "product_id bigint, feature string",
        [(item, f"group:{item % NUM_GROUPS}") for item in range(90)],
    )
    features = weighted_features(
        pairs_df, "user_id", user_features_df
    ), weighted_features(pairs_df, "product_id", product_features_df)
    return TrainingSet(pairs_df, *map(checkpoint, features))


def compute_mean_scores(model, data):
    return mean_scores(*data.embedded_by(model), data.pairs)


@pytest.mark.parametrize("loss", ["warp", "bpr"])
def test_learns_group_preferences_for_warm_and_cold_start_users(planted, loss):
    model = fit(planted, replace(PARAMS, loss=loss), EIGHT_WAY_BLOCKING)
    auc_by_history_df = (
        training.evaluate(model, planted)
        .groupBy(col("train_pairs") > 0)
        .agg(avg("test_auc"))
    )
    assert [auc > 0.9 for _, auc in auc_by_history_df.collect()] == [True, True]
    recs_df = training.recommend_unseen(model, planted)
    assert recs_df.count() == 400 * 10
    assert recs_df.join(
        planted.pairs.filter("split = 'train'"), ["user_id", "product_id"]
    ).isEmpty()


def test_learns_group_preferences_without_features(planted):
    id_only_data = TrainingSet.without_features(planted.pairs)
    assert (
        compute_mean_scores(
            fit(id_only_data, replace(PARAMS, epochs=8), EIGHT_WAY_BLOCKING),
            id_only_data,
        ).test_auc
        > 0.8
    )


@pytest.mark.parametrize(
    "blocking",
    [EIGHT_WAY_BLOCKING, BlockConfig(block_pairs=40), BlockConfig(slice_products=40)],
    ids=["few", "many", "slices"],
)
def test_recorded_scores_match_returned_model_for_any_block_config(
    planted, blocking, monkeypatch
):
    monkeypatch.setattr(epochs, "POOLED_BLOCKS", 16)
    result = fit_early_stopping(planted, replace(PARAMS, epochs=4), blocking=blocking)
    assert (
        result.winner.best.test_auc > 0.9
        and result.model.epochs == result.winner.best_epoch
    )
    assert asdict(compute_mean_scores(result.model, planted)) == pytest.approx(
        asdict(result.winner.best), abs=1e-5
    )


def test_hot_keys_do_not_skew_block_sizes(spark):
    hot_user_df = spark.range(1, 2001).selectExpr("0L", "id")
    hot_product_df = spark.range(1, 2001).selectExpr("id", "0L")
    pairs_df = (
        hot_user_df.union(hot_product_df)
        .toDF("user_id", "product_id")
        .selectExpr("*", "'train' AS split", "1 AS weight")
    )
    blocks = build_blocks(
        TrainingSet.without_features(pairs_df),
        BlockConfig(block_pairs=200, slice_products=200),
    )
    sizes = [
        size for (size,) in blocks.table.rows.select(F.size("pair_users")).collect()
    ]
    assert sum(sizes) == 4000 and max(sizes) < 450


def test_replicated_state_per_block_does_not_grow_with_block_count(planted):
    def measure_max_entries(block_pairs):
        blocks = build_blocks(planted, BlockConfig(block_pairs=block_pairs))
        replicated_df = epochs.replicate_state_to_blocks(
            epochs.initial_state(blocks, {0: {1: PARAMS}}), blocks, epoch=1
        )
        entries_df = replicated_df.groupBy("block").agg(
            F.sum(array_size("blocks")).alias("entries")
        )
        return blocks.count, entries_df.agg(F.max("entries")).first()[0]

    (base_block_count, base_entries), (scaled_block_count, scaled_entries) = map(
        measure_max_entries, (2050, 205)
    )
    assert (
        scaled_block_count == 10 * base_block_count
        and scaled_entries < 1.5 * base_entries
    )


def test_negative_sampling_covers_all_products(planted):
    blocks = build_blocks(planted, BlockConfig(slice_products=30))
    sampled_negatives = set()
    for epoch in range(1, blocks.slices + 1):
        arrow_table = blocks.table.rows.filter(
            blocks.host(col("block"), epoch) == 0
        ).toArrow()
        block = Block(arrow_table.sort_by([("block", "descending")]))
        feature_names = (
            block.users.features.to_pylist() + block.items.features.to_pylist()
        )
        for batch in block.batches(np.random.default_rng(epoch)):
            sampled_negatives.update(
                feature_names[row] for row in batch.items.identities[-POOL_PRODUCTS:]
            )
    assert blocks.slices == 4 and sampled_negatives == {
        f"id:{product}" for product in range(100)
    }


def test_pre_aggregating_replicas_does_not_change_merged_parameters(
    planted, monkeypatch
):
    def fit_and_collect_parameters():
        model = fit(planted, replace(PARAMS, epochs=1), EIGHT_WAY_BLOCKING)
        return collect_rows(
            model.parameters().select("side", "feature", "bias", posexplode("factors"))
        )

    expected = fit_and_collect_parameters()
    monkeypatch.setattr(epochs, "POOLED_BLOCKS", 3)
    assert_rows_equal(fit_and_collect_parameters(), expected, tolerance=1e-5)


def test_resumed_run_matches_uninterrupted_run_regardless_of_partitioning(
    spark, planted, tmp_path, settings
):
    sliced_blocking = replace(EIGHT_WAY_BLOCKING, slice_products=40)
    expected = collect_rows(
        fit(planted, replace(PARAMS, epochs=2), sliced_blocking).parameters()
    )
    settings(
        {
            "spark.sql.shuffle.partitions": 13,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        }
    )
    repartitioned_data = replace(planted, pairs=planted.pairs.repartition(3))
    fit(repartitioned_data, replace(PARAMS, epochs=1), sliced_blocking).save(tmp_path)
    resumed_model = continue_fit(
        HybridModel.load(spark, tmp_path), repartitioned_data, 1, sliced_blocking
    )
    assert_rows_equal(resumed_model.parameters(), expected, tolerance=0)


def test_continue_fit_adds_new_features_and_preserves_unused_ones(table):
    initial_data, new_data = (
        TrainingSet.without_features(
            table(
                PAIRS_SCHEMA, [(user, product, "train", 1) for user, product in pairs]
            )
        )
        for pairs in (
            [("a", 0), ("b", 1), ("c", 0), ("c", 1)],
            [("c", 2), ("d", 1), ("d", 3)],
        )
    )
    old_model = fit(initial_data, replace(PARAMS, epochs=1))
    new_model = continue_fit(old_model, new_data)
    assert (new_model.users.count(), new_model.products.count(), new_model.epochs) == (
        4,
        4,
        2,
    )
    assert_rows_equal(
        new_model.users.filter("user_id = 'a'"),
        collect_rows(old_model.users.filter("user_id = 'a'")),
        tolerance=0,
    )


def test_best_model_is_recoverable_after_interrupted_run(
    spark, planted, tmp_path, monkeypatch
):
    original_run_epoch = training.run_epoch

    def interrupt_fourth_epoch(state, blocks, bundles, epoch, *args, **kwargs):
        if epoch == 4:
            raise KeyboardInterrupt
        return original_run_epoch(state, blocks, bundles, epoch, *args, **kwargs)

    monkeypatch.setattr(training, "run_epoch", interrupt_fourth_epoch)
    with pytest.raises(KeyboardInterrupt):
        fit_early_stopping(planted, PARAMS, str(tmp_path))
    recovered_model = load_best_model(spark, tmp_path)
    assert recovered_model.epochs == 2
    assert_rows_equal(
        recovered_model.parameters(),
        collect_rows(fit(planted, replace(PARAMS, epochs=2)).parameters()),
        tolerance=0,
    )
