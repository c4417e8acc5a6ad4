"""Extracting a trained model's parameters uses one Python worker per task."""

from aislerank.models import epochs
from aislerank.models.blocks import BlockConfig, TrainingSet, build_blocks
from aislerank.profiles import RankerParams


def chained_workers(plan):
    """Return the maximum number of Python operators chained in one task of the plan's final stage."""
    if plan.nodeName() == "Exchange":
        return 0
    children = (plan.children().apply(index) for index in range(plan.children().size()))
    return ("Arrow" in plan.nodeName()) + max(map(chained_workers, children), default=0)


def test_merging_and_decoding_share_a_worker(spark):
    pairs = spark.range(90).selectExpr(
        "id div 3 AS user_id", "id % 7 AS product_id", "'train' AS split", "1 AS weight"
    )
    params = RankerParams(no_components=4)
    blocks = build_blocks(
        TrainingSet.without_features(pairs), BlockConfig(block_pairs=45)
    )
    bundles = {0: {1: params}}
    result, _ = epochs.run_epoch(
        epochs.initial_state(blocks, bundles), blocks, bundles, 1, train=[1]
    )
    parameters_df = epochs.trial_parameters(result.rows, 0, 0, params, blocks.count)
    assert chained_workers(parameters_df._jdf.queryExecution().sparkPlan()) == 1
    assert [len(row.factors) for row in parameters_df.collect()] == [4] * 37
