"""Scoring runs on the cores left idle by training; neither this nor row padding affects the results."""

from aislerank.models import descent, epochs
from aislerank.models.blocks import BlockConfig, TrainingSet, build_blocks
from aislerank.profiles import RankerParams
from tests.test_descent import make_block, make_random_state, compute_step_delta


def test_scoring_uses_separate_tasks_only_when_cores_are_idle(spark, monkeypatch):
    split_expr = "if(id % 3 = 0, 'test', 'train') AS split"
    pairs = spark.range(90).selectExpr(
        "id div 3 AS user_id", "id % 7 AS product_id", split_expr, "1 AS weight"
    )
    blocks = build_blocks(TrainingSet.without_features(pairs), BlockConfig(30))
    bundles = {0: {1: RankerParams(4)}}
    work_table_cls, task_counts = epochs.WorkTable, []
    monkeypatch.setattr(
        epochs,
        "WorkTable",
        lambda df, target: task_counts.append(df.rdd.getNumPartitions())
        or work_table_cls(df, target),
    )

    def run_epoch_with_cores(core_count):
        monkeypatch.setattr(epochs, "cores", lambda spark: core_count)
        result, scores = epochs.run_epoch(
            epochs.initial_state(blocks, bundles), blocks, bundles, 1, [1], [1]
        )
        return result.rows.orderBy("block", "kind", "side", "feature").collect(), scores

    assert run_epoch_with_cores(3) == run_epoch_with_cores(2)
    assert task_counts == [3, 6]


def test_padded_and_ragged_rows_produce_same_step(monkeypatch):
    padded_delta = compute_step_delta(make_block([0], [False]), make_random_state())
    monkeypatch.setattr(descent, "PADDED_CELLS", 0)
    assert (
        padded_delta.any()
        and (
            compute_step_delta(make_block([0], [False]), make_random_state())
            == padded_delta
        ).all()
    )
