"""Python workers return memory freed by their tasks to the operating system."""

import pyarrow as pa

from aislerank.models.blocks import TrainingSet, build_blocks
from aislerank.session import configure_worker_allocator


def get_worker_allocator(spark):
    def get_backend_name(batches):
        return (
            pa.record_batch({"name": [pa.default_memory_pool().backend_name]})
            for _ in batches
        )

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(get_backend_name, "name string")
        .collect()[0]
        .name
    )


def test_training_workers_use_system_allocator(spark, monkeypatch):
    monkeypatch.delitem(
        spark.sparkContext.environment, "ARROW_DEFAULT_MEMORY_POOL", raising=False
    )
    pairs = spark.range(3).selectExpr(
        "id AS user_id", "id AS product_id", "'train' AS split", "1 AS weight"
    )
    build_blocks(TrainingSet.without_features(pairs))
    assert get_worker_allocator(spark) == "system"


def test_preserves_explicitly_configured_allocator(spark, monkeypatch):
    monkeypatch.setitem(
        spark.sparkContext.environment, "ARROW_DEFAULT_MEMORY_POOL", "mimalloc"
    )
    configure_worker_allocator(spark)
    assert spark.sparkContext.environment["ARROW_DEFAULT_MEMORY_POOL"] == "mimalloc"
