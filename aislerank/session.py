"""Spark session setup for the CLI, and helpers that work with any session."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# A session with an isolated class loader recompiles all generated code, which is slow.
_ARTIFACT_ISOLATION_KEY = "spark.sql.artifact.isolation.enabled"

# Performance and cleanup settings; they do not affect results.
RECOMMENDED_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    _ARTIFACT_ISOLATION_KEY: "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Arrow's allocator and, by default, the C library's malloc retain memory after a task frees it.
_LOW_MEMORY_ALLOCATOR_ENV = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(4 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(8 << 20),
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended configuration. ``master`` defaults to the ``spark-submit`` setting.

    In local mode, use one shuffle partition per core unless the partition count is set explicitly.
    """
    builder = SparkSession.builder.appName("aislerank").config(
        map={**RECOMMENDED_SPARK_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and _SHUFFLE_PARTITIONS_KEY not in spark.conf.getAll:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, cores(spark))
    return spark


def create_iterative_session(
    spark: SparkSession, adaptive: bool = True
) -> SparkSession:
    """Copy a session for an iterative job, enabling shuffle file cleanup after each iteration.

    Shuffle files would otherwise accumulate until garbage collection. Iterations that balance their own tasks can
    disable ``adaptive`` query execution, so that each runs as a single Spark job.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items() - inherited_conf.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", True)
    session.conf.set(_ARTIFACT_ISOLATION_KEY, False)
    if not adaptive:
        session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def configure_worker_allocator(spark: SparkSession) -> None:
    """Configure subsequent Python workers to release freed memory, unless overridden by ``spark.executorEnv``.

    An executor keeps several workers per core, and each would otherwise retain its peak task memory.
    """
    for name, value in _LOW_MEMORY_ALLOCATOR_ENV.items():
        spark.sparkContext.environment.setdefault(name, value)


def cores(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently, based on Spark's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for a CPU-bound stage.

    Adaptive query execution sizes partitions by bytes and would coalesce such a stage into too few tasks.
    """
    return max(cores(spark), int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
