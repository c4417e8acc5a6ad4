"""Fixtures for the shared Spark session and the test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aislerank.session import build_session
from aislerank.sources.tables import records_to_dataframe
from tests.odd_shop import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # The time zone is deliberately not UTC, because results must not depend on it. Thousands of tiny queries run
    # faster without the JVM's optimising compiler.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a factory that creates a DataFrame from a schema and rows. Naive datetimes are treated as UTC."""

    def create_dataframe(schema: str, rows: list[tuple]) -> DataFrame:
        names = StructType.fromDDL(schema).names
        return records_to_dataframe(
            spark, [dict(zip(names, row, strict=True)) for row in rows], schema
        )

    return create_dataframe


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict], None]]:
    """Override the Spark session configuration for one test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(settings) -> None:
    """Disable partition coalescing and automatic broadcast joins, so small tables are processed like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(scope="session")
def small_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_shop(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd_shop"))


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty_shop"), empty=True)
