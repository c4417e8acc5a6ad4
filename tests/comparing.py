"""Compare Spark results with DuckDB results or with expected rows defined in a test."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
}


def create_duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each Parquet table in a folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    columns = (table.toArrow() if isinstance(table, DataFrame) else table).columns
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in columns))
    ]


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_sort_key
    )
    for left, right in zip(actual_rows, expected_rows):
        matches = (
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if type(a) is type(b) is float
                else a == b
            )
            for a, b in zip(left, right, strict=True)
        )
        assert all(
            matches
        ), f"{left} should be {right} ({len(actual_rows)} rows, {len(expected_rows)} expected)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, {len(expected_rows)} expected"


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    """Assert that the columns, types and rows match the result of running the SQL in DuckDB on a folder's tables."""
    with create_duckdb_connection(folder) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(
            zip(expected.columns, types)
        ), f"{actual.dtypes} {expected.columns} {types}"
        assert_rows_equal(actual, expected.fetchall())
