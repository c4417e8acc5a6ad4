"""Compare every query and job that has a SQL equivalent against DuckDB."""

import importlib
import importlib.util

import pytest

from aislerank.cli import JOBS, QUERIES
from tests.comparing import assert_matches_sql


def iter_sql_cases():
    for name, function in {**JOBS, **QUERIES}.items():
        if importlib.util.find_spec(f"{function.__module__}_sql"):
            sql = getattr(
                importlib.import_module(f"{function.__module__}_sql"),
                name.upper(),
                None,
            )
            if sql:
                yield pytest.param(function, sql, id=name)


parametrize_sql_cases = pytest.mark.parametrize(
    ("query", "sql"), list(iter_sql_cases())
)


@parametrize_sql_cases
def test_matches_sql_on_typical_tables(spark, shop, query, sql):
    assert_matches_sql(query(spark, shop), sql, shop)


@parametrize_sql_cases
def test_matches_sql_on_edge_case_tables_with_many_partitions(
    spark, odd_shop, like_a_cluster, query, sql
):
    result_df = query(spark, odd_shop)
    assert_matches_sql(result_df, sql, odd_shop)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plan
    ]


@parametrize_sql_cases
def test_matches_sql_on_empty_tables(spark, empty_shop, query, sql):
    assert_matches_sql(query(spark, empty_shop), sql, empty_shop)
