"""Fixtures that build small corpora for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key text_key size count score label kind value start spans ids set overlap place token new rank".split()


@pytest.fixture(scope="session")
def with_clashes() -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


@pytest.fixture(scope="session")
def documents(table, with_clashes) -> Callable[[list[tuple]], DataFrame]:
    """Return a factory for (doc_id, text) DataFrames with multiple partitions and conflicting column names."""
    return lambda rows: with_clashes(
        table("doc_id bigint, text string", rows).repartition(3)
    )
