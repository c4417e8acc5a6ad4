"""Tests for the prefix-tree Jaccard join against a brute-force all-pairs comparison."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from aislerank.llm import jaccard_join as joins
from aislerank.llm import queries, set_trie
from aislerank.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.comparing import assert_rows_equal
from tests.llm import plain

SETS_STRATEGY = st.lists(
    st.sets(st.sampled_from([0, 1, 2, 3, 63, 64, 65, 130]), min_size=1),
    min_size=1,
    max_size=12,
)


def make_numbered_text(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


@given(
    SETS_STRATEGY, SETS_STRATEGY, st.sampled_from([30, 50, 80, 100]), st.integers(0, 1)
)
@settings(deadline=None)
def test_set_trie_matches_brute_force(
    indexed_sets, probe_sets, threshold_percent, unshared_count
):
    def to_arrays(sets):
        return [np.array(sorted(tokens)) for tokens in sets], np.array(
            [len(tokens) + unshared_count for tokens in sets]
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(set_trie, "PROBE_BITS", 1000)
        matches = list(
            set_trie.SetTrie(*to_arrays(indexed_sets), 131).similar(
                *to_arrays(probe_sets), threshold_percent
            )
        )
    assert sorted((member, probe) for member, rows in matches for probe in rows) == [
        (i, j)
        for i, a in enumerate(indexed_sets)
        for j, b in enumerate(probe_sets)
        if 100 * len(a & b) >= threshold_percent * (len(a | b) + 2 * unshared_count)
    ]


def test_join_matches_brute_force_on_dense_clusters_chains_ties_and_edge_cases(
    documents,
):
    rng = Random(3)
    texts = [None, "", " \n", "One two", "one\tTWO", "one two three", "É", "é"]
    texts += [
        make_numbered_text(0, 12),
        make_numbered_text(0, 14),
        make_numbered_text(100, 111),
        make_numbered_text(100, 113),
    ]
    texts += [make_numbered_text(200 + 5 * step, 260 + 5 * step) for step in range(8)]
    texts += [make_numbered_text(1000, 61000), make_numbered_text(1010, 61010)]
    for group in range(3):
        for _ in range(70):
            words = make_numbered_text(400 + 8 * group, 480 + 8 * group).split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(3)}"
            texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    edge_case_rows = [
        rows[9],
        (rows[8][0], "a shorter text under the same id"),
        (None, make_numbered_text(0, 12)),
    ]
    assert_rows_equal(
        jaccard_join(documents(rows + edge_case_rows), part_shingles=6000),
        plain.compute_jaccard_groups(rows),
    )


def test_near_duplicate_query_matches_brute_force(spark, small_shop):
    rows = plain.read_rows(small_shop, "documents", "doc_id", "text")
    assert_rows_equal(
        queries.near_duplicate_documents(spark, small_shop),
        plain.compute_jaccard_groups(rows),
    )


def test_skewed_group_is_partitioned_into_bounded_cells(spark):
    ordered_df = spark.range(600).selectExpr(
        "id AS doc_id", "sequence(1L, 44L) AS tokens", "1L AS copies", "44L AS size"
    )
    cells_df = joins._cells(
        joins._route_sets(ordered_df, 80), ordered_df, part_shingles=30_000
    )
    cell_count, max_cell_size = (
        cells_df.groupBy("family", "low", "high")
        .count()
        .agg(count("*"), F.max("count"))
        .first()
    )
    assert cell_count == 21 and max_cell_size < 260


def test_deduplication_keeps_one_document_per_group_and_preserves_schema(documents):
    rows = [
        (5, make_numbered_text(0, 40)),
        (2, make_numbered_text(0, 41)),
        (8, None),
        (9, None),
        (None, "alone"),
    ] + [(7, "alone")] * 2
    docs_df = documents(rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "size"),
        [(doc_id, "size") for doc_id in (2, 7, 8, 9, None)],
    )


def test_empty_table_returns_no_rows(documents):
    assert jaccard_join(documents([])).count() == 0
