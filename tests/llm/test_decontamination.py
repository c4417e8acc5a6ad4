"""Test suffix arrays and benchmark overlap against brute-force search."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislerank.llm import queries
from aislerank.llm.decontamination import (
    benchmark_overlap,
    decontaminate,
    longest_matches,
)
from aislerank.llm.suffix_array import SuffixArray
from tests.comparing import assert_rows_equal
from tests.llm import plain

BENCHMARK_SCHEMA = "item_id bigint, text string"
SEQUENCES_STRATEGY = st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=5)
PASSAGE = " ".join(f"p{index}" for index in range(20))


def get_suffixes(texts):
    return [text[start:] for text in texts for start in range(len(text))]


def to_token_and_length_arrays(texts):
    suffixes = get_suffixes(texts)
    return np.array([suffix[0] for suffix in suffixes], np.uint64), np.array(
        list(map(len, suffixes)), np.int64
    )


@given(SEQUENCES_STRATEGY, SEQUENCES_STRATEGY)
@settings(deadline=None)
def test_suffix_array_is_sorted_and_finds_all_occurrences(texts, query_texts):
    suffix_array = SuffixArray(*to_token_and_length_arrays(texts), depth=12)
    suffixes = get_suffixes(texts)
    assert [suffixes[position] for position in suffix_array.order] == sorted(suffixes)
    actual = {
        (query_index, length, position)
        for length, *match_ranges in suffix_array.search(
            *to_token_and_length_arrays(query_texts)
        )
        for query_index, low, high in zip(*match_ranges)
        for position in suffix_array.order[low:high]
    }
    assert actual == {
        (query_index, length, position)
        for query_index, pattern in enumerate(get_suffixes(query_texts))
        for length in range(1, len(pattern) + 1)
        for position, suffix in enumerate(suffixes)
        if suffix[:length] == pattern[:length]
    }


def generate_random_texts(seed, count, word_limit):
    rng = Random(seed)
    return [
        (n, " ".join(rng.choices("a B. b c é".split(), k=rng.randrange(4, word_limit))))
        for n in range(count)
    ]


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_overlap_matches_brute_force_across_shards_and_blocks(
    table, documents, block_bytes
):
    items = generate_random_texts(1, 11, 14) + [
        (20, None),
        (21, "..."),
        (22, "Rare word"),
        (3, "zz"),
        (3, "zz"),
        (None, "yy"),
    ]
    rows = generate_random_texts(2, 60, 60) + [
        (70, None),
        (71, ""),
        (None, "rare, WORD"),
        (72, "zz yy"),
        (72, "zz yy"),
    ]
    rows += [
        (73, "x " * 19 + "zz"),
        (74, "x " * 20 + "zz"),
        (75, "rare"),
        (76, "word"),
        (77, "a " * 50_000 + "zz"),
    ]
    actual = benchmark_overlap(
        documents(rows),
        table(BENCHMARK_SCHEMA, items),
        5,
        shard_bytes=500,
        block_bytes=block_bytes,
    )
    assert_rows_equal(
        actual.drop("longest_match", "spans"),
        plain.compute_benchmark_hits(rows, items, 5),
    )


def test_matches_include_length_and_position(table, documents):
    docs = documents(
        [
            (9, PASSAGE),
            (4, f"one two {PASSAGE} three"),
            (2, "p0 p1 p18 p19"),
            (None, PASSAGE),
            (1, None),
        ]
    )
    benchmark = table(BENCHMARK_SCHEMA, [(7, f"{PASSAGE} more")])
    overlap = (
        benchmark_overlap(docs, benchmark)
        .filter("doc_id = 4")
        .select("longest_match", "spans")
    )
    assert_rows_equal(overlap, [(20, [{"start": 2, "end": 22}])])
    expected = [("7", offset, 20 - offset, 4, offset + 2) for offset in range(18)] + [
        ("7", 18, 2, 2, 2)
    ]
    assert_rows_equal(longest_matches(docs, benchmark, min_words=2), expected)


def test_drops_only_contaminated_rows_and_handles_empty_tables(table, documents):
    docs = documents(
        [(1, PASSAGE), (2, "clean"), (2, "clean"), (3, None), (4, "x " * 400 + PASSAGE)]
    )
    benchmark = table(BENCHMARK_SCHEMA, [(7, PASSAGE)])
    clean_df = decontaminate(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    assert_rows_equal(
        clean_df.select("doc_id", "row"), [(doc_id, "row") for doc_id in (2, 2, 3, 4)]
    )
    assert decontaminate(docs, table(BENCHMARK_SCHEMA, [])).count() == 5
    assert decontaminate(documents([]), benchmark).count() == 0


def test_contamination_query_matches_brute_force(spark, shop):
    rows = plain.read_rows(shop, "documents", "doc_id", "text")
    hits = plain.compute_benchmark_hits(
        rows, plain.read_rows(shop, "benchmark", "item_id", "text")
    )
    expected = [
        (*counts, len(items), plain.sha256(",".join(items)), is_contaminated)
        for *counts, items, is_contaminated in hits
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        queries.benchmark_contamination(spark, shop).drop("longest_match"), expected
    )
