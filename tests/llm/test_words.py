"""Tests for task-local word tokenization, shingling and union-find."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from aislerank.llm.components import union_edges
from aislerank.llm.words import (
    SPLIT_ON_PUNCTUATION,
    SPLIT_ON_WHITESPACE,
    Words,
    distinct_per_run,
    slices,
)
from tests.llm import plain

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    " ",
    " ",
    "\n",
    "\x00",
    ".",
    "É",
    "é",
    " ",
    "x" * 8,
    "x" * 31,
    "😀",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_words_map_one_to_one_to_hashes(texts):
    words = Words(pa.array(texts, pa.string()), SPLIT_ON_PUNCTUATION)
    expected = [word for text in texts for word in plain.words(text)]
    assert words.counts.tolist() == [len(plain.words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@given(TEXTS_STRATEGY, st.integers(1, 5))
@settings(deadline=None)
def test_shingles_are_independent_of_other_texts_in_batch(texts, width):
    def compute_shingle_sets(batch):
        sizes, hashes = distinct_per_run(
            *Words(pa.array(batch, pa.string()), SPLIT_ON_WHITESPACE).shingles(width)
        )
        return [set(part) for part in np.split(hashes, np.cumsum(sizes))[:-1]]

    actual = compute_shingle_sets(texts)
    expected = [plain.shingles(text, width) for text in texts]
    assert actual == [compute_shingle_sets([text])[0] for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_slices_split_only_at_text_boundaries():
    texts = ["a" * size for size in (0, 3, 50, 1, 1, 9, 0)]
    batches = [batch.to_pylist() for batch in slices(pa.array(texts), 5)]
    assert sum(batches, []) == texts and len(batches) > 2


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
@settings(deadline=None)
def test_union_edges_maps_nodes_to_smallest_index_in_component(edges):
    roots = np.arange(20)
    for batch in np.array_split(np.array(edges, np.int64).reshape(-1, 2), 2):
        union_edges(roots, *batch.T)
    assert dict(enumerate(roots)) == plain.find_connected_components(range(20), edges)
