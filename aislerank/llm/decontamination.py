"""Detect verbatim benchmark text in training documents using suffix arrays, and remove contaminated documents.

Each task builds suffix arrays for the document shards it reads, so the corpus is never shuffled. The benchmark is
split into blocks of bounded size and broadcast one block at a time.

Text is tokenized on non-alphanumeric ASCII characters, A-Z is lowercased, and words are compared by 64-bit hash.
Null text is treated as empty in both the documents and the benchmark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    greatest,
    inline,
    isnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from aislerank.functions.arrays import to_contiguous_array, concat_ranges, to_numpy
from aislerank.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    limit_arrow_batch_size,
    text_key,
    sanitize_text,
)
from aislerank.llm.suffix_array import Matches, SuffixArray
from aislerank.llm.words import (
    SPLIT_ON_PUNCTUATION,
    Words,
    to_list_array,
    counts_to_offsets,
    run_starts,
    slices,
)
from aislerank.operators.combining import union_tables
from aislerank.sources.scratch import WorkTable

WINDOW = 13
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20

_OVERLAP_SCHEMA = "n_words bigint, longest_match bigint, item_ids array<string>, spans array<struct<start: bigint, end: bigint>>"


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into one or more blocks of about ``block_bytes``."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    return [
        items.filter(pmod(xxhash64("item_id", "text"), lit(num_blocks)) == i)
        for i in range(num_blocks)
    ]


def _broadcast_block(block: DataFrame) -> Broadcast:
    """Tokenize and broadcast a benchmark block.

    The broadcast holds the item ``ids`` and four per-word arrays: the hash (``words``), the item index (``item``),
    the offset within the item (``place``) and the number of words remaining in the item (``remains``).
    """
    table = block.toArrow()
    words = Words(to_contiguous_array(table["text"]), SPLIT_ON_PUNCTUATION)
    item_indices = words.rows()
    suffix_lengths = words.remaining()
    return block.sparkSession.sparkContext.broadcast(
        {
            "ids": to_contiguous_array(table["item_id"]),
            "words": words.hashes(),
            "item": item_indices,
            "place": words.counts[item_indices] - suffix_lengths,
            "remains": suffix_lengths,
        }
    )


class _Shard:
    """A shard of documents, indexed by a suffix array for matching against one benchmark block."""

    def __init__(self, texts: pa.Array, block: dict) -> None:
        self._block = block
        self._words = Words(texts, SPLIT_ON_PUNCTUATION)
        self._rows = self._words.rows()
        self._array = SuffixArray(
            self._words.hashes(),
            self._words.remaining(),
            block["remains"].max(initial=0),
        )

    def _search(self) -> Iterator[Matches]:
        return self._array.search(self._block["words"], self._block["remains"])

    def _occurrences(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's n-gram id, and each n-gram's count and positions. Matches must be of equal length."""
        starts, first_indices, ngram_ids = np.unique(
            low, return_index=True, return_inverse=True
        )
        counts = high[first_indices] - starts
        return ngram_ids, counts, self._array.order[concat_ranges(starts, counts)]

    def _documents_and_items(
        self, suffixes: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> pa.Table:
        """Return the distinct pairs of document ``row`` and benchmark ``item`` that share a matched n-gram."""
        ngram_ids, counts, positions = self._occurrences(low, high)
        doc_ngrams = pa.table(
            {
                "phrase": np.repeat(np.arange(len(counts)), counts),
                "row": self._rows[positions],
            }
        )
        item_ngrams = pa.table(
            {
                "phrase": ngram_ids,
                "item": self._block["ids"].take(self._block["item"][suffixes]),
            }
        )
        return _deduplicate(
            _deduplicate(doc_ngrams)
            .join(_deduplicate(item_ngrams), "phrase", use_threads=False)
            .drop_columns("phrase")
        )

    def overlaps(self, window: int) -> pa.Array:
        """Return one ``_OVERLAP_SCHEMA`` struct per document."""
        block = self._block
        num_docs = len(self._words.counts)
        min_lengths = np.minimum(window, block["place"] + block["remains"])
        match_lengths = np.zeros(len(self._rows), np.int64)
        pairs = [pa.table({"row": pa.array([], pa.int64()), "item": block["ids"][:0]})]
        for length, suffixes, low, high in self._search():
            if (long_enough := min_lengths[suffixes] <= length).any():
                match_lengths[
                    self._occurrences(low[long_enough], high[long_enough])[2]
                ] = length
            if (is_window := min_lengths[suffixes] == length).any():
                pairs.append(
                    self._documents_and_items(
                        suffixes[is_window], low[is_window], high[is_window]
                    )
                )
        items = _deduplicate(pa.concat_tables(pairs).drop_null()).sort_by(
            [("row", "ascending"), ("item", "ascending")]
        )

        starts = np.flatnonzero(match_lengths)
        longest_match = np.zeros(num_docs, np.int64)
        np.maximum.at(longest_match, self._rows[starts], match_lengths[starts])
        max_ends = np.maximum.accumulate(starts + match_lengths[starts])
        is_span_start = run_starts(self._rows[starts]) | (starts > np.roll(max_ends, 1))
        rows = self._rows[starts[is_span_start]]
        bounds = [
            pos - self._words.offsets[rows]
            for pos in (starts[is_span_start], max_ends[np.roll(is_span_start, -1)])
        ]
        columns = {
            "n_words": self._words.counts,
            "longest_match": longest_match,
            "item_ids": to_list_array(
                np.bincount(to_numpy(items["row"]), minlength=num_docs),
                to_contiguous_array(items["item"]),
            ),
            "spans": to_list_array(
                np.bincount(rows, minlength=num_docs),
                pa.StructArray.from_arrays(bounds, ["start", "end"]),
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def longest_matches(self, doc_ids: pa.Array, min_words: int) -> pa.RecordBatch:
        """Return each benchmark suffix's longest match in this shard, breaking ties by lowest doc id, then offset."""
        block = self._block
        num_words = max(len(self._rows), 1)
        doc_ranks = to_numpy(pc.rank(doc_ids)).astype(np.int64)
        match_lengths, match_positions = np.zeros((2, len(block["words"])), np.int64)
        for length, suffixes, low, high in self._search():
            if length >= min_words:
                ngram_ids, counts, positions = self._occurrences(low, high)
                sort_keys = doc_ranks[self._rows[positions]] * num_words + positions
                min_keys = np.minimum.reduceat(
                    sort_keys, counts_to_offsets(counts)[:-1]
                )
                match_lengths[suffixes], match_positions[suffixes] = (
                    length,
                    min_keys[ngram_ids] % num_words,
                )
        matched_suffixes = np.flatnonzero(match_lengths)
        rows = self._rows[match_positions[matched_suffixes]]
        return pa.record_batch(
            {
                "item_id": block["ids"].take(block["item"][matched_suffixes]),
                "item_word": block["place"][matched_suffixes],
                "n_words": match_lengths[matched_suffixes],
                "doc_id": doc_ids.take(rows),
                "doc_word": match_positions[matched_suffixes]
                - self._words.offsets[rows],
            }
        )


def _deduplicate(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _compute_block_overlap(block: Broadcast, window: int, shard_bytes: int) -> Column:
    @arrow_udf(_OVERLAP_SCHEMA)
    def search_shards(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _Shard(shard, block.value).overlaps(window)
                for shard in slices(texts, shard_bytes)
            ]
        )

    return search_shards(sanitize_text())


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. The spans must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        word_count = acc["words"] + max_end - greatest(acc["reach"], span["start"])
        return struct(word_count.alias("words"), max_end.alias("reach"))

    zero = lit(0).cast("bigint")
    return aggregate(
        spans, struct(zero.alias("words"), zero.alias("reach")), merge_span
    )["words"]


def _with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    percent: int,
    shard_bytes: int,
    block: int,
) -> DataFrame:
    """Return each document as a ``row`` struct, with columns describing its overlap with the full benchmark."""
    limit_arrow_batch_size(docs.sparkSession)
    *other_blocks, last_block = _split_benchmark(benchmark, block)
    overlap = _compute_block_overlap(
        _broadcast_block(last_block), window, shard_bytes
    ).alias("overlap")
    overlap_df = docs.select(
        struct("*").alias("row"), text_key().alias("key"), overlap
    ).select("row", "key", "overlap.*")
    block_hits = []
    for broadcast in map(_broadcast_block, other_blocks):
        hits = select_keyed_texts(docs).select(
            *DOCUMENT_KEY,
            inline(array(_compute_block_overlap(broadcast, window, shard_bytes))),
        )
        block_hits.append(WorkTable(hits.filter(col("longest_match") > 0)).rows)
        broadcast.destroy()
    if block_hits:
        other_hits = (
            union_tables(*block_hits)
            .groupBy(*DOCUMENT_KEY)
            .agg(
                F.max("longest_match").alias("other_match"),
                flatten(collect_set("item_ids")).alias("other_ids"),
                flatten(collect_set("spans")).alias("other_spans"),
            )
        )
        join_condition = col("row.doc_id").eqNullSafe(col("doc_id")) & (
            col("key") == col("text_key")
        )
        overlap_df = overlap_df.join(other_hits, join_condition, "left").select(
            "row",
            "n_words",
            greatest("longest_match", "other_match").alias("longest_match"),
            sort_array(
                coalesce(array_union("item_ids", "other_ids"), "item_ids")
            ).alias("item_ids"),
            sort_array(coalesce(concat("spans", "other_spans"), "spans")).alias(
                "spans"
            ),
        )
    n_hit = col("n_hit")
    coverage_df = overlap_df.withColumn("n_hit", _count_covered_words(col("spans")))
    return coverage_df.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= percent * col("n_words"))
    )


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute the n-gram overlap of each document (``doc_id``, ``text``) with a benchmark (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item; a shorter, non-empty item counts as a single window. The
    result has ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching window), ``item_ids`` (distinct, sorted
    strings), ``contaminated`` (``n_hit`` is positive and at least ``percent`` percent of ``n_words``),
    ``longest_match`` (in words, 0 if none) and ``spans`` (sorted, end-exclusive ranges covering the matched words).

    Rows are evaluated independently, so null and duplicate ids are preserved. Items with the same id count as one.
    Items with a null id still match but are omitted from ``item_ids``. An empty benchmark matches nothing.
    """
    overlap_df = _with_overlap(
        docs.select("doc_id", "text"),
        benchmark,
        window,
        percent,
        shard_bytes,
        block_bytes,
    )
    return overlap_df.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        "item_ids",
        "contaminated",
        "longest_match",
        "spans",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` flags as contaminated and return the rest unchanged."""
    overlap_df = _with_overlap(
        docs, benchmark, window, percent, shard_bytes, block_bytes
    )
    return overlap_df.filter(~col("contaminated")).select("row.*")


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 1,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find each benchmark suffix's longest verbatim match in the corpus, omitting matches shorter than ``min_words``.

    The result has ``item_id`` (as a string), ``item_word``, ``n_words``, ``doc_id`` and ``doc_word``. Word offsets are
    zero-based. Ties are broken by lowest ``doc_id``, then lowest ``doc_word``.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    schema = f"item_id string, item_word bigint, n_words bigint, doc_id {dict(texts.dtypes)['doc_id']}, doc_word bigint"

    def select_longest(matches: DataFrame) -> DataFrame:
        sort_key = struct(
            -col("n_words"), isnull("doc_id"), "doc_id", "doc_word", "n_words"
        )
        best_matches = matches.groupBy("item_id", "item_word").agg(
            F.min(sort_key).alias("best")
        )
        return best_matches.select(
            "item_id", "item_word", "best.n_words", "best.doc_id", "best.doc_word"
        )

    def match_block(broadcast: Broadcast) -> DataFrame:
        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                doc_ids = batch["doc_id"]
                for shard in slices(batch["text"], shard_bytes):
                    yield _Shard(shard, broadcast.value).longest_matches(
                        doc_ids[: len(shard)], min_words
                    )
                    doc_ids = doc_ids[len(shard) :]

        matches_table = WorkTable(
            select_longest(texts.mapInArrow(search_shards, schema))
        )
        broadcast.destroy()
        return matches_table.rows

    return select_longest(
        union_tables(
            *(
                match_block(_broadcast_block(block))
                for block in _split_benchmark(benchmark, block_bytes)
            )
        )
    )
