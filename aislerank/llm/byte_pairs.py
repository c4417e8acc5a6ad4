"""Byte-level BPE as a tree reduction.

Encodings form a monoid: the empty encoding is the identity, and joining two gives the encoding of their concatenated
texts. A text can therefore be split anywhere, its parts encoded independently, and the results joined in any grouping.
Long documents are distributed across tasks this way, and each task recursively bisects its input into short leaves.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from aislerank.functions.arrays import list_lengths, concat_ranges, to_numpy
from aislerank.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    limit_arrow_batch_size,
    sanitize_text,
)
from aislerank.llm.piece_merges import PieceEncoder
from aislerank.llm.words import to_list_array, counts_to_offsets, slices
from aislerank.session import get_parallelism

# Pre-tokenization into independently merged pieces: contractions, and runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# An anchor is a guaranteed piece boundary: letter to non-letter, digit to non-digit, or non-whitespace to whitespace.
# The split pattern has no lookbehind, and only looks ahead after whitespace, so the pieces on one side of an anchor
# do not depend on the text on the other side.
_ANCHOR = r"\p{L}[^\p{L}]|\p{N}[^\p{N}]|\S\s"

# Letters and digits added after Unicode 16. tiktoken sees them as unassigned and therefore splits them as symbols.
_POST_UNICODE_16_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


def _compile_pattern(pattern: str, flags: int = 0) -> regex.Pattern:
    """Compile a pattern with its letter and digit classes pinned to Unicode 16, as ``regex`` uses a newer version."""
    ranges = regex.sub(
        r"\w+", lambda match: chr(int(match[0], 16)), _POST_UNICODE_16_RANGES
    ).split()
    # Check the enclosing range first so that Latin, Greek and Cyrillic text skips the long list.
    excluded = f"[[{ranges[0][0]}-{ranges[-1][-1]}]&&[{''.join(ranges)}]]"
    return regex.compile(
        regex.sub(r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{excluded}]", pattern),
        flags | regex.V1,
    )


_PIECE_PATTERN = _compile_pattern(SPLIT_PATTERN)
_FIRST_ANCHOR = _compile_pattern(_ANCHOR)
_LAST_ANCHOR = _compile_pattern(_ANCHOR, regex.REVERSE)

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))

LEAF_CHARS = 2048
SEGMENT_CHARS = 1 << 16
_SLICE_BYTES = 3 << 20
_FIRST_WINDOW = 8
_DECODING_FAN_IN = 64


def read_ranks(path: str | None = None) -> list[bytes]:
    """Read a rank file (base64 token and rank per line) in ID order. Defaults to the 50k file in ``TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb"
    ) as lines:
        ranked = sorted(
            (int(rank), base64.b64decode(token))
            for token, rank in filter(None, map(bytes.split, lines))
        )
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("The ranks must count from 0 without gaps")
    return [token for _, token in ranked]


def bisect_text(text: str, max_chars: int) -> list[str]:
    """Recursively split a text in half until no chunk is longer than ``max_chars``."""
    if len(text) <= max_chars:
        return [text]
    return bisect_text(text[: len(text) // 2], max_chars) + bisect_text(
        text[len(text) // 2 :], max_chars
    )


def _words(texts: Sequence[str]) -> pa.Array:
    """Split each text into words before spaces not followed by whitespace, which are always piece boundaries."""
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_offsets = counts_to_offsets(list(map(len, encoded)))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_BEGIN_SPACE[data[1:]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return to_list_array(np.diff(np.searchsorted(word_offsets, text_offsets)), words)


def _map_and_concat(
    lists: pa.Array, convert: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Convert each distinct list element to bytes once, then concatenate the results within each list."""
    encoded = lists.flatten().dictionary_encode()
    return pc.binary_join(
        to_list_array(
            list_lengths(lists), convert(encoded.dictionary).take(encoded.indices)
        ),
        b"",
    )


class EncodingMonoid:
    """The monoid of BPE encodings for a vocabulary, for use inside a Spark task."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self._tokens = tokens
        self._merges = PieceEncoder(tokens)

    def leaf(self, text: str) -> array:
        """Encode a text piece by piece."""
        return array(
            "i",
            b"".join(
                self._merges.of_one(piece.encode())
                for piece in _PIECE_PATTERN.findall(text)
            ),
        )

    def leaves(self, texts: Sequence[str]) -> list[array]:
        """Encode a batch like ``leaf``, splitting each distinct word and merging each distinct piece only once."""

        def encode_words(words: pa.Array) -> pa.Array:
            pieces = pa.array(
                map(_PIECE_PATTERN.findall, to_numpy(words)),
                pa.list_(pa.binary()),
                size=len(words),
            )
            return _map_and_concat(pieces, self._merges.of_many)

        return [
            array("i", ids.as_py())
            for ids in _map_and_concat(_words(texts), encode_words)
        ]

    def _unsettled(self, ids: array, at_end: bool) -> tuple[str, int]:
        """Return the text between one end of an encoding and the nearest anchor, and its token count.

        The token window doubles until it contains an anchor, beyond which adjacent text cannot affect the encoding.
        """
        window_size = _FIRST_WINDOW
        while True:
            window = [
                self._tokens[token_id]
                for token_id in (ids[-window_size:] if at_end else ids[:window_size])
            ]
            # The inner edge of the window may split a multi-byte character.
            text = b"".join(window).decode(errors="ignore")
            if anchor := (_LAST_ANCHOR if at_end else _FIRST_ANCHOR).search(text):
                text = (
                    text[anchor.start() + 1 :] if at_end else text[: anchor.start() + 1]
                )
                cumulative_bytes = accumulate(
                    map(len, reversed(window) if at_end else window)
                )
                return text, list(cumulative_bytes).index(len(text.encode())) + 1
            if window_size >= len(ids):
                return text, len(ids)
            window_size *= 2

    def join(self, left: array, right: array) -> array:
        """Combine the encodings of two adjacent texts, re-encoding only the window around their boundary."""
        (tail, tail_tokens), (head, head_tokens) = self._unsettled(
            left, True
        ), self._unsettled(right, False)
        return (
            left[: len(left) - tail_tokens]
            + self.leaf(tail + head)
            + right[head_tokens:]
        )

    def reduce(self, encodings: Sequence[array]) -> array:
        """Join one or more adjacent encodings using a balanced tree reduction."""
        if len(encodings) == 1:
            return encodings[0]
        middle = len(encodings) // 2
        return self.join(
            self.reduce(encodings[:middle]), self.reduce(encodings[middle:])
        )

    def encode(self, texts: Sequence[str], leaf_chars: int = LEAF_CHARS) -> list[array]:
        """Encode each text by bisecting it into leaves and joining their encodings."""
        chunked_texts = [bisect_text(text, leaf_chars) for text in texts]
        leaves = iter(self.leaves(list(chain.from_iterable(chunked_texts))))
        return [
            self.reduce(list(islice(leaves, len(chunks)))) for chunks in chunked_texts
        ]


def _to_id_lists(encodings: list[array]) -> pa.Array:
    return to_list_array(
        [len(ids) for ids in encodings], np.frombuffer(b"".join(encodings), np.int32)
    )


def _tree_concat(nodes: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate each row's consecutive byte strings into a single value, one tree level at a time."""
    while (counts != 1).any():
        parent_counts = np.maximum(-(-counts // _DECODING_FAN_IN), 1)
        offsets_in_row = (
            concat_ranges(np.zeros_like(parent_counts), parent_counts)
            * _DECODING_FAN_IN
        )
        starts = (
            np.repeat(counts_to_offsets(counts)[:-1], parent_counts) + offsets_in_row
        )
        nodes = pc.binary_join(
            to_list_array(np.diff(starts, append=len(nodes)), nodes), b""
        )
        counts = parent_counts
    return nodes


class BytePairTokenizer:
    """Encode and decode documents using a vocabulary, e.g. from ``read_ranks``. Special tokens are not supported."""

    def __init__(self, spark: SparkSession, tokens: Sequence[bytes]) -> None:
        if not {bytes([byte]) for byte in range(256)} <= set(tokens):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        limit_arrow_batch_size(spark)
        self._tokens = spark.sparkContext.broadcast(list(tokens))

    def encode(
        self,
        docs: DataFrame,
        leaf_chars: int = LEAF_CHARS,
        segment_chars: int = SEGMENT_CHARS,
    ) -> DataFrame:
        """Return ``doc_id`` and the token ``ids`` of ``text`` for every row, even if ``doc_id`` is null or duplicated.

        Null or empty text yields an empty array. Texts longer than ``segment_chars`` are split across tasks. Neither
        ``leaf_chars`` nor ``segment_chars`` affects the result.
        """
        tokens = self._tokens
        id_type = docs.select("doc_id").dtypes[0][1]

        def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = EncodingMonoid(tokens.value)
            for batch in batches:
                passthrough = batch.drop_columns("text")
                for texts in slices(batch["text"], _SLICE_BYTES):
                    ids = _to_id_lists(encoder.encode(texts.to_pylist(), leaf_chars))
                    yield passthrough[: len(texts)].append_column("ids", ids)
                    passthrough = passthrough[len(texts) :]

        def join_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = EncodingMonoid(tokens.value)
            for batch in batches:
                rows = (
                    [array("i", to_numpy(ids.values).tobytes()) for ids in row.values]
                    for row in batch["segments"]
                )
                yield batch.drop_columns("segments").append_column(
                    "ids", _to_id_lists(list(map(encoder.reduce, rows)))
                )

        @arrow_udf("array<string>")
        def split_into_segments(texts: pa.Array) -> pa.Array:
            return pa.array(
                [bisect_text(text.as_py(), segment_chars) for text in texts],
                pa.list_(pa.string()),
            )

        is_long = coalesce(length("text"), lit(0)) > segment_chars
        schema = f"doc_id {id_type}, ids array<int>"
        short_docs = (
            docs.filter(~is_long)
            .select("doc_id", sanitize_text().alias("text"))
            .mapInArrow(encode_texts, schema)
        )
        segments = (
            select_keyed_texts(docs.filter(is_long))
            .select(
                *DOCUMENT_KEY,
                posexplode(split_into_segments("text")).alias("place", "text"),
            )
            .repartition(get_parallelism(docs.sparkSession), *DOCUMENT_KEY, "place")
            .mapInArrow(
                encode_texts,
                f"doc_id {id_type}, text_key bigint, place int, ids array<int>",
            )
        )
        grouped = segments.groupBy(*DOCUMENT_KEY).agg(
            sort_array(collect_set(struct("place", "ids")))["ids"].alias("segments"),
            count_if(col("place") == 0).alias("copies"),
        )
        merged = grouped.drop("text_key").mapInArrow(
            join_segments, f"doc_id {id_type}, copies bigint, ids array<int>"
        )
        long_docs = merged.select(
            "doc_id", "ids", explode(sequence(lit(1), "copies"))
        ).select("doc_id", "ids")
        return short_docs.union(long_docs)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token IDs to bytes. Returns null if the array is null or contains a null or unknown ID."""
        tokens = self._tokens

        @arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = pa.array(tokens.value, pa.binary())
            for id_lists in batches:
                flat_ids = id_lists.flatten()
                in_vocab = pc.and_(
                    pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(vocabulary))
                )
                decoded = _tree_concat(
                    vocabulary.take(pc.if_else(in_vocab, flat_ids, None)),
                    list_lengths(id_lists),
                )
                yield pc.if_else(id_lists.is_valid(), decoded, None)

        return decode_ids(ids)
