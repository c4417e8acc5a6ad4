"""Tokenize batches of texts and hash the words, using vectorized operations instead of a per-word loop."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from aislerank.functions.arrays import concat_ranges, to_numpy

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words longer than this are rare, so they are hashed individually.
_ARRAY_HASHED_BYTES = 32
# Sized so that the word arrays for one slice fit in the CPU cache.
SLICE_BYTES = 1 << 20


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the separators to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


# Split on ASCII whitespace.
SPLIT_ON_WHITESPACE = _build_translation_table(b"\t\n\v\f\r")
# Split on any non-alphanumeric ASCII character.
SPLIT_ON_PUNCTUATION = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of roughly ``max_bytes`` each, without splitting any text."""
    sizes = to_numpy(pc.binary_length(texts)).astype(np.int64)
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:end]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and the list lengths in ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that maps similar inputs to uncorrelated outputs."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct_per_run(
    counts: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each consecutive run, returning the distinct counts and the values in ascending order."""
    values = values.copy()
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = run_starts(values)
    is_first[offsets[:-1][counts > 0]] = True
    return np.diff(counts_to_offsets(is_first)[offsets]), values[is_first]


class Words:
    """A batch of non-null texts, tokenized into one flat sequence of words.

    ``counts`` holds the word count of each text and ``offsets`` the index of each text's first word.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self._data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        # Sliding window view: element i is the eight bytes starting at offset i.
        self._octets = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        in_word = np.frombuffer(self._data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._starts = boundaries[::2] + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(
            self._starts, counts_to_offsets([len(text) + 1 for text in encoded])
        )
        self.counts = np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.lengths))

    def beginnings(self) -> np.ndarray:
        """Return the eight-byte prefix of each word as a zero-padded little-endian integer."""
        return (
            self._octets[self._starts] & _BYTE_PREFIX_MASKS[np.minimum(self.lengths, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(
            self.beginnings() + self.lengths.astype(np.uint64) * _HASH_MULTIPLIER
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _ARRAY_HASHED_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            chunk = (
                self._octets[self._starts[pending] + offset]
                & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for index, start, length in zip(
            pending, self._starts[pending], self.lengths[pending]
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(self._data[start : start + length])
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text counts and hashes of ``width``-word shingles. A shorter, non-empty text is one shingle."""
        hashes = self.hashes()
        shingle_hashes = hashes.copy()
        short_texts = np.flatnonzero((self.counts > 0) & (self.counts < width))
        for step in range(1, min(width, len(hashes))):
            finished_offsets = self.offsets[
                short_texts[self.counts[short_texts] <= step]
            ]
            finished_hashes = shingle_hashes[finished_offsets]
            shingle_hashes[:-step] = (
                shingle_hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
            )
            shingle_hashes[finished_offsets] = finished_hashes
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return counts, shingle_hashes[concat_ranges(self.offsets[:-1], counts)]
