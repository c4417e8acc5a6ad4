"""Word-level suffix array over a shard of documents, with batched pattern search."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from aislerank.llm.words import run_starts


class Matches(NamedTuple):
    """Query ``suffixes`` whose first ``length`` words match, each with its suffix array range ``[low, high)``."""

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A suffix array built by prefix doubling. ``order`` holds the shard's word positions sorted by suffix.

    ``remaining`` gives the number of words from each position to the end of its document, so suffixes never cross
    document boundaries. Suffixes are sorted by at least their first ``depth`` words, which must cover the longest
    pattern.
    """

    def __init__(self, words: np.ndarray, remaining: np.ndarray, depth: int) -> None:
        size = len(words)
        self._remaining = remaining
        self.order = np.argsort(words)
        self._first_words = words[self.order]
        # A suffix's rank is the first index among suffixes with the same prefix so far. Only ties are sorted further.
        ranks = np.empty(size, np.int64)
        tied_indices = self._rank(ranks, np.arange(size), self.order, self._first_words)
        prefix_length = 1
        self._symbols = ranks.copy()
        while len(tied_indices) and prefix_length < depth:
            starts = self.order[tied_indices]
            next_ranks = np.where(
                remaining[starts] > prefix_length,
                ranks.take(starts + prefix_length, mode="clip") + 1,
                0,
            )
            keys = ranks[starts] * (size + 1) + next_ranks
            sort_order = np.argsort(keys)
            self.order[tied_indices] = starts = starts[sort_order]
            tied_indices = self._rank(ranks, tied_indices, starts, keys[sort_order])
            prefix_length = 2 * prefix_length
            tied_indices = tied_indices[
                remaining[self.order[tied_indices]] >= prefix_length
            ]

    @staticmethod
    def _rank(
        ranks: np.ndarray, indices: np.ndarray, starts: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Update ``ranks`` in place from the sorted ``keys`` and return the suffix array indices still tied."""
        is_run_start = run_starts(keys)
        ranks[starts] = np.maximum.accumulate(indices * is_run_start)
        return indices[~(is_run_start & np.roll(is_run_start, -1))]

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, offset: int, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound in each range: the first index whose word at ``offset`` is >= the given symbol."""
        low, high = low.copy(), high.copy()
        active = np.arange(len(low))
        while len(active := active[low[active] < high[active]]):
            middle = (low[active] + high[active]) // 2
            starts = self.order[middle]
            is_past_end = self._remaining[starts] <= offset
            is_less = is_past_end | (
                self._symbols.take(starts + offset, mode="clip") < symbols[active]
            )
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
        return low

    def search(self, words: np.ndarray, remaining: np.ndarray) -> Iterator[Matches]:
        """Binary-search every suffix of the query texts, extending matches one word at a time until none remain."""
        symbols, high = (
            np.searchsorted(self._first_words, words, side)
            for side in ("left", "right")
        )
        in_vocabulary = symbols < high
        suffixes = np.arange(len(words))
        low = symbols
        length = 1
        while (has_match := low < high).any():
            suffixes = suffixes[has_match]
            low = low[has_match]
            high = high[has_match]
            yield Matches(length, suffixes, low, high)
            can_extend = (remaining[suffixes] > length) & in_vocabulary.take(
                suffixes + length, mode="clip"
            )
            suffixes = suffixes[can_extend]
            low = low[can_extend]
            high = high[can_extend]
            next_symbols = symbols[suffixes + length]
            low = self._bisect(low, high, length, next_symbols)
            high = self._bisect(low, high, length, next_symbols + 1)
            length += 1
