"""Byte-pair encoding (BPE) of text pieces: repeatedly merge the lowest-ranked adjacent pair, leftmost first on ties."""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislerank.functions.arrays import to_numpy

_SHORT_BYTES = 24
_NO_RANK = np.iinfo(np.int32).max


class PieceEncoder:
    """Encode text pieces as packed 32-bit token IDs using a fixed vocabulary."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        self._vocabulary = pa.array(tokens, pa.binary())
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def of_one(self, piece: bytes) -> bytes:
        """Encode a single piece of any length."""
        return array(
            "i", [self._ranks[piece]] if piece in self._ranks else self._by_heap(piece)
        ).tobytes()

    def of_many(self, pieces: pa.Array) -> pa.Array:
        """Encode a batch of pieces. Short pieces use vectorised merging, which is several times faster than a loop."""
        lengths = to_numpy(pc.binary_length(pieces))
        use_scalar = (lengths > _SHORT_BYTES) | to_numpy(
            pc.is_in(pieces, self._vocabulary)
        )
        rows = [np.flatnonzero(use_scalar)]
        packed = [
            pa.array(
                list(map(self.of_one, pieces.filter(use_scalar).to_pylist())),
                pa.binary(),
            )
        ]
        for finished_rows, ids in self._side_by_side(pieces, lengths * ~use_scalar):
            rows.append(finished_rows)
            row_type = pa.binary(ids.itemsize * ids.shape[1])
            packed.append(
                pa.Array.from_buffers(
                    row_type, len(ids), [None, pa.py_buffer(ids)]
                ).cast(pa.binary())
            )
        return pa.concat_arrays(packed).take(np.argsort(np.concatenate(rows)))

    def _by_heap(self, data: bytes) -> list[int]:
        size, heap = len(data), []
        # Each token spans data[start:ends[start]]. An end of 0 marks a token that was merged into its predecessor.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))

        def push_candidate(start: int, middle: int, end: int) -> None:
            if (rank := self._ranks.get(data[start:end])) is not None:
                heapq.heappush(heap, (rank, start, middle, end))

        for start in range(size - 1):
            push_candidate(start, start + 1, start + 2)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                if start:
                    push_candidate(prev_starts[start], start, end)
                if end < size:
                    push_candidate(start, end, ends[end])
        return [self._ranks[data[start:end]] for start, end in enumerate(ends) if end]

    @cached_property
    def _pairs(self) -> np.ndarray:
        """Two-row lookup table holding the sorted keys of all mergeable token pairs and their merge ranks."""
        ranks, vocab_size = self._ranks, len(self._ranks)
        pairs = [
            (ranks[token[:split]] * vocab_size + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        table = np.array([*pairs, (vocab_size**2, _NO_RANK)], np.int64)
        return table[np.argsort(table[:, 0])].T.copy()

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys, ranks = self._pairs
        keys = left.astype(np.int64) * len(self._ranks) + right
        indices = np.searchsorted(pair_keys, keys)
        return np.where(pair_keys[indices] == keys, ranks[indices], _NO_RANK)

    def _side_by_side(
        self, pieces: pa.Array, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode pieces with a positive entry in ``lengths``, yielding (row indices, token ID matrix) as they finish.

        Each iteration stacks the pieces with the same remaining token count into a matrix and merges one pair per row.
        """
        max_length = lengths.max(initial=0)
        # ranks[i, j] is the merge rank of tokens j and j + 1 in row i.
        active, (ids, ranks) = np.empty(0, np.int64), np.empty(
            (2, 0, max_length), np.int32
        )
        for width in range(max_length, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            data = np.frombuffer(
                pieces.take(new_rows).buffers()[2], np.uint8, len(new_rows) * width
            )
            new_ids = self._byte_ids[data].reshape(-1, width)
            new_ranks = np.full_like(new_ids, _NO_RANK)
            new_ranks[:, :-1] = self._pair_ranks(new_ids[:, :-1], new_ids[:, 1:])
            active, ids, ranks = (
                np.concatenate([active, new_rows]),
                np.vstack([ids, new_ids]),
                np.vstack([ranks, new_ranks]),
            )
            merge_cols = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(active)), merge_cols]
            done = min_ranks == _NO_RANK
            yield active[done], ids[done]

            keep_mask = ~done[:, None] & (np.arange(width) != merge_cols[:, None] + 1)
            active, merge_cols, rows = (
                active[~done],
                merge_cols[~done],
                np.arange(np.count_nonzero(~done)),
            )
            ids, ranks = (
                matrix[keep_mask].reshape(len(rows), width - 1)
                for matrix in (ids, ranks)
            )
            ids[rows, merge_cols], ranks[rows, merge_cols] = min_ranks[~done], _NO_RANK
            for left_cols in (merge_cols - 1, merge_cols):
                row = np.flatnonzero((left_cols >= 0) & (left_cols < width - 2))
                ranks[row, left_cols[row]] = self._pair_ranks(
                    ids[row, left_cols[row]], ids[row, left_cols[row] + 1]
                )
