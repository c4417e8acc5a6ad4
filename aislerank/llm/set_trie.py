"""Prefix tree (trie) over sorted sets for batched set similarity search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from aislerank.llm.words import counts_to_offsets, run_starts

# Maximum size, in bits, of the probe bit matrix used in one traversal.
PROBE_BITS = 1 << 28

_SearchResult = tuple[int, np.ndarray]


class _Node(NamedTuple):
    """A path-compressed trie node. Its tokens are stored as bit ``masks``, one per 64-token block in ``cells``."""

    cells: np.ndarray
    masks: np.ndarray
    last_token: int
    longest_rest: int
    smallest_size: int
    member: int | None
    children: list


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.append(first[:length] != second[:length], True).argmax())


def _to_bitmasks(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group sorted tokens into 64-token blocks and return the block indices and a bitmask for each."""
    blocks = tokens >> 6
    starts = np.flatnonzero(run_starts(blocks))
    return blocks[starts], np.bitwise_or.reduceat(
        np.uint64(1) << (tokens & 63).astype(np.uint64), starts
    )


class SetTrie:
    """A trie of one or more sets, each an ascending array of token IDs less than ``universe``.

    ``sizes`` holds the full set cardinalities, including tokens that were dropped because no other set contains them.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, universe: int
    ) -> None:
        self._width = (universe // 64 + 1) * 64
        order = sorted(
            range(len(sets)), key=lambda set_id: sets[set_id].astype(">u4").tobytes()
        )
        lengths = np.array([len(sets[set_id]) for set_id in order])
        sizes = sizes[order]
        prefix_lengths = np.array(
            [_common_prefix_length(sets[a], sets[b]) for a, b in pairwise(order)]
        )
        self._top: list[_Node] = []
        stack = [(self._top, 0, len(order), 0)]
        while stack:
            siblings, low, high, depth = stack.pop()
            tokens = sets[order[low]]
            is_leaf = high - low == 1
            split_depth = (
                len(tokens) if is_leaf else prefix_lengths[low : high - 1].min()
            )
            node = _Node(
                *_to_bitmasks(tokens[depth:split_depth]),
                last_token=tokens[split_depth - 1] if split_depth else -1,
                longest_rest=lengths[low:high].max() - split_depth,
                smallest_size=sizes[low:high].min(),
                member=order[low] if is_leaf else None,
                children=[],
            )
            siblings.append(node)
            if not is_leaf:
                splits = (
                    low
                    + 1
                    + np.flatnonzero(prefix_lengths[low : high - 1] == split_depth)
                )
                stack += [
                    (node.children, start, end, split_depth)
                    for start, end in pairwise([low, *splits, high])
                ]

    def similar(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, min_percent: int
    ) -> Iterator[_SearchResult]:
        """Yield (set index, probe indices) where Jaccard similarity is at least ``min_percent``, each pair once."""
        step = max(1, PROBE_BITS // self._width)
        for start in range(0, len(probes), step):
            for set_id, matches in self._traverse(
                probes[start : start + step], sizes[start : start + step], min_percent
            ):
                yield set_id, matches + start

    def _traverse(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, min_percent: int
    ) -> Iterator[_SearchResult]:
        """Traverse the trie depth-first with a batch of probes, computing the overlap once per shared prefix.

        The final overlap is bounded by the current overlap plus the smaller of the probe's remaining token count and
        the subtree's longest suffix. A probe is pruned when this bound misses the threshold even for the subtree's
        smallest set. No tokens remain at a leaf, so the bound is exact there.
        """
        lengths = [len(probe) for probe in probes]
        ends = counts_to_offsets(lengths)[1:]
        keys = np.concatenate(probes) + np.repeat(
            np.arange(len(probes)) * self._width, lengths
        )
        blocks, masks = _to_bitmasks(keys)
        bits = np.zeros((len(probes), self._width // 64), np.uint64)
        bits.flat[blocks] = masks
        stack = [
            (self._top[0], np.arange(len(probes)), np.zeros(len(probes), np.int64))
        ]
        while stack:
            node, active, overlap = stack.pop()
            overlap = overlap + np.bitwise_count(
                bits[active[:, None], node.cells] & node.masks
            ).sum(1, np.int64)
            upper_bound = overlap
            if node.longest_rest:
                remaining = ends[active] - np.searchsorted(
                    keys, active * self._width + node.last_token, "right"
                )
                upper_bound = overlap + np.minimum(remaining, node.longest_rest)
            is_candidate = (100 + min_percent) * upper_bound >= min_percent * (
                sizes[active] + node.smallest_size
            )
            if not is_candidate.any():
                continue
            active, overlap = active[is_candidate], overlap[is_candidate]
            if node.member is not None:
                yield node.member, active
            stack += [(child, active, overlap) for child in node.children]
