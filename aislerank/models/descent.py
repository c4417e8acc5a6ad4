"""NumPy training kernels: gradient steps within one block, and merging of updates across blocks.

A feature's *state* is a float32 row: its factors, its bias, and two Adagrad accumulators, one for all the
factors and one for the bias. A block's state matrix has the user features first, then the product features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislerank.functions.arrays import (
    to_contiguous_array,
    list_lengths,
    index_positions,
    concat_ranges,
    to_numpy,
)
from aislerank.models.metrics import (
    AUC_WITHOUT_NEGATIVES,
    CONTEST_USERS,
    RankingBatch,
    count_ahead,
)
from aislerank.models.serving import DEFAULT_TOP_N
from aislerank.models.tiles import apply_to_pairs, tie_bars
from aislerank.operators.features import ITEM, USER
from aislerank.profiles import RankerParams

INITIAL_ACCUMULATOR = 0.01
# Each step takes this many pairs and samples one shared pool of negatives, from which every pair draws up to ten.
BATCH_PAIRS = 512
POOL_PRODUCTS = 128
MAX_DRAWS = 10
# Assumed convergence rate of a feature within a block; see ``merge_block_updates``.
SETTLING_RATE = 8.0
_BITS_PER_NUMBER = 256
_NUMBERS_AT_ONCE = 1 << 16
# Token rows are padded to equal length for faster lookups if the padded matrix has at most this many cells.
PADDED_CELLS = 1 << 20


def _unpack(packed: pa.Table, name: str) -> np.ndarray:
    return to_numpy(to_contiguous_array(packed[name]).flatten())


def _squared_gradients(gradient: np.ndarray) -> np.ndarray:
    """Return each row's accumulator increments: the mean squared factor gradient and the squared bias gradient."""
    factors = gradient[:, :-1]
    squares = np.empty((len(gradient), 2), gradient.dtype)
    np.divide(np.vecdot(factors, factors), factors.shape[1], out=squares[:, 0])
    np.square(gradient[:, -1], out=squares[:, 1])
    return squares


def _scale_rows(rows: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Multiply the factors of each row by its first scale, and the bias by its second."""
    result = rows * scales[:, :1]
    result[:, -1] = rows[:, -1] * scales[:, 1]
    return result


def _scatter_add(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add values in place at row indices that may repeat. NumPy does this far faster on a flat array."""
    flat_indices = (rows * matrix.shape[1])[:, None] + np.arange(values.shape[1])
    np.add.at(matrix.reshape(-1, copy=False), flat_indices.ravel(), values.ravel())


@dataclass(frozen=True)
class FeatureRows:
    """A mini-batch of feature matrix rows, each with one identity feature and dense weights over the batch's tokens."""

    identities: np.ndarray
    own_weights: np.ndarray
    tokens: np.ndarray
    token_weights: np.ndarray

    @cached_property
    def _squared_weights(self) -> np.ndarray:
        return np.square(self.token_weights).T

    @cached_property
    def _occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """The row indices of each identity's first occurrence, and those of its duplicates."""
        index_bits = len(self.identities).bit_length()
        sorted_keys = np.sort(
            self.identities << index_bits | np.arange(len(self.identities))
        )
        identities = sorted_keys >> index_bits
        rows = sorted_keys & (1 << index_bits) - 1
        is_first = np.ones(len(rows), bool)
        np.not_equal(identities[1:], identities[:-1], out=is_first[1:])
        return rows[is_first], rows[~is_first]

    @cached_property
    def _token_totals(self) -> np.ndarray:
        return self.token_weights.T @ np.ones_like(self.own_weights)

    def embed(self, state: np.ndarray, dtype: type | None = None) -> np.ndarray:
        """Return each row's weighted sum of feature factors, with the weighted sum of biases in the last column."""
        token_vectors, identity_vectors = (
            np.asarray(state.take(rows, axis=0)[:, :-2], dtype)
            for rows in (self.tokens, self.identities)
        )
        vectors = self.token_weights @ token_vectors
        vectors += self.own_weights * identity_vectors
        return vectors

    def descend(
        self,
        state: np.ndarray,
        gradient: np.ndarray,
        learning_rate: float,
        alpha: float,
    ) -> None:
        """Apply an Adagrad step to ``state`` in place, given the gradient with respect to the output of ``embed``."""
        squared_gradients = _squared_gradients(gradient)
        identities = self.identities
        identity_weights = self.own_weights
        for column, increment in zip(
            (-2, -1), squared_gradients.T * (identity_weights * identity_weights).T
        ):
            np.add.at(state[:, column], identities, increment)
        current = state.take(identities, axis=0)
        rates = (
            -learning_rate * identity_weights.T / np.sqrt(current.T[-2:], order="C")
        ).T
        values = np.ascontiguousarray(current[:, :-2])
        updates = alpha * values
        updates += gradient
        updates, (first_rows, duplicate_rows) = (
            _scale_rows(updates, rates),
            self._occurrences,
        )
        values += updates
        state[identities[first_rows], :-2] = values.take(first_rows, axis=0)
        _scatter_add(
            state, identities[duplicate_rows], updates.take(duplicate_rows, axis=0)
        )

        # Hundreds of pairs in a batch may update a token in the same direction. Accumulating the larger of the
        # squared gradient sum and the sum of squared gradients bounds that update by the learning rate.
        token_gradient = self.token_weights.T @ gradient
        current = state.take(self.tokens, axis=0)
        current[:, -2:] += np.maximum(
            self._squared_weights @ squared_gradients,
            _squared_gradients(token_gradient),
        )
        penalty = alpha * self._token_totals * current[:, :-2]
        current[:, :-2] -= _scale_rows(
            token_gradient + penalty, learning_rate / np.sqrt(current[:, -2:])
        )
        state[self.tokens] = current


class FeatureMatrix:
    """A sparse matrix of user or product features, concatenated from packed rows.

    The feature states start at ``first_row`` of the state matrix: the distinct entities in order, then the tokens. An
    entity that appears in two packed rows has two rows here, both with the same index in ``identities``.
    """

    def __init__(self, packed: pa.Table, side: str, first_row: int = 0) -> None:
        names = to_contiguous_array(packed[f"{side}_features"]).flatten()
        feature_counts = list_lengths(packed[f"{side}_features"])
        feature_offsets = np.cumsum(feature_counts) - feature_counts
        entity_counts = list_lengths(packed[f"{side}_own_weights"])
        token_counts = feature_counts - entity_counts
        entities = names.take(concat_ranges(feature_offsets, entity_counts))
        tokens = names.take(
            concat_ranges(feature_offsets + entity_counts, token_counts)
        )
        distinct_entities = pc.unique(entities)
        distinct_tokens = pc.unique(tokens)
        self.features = pa.concat_arrays([distinct_entities, distinct_tokens])
        self.identities = index_positions(entities, distinct_entities)
        self._first_row = first_row
        self._first_token = first_row + len(distinct_entities)
        self._token_count = len(distinct_tokens)
        self._own_weights = _unpack(packed, f"{side}_own_weights")[:, None]
        lengths = [
            np.diff(to_numpy(starts.values)) for starts in packed[f"{side}_starts"]
        ]
        self._starts = np.cumsum(np.concatenate([[0], *lengths]))
        token_offsets = np.repeat(
            np.cumsum(token_counts) - token_counts,
            list_lengths(packed[f"{side}_tokens"]),
        )
        self._tokens = index_positions(tokens, distinct_tokens)[
            token_offsets + _unpack(packed, f"{side}_tokens")
        ]
        self._weights = _unpack(packed, f"{side}_weights")

    def __len__(self) -> int:
        return len(self._own_weights)

    @cached_property
    def _padded(self) -> tuple[np.ndarray, np.ndarray] | None:
        """Padded token and weight matrices, using the token count as the padding index; None if too large."""
        lengths = np.diff(self._starts)
        if len(self) * lengths.max(initial=0) > PADDED_CELLS:
            return None
        mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
        tokens = np.full(
            mask.shape, self._token_count, np.min_scalar_type(self._token_count)
        )
        weights = np.zeros(mask.shape, self._weights.dtype)
        tokens[mask], weights[mask] = self._tokens, self._weights
        return tokens, weights

    def _entries(
        self, entities: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the entities' tokens in COO format: position in ``entities``, token index and weight."""
        if self._padded:
            tokens, weights = (matrix.take(entities, axis=0) for matrix in self._padded)
            entries = np.flatnonzero(tokens < self._token_count)
            return (
                entries // tokens.shape[1],
                tokens.take(entries).astype(np.intp),
                weights.take(entries),
            )
        lengths = self._starts[entities + 1] - self._starts[entities]
        entries = concat_ranges(self._starts[entities], lengths)
        return (
            np.repeat(np.arange(len(entities)), lengths),
            self._tokens[entries],
            self._weights[entries],
        )

    def rows(self, entities: np.ndarray) -> FeatureRows:
        """Return the feature rows of the given entities, which may contain duplicates."""
        row_indices, tokens, weights = self._entries(entities)
        is_present = np.bincount(tokens) > 0
        dense = np.zeros((len(entities), np.count_nonzero(is_present)), weights.dtype)
        dense.ravel()[
            row_indices * dense.shape[1] + (is_present.cumsum() - 1).take(tokens)
        ] = weights
        identities = self.identities.take(entities)
        identity_weights = self._own_weights.take(entities, axis=0)
        return FeatureRows(
            self._first_row + identities,
            identity_weights,
            self._first_token + is_present.nonzero()[0],
            dense,
        )

    def embed(
        self, state: np.ndarray, entities: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute float64 embeddings in batches for the given entities, or for all entities by default."""
        entities = np.arange(len(self)) if entities is None else entities
        batches = np.array_split(entities, 1 + len(entities) // BATCH_PAIRS)
        return np.concatenate(
            [self.rows(batch).embed(state, np.float64) for batch in batches]
        )


@dataclass(frozen=True)
class Batch:
    """The training examples for one step. They do not depend on the model, so trials with the same seed share them.

    Attributes:
        items: The positive product of each pair, followed by the pool of negative samples.
        draws: For each pair, the pool indices of its candidate negatives, in sampling order.
        unseen: Mask of the draws that are not among the user's training pairs.
    """

    users: FeatureRows
    items: FeatureRows
    weights: np.ndarray
    draws: np.ndarray
    unseen: np.ndarray


class MetricTotals(NamedTuple):
    """User counts and sums of per-user metrics for the train and test splits."""

    train_users: float
    train_auc: float
    test_users: float
    test_auc: float
    precision: float
    recall: float


class IntegerSet:
    """A set of integers below ``limit``, backed by a bitmap.

    If the set is too sparse to allocate one bit per possible value, a binary search filters out false positives.
    """

    def __init__(self, values: np.ndarray, limit: int) -> None:
        self._size = min(limit, _BITS_PER_NUMBER * len(values)) + 1
        self._bits = np.zeros(self._size // 8 + 1, np.uint8)
        for start in range(0, len(values), _NUMBERS_AT_ONCE):
            bit_indices = values[start : start + _NUMBERS_AT_ONCE] % self._size
            np.bitwise_or.at(
                self._bits, bit_indices >> 3, 1 << (bit_indices & 7).astype(np.uint8)
            )
        self._sorted = np.sort(values) if self._size < limit else None

    def holds(self, values: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the values that are in the set."""
        bit_indices = values if self._sorted is None else values % self._size
        found = (
            self._bits.take(bit_indices >> 3) >> (bit_indices & 7).astype(np.uint8) & 1
        ).view(bool)
        if self._sorted is not None:
            candidates = values[found]
            found[found.nonzero()] = (
                self._sorted.take(
                    np.searchsorted(self._sorted, candidates), mode="clip"
                )
                == candidates
            )
        return found


class Block:
    """A catalog sample and a training block, unpacked from rows in that order; either may be missing.

    Holds the two feature matrices and the pairs sorted by user. Sampled products come first in the item matrix.
    """

    def __init__(self, packed: pa.Table) -> None:
        self.users = FeatureMatrix(packed, USER)
        self.items = FeatureMatrix(packed, ITEM, first_row=len(self.users.features))
        self._sampled = list_lengths(packed[f"{ITEM}_own_weights"])[
            list_lengths(packed["pair_users"]) == 0
        ].sum()
        self._user = _unpack(packed, "pair_users").astype(np.int32, copy=False)
        self._item = _unpack(packed, "pair_items").astype(np.int32, copy=False)
        self._weight = _unpack(packed, "pair_weights")
        self._held_out = _unpack(packed, "pair_held_out")

    def _products(self, pairs: np.ndarray) -> np.ndarray:
        """Return the product identity index of each selected pair."""
        return self.items.identities[self._sampled :][self._item[pairs]]

    def _trained(self) -> IntegerSet:
        """Return the training pairs with a sampled product, as flat indices into a user-by-sampled-product matrix."""
        is_sampled_train_pair = (
            ~self._held_out
            & (self.items.identities[self._sampled :] < self._sampled)[self._item]
        )
        flat_indices = self._products(is_sampled_train_pair)
        flat_indices += np.multiply(
            self._user[is_sampled_train_pair], self._sampled, dtype=np.int64
        )
        return IntegerSet(flat_indices, len(self.users) * self._sampled)

    def batches(self, rng: np.random.Generator) -> Iterator[Batch]:
        """Yield one shuffled pass over the training pairs. Test pairs count as unseen and may be drawn as negatives."""
        if not self._sampled:
            return
        seen_pairs = self._trained()
        examples = np.flatnonzero(~self._held_out & (self._weight > 0)).astype(np.int32)
        rng.shuffle(examples)
        for start in range(0, len(examples), BATCH_PAIRS):
            pairs = examples[start : start + BATCH_PAIRS].astype(np.int64)
            negative_pool = rng.integers(self._sampled, size=POOL_PRODUCTS)
            draws = rng.integers(POOL_PRODUCTS, size=(len(pairs), MAX_DRAWS))
            users = self._user.take(pairs).astype(np.int64)
            is_seen = seen_pairs.holds(
                users[:, None] * self._sampled + negative_pool.take(draws)
            )
            items = self.items.rows(
                np.concatenate([self._sampled + self._item.take(pairs), negative_pool])
            )
            yield Batch(
                self.users.rows(users), items, self._weight.take(pairs), draws, ~is_seen
            )

    def _user_counts(
        self,
        state: np.ndarray,
        products: np.ndarray,
        pairs: np.ndarray,
        train_auc: bool,
    ) -> np.ndarray:
        """Return one column of counts per scored user: train and test pairs, hits, and train and test AUC losses."""
        if not train_auc:
            pairs = pairs[
                np.isin(self._user[pairs], self._user[pairs[self._held_out[pairs]]])
            ]
        if not len(pairs):
            return np.zeros((5, 0))
        users, user_indices = np.unique(self._user[pairs], return_inverse=True)
        item_indices = self._products(pairs)
        held_out = self._held_out[pairs]
        user_vectors = np.ascontiguousarray(self.users.embed(state, users)[:, :-1])
        is_ranked = held_out | train_auc
        thresholds = apply_to_pairs(
            tie_bars,
            user_vectors,
            products,
            user_indices[is_ranked],
            item_indices[is_ranked],
        )
        counts = count_ahead(
            user_vectors,
            products,
            RankingBatch(
                user_indices,
                item_indices,
                held_out,
                user_indices[is_ranked],
                thresholds,
            ),
        )
        negatives_ahead, total_ahead = np.zeros((2, len(pairs)))
        negatives_ahead[is_ranked], total_ahead[is_ranked] = (
            counts[0],
            counts[0] + counts[1],
        )
        terms = (
            ~held_out,
            held_out,
            held_out & (total_ahead <= DEFAULT_TOP_N),
            ~held_out * total_ahead,
            held_out * negatives_ahead,
        )
        return np.array([np.bincount(user_indices, values) for values in terms])

    def tally(self, state: np.ndarray, train_auc: bool = True) -> MetricTotals:
        """Compute the sums of ``metrics.user_metrics`` from local vectors. The sample must be the full catalog.

        If ``train_auc`` is False, only users with a test pair are scored.
        """
        products = self.items.embed(state, np.arange(self._sampled))
        user_boundaries = np.arange(
            CONTEST_USERS, len(self.users), CONTEST_USERS, dtype=np.int32
        )
        spans = pairwise(
            [0, *self._user.searchsorted(user_boundaries), len(self._user)]
        )
        counts = [
            self._user_counts(state, products, np.arange(*span), train_auc)
            for span in spans
        ]
        train_counts, test_counts, hits, train_losses, test_losses = np.hstack(counts)

        def sum_auc(
            positives: np.ndarray, negatives: np.ndarray, losses: np.ndarray
        ) -> float:
            auc = np.where(
                negatives > 0,
                1 - losses / np.maximum(positives * negatives, 1),
                AUC_WITHOUT_NEGATIVES,
            )
            return auc[positives > 0].sum()

        negative_counts = len(products) - train_counts - test_counts
        return MetricTotals(
            train_users=np.count_nonzero(train_counts) * train_auc,
            train_auc=sum_auc(train_counts, negative_counts + test_counts, train_losses)
            * train_auc,
            test_users=np.count_nonzero(test_counts),
            test_auc=sum_auc(test_counts, negative_counts, test_losses),
            precision=hits.sum() / DEFAULT_TOP_N,
            recall=(hits / np.maximum(test_counts, 1)).sum(),
        )


def loss_slope(
    loss: str, margin: np.ndarray, draws: np.ndarray, catalog_size: int
) -> np.ndarray:
    """Return the negated derivative of the loss with respect to the margin (positive score minus negative score).

    The BPR loss is ``-ln sigmoid(margin)`` (Rendle et al., 2009). The WARP loss is the hinge ``1 - margin``, weighted
    by the log of the rank estimated from the number of draws needed to find a violating negative (Weston et al., 2011).
    """
    if loss == "bpr":
        return 0.5 - 0.5 * np.tanh(margin / 2)
    return np.log(np.maximum(1, (catalog_size - 1) // draws))


def train_step(
    state: np.ndarray, batch: Batch, params: RankerParams, catalog_size: int
) -> None:
    """Update ``state`` using each pair's first unseen negative (BPR) or the first that violates the margin (WARP)."""
    batch_size = len(batch.draws)
    pair_indices = np.arange(len(batch.draws))
    user_vectors = batch.users.embed(state)
    item_vectors = batch.items.embed(state)
    # The user bias cancels out of every margin. Replace it with 1 so the dot product includes the item bias.
    user_vectors[:, -1] = 1
    positives = item_vectors[:batch_size]
    negative_pool = item_vectors[batch_size:]

    negative_scores = (user_vectors @ negative_pool.T).take(
        pair_indices[:, None] * len(negative_pool) + batch.draws
    )
    margins = np.vecdot(user_vectors, positives)[:, None] - negative_scores
    eligible = batch.unseen & (margins < 1) if params.loss == "warp" else batch.unseen
    first_eligible = eligible.argmax(axis=1)
    selected_draws = pair_indices * eligible.shape[1] + first_eligible
    slope = eligible.take(selected_draws) * loss_slope(
        params.loss, margins.take(selected_draws), first_eligible + 1, catalog_size
    )
    slope = (slope * batch.weights if params.use_weights else slope).astype(
        state.dtype
    )[:, None]

    negative_indices = batch.draws.take(selected_draws)
    user_gradient = negative_pool.take(negative_indices, axis=0)
    user_gradient -= positives
    user_gradient *= slope
    user_gradient[:, -1] = 0
    pool_slopes = np.zeros((len(negative_pool), batch_size), state.dtype)
    pool_slopes.put(negative_indices * batch_size + pair_indices, slope)
    item_gradient = item_vectors
    np.multiply(user_vectors, -slope, out=item_gradient[:batch_size])
    np.matmul(pool_slopes, user_vectors, out=item_gradient[batch_size:])
    batch.users.descend(state, user_gradient, params.learning_rate, params.user_alpha)
    batch.items.descend(state, item_gradient, params.learning_rate, params.item_alpha)


def settled(start: np.ndarray, growth: np.ndarray, learning_rate: float) -> np.ndarray:
    """Estimate convergence, from 0 to 1, given the accumulators' starting values and their growth."""
    start = start.astype(np.float64)
    return -np.expm1(
        -SETTLING_RATE * learning_rate * (np.sqrt(start + growth) - np.sqrt(start))
    )


def sum_rows(values: np.ndarray, group_ids: np.ndarray, group_count: int) -> np.ndarray:
    """Sum rows by zero-based group ID."""
    totals = np.zeros((group_count, values.shape[1]), values.dtype)
    _scatter_add(totals, group_ids, values)
    return totals


def merge_block_updates(
    base_states: np.ndarray,
    deltas: np.ndarray,
    convergence_sum: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Return the merged states of shared features, given their deltas and ``settled`` estimates summed over blocks.

    Summing deltas works for a feature that each block barely changed, but overshoots for one that converged in every
    block; averaging has the opposite problem. Each replica's convergence is estimated from its accumulator growth,
    and the summed delta is rescaled to the convergence a single learner would reach after seeing all the gradients.
    """
    combined_convergence = settled(base_states[:, -2:], deltas[:, -2:], learning_rate)
    scales = np.divide(
        combined_convergence,
        convergence_sum,
        out=np.ones_like(combined_convergence),
        where=convergence_sum > 0,
    ).astype(base_states.dtype)
    return base_states + np.column_stack(
        [_scale_rows(deltas[:, :-2], scales), deltas[:, -2:] * scales]
    )
