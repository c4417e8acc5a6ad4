"""Numerical tests for model training that run without Spark."""

import numpy as np
import pyarrow as pa
import pytest

from aislerank.models.descent import (
    Block,
    loss_slope,
    merge_block_updates,
    settled,
    train_step,
)
from aislerank.models.epochs import Scores
from aislerank.models.training import Trial
from aislerank.profiles import RankerParams


def make_block(items, held_out, weight=1.0):
    """Build a block with one two-token user and two products that share a token and also serve as the item sample."""
    columns = {
        "user_features": ["id:0", "a", "b"],
        "user_own_weights": [0.25],
        "user_starts": [0, 2],
        "user_tokens": [0, 1],
        "user_weights": [0.25, 0.5],
        "item_features": ["id:0", "id:1", "c", "d"],
        "item_own_weights": [0.5, 0.2],
        "item_starts": [0, 1, 3],
        "item_tokens": [0, 0, 1],
        "item_weights": [0.5, 0.4, 0.4],
        "pair_users": [0] * len(items),
        "pair_items": items,
        "pair_weights": [weight] * len(items),
        "pair_held_out": held_out,
    }
    return Block(
        pa.table(
            {
                name: [values * name.startswith("item"), values]
                for name, values in columns.items()
            }
        )
    )


def make_random_state():
    """Return a random model state for three user features and four product features.

    The large accumulators reduce each adaptive update to a plain gradient descent step.
    """
    return np.column_stack(
        [np.random.default_rng(0).normal(0, 0.3, (7, 4)), np.full((7, 2), 1e12)]
    )


def compute_margin(block, state):
    user_embedding = block.users.embed(state)[0]
    item_embeddings = block.items.embed(state)
    return (item_embeddings[0] - item_embeddings[1]) @ np.append(user_embedding[:-1], 1)


def compute_step_delta(block, state, **overrides):
    trained = state.copy()
    params = RankerParams(
        **{"item_alpha": 0, "user_alpha": 0, "learning_rate": 1e6, **overrides}
    )
    for batch in block.batches(np.random.default_rng(1)):
        train_step(trained, batch, params, catalog_size=101)
    return (trained - state)[:, :-2]


def numeric_gradient(loss_fn, state):
    perturbations = 1e-6 * np.eye(state.size).reshape(-1, *state.shape)
    return np.reshape(
        [
            (loss_fn(state + delta) - loss_fn(state - delta)) / 2e-6
            for delta in perturbations
        ],
        state.shape,
    )[:, :-2]


@pytest.mark.parametrize("use_weights", [False, True])
def test_bpr_step_matches_numeric_gradient(use_weights):
    block = make_block([0], [False], weight=5.0)
    state = make_random_state()
    gradient = numeric_gradient(
        lambda point: np.log1p(np.exp(-compute_margin(block, point))), state
    )
    step = compute_step_delta(block, state, loss="bpr", use_weights=use_weights)
    assert step == pytest.approx(-gradient * (5 if use_weights else 1), abs=1e-7)


def test_warp_step_matches_weighted_hinge_loss_gradient():
    block = make_block([0], [False])
    state = make_random_state()
    gradient = numeric_gradient(lambda point: 1 - compute_margin(block, point), state)
    step = compute_step_delta(block, state, loss="warp")
    assert any(
        np.allclose(step, -gradient * np.log(100 // draws), atol=1e-7)
        for draws in range(1, 11)
    )
    assert loss_slope("warp", np.zeros(2), np.array([1, 10]), 101) == pytest.approx(
        np.log([100, 10])
    )


def test_warp_skips_update_when_margin_is_satisfied():
    block = make_block([0], [False])
    state = make_random_state()
    state[3, 3] = 9
    assert not compute_step_delta(block, state, loss="warp").any()


def test_negative_sampling_excludes_seen_items_without_leaking_test_pairs():
    state = make_random_state()
    assert not compute_step_delta(make_block([0, 1], [False, False]), state).any()
    assert (
        compute_step_delta(make_block([0, 1], [False, True]), state)
        == compute_step_delta(make_block([0], [False]), state)
    ).all()


def test_user_regularization_shrinks_only_user_features():
    block = make_block([0], [False])
    state = make_random_state()
    shrinkage = compute_step_delta(block, state, user_alpha=0.1) - compute_step_delta(
        block, state
    )
    assert shrinkage[:3] == pytest.approx(
        -0.1 * np.array([[0.25], [0.25], [0.5]]) * state[:3, :-2]
    )
    assert not shrinkage[3:].any()


@pytest.mark.parametrize(
    ("copies", "growth", "moved"), [(1, 5.0, 0.5), (4, 1e-6, 2.0), (4, 1e6, 0.5)]
)
def test_merge_sums_small_updates_and_averages_converged_updates(copies, growth, moved):
    initial_state = np.ones((2, 4))
    delta = np.array([[0.5, 0.5, growth, growth], [0, 0, 0, 0]])
    merged = merge_block_updates(
        initial_state,
        copies * delta,
        copies * settled(initial_state[:, -2:], delta[:, -2:], 0.05),
        0.05,
    )
    assert merged[0, :2] == pytest.approx(1 + moved, rel=1e-4)
    assert (merged[1] == initial_state[1]).all()


@pytest.mark.parametrize(
    ("aucs", "epochs_run", "best_epoch"),
    [
        ([0.6, 0.7, 0.7, 0.65, 0.9], 4, 2),
        ([0.6, 0.5, 0.7, 0.6, 0.8], 5, 5),
        ([0, 0, 0.9], 2, 1),
        ([None] * 5, 2, 1),
    ],
)
def test_early_stopping_patience_resets_only_on_strictly_higher_auc(
    aucs, epochs_run, best_epoch
):
    trial = Trial(1, RankerParams(epochs=5, patience=2))
    while not (trial.history and trial.is_finished):
        trial.history.append(Scores(test_auc=aucs[len(trial.history)]))
    assert (len(trial.history), trial.best_epoch) == (epochs_run, best_epoch)


@pytest.mark.parametrize(
    "wrong", [{"loss": "logistic"}, {"epochs": 0}, {"item_alpha": -1}]
)
def test_ranker_params_rejects_invalid_values(wrong):
    with pytest.raises(ValueError):
        RankerParams(**wrong)
