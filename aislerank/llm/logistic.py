"""Logistic regression for the classifiers' bounded training samples."""

from __future__ import annotations

import numpy as np

from aislerank.llm.words import counts_to_offsets

_TOLERANCE = 1e-3
_MAX_SWEEPS = 200
_MAX_NEWTON_STEPS = 50
# Prior logit for sparse models, equivalent to a positive rate of about 5%.
_RARE_LOGIT = -3.0
_SPARSE_RIDGE = 0.05


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_dense(
    features: np.ndarray, labels: np.ndarray, prior: float = 0.0, ridge: float = 1.0
) -> np.ndarray:
    """Fit one weight per column, followed by a bias, using damped Newton steps. Labels may be probabilities.

    The ridge penalty shrinks the weights towards ``prior`` and the bias towards 0. Empty input returns those values.
    """
    design = np.column_stack([features, np.ones(len(features))])
    prior_mean = np.append(np.full(features.shape[1], prior), 0.0)

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return np.sum(np.logaddexp(0, logits) - labels * logits) + ridge / 2 * np.sum(
            (weights - prior_mean) ** 2
        )

    weights = prior_mean
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (probs - labels) + ridge * (weights - prior_mean)
        )
        current_loss = loss(weights)
        while np.abs(step).max() >= _TOLERANCE and loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def fit_sparse(
    entries: tuple[np.ndarray, np.ndarray, np.ndarray],
    num_features: int,
    covariate: np.ndarray,
    labels: np.ndarray,
    lasso: float,
    penalty_columns: np.ndarray,
    penalty: np.ndarray,
) -> tuple[np.ndarray, float, float]:
    """Fit non-negative weights w for ``num_features`` sparse columns and one dense ``covariate``, plus a bias.

    ``entries`` is the sparse matrix in COO format: (rows, columns, values). Coordinate descent minimises the summed log
    loss plus ``lasso * sum(w) + v' penalty v``, where v holds the weights of the ``penalty_columns``. Between full
    sweeps it updates only the active set of nonzero weights.
    """
    rows, columns, values = entries
    all_rows = np.arange(len(labels))
    order = np.argsort(columns, kind="stable")
    offsets = counts_to_offsets(np.bincount(columns, minlength=num_features))[1:]
    column_entries = list(
        zip(np.split(rows[order], offsets), np.split(values[order], offsets))
    )[:num_features]
    column_entries += [(all_rows, covariate), (all_rows, np.ones(len(labels)))]
    bias_index = num_features + 1
    penalty_rows = {column: row for row, column in enumerate(penalty_columns.tolist())}
    weights = np.zeros(num_features + 2)
    logits = np.full(len(labels), _RARE_LOGIT)

    def update_coordinate(column: int) -> float:
        indices, data = column_entries[column]
        probs = sigmoid(logits[indices])
        gradient = (
            data @ (probs - labels[indices])
            + _SPARSE_RIDGE * weights[column]
            + lasso * (column != bias_index)
        )
        curvature = data**2 @ (probs * (1 - probs)) + _SPARSE_RIDGE
        if (row := penalty_rows.get(column)) is not None:
            gradient += 2 * penalty[row] @ weights[penalty_columns]
            curvature += 2 * penalty[row, row]
        # Clip the step: the quadratic approximation of the loss is unreliable once a logit changes by more than 1.
        max_step = 1 / max(np.abs(data).max(initial=0), 1)
        step = min(
            max(
                -gradient / curvature,
                -max_step,
                -np.inf if column == bias_index else -weights[column],
            ),
            max_step,
        )
        weights[column] += step
        logits[indices] += step * data
        return abs(step)

    full_sweep = True
    for _ in range(_MAX_SWEEPS):
        active_columns = (
            range(num_features + 1)
            if full_sweep
            else np.flatnonzero(weights[:bias_index])
        )
        converged = (
            max(map(update_coordinate, [bias_index, *active_columns])) < _TOLERANCE
        )
        if converged and full_sweep:
            break
        full_sweep = converged
    return (
        weights[:num_features],
        float(weights[num_features]),
        float(weights[bias_index] + _RARE_LOGIT),
    )
