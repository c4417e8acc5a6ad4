"""K-means clustering of a bounded set of vectors, used to build approximate search indexes."""

from __future__ import annotations

import numpy as np


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each point (a vector along the last axis) to every centre."""
    return (
        (points**2).sum(axis=-1, keepdims=True)
        - 2 * points @ centres.T
        + (centres**2).sum(axis=1)
    )


def fit_kmeans(
    points: np.ndarray, k: int, num_iterations: int = 8
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return at most ``k`` cluster centres and each point's cluster label."""
    centres = points[np.random.default_rng(0).permutation(len(points))[:k]]
    chunks = np.array_split(points, 1 + len(points) // 1024)
    for _ in range(num_iterations):
        nearest = np.concatenate(
            [squared_distances(chunk, centres).argmin(axis=1) for chunk in chunks]
        )
        labels = np.unique(nearest, return_inverse=True)[1]
        centres = (
            np.column_stack([np.bincount(labels, column) for column in points.T])
            / np.bincount(labels)[:, None]
        )
    return centres, labels
