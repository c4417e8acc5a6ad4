"""Group nodes by their edges: union-find within a task, and connected components across tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aislerank.operators.combining import skew_join
from aislerank.operators.graphs import connected_components


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges in place to a union-find forest where each node points directly to the lowest index in its set.

    Emitting only these root pointers preserves connectivity, with one row per node instead of one per edge.
    """
    left, right = np.broadcast_arrays(left, right)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def smallest_reachable(edges: DataFrame, key: str) -> DataFrame:
    """Return each linked node of a two-column edge list as ``key``, with its lowest reachable ID as ``component_id``."""
    components = connected_components(edges)
    component_ids = components.groupBy("leader").agg(
        F.min("node").alias("component_id")
    )
    return skew_join(components, component_ids, "leader").select(
        col("node").alias(key), "component_id"
    )
