"""Rank items by PageRank on the graph of visitors' item-to-item transitions.

PageRank is proportional to the solution of ``mass = 1 + DAMPING * inflow(mass)``, which needs no separate terms for
teleportation or dangling nodes. If an iteration changes no mass by more than e, every mass is within a relative
error e of the solution. This gives a convergence criterion that also holds for the least visited node.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, expr, lit

from aislerank.functions.numbers import explode_buckets, hash_bucket
from aislerank.operators.behaviour import SESSION_GAP_MS
from aislerank.operators.combining import global_aggregate, skew_join, union_tables
from aislerank.operators.timelines import with_previous
from aislerank.session import create_iterative_session
from aislerank.sources.scratch import WorkTable, checkpoint

DAMPING = 0.85
_STEPS_PER_PASS = 6


def browsing_links(views: DataFrame, max_gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Count, as ``weight``, the direct transitions from a ``source`` item to a different ``target`` item."""
    distinct_views = views.select("visitorid", "epoch_ms", "itemid").distinct()
    transitions = with_previous(distinct_views, ["visitorid"], ["epoch_ms", "itemid"])
    item_changed = col("itemid") != col("previous.itemid")
    return (
        transitions.filter(
            item_changed & (col("epoch_ms") - col("previous.epoch_ms") <= max_gap_ms)
        )
        .groupBy(col("previous.itemid").alias("source"), col("itemid").alias("target"))
        .agg(count("*").alias("weight"))
    )


def _power_iteration_step(masses: DataFrame, edges: DataFrame, step: int) -> DataFrame:
    """Add the next iterate as ``mass_<step>``. A self-loop with a null ``share`` preserves a node's other columns."""
    passthrough_cols = [name for name in masses.columns if name != "node"]
    contributions = masses.withColumn("piece", explode_buckets(col("pieces"))).join(
        edges, ["node", "piece"]
    )
    return contributions.groupBy(col("target").alias("node")).agg(
        *(
            expr(f"max(if(share IS NULL, {name}, NULL)) AS {name}")
            for name in passthrough_cols
        ),
        expr(f"sum(coalesce(share * mass_{step - 1}, 1)) AS mass_{step}"),
    )


def _weighted_sum(weights: np.ndarray, terms: list[str]) -> Column:
    return expr(
        " + ".join(
            f"{float(weight)!r}D * {term}" for weight, term in zip(weights, terms)
        )
    )


def _extrapolate(iterates: DataFrame) -> tuple[Column, float]:
    """Return the best mass estimate from one pass, and the maximum absolute residual of the step that produces it.

    Reduced rank extrapolation combines the iterates to minimize the residual, roughly halving the iterations
    needed. The last iterate is used instead if its residual is smaller, which guarantees convergence.
    """
    mass_cols = [f"mass_{step + 1}" for step in range(_STEPS_PER_PASS)]
    deltas = [f"(mass_{step + 1} - mass_{step})" for step in range(_STEPS_PER_PASS)]
    inner_products = iterates.selectExpr(
        *(f"sum({left} * {right})" for left in deltas for right in deltas)
    ).first()
    gram = np.reshape(inner_products, (_STEPS_PER_PASS, -1))
    identity = np.eye(_STEPS_PER_PASS)
    coefficients = np.linalg.solve(
        gram + (1e-13 * gram.trace() or 1) * identity, np.ones(_STEPS_PER_PASS)
    )
    candidate_weights = [coefficients / coefficients.sum(), identity[-1]]
    residuals = [F.abs(_weighted_sum(weights, deltas)) for weights in candidate_weights]
    residual_norms = iterates.agg(
        *(array(F.sum(residual), F.max(residual)) for residual in residuals)
    ).first()
    best_index = residual_norms.index(min(residual_norms))
    return (
        _weighted_sum(candidate_weights[best_index], mass_cols),
        residual_norms[best_index][1],
    )


def pagerank(
    nodes: DataFrame,
    links: DataFrame,
    tolerance: float = 1e-3,
    piece_links: int = 10_000,
) -> DataFrame:
    """Compute the PageRank ``score`` of each distinct node to within a relative error of ``tolerance``.

    ``links`` has ``source``, ``target`` and ``weight`` columns. Links from high-degree nodes are salted to avoid skew.
    """
    spark = nodes.sparkSession
    links = links.withColumnRenamed("source", "node")
    iterative_session = create_iterative_session(spark, adaptive=False)
    source_stats = links.groupBy("node").agg(
        F.sum("weight").alias("outflow"), ceil(count("*") / piece_links).alias("pieces")
    )
    table = WorkTable(
        nodes.toDF("node").join(source_stats, "node", "left").fillna({"pieces": 1}),
        reader=iterative_session,
    )
    transitions = skew_join(links, source_stats, "node").select(
        "node",
        hash_bucket(col("pieces"), "target").alias("piece"),
        "target",
        (DAMPING * col("weight") / col("outflow")).alias("share"),
    )
    edges = WorkTable(
        union_tables(
            transitions, table.rows.selectExpr("node", "0 AS piece", "node AS target")
        ),
        reader=iterative_session,
    )

    mass = lit(1.0)
    max_residual = 0 if table.rows.isEmpty() else np.inf
    # Use a tighter threshold because normalizing by the total mass may double the error.
    while max_residual > tolerance / (2 + tolerance):
        iterates = table.rows.select("node", "pieces", mass.alias("mass_0"))
        for step in range(1, _STEPS_PER_PASS + 1):
            iterates = _power_iteration_step(iterates, edges.rows, step)
        table = table.then(iterates)
        mass, max_residual = _extrapolate(table.rows)
    edges.drop()
    return table.then(
        table.rows.select(
            "node", (mass / global_aggregate(table.rows, F.sum(mass))).alias("score")
        ),
        spark,
    ).rows


def item_pagerank(clicks: DataFrame) -> DataFrame:
    """Compute the PageRank of viewed items from visitors' item-to-item transitions."""
    views = clicks.filter(col("event") == "view")
    return pagerank(
        views.select("itemid").distinct(), checkpoint(browsing_links(views))
    ).toDF("itemid", "score")
