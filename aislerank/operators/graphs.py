"""Iterative algorithms on the bipartite user-item interaction graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from aislerank.operators.combining import PAIR_KEYS, skew_join, union_tables
from aislerank.session import create_iterative_session
from aislerank.sources.scratch import WorkTable, checkpoint


def activity_core(pairs: DataFrame, k: int) -> DataFrame:
    """Return the k-core of distinct pairs: the largest subset where every user and product has at least ``k`` pairs."""
    table = WorkTable(pairs, reader=create_iterative_session(pairs.sparkSession))
    previous_count = None
    row_count = table.rows.count()
    while row_count not in (0, previous_count):
        remaining_pairs = table.rows
        for key in PAIR_KEYS:
            low_degree_nodes = (
                remaining_pairs.groupBy(key).count().filter(col("count") < k)
            )
            remaining_pairs = skew_join(
                remaining_pairs, low_degree_nodes.select(key), key, "left_anti"
            )
        table = table.then(remaining_pairs.select(*PAIR_KEYS))
        previous_count = row_count
        row_count = table.rows.count()
    return table.then(table.rows, pairs.sparkSession).rows


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its label, leaving unmatched nodes unchanged."""
    joined = df.join(labels.toDF(node_col, "_leader"), node_col, "left")
    return joined.withColumn(node_col, coalesce("_leader", node_col)).select(
        *df.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge table to its component's representative node, ``leader``.

    Each iteration contracts the graph by relabelling every node with the minimum of itself and its neighbours. Two in
    three iterations order by node ID, which collapses a star in one step. The third orders by a reseeded hash, so that
    even long paths shrink by a constant fraction (Boegeholz et al., 2020).
    """

    def normalize_edges(df: DataFrame) -> DataFrame:
        endpoints = df.filter(col("a") != col("b")).select(
            least("a", "b"), greatest("a", "b")
        )
        return endpoints.toDF("a", "b").distinct()

    def build_sort_key(node_col: str) -> Column:
        priority = (
            xxhash64(lit(len(label_tables)), node_col)
            if len(label_tables) % 3 == 2
            else lit(0)
        )
        return struct(priority.alias("draw"), col(node_col).alias("node"))

    label_tables: list[WorkTable] = []
    graph = WorkTable(
        normalize_edges(edges.toDF("a", "b")),
        reader=create_iterative_session(edges.sparkSession),
    )
    while not graph.rows.isEmpty():
        symmetric_edges = graph.rows.union(graph.rows.select("b", "a"))
        labels = WorkTable(
            symmetric_edges.groupBy("a").agg(
                F.min(least(build_sort_key("a"), build_sort_key("b")))["node"].alias(
                    "b"
                )
            )
        )
        label_tables.append(labels)
        graph = graph.then(
            normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(graph.rows, "a", labels.rows), "b", labels.rows
                )
            )
        )
    roots = graph.rows
    for label_table in reversed(label_tables):
        roots = _relabel_nodes(label_table.rows, "b", roots)
    result = WorkTable(roots.toDF("node", "leader"), reader=edges.sparkSession)
    for table in (graph, *label_tables):
        table.drop()
    return result.rows


def interaction_components(clicks: DataFrame) -> DataFrame:
    """Return each item's connected component in the visitor-item graph, labelled by minimum item ID, with its size."""
    visits = checkpoint(clicks.select("visitorid", "itemid").distinct())
    # Linking all of a visitor's items to one anchor item preserves connectivity without visitor nodes.
    anchors = checkpoint(
        visits.groupBy("visitorid").agg(F.min("itemid").alias("anchor"))
    )
    labels = connected_components(
        visits.join(anchors, "visitorid").select("itemid", "anchor")
    )
    nodes = (
        union_tables(
            visits.select("itemid"), anchors.withColumnRenamed("anchor", "itemid")
        )
        .groupBy("itemid")
        .agg(count("visitorid").alias("visitors"))
    )
    items = checkpoint(
        _relabel_nodes(nodes.withColumn("island", col("itemid")), "island", labels)
    )
    components = items.groupBy("island").agg(
        F.min("itemid").alias("component"),
        count("*").alias("component_items"),
        F.sum("visitors").alias("component_visitors"),
    )
    return skew_join(items, components, "island").drop("island", "visitors")
