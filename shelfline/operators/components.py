"""Compute connected components by iterative hooking and pointer jumping.

Every edge points from its larger endpoint to its smaller one, and a node's parent is its smallest
neighbour. Each iteration redirects parent edges to the grandparent and all other edges to the parents
of their endpoints (based on Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
Components", 2019). Chain lengths halve with each iteration, the edge count never grows, and
adjacency lists are never collected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from shelfline.operators.joins import Lookup
from shelfline.sources.scratch import stage_as_parquet


def with_connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, label_col: str
) -> DataFrame:
    """Add ``label_col``, the smallest node in each row's connected component.

    Isolated nodes are their own label. ``edges`` has two node columns. Edge direction and
    duplicates are ignored.
    """
    labels = _contract_to_stars(edges).toDF(node_col, label_col)
    return nodes.join(labels, node_col, "left").withColumn(
        label_col, coalesce(label_col, node_col)
    )


def build_edges_by_shared_value(
    members: DataFrame, node_col: str, value_col: str
) -> DataFrame:
    """Build edges that connect all nodes with the same value in ``value_col``.

    Each node is linked to the smallest one, so a value shared by n nodes produces n edges, not n^2.
    """
    hubs = (
        members.groupBy(value_col)
        .agg(F.min(node_col).alias("hub"), count("*").alias("holders"))
        .where("holders > 1")
    )
    return Lookup(hubs, [value_col], "holders").join(members).select(node_col, "hub")


def _contract_to_stars(raw_edges: DataFrame) -> DataFrame:
    """Return ``(upper, lower)`` edges to each component's smallest node from all of its other nodes."""
    edges = _normalize_edges(raw_edges, *map(col, raw_edges.columns))
    while not (unconverged := _find_unconverged_nodes(edges)).is_empty:
        upper_redirected = unconverged.join(
            edges.selectExpr("upper AS node", "lower"), "left"
        ).selectExpr("if(parent < lower, parent, node) AS moved", "lower AS node")
        with_parents = unconverged.join(upper_redirected, "left")
        edges = _normalize_edges(with_parents, col("moved"), coalesce("parent", "node"))
    return edges


def _normalize_edges(edges: DataFrame, source: Column, target: Column) -> DataFrame:
    endpoints = greatest(source, target).alias("upper"), least(source, target).alias(
        "lower"
    )
    return stage_as_parquet(edges.where(source != target).select(*endpoints).distinct())


def _find_unconverged_nodes(edges: DataFrame) -> Lookup:
    """Return a parent lookup for nodes that are neither the root nor a leaf of a star."""
    endpoints = edges.selectExpr("stack(2, upper, lower, lower, NULL) AS (node, below)")
    nodes = endpoints.groupBy("node").agg(
        F.min("below").alias("parent"), count("*").alias("degree")
    )
    return Lookup(nodes.where("parent IS NOT NULL AND degree > 1"), ["node"], "degree")
