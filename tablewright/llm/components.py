"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewright.functions.sql import aliased_columns
from tablewright.operators.joins import join_group_stats
from tablewright.workspace import Store, materialize


def connected_components(
    input_edges: DataFrame, store: Store = materialize
) -> DataFrame:
    """Return ``node`` and ``component`` for each non-root node, where the root is the component's smallest node.

    The input is a two-column undirected edge list. Self-loops, duplicate edges and edges with a null endpoint
    are ignored. Every step is materialized to truncate lineage, so losing an executor recomputes at most one
    step. A node's neighbours are aggregated to their minimum and never collected into a list.
    """
    src_col, dst_col = input_edges.columns
    oriented = input_edges.selectExpr(
        f"greatest({src_col}, {dst_col}) AS child",
        f"least({src_col}, {dst_col}) AS parent",
    )
    edges = store(oriented.filter("child != parent").distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges, store), store)
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_parents = store(
        edges.groupBy("child").agg(*aliased_columns(lowest="min(parent)"))
    ).toDF("parent", "lowest")
    new_edges = join_group_stats(edges, min_parents, ["parent"], "left").selectExpr(
        "child", "coalesce(lowest, parent) AS parent"
    )
    return store(new_edges)


def _small_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    parent_bounds = edges.groupBy("child").agg(
        *aliased_columns(lowest="min(parent)", highest="max(parent)")
    )
    multi_parent_nodes = store(parent_bounds.filter("lowest < highest").drop("highest"))
    new_edges = join_group_stats(
        edges, multi_parent_nodes, ["child"], "left"
    ).selectExpr(
        "if(parent > lowest, parent, child) AS child",
        "coalesce(lowest, parent) AS parent",
    )
    return store(new_edges.distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every child has exactly one parent and no children of its own."""
    endpoints = edges.selectExpr("posexplode(array(child, parent)) AS (side, node)")
    nodes = endpoints.groupBy("node").agg(
        *aliased_columns(is_unsettled="any(side = 0) AND count(*) > 1")
    )
    return nodes.filter("is_unsettled").count() == 0
