"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.joins import with_group_minima
from tillroll.plans.scratch import materialize

_SYMMETRIC_EDGES_EXPR = "stack(2, node, root, root, node) AS (node, neighbour)"


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its connected component.

    `input_edges` has two node columns, in either order, and may contain duplicates. Neither step
    adds edges, and a chain converges in a logarithmic number of steps. Each iteration is written to
    shared storage, so losing an executor recomputes only part of one iteration.
    """
    directed_edges = input_edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = directed_edges.filter("node != root")
    while True:
        edges = materialize(_small_star(_large_star(edges)).distinct())
        if _is_star_forest(edges):
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.selectExpr(_SYMMETRIC_EDGES_EXPR)
    edges_with_min = with_group_minima(
        symmetric_edges, "node", root=F.least("node", "neighbour")
    )
    return edges_with_min.filter("neighbour > node").select(
        F.col("neighbour").alias("node"), "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = with_group_minima(edges, "node", lowest=F.col("root"))
    return edges_with_min.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    edges_by_node = edges.selectExpr(_SYMMETRIC_EDGES_EXPR).groupBy("node")
    degrees = edges_by_node.agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("lowest")
    )
    return not degrees.filter("lowest < node AND degree > 1").count()
