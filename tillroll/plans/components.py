"""Connected components by hooking and pointer jumping.

Edges point from larger to smaller node IDs. Each iteration redirects a node's lowest edge to its
grandparent and moves its other edges to its parent. The edge count never grows, and any path
collapses into a star rooted at its minimum node in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.scratch import materialize_with_counts
from tillroll.plans.skew import HotKeys
from tillroll.session import get_hot_key_threshold


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct `node` with `group_id` (its minimum reachable node) and `group_size`.

    `edges` holds undirected edges between `a` and `b` and may contain duplicates.
    """
    directed_edges = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    parent_edges, num_edges, num_changed = materialize_with_counts(
        directed_edges.filter("node != parent").distinct()
    )
    while num_changed:
        parent_edges, num_edges, num_changed = materialize_with_counts(
            _compress_paths(parent_edges, _hubs(parent_edges, num_edges)), "moved"
        )
    return _label_components(nodes, parent_edges, _hubs(parent_edges, num_edges))


def _hubs(edges: DataFrame, num_edges: int) -> HotKeys:
    if num_edges <= get_hot_key_threshold(edges.sparkSession, num_edges):
        return HotKeys(["end"])
    return HotKeys.find(
        edges.selectExpr("explode(array(node, parent)) AS end"), ["end"]
    )


def _compress_paths(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    with_ancestors = hot_keys.under("node").join(edges.drop("moved"), min_parents)
    with_ancestors = hot_keys.under("parent").join(
        with_ancestors, min_parents.toDF("parent", "grandparent"), "left"
    )
    return (
        with_ancestors.selectExpr(
            "if(parent = lowest, node, lowest) AS a",
            "coalesce(grandparent, parent) AS b",
            "parent != lowest OR grandparent IS NOT NULL AS moved",
        )
        .filter("a != b")
        .groupBy(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
        .agg(F.max("moved").alias("moved"))
    )


def _label_components(
    nodes: DataFrame, star_edges: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    component_sizes = star_edges.groupBy("parent").agg((F.count("*") + 1).alias("size"))
    leaves = hot_keys.under("parent").join(star_edges.drop("moved"), component_sizes)
    connected_nodes = leaves.unionByName(
        component_sizes.withColumn("node", F.col("parent"))
    )
    return nodes.join(connected_nodes, "node", "left").selectExpr(
        "node", "coalesce(parent, node) AS group_id", "coalesce(size, 1) AS group_size"
    )
