"""Weighted adjacency lists, which let all edges in a list share one copy of each message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.skew import HotKeys


def build_adjacency_lists(
    edges: DataFrame, hot_keys: HotKeys, num_partitions: int, num_buckets: int = 1
) -> DataFrame:
    """Group (`source`, `target`, `weight`) edges into `targets` and `weights` arrays per source.

    Targets are hashed into buckets, and each list covers one bucket (`lane`). Edges of hot sources
    are also split by `_salt`, as `hot_keys.replicated` expects. The result is partitioned by source
    and salt.
    """
    salt = F.pmod(
        F.hash("target"), F.when(hot_keys.matches(), hot_keys.tasks).otherwise(1)
    )
    return (
        edges.withColumn("_salt", salt)
        .repartition(num_partitions, "source", "_salt")
        .groupBy(
            "source",
            "_salt",
            F.expr(f"int(pmod(xxhash64(target), {num_buckets})) AS lane"),
        )
        .agg(F.expr("collect_list(struct(target, weight)) AS links"))
        .selectExpr(
            "source",
            "_salt",
            "lane",
            "links.target AS targets",
            "links.weight AS weights",
        )
    )


def explode_adjacency_lists(adjacency_lists: DataFrame) -> DataFrame:
    """Return one row per edge with its `target` and `weight`, keeping the other columns."""
    edges_expr = "inline(arrays_zip(targets, weights)) AS (target, weight)"
    return adjacency_lists.selectExpr("*", edges_expr).drop("targets", "weights")
