"""Trust and distrust of hosts, spread along their links with built-in functions only.

Trust is PageRank that restarts at trusted hosts, so it flows to what they link to (Gyongyi,
Garcia-Molina and Pedersen, 2004). Distrust restarts at blocked hosts and follows links backwards,
so it falls on those who link to them: a host cannot be harmed by who links to it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.scratch import materialize
from tillroll.plans.skew import HotKeys
from tillroll.session import get_shuffle_partitions

_NODE_KEYS = ["trusted", "host"]


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """The `trust` and `distrust` of every `host` that a seed reaches.

    `links` has `source` and `target` hosts; repeats count once, and null ends and links of a host
    to itself not at all. `seeds` has `host` and `trusted`, which is false for a blocked host; rows
    with a null are ignored, and a host that is listed both ways is blocked.

    Each seed starts with a score of 1, and a host hands `damping` of what it receives to its
    neighbours in equal shares. That is personalised PageRank, scaled so that scores do not shrink
    as the web grows. It stops when under `tolerance` of the seeds' total is still on its way.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance must lie between 0 and 1")
    listed = seeds.select("host", "trusted").dropna().groupBy("host")
    start = materialize(
        listed.agg(F.min("trusted").alias("trusted"), F.lit(1.0).alias("score"))
    )
    waves = [start, *_propagate_scores(start, links, damping, tolerance)]

    def received(kind: Column) -> Column:
        return F.sum(F.when(kind, F.col("score")).otherwise(0.0))

    trusted = F.col("trusted")
    return (
        reduce(DataFrame.unionByName, waves)
        .groupBy("host")
        .agg(received(trusted).alias("trust"), received(~trusted).alias("distrust"))
    )


def _propagate_scores(
    wave: DataFrame, links: DataFrame, damping: float, tolerance: float
) -> Iterator[DataFrame]:
    """The scores that arrive after one step, two steps and so on.

    The edges are shuffled once and cached, so a step moves only scores. If an executor is lost,
    its part of the cache is rebuilt from the written table.
    """
    edges, hubs = _build_weighted_edges(links, damping)
    keys = [*_NODE_KEYS, "_salt"]
    started = _sum_scores(wave)
    dealt = hubs.salted(edges).repartition(
        get_shuffle_partitions(links.sparkSession), *keys
    )
    dealt = dealt.sortWithinPartitions(*keys).persist()
    try:
        for _ in range(math.ceil(math.log(tolerance, damping))):
            wave = materialize(
                dealt.join(hubs.replicated(wave), keys)
                .groupBy("trusted", F.col("neighbour").alias("host"))
                .agg(F.sum(F.col("score") * F.col("share")).alias("score"))
            )
            yield wave
            if all(
                total < tolerance * started[kind]
                for kind, total in _sum_scores(wave).items()
            ):
                return
    finally:
        dealt.unpersist()


def _build_weighted_edges(
    links: DataFrame, damping: float
) -> tuple[DataFrame, HotKeys]:
    """Both graphs in one table, so that one join moves trust forwards and distrust backwards."""
    both_ways = "stack(2, true, source, target, false, target, source)"
    distinct = links.select("source", "target").filter("source != target").distinct()
    edges = (
        materialize(distinct).selectExpr(both_ways).toDF("trusted", "host", "neighbour")
    )
    hubs = HotKeys.find(edges, _NODE_KEYS)
    shares = materialize(
        edges.groupBy(*_NODE_KEYS).agg((damping / F.count("*")).alias("share"))
    )
    return materialize(hubs.join(edges, shares)), hubs


def _sum_scores(wave: DataFrame) -> dict[bool, float]:
    return dict(wave.groupBy("trusted").sum("score").collect())
