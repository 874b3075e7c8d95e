"""PageRank on a co-occurrence graph, weighted by the number of sets that two members share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.ids import HashEncoder
from tillroll.plans.pairs import SetsBySize, symmetrize_pairs, count_pairs
from tillroll.plans.scratch import checkpoint, materialize
from tillroll.plans.skew import HotKeys
from tillroll.session import get_shuffle_partitions

_STEPS_PER_PLAN = 5


def pagerank(sets: SetsBySize, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank `score` of every `member` that shares a set with another.

    Scores are initialized uniformly. Edges are partitioned and sorted once, so each iteration
    shuffles only partially aggregated scores. Oversized sets are not expanded into edges:
    contributions are summed per set, and each member receives the total minus its own contribution.
    """
    sets = sets.shared_only().reusable()
    members = checkpoint(sets.members().select("member").distinct())
    encoder = HashEncoder.fit(members, "member")
    if not encoder.size:
        return members.withColumn("score", F.lit(0.0))

    graph = _Graph(sets.mapped(encoder.of))
    try:
        ranks = graph.degrees().withColumn("score", F.lit(1 / encoder.size))
        score = (1 - damping) / encoder.size + damping * F.col("inflow")
        for iteration in range(1, iterations + 1):
            ranks = graph.spread(ranks).select("node", "degree", score.alias("score"))
            if graph.pools is not None:
                ranks = materialize(ranks)
            elif iteration % _STEPS_PER_PLAN == 0 or iteration == iterations:
                ranks = checkpoint(ranks)
    finally:
        graph.release()
    member_ranks = members.withColumn("node", encoder.of("member")).join(ranks, "node")
    return member_ranks.select("member", "score")


class _Graph:
    def __init__(self, sets: SetsBySize) -> None:
        edges = symmetrize_pairs(count_pairs(sets.without_oversized()))
        self.pools = (
            None if sets.oversized is None else sets.oversized.toDF("set_id", "a")
        )
        if self.pools is not None:
            edges = edges.union(self.pools.selectExpr("a", "a AS b", "-1 AS shared"))
            self.hot_pools = HotKeys.find(self.pools, ["set_id"])
        edges = checkpoint(edges)
        self.hot = HotKeys.find(edges, ["a"])
        self.keys = ["a", "_salt"] if self.hot else ["a"]
        self.ties = (
            (self.hot.salted(edges) if self.hot else edges)
            .repartition(get_shuffle_partitions(edges.sparkSession), *self.keys)
            .sortWithinPartitions(*self.keys)
            .persist()
        )

    def degrees(self) -> DataFrame:
        """Return the weighted degree of each node."""
        weights = self.ties.selectExpr("a AS node", "shared")
        if self.pools is not None:
            sizes = self.pools.groupBy("set_id").count()
            weights = weights.union(
                self.hot_pools.join(self.pools, sizes).select("a", "count")
            )
        return weights.groupBy("node").agg(F.expr("sum(shared) AS degree"))

    def spread(self, ranks: DataFrame) -> DataFrame:
        """Distribute scores by edge weight and sum each node's incoming contributions."""
        rates = ranks.selectExpr("node AS a", "score / degree AS rate")
        replicated_rates = self.hot.replicated(rates) if self.hot else rates
        contribs = self.ties.join(replicated_rates.hint("merge"), self.keys).selectExpr(
            "b AS node", "shared * rate AS flow", "shared"
        )
        if self.pools is not None:
            rates_by_set = self.hot.join(self.pools, rates).groupBy("set_id")
            set_totals = rates_by_set.agg(
                F.expr("sum(rate) AS flow"), F.expr("count(*) AS shared")
            )
            oversized_contribs = self.hot_pools.join(self.pools, set_totals)
            contribs = contribs.union(oversized_contribs.select("a", "flow", "shared"))
        return contribs.groupBy("node").agg(
            F.expr("sum(flow) AS inflow"), F.expr("sum(shared) AS degree")
        )

    def release(self) -> None:
        """Unpersist the cached edges."""
        self.ties.unpersist()
