"""Community detection using the Louvain method with parallel node moves.

Each pair of members in a set has an edge of weight 1 / (size - 1). Edges from small sets are
aggregated once. Edges from large sets are never materialized: a node's weight to a community is
derived from that community's member count in the set. Nodes move while modularity improves, then
each community is collapsed into one node. This repeats until a level's gain is below the tolerance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.links import build_adjacency_lists, explode_adjacency_lists
from tillroll.plans.pairs import symmetrize_pairs
from tillroll.plans.ranking import top_n_per_group
from tillroll.plans.scratch import materialize, materialize_with_counts
from tillroll.plans.skew import HotKeys, skew_join
from tillroll.session import get_hot_key_threshold

# Move only a fraction of nodes per iteration, or neighbors would swap communities indefinitely.
_MOVE_FRACTION = 0.7
# Maximum candidate communities per set and iteration: the largest, with ties broken by seeded hash.
# A set with at most this many nodes proposes all its communities, so explicit edges can replace it.
_PROPOSALS = 16
_EPSILON = 1e-12
_CANDIDATES_PER_TASK = 1_000_000


def louvain(members: DataFrame, tolerance: float = 2e-3, seed: int = 42) -> DataFrame:
    """Assign a `community` to each `node` that shares a set, given distinct (`set_id`, `node`) rows.

    An iteration is accepted only if it improves modularity. A gain below `tolerance` ends the search.
    """
    set_weights = (
        members.groupBy("set_id")
        .agg(F.expr("try_divide(1, count(*) - 1) AS tie"))
        .dropna()
    )
    memberships, total, _ = materialize_with_counts(
        skew_join(members, set_weights, ["set_id"]).withColumn("seats", F.lit(1))
    )
    if not total:
        return memberships.selectExpr("node", "node AS community")
    graph = _LevelGraph(memberships, total)
    labels = graph.singletons()
    while True:
        initial = graph.divided(graph.singletons(), seed)
        optimized, seed = graph.improved(initial, tolerance, seed)
        graph.release()
        label_mapping = optimized.labels.selectExpr(
            "node AS community", "community AS merged"
        )
        relabeled = skew_join(labels, label_mapping, ["community"])
        labels = materialize(relabeled.selectExpr("node", "merged AS community"))
        if optimized.modularity - initial.modularity < tolerance:
            return labels
        graph = graph.merged(optimized.labels)


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each node's `degree`, `community`, community `volume` and best move (`wishes`) for `seed`."""

    labels: DataFrame
    wishes: DataFrame
    seed: int
    modularity: float


@dataclass(frozen=True)
class _CoarsenedGraph:
    """Input to the next level: each merged node's `degree`, and edges as (`a`, `b`, `weight`)."""

    degrees: DataFrame
    ties: DataFrame


class _LevelGraph:
    """The graph at one Louvain level. Each `node` represents `seats` members of a set, `total` overall."""

    def __init__(
        self,
        memberships: DataFrame,
        total: int,
        coarsened: _CoarsenedGraph | None = None,
    ) -> None:
        self._total = total
        degrees = memberships.groupBy("node").agg(F.expr("sum(seats) AS degree"))
        self._degrees = materialize(coarsened.degrees if coarsened else degrees)

        large_sets = materialize(
            memberships.groupBy("set_id").count().filter(F.col("count") > _PROPOSALS)
        )
        with_set_size = self._hot(memberships, "set_id").join(
            memberships, large_sets, "left"
        )
        self._seats, self._seated, _ = materialize_with_counts(
            with_set_size.dropna().drop("count")
        )
        self._large_sets = self._hot(self._seats, "set_id")
        self._regulars = self._hot(self._seats, "node")

        edges = _build_weighted_edges(with_set_size.filter("count IS NULL"))
        edges = edges.union(coarsened.ties) if coarsened else edges
        edges = materialize(
            edges.groupBy("a", "b").agg(F.expr("sum(weight) AS weight"))
        )
        directed_edges = symmetrize_pairs(edges.filter("a != b")).toDF(
            "source", "target", "weight"
        )
        self._ties, self._hubs = edges, self._hot(directed_edges, "source")

        edge_stats = edges.selectExpr(
            "if(a = b, 2 * weight, 0) AS inner", "2 AS offers"
        )
        large_set_stats = self._seats.selectExpr(
            "tie * seats * (seats - 1)", f"{_PROPOSALS}"
        )
        self._inner, num_candidates = (
            edge_stats.union(large_set_stats)
            .select(F.sum("inner"), F.sum("offers"))
            .first()
        )
        parallelism = memberships.sparkSession.sparkContext.defaultParallelism
        self._tasks = max(parallelism, num_candidates // _CANDIDATES_PER_TASK)
        # Cached adjacency lists keep their partitioning, so each iteration's join shuffles only labels.
        self._bundles = (
            build_adjacency_lists(directed_edges, self._hubs, self._tasks)
            .drop("lane")
            .persist()
        )
        self._bundles.count()

    def release(self) -> None:
        self._bundles.unpersist()

    def singletons(self) -> DataFrame:
        return self._degrees.selectExpr("node", "node AS community")

    def divided(self, labels: DataFrame, seed: int = 0) -> _CommunityAssignment:
        return self._judged(labels.join(self._degrees, "node"), seed)

    def improved(
        self, assignment: _CommunityAssignment, tolerance: float, seed: int
    ) -> tuple[_CommunityAssignment, int]:
        """Run local moves until convergence and return the assignment and the next unused seed."""
        move_fraction = _MOVE_FRACTION
        while True:
            best_moves = self._wishes(assignment, seed)
            should_move_sql = (
                f"pmod(xxhash64(node, '{seed}'), 1000000) < {move_fraction * 1_000_000}"
            )
            seed += 1
            if (
                move_fraction
                * 2
                * best_moves.select(F.sum("gain")).first()[0]
                / self._total
                < tolerance
            ):
                return assignment, seed
            new_labels = best_moves.selectExpr(
                "node", "degree", f"if({should_move_sql}, best, own) AS community"
            )
            new_assignment = self._judged(new_labels, seed)
            gain = new_assignment.modularity - assignment.modularity
            if gain < -_EPSILON:
                move_fraction /= 2
            elif gain > _EPSILON:
                assignment = new_assignment
                if gain < tolerance:
                    return assignment, seed

    def merged(self, labels: DataFrame) -> _LevelGraph:
        """Build the next level's graph by collapsing each community into one node."""
        edges = self._ties
        for endpoint in ("a", "b"):
            endpoint_labels = labels.selectExpr(f"node AS {endpoint}", "community")
            edges = self._hubs.under(endpoint).join(edges, endpoint_labels)
            edges = edges.drop(endpoint).withColumnRenamed("community", endpoint)
        coarsened = _CoarsenedGraph(
            labels.selectExpr("community AS node", "volume AS degree").distinct(),
            edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "weight"),
        )
        member_counts = _count_members_by_community(
            self._regulars.join(self._seats, labels)
        )
        memberships = member_counts.selectExpr(
            "set_id", "community AS node", "tie", "held AS seats"
        )
        return _LevelGraph(materialize(memberships), self._total, coarsened)

    def _judged(self, labels: DataFrame, seed: int) -> _CommunityAssignment:
        """Compute an assignment's modularity and best next moves in one pass over the graph."""
        volumes = labels.groupBy("community").agg(F.expr("sum(degree) AS volume"))
        labels = materialize(self._hot(labels, "community").join(labels, volumes))
        best_moves = self._chosen(labels, seed)
        excess_weight = F.expr(f"sum(at_home - degree / {self._total} * own_volume)")
        modularity = (
            self._inner + best_moves.select(excess_weight).first()[0]
        ) / self._total
        return _CommunityAssignment(labels, best_moves, seed, modularity)

    def _wishes(self, assignment: _CommunityAssignment, seed: int) -> DataFrame:
        """Return each node's current (`own`) and `best` communities and a lower bound on its gain."""
        can_reuse = seed == assignment.seed or not self._seated
        return assignment.wishes if can_reuse else self._chosen(assignment.labels, seed)

    def _chosen(self, labels: DataFrame, seed: int) -> DataFrame:
        """Select best moves, shuffling candidates once by node. Only hot nodes span multiple tasks."""
        candidates = self._offers(labels, seed)
        hot_keys = self._regulars | self._hubs
        non_hot_candidates = candidates.filter(~hot_keys.matches()).repartition(
            self._tasks, "node"
        )
        best_moves = self._best(non_hot_candidates, labels, HotKeys(["node"]))
        if hot_keys:
            is_hot = hot_keys.matches()
            best_moves = best_moves.union(
                self._best(candidates.filter(is_hot), labels.filter(is_hot), hot_keys)
            )
        return materialize(best_moves)

    def _offers(self, labels: DataFrame, seed: int) -> DataFrame:
        """Return partial weights from each `node` to candidate communities, always including its own."""
        source_labels = self._hubs.replicated(
            labels.withColumnRenamed("node", "source")
        )
        messages = explode_adjacency_lists(
            self._bundles.join(source_labels, ["source", "_salt"])
        )
        candidate_cols = "node", "community", "volume"
        candidates = messages.withColumnRenamed("target", "node").select(
            *candidate_cols, "weight"
        )
        candidates = candidates.union(labels.selectExpr(*candidate_cols, "0D"))
        if not self._seated:
            return candidates
        labeled_members = materialize(
            self._regulars.join(self._seats, labels.drop("degree"))
        )
        member_counts = _count_members_by_community(labeled_members).drop("tie")
        labeled_members = labeled_members.drop("volume")
        sort_keys = [F.desc("held"), F.xxhash64("set_id", "community", F.lit(seed))]
        top_communities = top_n_per_group(
            member_counts, ["set_id"], sort_keys, _PROPOSALS
        )
        # Exclude the node itself when computing the weight to its current community.
        internal_weights = self._large_sets.join(
            labeled_members, member_counts, also=["community"]
        ).selectExpr(*candidate_cols, "tie * seats * (held - seats)")
        external_weights = (
            self._large_sets.join(
                labeled_members.withColumnRenamed("community", "own"), top_communities
            )
            .filter("community != own")
            .selectExpr(*candidate_cols, "tie * seats * held")
        )
        return candidates.union(internal_weights).union(external_weights)

    def _best(
        self, candidates: DataFrame, labels: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        candidates = candidates.groupBy("node", "community", "volume").agg(
            F.expr("sum(weight) AS weight")
        )
        candidates = hot_keys.join(
            candidates, labels.selectExpr("node", "degree", "community AS own")
        )
        score_sql = f"weight - degree / {self._total} * (volume - if(community = own, degree, 0))"
        # Ties favor the current community. The offset is far below real gains and far above rounding error.
        tiebreaker_sql = "1e-9 * if(community = own, 2, hash(community) / 2147483648)"
        own_community_filter = "FILTER (WHERE community = own)"
        return candidates.groupBy("node", "degree", "own").agg(
            F.expr(f"max_by(community, {score_sql} + {tiebreaker_sql}) AS best"),
            F.expr(
                f"max({score_sql}) - max({score_sql}) {own_community_filter} AS gain"
            ),
            F.expr(f"max(weight) {own_community_filter} AS at_home"),
            F.expr(f"max(volume) {own_community_filter} AS own_volume"),
        )

    def _hot(self, df: DataFrame, key: str) -> HotKeys:
        fits_one_task = self._total <= get_hot_key_threshold(
            df.sparkSession, self._total
        )
        return HotKeys([key]) if fits_one_task else HotKeys.find(df, [key])


def _count_members_by_community(labeled_members: DataFrame) -> DataFrame:
    """Count members per set and community as `held`."""
    grouped = labeled_members.groupBy("set_id", "tie", "community", "volume")
    return grouped.agg(F.expr("sum(seats) AS held"))


def _build_weighted_edges(memberships: DataFrame) -> DataFrame:
    """Expand each set into weighted edges (`a` < `b`) and self-loops (`a` = `b`)."""
    nodes = F.expr("sort_array(collect_list(struct(node, seats))) AS nodes")
    pair_count_sql = (
        "if(a.node = b.node, a.seats * (a.seats - 1D) / 2, double(a.seats) * b.seats)"
    )
    return (
        memberships.groupBy("set_id", "tie")
        .agg(nodes)
        .selectExpr("tie", "nodes", "posexplode(nodes) AS (at, a)")
        .selectExpr("tie", "a", "explode(slice(nodes, at + 1, size(nodes))) AS b")
        .selectExpr("a.node AS a", "b.node AS b", f"tie * {pair_count_sql} AS weight")
        .filter("weight > 0")
    )
