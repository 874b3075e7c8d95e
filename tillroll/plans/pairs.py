"""Pairwise co-occurrence counts for sets of any size.

Ordinary sets are collected into arrays and paired within a row. Oversized sets stay as one row per
member and are paired tile by tile across the cluster, pruning pairs that the query does not need.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.ranking import top_n, top_n_per_group
from tillroll.plans.scratch import checkpoint, materialize
from tillroll.plans.skew import skew_join
from tillroll.session import get_pair_tile_size, get_shuffle_partitions

_CANDIDATES_PER_PAIR = 20


@dataclass(frozen=True)
class SetsBySize:
    """Non-empty sets, split by size.

    `ordinary` has `set_id` and a sorted `members` array. `oversized` has `set_id` and one `member`
    per row, and is None if no set is oversized.
    """

    ordinary: DataFrame
    oversized: DataFrame | None

    @classmethod
    def gather(cls, df: DataFrame) -> SetsBySize:
        """Build sets from rows of `set_id` and a non-null `member`, removing duplicates.

        A set is oversized if it has more rows than the session's tile size.
        """
        df = df.select("set_id", "member", F.xxhash64("set_id").alias("_hash"))
        is_oversized = F.col("count") > get_pair_tile_size(df.sparkSession)
        oversized_keys = checkpoint(
            df.groupBy("_hash").count().filter(is_oversized).select("_hash")
        )
        if oversized_keys.isEmpty():
            return cls.gather_ordinary(df)
        oversized_keys = materialize(oversized_keys)
        oversized = (
            df.join(oversized_keys, "_hash", "left_semi")
            .select("set_id", "member")
            .distinct()
        )
        ordinary_sets = cls.gather_ordinary(
            df.join(oversized_keys, "_hash", "left_anti")
        )
        return cls(ordinary_sets.ordinary, materialize(oversized))

    @classmethod
    def gather_ordinary(cls, df: DataFrame) -> SetsBySize:
        """Build sets like `gather`, assuming that none is oversized."""
        members = F.sort_array(F.collect_set("member")).alias("members")
        return cls(df.groupBy("set_id").agg(members), None)

    def reusable(self) -> SetsBySize:
        """Checkpoint the ordinary sets so that repeated reads do not recompute them."""
        return SetsBySize(checkpoint(self.ordinary), self.oversized)

    def members(self) -> DataFrame:
        """Return one row per `set_id` and `member`."""
        exploded = self.ordinary.select("set_id", F.explode("members").alias("member"))
        return (
            exploded if self.oversized is None else exploded.unionByName(self.oversized)
        )

    def sizes(self) -> DataFrame:
        """Return one row per `set_id` with its `size`."""
        sizes = self.ordinary.select(
            "set_id", F.size("members").cast("long").alias("size")
        )
        return (
            sizes
            if self.oversized is None
            else sizes.unionByName(_compute_set_sizes(self.oversized))
        )

    def member_counts(self) -> DataFrame:
        """Return one row per `member` with the number of `sets` that contain it."""
        return self.members().groupBy("member").agg(F.count("*").alias("sets"))

    def shared_only(self) -> SetsBySize:
        """Filter to sets with at least two members."""
        oversized = self.oversized
        if oversized is not None:
            non_singletons = _compute_set_sizes(oversized).filter("size > 1")
            oversized = materialize(
                skew_join(oversized, non_singletons, ["set_id"], "left_semi")
            )
        return SetsBySize(self.ordinary.filter("size(members) > 1"), oversized)

    def restricted_to(self, allowed_members: DataFrame) -> SetsBySize:
        """Filter each set to the values in the `member` column of `allowed_members`."""

        def filter_members(df: DataFrame) -> DataFrame:
            return df.join(allowed_members, "member", "left_semi").select(
                "set_id", "member"
            )

        ordinary = SetsBySize.gather_ordinary(
            filter_members(self.without_oversized().members())
        ).ordinary
        return SetsBySize(
            ordinary,
            (
                None
                if self.oversized is None
                else materialize(filter_members(self.oversized))
            ),
        )

    def mapped(self, map_fn: Callable[[Column], Column]) -> SetsBySize:
        """Apply `map_fn` to every member. The mapping must be one-to-one."""
        members = F.sort_array(F.transform("members", lambda member: map_fn(member)))
        oversized = self.oversized
        if oversized is not None:
            oversized = oversized.withColumn("member", map_fn(F.col("member")))
        return SetsBySize(self.ordinary.withColumn("members", members), oversized)

    def without_oversized(self) -> SetsBySize:
        """Return only the ordinary sets, for callers that handle oversized sets separately."""
        return SetsBySize(self.ordinary, None)


def pairs(sets: SetsBySize) -> DataFrame:
    """Return one row per `set_id` and member pair `a` < `b`."""
    exploded = sets.ordinary.selectExpr(
        "set_id", "members", "posexplode(members) AS (at, a)"
    )
    df = exploded.selectExpr(
        "set_id", "a", "explode(slice(members, at + 2, size(members))) AS b"
    )
    return (
        df
        if sets.oversized is None
        else df.unionByName(_generate_tiled_pairs(sets.oversized))
    )


def count_pairs(sets: SetsBySize, min_support: int = 1) -> DataFrame:
    """Return pairs `a` < `b` that occur in at least `min_support` sets, with count `shared`."""
    if min_support > 1 and sets.oversized is not None:
        counts = _count_pairs_with_pruning(sets, min_support)
    else:
        counts = pairs(sets).groupBy("a", "b").agg(F.count("*").alias("shared"))
    return counts.filter(F.col("shared") >= min_support)


def top_pairs(df: DataFrame, n: int) -> DataFrame:
    """Return the `n` most frequent pairs, breaking ties by ascending `a` and `b`.

    `df` has the schema that `SetsBySize.gather` expects. A pair's count cannot exceed the row count
    of either member, so the most frequent members are paired first. The rest are paired only if
    they could still reach the count of the nth pair found.
    """
    order_by = [F.desc("shared"), "a", "b"]
    frequencies = df.groupBy("member").count()
    member_limit = min(_CANDIDATES_PER_PAIR * n, get_pair_tile_size(df.sparkSession))
    top_members = checkpoint(
        top_n(frequencies, [F.desc("count"), "member"], member_limit + 1)
    )
    filtered = df.join(
        F.broadcast(top_members.filter(F.col("rank") <= member_limit)),
        "member",
        "left_semi",
    )
    best_pairs = checkpoint(
        top_n(count_pairs(SetsBySize.gather_ordinary(filtered)), order_by, n)
    )

    nth_pair = best_pairs.filter(F.col("rank") == n).first()
    first_excluded = top_members.filter(F.col("rank") > member_limit).first()
    min_support = nth_pair["shared"] if nth_pair else 1
    if first_excluded is None or first_excluded["count"] < min_support:
        return best_pairs
    candidate_members = materialize(frequencies.filter(F.col("count") >= min_support))
    sets = SetsBySize.gather(df.join(candidate_members, "member", "left_semi"))
    return top_n(_count_top_partner_candidates(sets, n), order_by, n)


def top_partners(sets: SetsBySize, n: int) -> DataFrame:
    """Return the top `n` co-occurring members `b` for each `a`, breaking ties by ascending `b`."""
    return top_n_per_group(
        symmetrize_pairs(_count_top_partner_candidates(sets, n)),
        ["a"],
        [F.desc("shared"), "b"],
        n,
    )


def symmetrize_pairs(df: DataFrame) -> DataFrame:
    """Return each row twice: once unchanged and once with `a` and `b` swapped."""
    other_cols = [name for name in df.columns if name not in ("a", "b")]
    return df.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))", *other_cols
    )


def _compute_set_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("set_id").agg(F.count("*").alias("size"))


def _generate_tiled_pairs(members: DataFrame) -> DataFrame:
    """Hash each set into bounded-size tiles and explode one row per tile pair into member pairs."""
    spark = members.sparkSession
    tiles = (
        skew_join(members, _compute_set_sizes(members), ["set_id"])
        .withColumn("tiles", F.ceil(F.col("size") / get_pair_tile_size(spark)))
        .groupBy("set_id", "tiles", F.expr("pmod(xxhash64(member), tiles) AS tile"))
        .agg(F.collect_list("member").alias("members"))
    )
    tile_pairs = (
        tiles.withColumn("other", F.expr("explode(sequence(0, tiles - 1))"))
        .selectExpr("*", "least(tile, other) AS low", "greatest(tile, other) AS high")
        # These small partitions explode into many rows, so AQE must not coalesce them.
        .repartition(get_shuffle_partitions(spark), "set_id", "low", "high")
        .groupBy("set_id", "low", "high")
        .agg(
            F.expr("any_value(members) FILTER (WHERE tile = low) AS lows"),
            F.expr("any_value(members) FILTER (WHERE tile = high) AS highs"),
        )
    )
    return (
        tile_pairs.selectExpr(
            "set_id", "low = high AS same_tile", "highs", "explode(lows) AS x"
        )
        .selectExpr("set_id", "same_tile", "x", "explode(highs) AS y")
        .filter("NOT same_tile OR x < y")
        .selectExpr("set_id", "least(x, y) AS a", "greatest(x, y) AS b")
    )


def _count_pairs_with_pruning(
    sets: SetsBySize, min_support: int, extra_pairs: DataFrame | None = None
) -> DataFrame:
    """Return exact counts for pairs that reach `min_support`, using prefix filtering.

    Pairs in an ordinary set or in `extra_pairs` are always included. A pair that occurs in t sets
    is still generated if each member is excluded from its t - 1 largest sets. Those memberships are
    therefore skipped during pair generation and looked up only for the resulting candidates.
    """
    oversized = sets.oversized
    with_sizes = skew_join(oversized, _compute_set_sizes(oversized), ["set_id"])
    largest = top_n_per_group(
        with_sizes, ["member"], [F.desc("size"), "set_id"], min_support - 1
    )
    deferred = materialize(largest.select("set_id", "member"))
    remaining = materialize(oversized.join(deferred, ["set_id", "member"], "left_anti"))

    candidates = pairs(SetsBySize(sets.ordinary, remaining)).selectExpr(
        "a", "b", "1 AS shared"
    )
    if extra_pairs is not None:
        candidates = candidates.union(extra_pairs.selectExpr("a", "b", "0 AS shared"))
    candidates = materialize(
        candidates.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    )

    deferred_pairs = (
        skew_join(
            symmetrize_pairs(candidates.select("a", "b")),
            deferred.toDF("set_id", "a"),
            ["a"],
        )
        .join(oversized.toDF("set_id", "b"), ["set_id", "b"], "left_semi")
        .selectExpr("set_id", "least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    combined = candidates.union(deferred_pairs.selectExpr("a", "b", "1 AS shared"))
    return combined.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def _count_top_partner_candidates(sets: SetsBySize, n: int) -> DataFrame:
    """Return exact counts for all pairs that could rank in any member's top `n`.

    Pairs that co-occur only in a single oversized set all tie, and ties go to the smaller member.
    Of those, only pairs containing one of the set's n + 1 smallest members can qualify.
    """
    if sets.oversized is None:
        return count_pairs(sets)
    smallest = top_n_per_group(sets.oversized, ["set_id"], ["member"], n + 1)
    tiebreak_pairs = (
        skew_join(
            sets.oversized, smallest.selectExpr("set_id", "member AS small"), ["set_id"]
        )
        .filter("member != small")
        .selectExpr("least(member, small) AS a", "greatest(member, small) AS b")
    )
    return _count_pairs_with_pruning(sets, 2, tiebreak_pairs)
