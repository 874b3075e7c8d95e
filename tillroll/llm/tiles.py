"""Partition the members of LSH band buckets into bounded-size tiles for pairwise comparison.

A member is a `node` in a `bucket` of a `band`, with its `n_shingles`, its `load` and the `group`
that it is already known to belong to. A tile assignment puts it on the host side, the guest side
or both sides of a `tile`, within which hosts are compared with guests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.joins import lookup_join
from tillroll.llm.minhash import ANY_BAND
from tillroll.plans.scratch import materialize

_MEMBER_COLUMNS = "bucket", "band", "node", "n_shingles", "load", "group"


@dataclass(frozen=True)
class Tiling:
    """A plan for comparing all pairs of a bucket's members, except pairs within its largest group.

    That group is split into `firm` blocks and the other members into `loose` blocks. Each `loose`
    block shares a tile with every block, so the cost is quadratic only in those other members.
    """

    members: DataFrame
    most_loose: int

    @classmethod
    def plan(cls, members: DataFrame, block_load: int) -> Tiling:
        """Compute block counts for every bucket that still contains more than one group."""
        group_loads = members.groupBy("bucket", "group").agg(
            F.sum("load").alias("load")
        )
        dominant_load = F.when(F.max("load") > block_load / 2, F.max("load")).otherwise(
            0
        )
        bucket_stats = group_loads.groupBy("bucket").agg(
            F.count("*").alias("groups"),
            F.max_by("group", "load").alias("largest"),
            F.ceil(dominant_load / block_load).alias("firm"),
            F.ceil((F.sum("load") - dominant_load) / block_load).alias("loose"),
        )
        unresolved_buckets = bucket_stats.filter("groups > 1")
        planned_members = materialize(
            lookup_join(
                members.select(*_MEMBER_COLUMNS), unresolved_buckets, ["bucket"]
            )
        )
        return cls(
            planned_members, planned_members.select(F.max("loose")).first()[0] or 0
        )


def assign_block_tiles(members: DataFrame, first_block_only: bool = False) -> DataFrame:
    """Assign a `Tiling`'s members to tiles, optionally only tiles that include the first block."""
    loose_blocks = F.col("loose")
    firm_blocks = F.col("firm")
    node_hash = F.xxhash64("node")
    in_firm_block = (firm_blocks > 0) & (F.col("group") == F.col("largest"))
    block_id = F.when(
        in_firm_block, loose_blocks + F.pmod(node_hash, firm_blocks)
    ).otherwise(F.pmod(node_hash, loose_blocks))
    block = F.col("block")
    other_block = F.col("other")
    block_pairs = (
        members.withColumn("block", block_id)
        .withColumn(
            "last",
            F.when(in_firm_block, loose_blocks).otherwise(loose_blocks + firm_blocks)
            - 1,
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
    )
    if first_block_only:
        block_pairs = block_pairs.filter(F.least(block, other_block) == 0)
    return block_pairs.select(
        F.xxhash64(
            "bucket", F.least(block, other_block), F.greatest(block, other_block)
        ).alias("tile"),
        "band",
        "node",
        "group",
        (block <= other_block).alias("is_host"),
        (block >= other_block).alias("is_guest"),
    )


def merge_buckets_by_pivot(members: DataFrame) -> DataFrame:
    """Merge buckets that share a pivot into one keyed by that pivot, and deduplicate its members.

    A bucket's pivot is the member with the highest total block count across its buckets, which is
    the original if the others are edited copies. Such a cluster is then handled once, not per band.
    """
    sized_members = members.withColumn("blocks", F.col("loose") + F.col("firm"))
    pivots = (
        sized_members.withColumn(
            "company", F.sum("blocks").over(Window.partitionBy("node"))
        )
        .groupBy("bucket")
        .agg(F.max(F.struct("company", "node"))["node"].alias("pivot"))
    )
    return (
        lookup_join(sized_members, pivots, ["bucket"])
        .withColumns({"bucket": F.col("pivot"), "band": F.lit(ANY_BAND)})
        .groupBy(*_MEMBER_COLUMNS)
        .agg(F.max("blocks").alias("blocks"))
    )


def assign_pivot_tiles(merged_buckets: DataFrame) -> DataFrame:
    """Assign tiles so that the members of each merged bucket are compared only with its pivot."""
    tile = F.xxhash64("bucket", F.pmod(F.xxhash64("node"), 2 * F.col("blocks")))
    assignments = merged_buckets.filter("node != bucket").withColumn("tile", tile)
    member_rows = assignments.selectExpr(
        "tile", "band", "node", "group", "false AS is_host", "true AS is_guest"
    )
    pivot_rows = assignments.selectExpr(
        "tile", "band", "bucket AS node", "bucket AS group", "true", "false"
    )
    return member_rows.union(pivot_rows.distinct())
