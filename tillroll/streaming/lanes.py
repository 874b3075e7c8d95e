"""Salted stream-stream joins that spread hot keys on either side across multiple tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import get_shuffle_partitions
from tillroll.sources import files


def resolve_salt_buckets(
    spark: SparkSession, checkpoint: str, requested: int | None = None
) -> int:
    """Return the number of salt buckets used by the checkpoint's state, fixed on the first run.

    Each row is replicated in state once per bucket, so the default grows slowly, as the cube root
    of the shuffle partition count.
    """
    salt_buckets = requested or math.ceil(get_shuffle_partitions(spark) ** (1 / 3))
    return int(
        files.get_or_create_marker(spark, f"{checkpoint}/lanes", str(salt_buckets))
    )


def salted_stream_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    salt_cols: tuple[str, str],
    salt_buckets: int,
    mirrored: bool = False,
) -> DataFrame:
    """Inner join two streams, salting each key over a `salt_buckets` by `salt_buckets` grid.

    Each row is salted by the hash of its side's column in `salt_cols`, then replicated across the
    other side's salt values. Every matching pair joins in exactly one cell, and each cell receives
    one bucket from each side.

    Set `mirrored` for a self-join, where cells below the diagonal would duplicate those above it.
    Those cells are skipped, so each unordered pair of distinct `salt_cols` values is joined once.
    """

    def salt(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(salt_buckets)).cast("int")

    right_salts = F.sequence("_line" if mirrored else F.lit(0), F.lit(salt_buckets - 1))
    left_salts = F.sequence(
        F.lit(0), "_column" if mirrored else F.lit(salt_buckets - 1)
    )
    salted_left = left.withColumn("_line", salt(salt_cols[0])).withColumn(
        "_column", F.explode(right_salts)
    )
    salted_right = right.withColumn("_column", salt(salt_cols[1])).withColumn(
        "_line", F.explode(left_salts)
    )
    joined = salted_left.join(salted_right, [*join_keys, "_line", "_column"])
    if mirrored:
        joined = joined.filter(f"_line < _column OR {salt_cols[0]} < {salt_cols[1]}")
    return joined.drop("_line", "_column")
