"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.scratch import materialize
from tillroll.session import (
    get_broadcast_threshold,
    get_hot_key_threshold,
    get_shuffle_partitions,
)

_BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class HotKeys:
    """The hash buckets containing a table's hot keys. They affect the plan, never the result."""

    keys: Sequence[str]
    buckets: Sequence[int] = ()
    tasks: int = 1

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Count rows per hash bucket and keep the buckets above the hot key threshold.

        Only the key columns are read. The number of counts shuffled and collected depends on the
        number of shuffle partitions, not on the data.
        """
        spark = df.sparkSession
        bucketing = cls(keys, tasks=get_shuffle_partitions(spark))
        counts = df.groupBy(bucketing._bucket()).count().collect()
        threshold = get_hot_key_threshold(spark, sum(count for _, count in counts))
        return replace(
            bucketing,
            buckets=sorted(bucket for bucket, count in counts if count > threshold),
        )

    def __bool__(self) -> bool:
        return bool(self.buckets)

    def __or__(self, other: HotKeys) -> HotKeys:
        """Return the union of two tables' hot keys. Both must be detected in the same session."""
        return replace(self, buckets=sorted({*self.buckets, *other.buckets}))

    def under(self, *keys: str) -> HotKeys:
        """Return a copy that applies the same hot buckets to different key columns."""
        return replace(self, keys=keys)

    def matches(self) -> Column:
        """Return a predicate for rows whose key is hot or shares a bucket with a hot key."""
        return self._bucket().isin(*self.buckets)

    def salted(self, df: DataFrame) -> DataFrame:
        """Add a `_salt` column that distributes hot key rows deterministically across retries."""
        # Include the partition ID so that duplicate rows do not all get the same salt.
        row_hash = F.hash(*df.columns) + F.spark_partition_id().cast("long")
        salt = F.pmod(row_hash, F.lit(self.tasks)).cast("int")
        return df.withColumn("_salt", F.when(self.matches(), salt).otherwise(0))

    def replicated(self, df: DataFrame) -> DataFrame:
        """Add a `_salt` column, replicating hot key rows once per salt value."""
        max_salt = F.when(self.matches(), self.tasks - 1).otherwise(0)
        return df.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Run an inner, left, semi or anti join on `keys` and `also`, salting hot keys in `df`."""
        join_keys = [*self.keys, *also]
        if not self:
            return df.join(lookup, join_keys, how)
        return (
            self.salted(df)
            .join(self.replicated(lookup), [*join_keys, "_salt"], how)
            .drop("_salt")
        )

    def _bucket(self) -> Column:
        bits = (_BUCKETS_PER_TASK * self.tasks).bit_length()
        return F.shiftrightunsigned(F.xxhash64(*self.keys), 64 - bits)


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `lookup`, salting the keys that are hot in `df`.

    Detecting hot keys takes an extra scan of `df`. Pass `probe` to scan a cheaper table with the
    same keys instead.
    """
    return HotKeys.find(df if probe is None else probe, join_keys).join(df, lookup, how)


def size_aware_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if `lookup` is small enough, otherwise fall back to `skew_join`.

    `lookup` must have a flat schema, and is eagerly materialized and measured. A broadcast join is
    unaffected by key skew, so it avoids both scanning `df` for hot keys and shuffling it.
    """
    lookup = materialize(lookup)
    _, size_bytes = measure_table_size(lookup)
    if size_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(F.broadcast(lookup), list(join_keys), how)
    return skew_join(df, lookup, join_keys, how)


def measure_table_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated in-memory bytes of a table without nested columns."""
    row_bytes = F.lit(16 + 8 * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    return tuple(
        df.select(F.count("*"), F.coalesce(F.sum(row_bytes), F.lit(0))).first()
    )
