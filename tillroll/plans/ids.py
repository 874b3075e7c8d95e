"""Numeric encodings of string IDs, for iterative jobs that shuffle the same IDs repeatedly."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.ordered import with_running_sums
from tillroll.plans.scratch import materialize
from tillroll.plans.skew import skew_join


@dataclass(frozen=True)
class HashEncoder:
    """A seeded 64-bit hash verified to be collision-free over `size` distinct IDs.

    Unlike dictionary encoding, it does not require a join.
    """

    seed: int
    size: int

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> HashEncoder:
        """Find a seed without collisions among the column's values, which must be distinct."""
        for seed in count():
            hash_count_expr = F.count_distinct(cls(seed, 0).of(column))
            row_count, hash_count = df.select(F.count("*"), hash_count_expr).first()
            if hash_count == row_count:
                return cls(seed, row_count)

    def of(self, column: Column | str) -> Column:
        """Return the hash code of each ID."""
        return F.xxhash64(F.lit(self.seed), column)


@dataclass(frozen=True)
class DictionaryEncoder:
    """A mapping from each `_id` to a surrogate key `_number`, preserving sort order and nulls."""

    entries: DataFrame
    codes: HashEncoder

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> DictionaryEncoder:
        """Assign a surrogate key to each distinct value. The column may contain duplicates."""
        ids = df.select(F.col(column).alias("_id")).distinct().orderBy("_id")
        surrogate_key = F.when(F.isnotnull("_id"), F.monotonically_increasing_id())
        entries = materialize(ids.withColumn("_number", surrogate_key))
        return cls(entries, HashEncoder.fit(entries, "_id"))

    def encode(
        self, df: DataFrame, column: str, probe: DataFrame | None = None
    ) -> DataFrame:
        """Map a column hashed with `codes` to surrogate keys, to avoid shuffling long IDs."""
        lookup = self.entries.select(self.codes.of("_id"), "_number")
        return _replace_from_lookup(df, column, lookup, df if probe is None else probe)

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Map columns of surrogate keys back to the original IDs."""
        decoded = df = materialize(df)
        for column in columns:
            decoded = _replace_from_lookup(
                decoded, column, self.entries.select("_number", "_id"), df
            )
        return decoded


def _replace_from_lookup(
    df: DataFrame, column: str, lookup: DataFrame, probe: DataFrame
) -> DataFrame:
    keyed, probe = (table.withColumnRenamed(column, "_old") for table in (df, probe))
    return skew_join(keyed, lookup.toDF("_old", column), ["_old"], probe=probe).select(
        df.columns
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive global row numbers starting at 1. `order_by` must have no ties."""
    return with_running_sums(df, order_by, {output_col: F.lit(1)}, by=None)
