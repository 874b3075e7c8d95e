"""Skew-resistant joins that keep partitions balanced when the data has hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.scratch import materialize
from tillroll.plans.skew import measure_table_size, skew_join
from tillroll.session import get_broadcast_threshold, get_shuffle_partitions

# Maximum Bloom filter size in 64-bit words. At 16 keys per word, the false positive rate is 1 in 7.
_SIEVE_WORDS, _KEYS_PER_WORD = 1 << 21, 16


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join against a flat lookup table with few rows per key.

    The table is eagerly materialized and measured. Up to `spark.tillroll.broadcastBytes` (16 MB) it
    is broadcast. Up to 33 million rows, a size-limited Bloom filter is broadcast instead, and only
    rows that pass it are shuffled. Beyond that, all rows are shuffled. Shuffle joins salt hot keys.
    Join key types must match.
    """
    table = materialize(table)
    row_count, size_bytes = measure_table_size(table)
    if size_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(F.broadcast(table), list(keys), how)
    if row_count > _SIEVE_WORDS * _KEYS_PER_WORD:
        return skew_join(df, table, keys, how)
    candidate_df, unmatched_df = _split_by_bloom_filter(
        df, table, keys, words=min(row_count // 2 + 1, _SIEVE_WORDS)
    )
    joined_df = skew_join(materialize(candidate_df), table, keys, how)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def with_group_minima(df: DataFrame, key: str, **values: Column) -> DataFrame:
    """Add the per-key minimum of each expression in `values` to every row. Keys must be non-null.

    A window function would sort all of a key's rows in one task. Instead, rows are salted by a hash
    of their content, and a key's minima are replicated only to the salt buckets that have its rows.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn(
        "_lane", F.pmod(F.xxhash64(*df.columns), F.lit(num_salts))
    )
    min_exprs = (F.min(value).alias(name) for name, value in values.items())
    minima = (
        salted_df.groupBy(key)
        .agg(*min_exprs, F.collect_set("_lane").alias("_lanes"))
        .select(key, *values, F.explode("_lanes").alias("_lane"))
    )
    return salted_df.join(minima, [key, "_lane"]).drop("_lane")


def _split_by_bloom_filter(
    df: DataFrame, table: DataFrame, keys: Sequence[str], words: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches. A key sets 3 bits of one word."""
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, F.lit(words))
    bits = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).cast("int"),
        )
        for shift in (46, 52, 58)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined_df = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.filter(might_match).select(*df.columns), joined_df.filter(
        ~might_match
    ).select(*df.columns)
