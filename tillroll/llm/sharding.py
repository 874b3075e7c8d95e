"""Shuffle a corpus into shards in two passes, using only built-in Spark functions.

The first pass partitions rows by a seeded hash into buckets that fit in a task's memory. The second
applies a Fisher-Yates shuffle to each bucket. Concatenated, the buckets form a uniformly random
permutation of the corpus, which is split into shards of equal row count. Rows cross the network once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.ordered import with_running_sums
from tillroll.plans.scratch import materialize

# A swap takes O(sqrt(n)) time in a bucket of n rows, so also limit the row count per bucket, which
# matters when rows are very short.
_BUCKET_ROWS = 16_384
# Roughly the most tasks Spark can handle in a shuffle. Beyond this, a task takes several buckets.
_MAX_TASKS = 100_000

# Rows are compared by their JSON, which truncates timestamps to milliseconds by default.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Assign each row a zero-based `shard` and a zero-based, contiguous `slot` within it.

    Shard row counts differ by at most one. The order depends only on the rows and the arguments,
    not on the cluster or the input partitioning. Every row gets a unique position, even if its
    `doc_id` or `text` is null, duplicated or very long. Existing `shard` and `slot` columns are
    replaced; all others pass through. Empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    docs = docs.drop("shard", "slot")
    num_rows, total_bytes = docs.select(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    buckets = max(
        shards,
        math.ceil(max((total_bytes or 0) / bucket_bytes, num_rows / _BUCKET_ROWS)),
    )

    hashed_df = docs.select(
        F.struct("*").alias("row"), F.xxhash64(F.lit(seed), "doc_id").alias("draw")
    )
    bucketed_df, bucket_sizes = _assign_buckets(hashed_df, buckets)
    if not bucket_sizes.filter(
        F.col("length") > 2 * num_rows / buckets + 100
    ).isEmpty():
        bucketed_df, bucket_sizes = _assign_buckets(
            _with_content_based_draws(hashed_df, seed), buckets
        )

    position = F.col("position")
    shard = F.call_function("div", position * shards, F.lit(max(num_rows, 1)))
    slot = position - F.call_function(
        "div", shard * num_rows + shards - 1, F.lit(shards)
    )
    shuffled_df = _shuffle_buckets(bucketed_df, bucket_sizes, buckets, seed)
    return shuffled_df.select(
        "row.*", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(
    docs: DataFrame, path: str, shards: int, seed: int = 0, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Write the output of `shuffle_into_shards` as Parquet to a new directory and read it back.

    Each shard is a `shard=N` partition, and each of its files contains consecutive slots in order.
    """
    sharded_df = shuffle_into_shards(docs, shards, seed, bucket_bytes)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def fisher_yates(length: Column, seed: Column) -> Column:
    """Return a seeded Fisher-Yates permutation of 0 to `length` - 1. `length` must be at least 1.

    Spark arrays are immutable, so the permutation is stored as a square matrix of short arrays, and
    a swap copies only the two rows that it modifies.
    """
    width = F.ceil(F.sqrt(length)).cast("int")
    initial_matrix = F.transform(
        F.sequence(F.lit(0), width - 1),
        lambda row: F.sequence(row * width, (row + 1) * width - 1),
    )

    def replace_at(items: Column, index: Column, item: Column) -> Column:
        return F.concat(
            F.slice(items, 1, index), F.array(item), F.slice(items, index + 2, width)
        )

    def get_item(matrix: Column, index: Column) -> Column:
        return matrix[(index / width).cast("int")][index % width]

    def set_item(matrix: Column, index: Column, value: Column) -> Column:
        row = (index / width).cast("int")
        return replace_at(matrix, row, replace_at(matrix[row], index % width, value))

    def swap(matrix: Column, i: Column) -> Column:
        j = F.pmod(F.xxhash64(seed, i), i + 1).cast("int")
        return set_item(
            set_item(matrix, i, get_item(matrix, j)), j, get_item(matrix, i)
        )

    shuffled = F.aggregate(F.sequence(length - 1, F.lit(0)), initial_matrix, swap)
    return F.slice(F.flatten(shuffled), 1, length)


def _assign_buckets(df: DataFrame, buckets: int) -> tuple[DataFrame, DataFrame]:
    bucketed_df = df.withColumn("bucket", F.pmod("draw", F.lit(buckets)).cast("int"))
    return bucketed_df, materialize(
        bucketed_df.groupBy("bucket").agg(F.count("*").alias("length"))
    )


def _with_content_based_draws(df: DataFrame, seed: int) -> DataFrame:
    """Rehash `draw` from row content and copy number to avoid skew when many rows share an id."""
    counts_df = df.groupBy(
        F.sha2(F.to_json("row", _MICROSECOND_TIMESTAMP_OPTIONS), 256).alias("content")
    ).agg(F.first("row").alias("row"), F.count("*").alias("copies"))
    batches_df = counts_df.withColumn(
        "lot", F.expr(f"explode(sequence(0, copies - 1, {_BUCKET_ROWS}))")
    )
    copy_index = F.expr(
        f"explode(sequence(lot, least(lot + {_BUCKET_ROWS}, copies) - 1))"
    )
    numbered_df = batches_df.repartition("content", "lot").withColumn(
        "copy", copy_index
    )
    return numbered_df.select(
        "row", F.xxhash64(F.lit(seed), "content", "copy").alias("draw")
    )


def _shuffle_buckets(
    scattered: DataFrame, lengths: DataFrame, buckets: int, seed: int
) -> DataFrame:
    """Return each `row` with its global `position`. A task's buckets get adjacent ranges."""
    num_tasks = min(buckets, _MAX_TASKS)
    permutation = fisher_yates(
        F.col("length").cast("int"), F.xxhash64(F.lit(seed), "bucket")
    )
    permutations_df = (
        with_running_sums(
            lengths,
            [F.col("bucket") % num_tasks, "bucket"],
            {"end": F.col("length")},
            None,
        )
        .repartitionById(num_tasks, "bucket")
        .select(
            "bucket",
            (F.col("end") - F.col("length")).alias("start"),
            permutation.alias("deck"),
        )
    )
    bucket_window = Window.partitionBy("bucket").orderBy("draw", F.xxhash64("row.text"))
    ranked_df = scattered.repartitionById(num_tasks, "bucket").withColumn(
        "arrival", F.row_number().over(bucket_window)
    )
    position = F.col("start") + F.element_at("deck", F.col("arrival"))
    return ranked_df.join(permutations_df.hint("merge"), "bucket").select(
        "row", position.alias("position")
    )
