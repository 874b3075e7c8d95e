"""Tests that shards are complete, balanced, well shuffled and deterministic."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_docs_df, with_conflicting_columns
from tests.support import assert_rows_equal
from tillroll.llm import queries, sharding
from tillroll.llm.sharding import fisher_yates, shuffle_into_shards, write_shards


def assert_balanced_and_contiguous(sharded_df, num_shards, expected_count):
    positions = [tuple(row) for row in sharded_df.select("shard", "slot").collect()]
    shard_sizes = [
        sum(shard == shard_id for shard, _ in positions)
        for shard_id in range(num_shards)
    ]
    assert len(positions) == expected_count and max(shard_sizes) - min(shard_sizes) <= 1
    assert sorted(positions) == [
        (s, slot) for s in range(num_shards) for slot in range(shard_sizes[s])
    ]


def make_sequential_docs(spark, count):
    return spark.range(count).selectExpr("id AS doc_id", "repeat('x', id % 50) AS text")


def test_fisher_yates_matches_reference_implementation(spark):
    sizes_df = spark.range(1, 40).selectExpr("int(id) AS n")
    swaps_col = F.expr(
        "transform(sequence(0, n - 1), last -> pmod(xxhash64(7, last), last + 1))"
    )
    for length, actual, swaps in sizes_df.select(
        "n", fisher_yates(sizes_df.n, F.lit(7)), swaps_col
    ).collect():
        expected = list(range(length))
        for i in reversed(range(length)):
            expected[i], expected[swaps[i]] = expected[swaps[i]], expected[i]
        assert actual == expected


def test_permutations_are_uniformly_distributed(spark):
    permutations_df = spark.range(12_000).select(fisher_yates(F.lit(4), F.col("id")))
    counts = Counter(tuple(permutation) for (permutation,) in permutations_df.collect())
    assert (
        len(counts) == 24
        and sum((count - 500) ** 2 / 500 for count in counts.values()) < 50
    )


def test_shuffle_order_depends_on_seed_but_not_partitioning(spark):
    def get_shuffled_ids(df, seed):
        sharded_df = shuffle_into_shards(df, 7, seed, bucket_bytes=5000)
        return [row.doc_id for row in sharded_df.orderBy("shard", "slot").collect()]

    docs_df = make_sequential_docs(spark, 3000)
    baseline = get_shuffled_ids(docs_df, 1)
    assert (
        sorted(baseline) == list(range(3000))
        and abs(np.corrcoef(baseline, range(3000))[0, 1]) < 0.06
    )
    assert (
        get_shuffled_ids(docs_df.repartition(5), 1)
        == baseline
        != get_shuffled_ids(docs_df, 2)
    )


@pytest.mark.parametrize("shards", [1, 4, 12])
def test_assigns_slot_to_every_edge_case_row(spark, shards):
    input_rows = [
        (None, None),
        (None, ""),
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "long " * 10**6),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, input_rows), "shard", "bucket", "draw", "position"
    )
    sharded_df = shuffle_into_shards(docs_df, shards)
    assert_balanced_and_contiguous(sharded_df, shards, 6)
    assert_rows_equal(
        sharded_df.select("doc_id", "text", "bucket"),
        [(*row, "bucket") for row in input_rows],
    )


def test_duplicate_rows_do_not_skew_buckets(spark, monkeypatch):
    duplicates_df = spark.range(40_000).selectExpr("if(id % 2 = 0, 1, NULL)", "'same'")
    max_bucket_sizes = []
    original_shuffle = sharding._shuffle_buckets

    def shuffle_spy(bucketed_df, bucket_sizes_df, *args):
        max_bucket_sizes.append(bucket_sizes_df.select(F.max("length")).first()[0])
        return original_shuffle(bucketed_df, bucket_sizes_df, *args)

    monkeypatch.setattr(sharding, "_shuffle_buckets", shuffle_spy)
    sharded_df = shuffle_into_shards(
        with_conflicting_columns(
            make_sequential_docs(spark, 2000).union(duplicates_df)
        ),
        10,
    )
    assert_balanced_and_contiguous(sharded_df, 10, 42_000)
    assert max_bucket_sizes[0] < 4600


@pytest.mark.parametrize("tasks", [2, 7])
def test_files_hold_consecutive_slots_in_order(spark, tmp_path, monkeypatch, tasks):
    monkeypatch.setattr(sharding, "_MAX_TASKS", tasks)
    written_df = write_shards(
        make_sequential_docs(spark, 1000), str(tmp_path / "out"), 3, bucket_bytes=4000
    )
    assert_balanced_and_contiguous(written_df, 3, 1000)
    files = list(tmp_path.glob("out/shard=*/*.parquet"))
    assert tasks <= len(files) <= tasks + 2
    for file in files:
        assert set(np.diff(pq.ParquetFile(file).read()["slot"])) <= {1}


def test_sharding_preserves_all_sample_documents(spark, sample):
    sharded_df = queries.shuffled_shards(spark, sample)
    docs = (
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_balanced_and_contiguous(sharded_df, 40, len(docs))
    encoded_docs = [(doc_id, text.encode()) for doc_id, text in docs]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded_docs
    ]
    assert_rows_equal(sharded_df.drop("shard", "slot"), expected)
