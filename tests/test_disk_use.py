"""Tests that redundant input does not inflate the graph analyses' shuffle and scratch files."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from pathlib import Path
from threading import Event
from urllib.parse import urlparse

import pytest

from tests.support import assert_rows_equal, rows, stored_events
from tillroll.models.embeddings import product_embeddings
from tillroll.plans import similarity
from tillroll.plans.communities import louvain
from tillroll.plans.scratch import get_scratch_root


@contextmanager
def writing_under(spark, megabytes):
    """Assert that the block writes shuffle or scratch files totalling less than `megabytes`."""
    directories = (
        spark.conf.get("spark.local.dir"),
        urlparse(get_scratch_root(spark)).path,
    )
    file_sizes, done = {}, Event()

    def iter_file_sizes():
        for root in directories:
            for parent, _, names in os.walk(root):
                for name in names:
                    if name.endswith((".data", ".parquet")) or name.startswith("part-"):
                        with suppress(FileNotFoundError):
                            path = Path(parent, name)
                            yield name if "." in name else path, path.stat().st_size

    # Spark deletes files that are no longer needed, so record their sizes while the block runs.
    def poll_file_sizes():
        while not done.wait(0.1):
            file_sizes.update(iter_file_sizes())
        file_sizes.update(iter_file_sizes())

    existing_files = dict(iter_file_sizes())
    with ThreadPoolExecutor() as pool:
        poll_future = pool.submit(poll_file_sizes)
        try:
            yield
        finally:
            done.set()
    poll_future.result()
    bytes_written = sum(
        size for file, size in file_sizes.items() if file not in existing_files
    )
    assert 0 < bytes_written / 1e6 < megabytes


def test_louvain_does_not_reshuffle_all_baskets_each_iteration(spark):
    # Each basket contains five products from one of four clusters of ten.
    node = "explode(transform(sequence(0, 4), n -> id % 4 * 10 + (id DIV 4 + n) % 10)) AS node"
    members = spark.range(100_000).selectExpr("xxhash64(id) AS set_id", node)
    with writing_under(spark, megabytes=30):
        actual = rows(louvain(members).select("node", "community"))
    assert len(actual) == 40 and len({community for _, community in actual}) == 4
    assert all(node // 10 == community // 10 for node, community in actual)


def test_vectors_are_not_shuffled_for_small_contexts(spark):
    line_expr = "named_struct('product_id', string(pmod(xxhash64(id, n), 100)))"
    orders = spark.range(100_000).selectExpr(
        "string(id) AS order_id",
        f"transform(sequence(1, 3), n -> {line_expr}) AS products",
    )
    with writing_under(spark, megabytes=20):
        actual = rows(product_embeddings(stored_events(spark), orders))
    assert [sum(x * x for x in vector) for *_, vector in actual] == pytest.approx(
        [1] * 100
    )


def test_long_ids_are_not_shuffled_with_every_membership(spark):
    def long_id_expr(id_expr):
        return f"concat(sha2(string({id_expr}), 512), sha2(string({id_expr}), 384))"

    # Sets come in identical pairs, with members sampled from 1,000 values.
    samples = spark.range(1000).selectExpr("id", "explode(sequence(1, 40)) AS n")
    member_expr = long_id_expr("pmod(xxhash64(id DIV 2, n), 1000)")
    members = samples.selectExpr(
        f"{long_id_expr('id')} AS set_id", f"{member_expr} AS member"
    )
    expected = rows(
        spark.range(1000).selectExpr(long_id_expr("id"), long_id_expr("id ^ 1"), "1D")
    )
    with writing_under(spark, megabytes=25):
        actual = similarity.find_most_similar(members, 0.4, 3)
        assert_rows_equal(actual.select("a", "b", "similarity"), expected)
