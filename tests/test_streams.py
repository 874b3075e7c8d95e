"""Check that streaming results are independent of batching, input order, restarts and replays."""

import random
from concurrent.futures import wait
from datetime import timedelta
from functools import partial
from itertools import combinations, count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    TABLE_SCHEMAS,
    append_table_rows,
    assert_rows_equal,
    parse_utc,
    event,
    event_doc,
    line_doc,
    make_payload_rows,
    order,
    order_doc,
    purchases,
    rows,
    run_checks_concurrently,
    settings,
    write_shop,
)
from tillroll.queries import events, live
from tillroll.queries.catalog import all_queries
from tillroll.queries.equivalents import build_equivalent_sql
from tillroll.sources import files, shop
from tillroll.streaming.activity import BasketToOrder
from tillroll.streaming.lanes import salted_stream_join, resolve_salt_buckets
from tillroll.streaming.orders import OrderIngest
from tillroll.streaming.sales import LivePairCounts

STREAMING_TABLES = (
    shop.EVENT_MESSAGES,
    shop.PURCHASE_MESSAGES,
    shop.EVENT_REQUESTS,
    shop.PURCHASE_REQUESTS,
)


class Crash(Exception):
    """A simulated job failure."""


def copy_shop_in_batches(source_dir, data_dir, num_batches):
    """Copy a shop dataset, appending topics and requests in shuffled batches. Yield after each."""
    tables = {
        name: pq.read_table(shop.table_path(source_dir, name)) for name in TABLE_SCHEMAS
    }
    for name in tables.keys() - STREAMING_TABLES:
        append_table_rows(data_dir, name, tables[name])
    for batch_index in range(num_batches):
        for name in STREAMING_TABLES:
            shuffled_indices = random.Random(name).sample(
                range(len(tables[name])), len(tables[name])
            )
            append_table_rows(
                data_dir,
                name,
                tables[name].take(shuffled_indices[batch_index::num_batches]),
            )
        yield batch_index


@pytest.fixture(scope="module")
def unlucky_folders():
    """Yield a mutable list of folders. Each write under one of them completes, then raises Crash."""
    crash_folders = []
    original_write = files.write_new_folder

    def write_and_maybe_crash(df, path):
        original_write(df, path)
        if path.startswith(tuple(crash_folders)):
            raise Crash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "write_new_folder", write_and_maybe_crash)
        yield crash_folders


def run_with_retries(run):
    """Call `run` until it succeeds, retrying only on simulated failures."""
    for attempt in count():
        assert attempt < 20, "the job keeps writing the same batch"
        try:
            return run()
        except (Crash, StreamingQueryException) as error:
            assert isinstance(error, Crash) or "Crash" in str(error)


@pytest.fixture(scope="module")
def troubled_results(request, spark, odd_shop, tmp_path_factory, unlucky_folders):
    """Return the results of three incremental runs, the second crashing after every write."""
    root = tmp_path_factory.mktemp("troubled")

    def run_with_crashes(name):
        data_dir = str(root / name / "data")
        output = str(root / name / "output")
        job = partial(all_queries()[name], spark, data_dir, output)
        batches = copy_shop_in_batches(odd_shop, data_dir, 3)
        next(batches)
        job()
        next(batches)
        unlucky_folders.append(output)
        run_with_retries(job)
        unlucky_folders.remove(output)
        next(batches)
        return job()

    return run_checks_concurrently(request, run_with_crashes)


def ingest(spark, job, data_dir, checkpoint):
    job.start(
        shop.order_topic(str(data_dir)).stream(spark), str(checkpoint)
    ).awaitTermination()


def test_order_ingest_writes_exactly_once_despite_crashes(
    spark, tmp_path, unlucky_folders
):
    high_value = order_doc(TotalPrice=10618.65)
    zero_total = order_doc(TotalPrice=0)
    payloads = [
        high_value,
        high_value,
        order_doc(TotalPrice=10000),
        zero_total,
        zero_total,
        "not json",
        '{"OrderId":',
    ]
    write_shop(tmp_path, purchase_messages=make_payload_rows(payloads))
    job = OrderIngest(str(tmp_path / "out"), keep_payloads=True)
    unlucky_folders.append(str(tmp_path))
    run_with_retries(lambda: ingest(spark, job, tmp_path, tmp_path / "checkpoint"))

    assert rows(job.batch_counts.read(spark).drop("batch_tag")) == [(7, 3, 2, 2)]
    row_counts = [
        table.read(spark).count() for table in (job.valid, job.invalid, job.rejected)
    ]
    assert row_counts == [3, 2, 4]
    alert_text = (
        "🚨 Büyük Alışveriş Uyarısı!\nKullanıcı: u\nSipariş ID: o\nTutar: 10618.65 TL"
    )
    assert rows(job.alerts.read(spark).select("msg_offset", "message")) == [
        (1, alert_text),
        (2, alert_text),
    ]
    assert (
        pq.read_table(job.valid.path)["products"].to_pylist()[0][0]["product_id"] == "p"
    )


def test_order_ingest_writes_nothing_for_an_empty_batch(spark, tmp_path):
    write_shop(tmp_path)
    ingest(spark, OrderIngest(str(tmp_path / "out")), tmp_path, tmp_path / "checkpoint")
    assert not (tmp_path / "out").exists()


def test_batch_ids_do_not_collide_across_checkpoints(spark, tmp_path):
    job = OrderIngest(str(tmp_path / "out"))
    for name in ("first", "second"):
        write_shop(
            tmp_path / name,
            purchase_messages=make_payload_rows([order_doc(OrderId=name)]),
        )
        ingest(spark, job, tmp_path / name, tmp_path / f"{name}-checkpoint")
    assert rows(job.valid.read(spark).select("order_id")) == [("first",), ("second",)]


def test_uses_rocksdb_state_store_and_preserves_session_conf(spark, odd_shop, tmp_path):
    original_conf = spark.conf.getAll
    live.stream_hourly_revenue(spark, odd_shop, str(tmp_path))
    assert list(tmp_path.glob("checkpoint/state/**/*.changelog"))
    assert spark.conf.getAll == original_conf


def test_late_event_merges_two_sessions(spark, tmp_path):
    def make_event_rows(*times):
        return make_payload_rows(
            [event_doc(TimeStamp=f"2025-06-01T{time}:00") for time in times]
        )

    data_dir = write_shop(
        tmp_path / "data", event_messages=make_event_rows("10:00", "11:00")
    )
    output = str(tmp_path / "out")
    assert live.stream_activity_sessions(spark, data_dir, output).count() == 2
    append_table_rows(data_dir, shop.EVENT_MESSAGES, make_event_rows("10:30"))
    merged_session = (
        "u",
        parse_utc("2025-06-01 10:00"),
        parse_utc("2025-06-01 11:00"),
        3,
        0,
    )
    assert rows(live.stream_activity_sessions(spark, data_dir, output)) == [
        merged_session
    ]


def test_adding_product_to_order_writes_only_new_pairs(spark, tmp_path):
    def make_order_rows(products):
        return make_payload_rows(
            [order_doc(Products=[line_doc(product) for product in products])]
        )

    data_dir = write_shop(tmp_path / "data", purchase_messages=make_order_rows("ab"))
    output = str(tmp_path / "out")
    live.stream_pair_counts(spark, data_dir, output)
    append_table_rows(data_dir, shop.PURCHASE_MESSAGES, make_order_rows("bc"))
    counts_df = live.stream_pair_counts(spark, data_dir, output)
    assert rows(counts_df) == [("a", "b", 1), ("a", "c", 1), ("b", "c", 1)]
    append_table_rows(data_dir, shop.PURCHASE_MESSAGES, make_order_rows("cab"))
    live.stream_pair_counts(spark, data_dir, output)
    versions = sorted(Path(output, "table").glob("version=*"))
    assert [len(pq.read_table(version)) for version in versions] == [1, 2]


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("event_ingest_and_count", "out/counts"),
        ("stream_pair_counts", "out/table"),
        ("stream_product_sales", "out/table"),
        ("stream_segment_scoring", "out/table"),
    ],
)
def test_incremental_batch_does_not_read_history_or_output_table(
    spark, odd_shop, tmp_path, name, unread
):
    job = partial(
        all_queries()[name], spark, str(tmp_path / "data"), str(tmp_path / "out")
    )
    batches = copy_shop_in_batches(odd_shop, tmp_path / "data", 2)
    next(batches)
    initial_rows = rows(job())
    next(batches)
    folders = unread, "out/raw", "data/purchases.parquet", "data/user_events.parquet"
    backups = {
        f: f.read_bytes()
        for folder in folders
        for f in (tmp_path / folder).rglob("part-*")
    }
    # Corrupt these files so that any attempt to read them fails.
    for file in backups:
        file.write_bytes(b"not Parquet")
    job()
    for file, content in backups.items():
        file.write_bytes(content)
    assert rows(job()) != initial_rows


def test_salted_join_spreads_skew_on_either_side(spark):
    skewed_df = spark.range(4000).selectExpr("0 AS key", "id AS many")
    single_row_df = spark.range(1).selectExpr("0 AS key", "id AS one")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, {**shuffle_join_conf, "spark.sql.shuffle.partitions": "64"}):
        for left_df, right_df in (skewed_df, single_row_df), (single_row_df, skewed_df):
            joined_df = salted_stream_join(
                left_df, right_df, ["key"], (left_df.columns[1], right_df.columns[1]), 4
            )
            partition_sizes = [
                size
                for _, size in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
            assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1200


def test_salt_bucket_count_is_persisted_from_first_run(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert resolve_salt_buckets(spark, str(tmp_path)) == 13
    assert resolve_salt_buckets(spark, str(tmp_path)) == 13


def count_join_state_rows(query):
    """Return the join's state row count at termination. Each row was shuffled to the join."""
    query.awaitTermination()
    operators = query.lastProgress.stateOperators
    (join_state,) = (
        state for state in operators if state.operatorName == "symmetricHashJoin"
    )
    return join_state.numRowsTotal


def test_pair_join_replicates_products_to_half_of_salt_grid(spark, tmp_path):
    products = sorted(map(str, range(30)))
    order_rows = make_payload_rows(
        [order_doc(Products=[line_doc(product) for product in products])]
    )
    stream = shop.order_topic(
        write_shop(tmp_path / "data", purchase_messages=order_rows)
    ).stream(spark)
    job = LivePairCounts(str(tmp_path / "out"))
    checkpoint = str(tmp_path / "checkpoint")
    salt_buckets = resolve_salt_buckets(spark, checkpoint, 4)
    assert count_join_state_rows(job.start(stream, checkpoint)) == len(products) * (
        salt_buckets + 1
    )
    assert_rows_equal(
        job.read(spark), [(a, b, 1) for a, b in combinations(products, 2)]
    )


def test_mirrored_join_spreads_hot_key_across_partitions(spark):
    join_inputs = (
        spark.range(400).selectExpr("0 AS key", f"id AS {name}") for name in "ab"
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, {**shuffle_join_conf, "spark.sql.shuffle.partitions": "64"}):
        joined_df = salted_stream_join(
            *join_inputs, ["key"], ("a", "b"), 4, mirrored=True
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 400 * 399 // 2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_stream_pair_counts_handles_malformed_and_duplicate_messages(spark, tmp_path):
    def make_order_payload(order_id, *products):
        return order_doc(OrderId=order_id, Products=[None, *map(line_doc, products)])

    # The last two payloads are deliberately malformed test data.
    payloads = [
        *[make_order_payload("", "a", "a", None, "", "A")] * 2,
        make_order_payload("", "é"),
        make_order_payload("o", "A", "a"),
        make_order_payload(None, "a", "b"),
        make_order_payload("alone", "a"),
        order_doc(Products=[]),
        order_doc(Products=None),
        None,
        '{"OrderId":',
    ]
    data_dir = write_shop(tmp_path, purchase_messages=make_payload_rows(payloads))
    expected = {**dict.fromkeys(combinations(["", "A", "a", "é"], 2), 1), ("A", "a"): 2}
    counts_df = live.stream_pair_counts(spark, data_dir)
    assert_rows_equal(
        counts_df, [(*pair, basket_count) for pair, basket_count in expected.items()]
    )


def basket_event_doc(time, product="p", **overrides):
    return event_doc(product, EventName="AddedBasket", TimeStamp=time, **overrides)


def test_most_basket_additions_are_buffered_in_one_time_bucket(spark, tmp_path):
    basket_events = [
        basket_event_doc(f"2025-06-01T{hour:02d}:30:00") for hour in range(24)
    ]
    data_dir = write_shop(
        tmp_path / "data", event_messages=make_payload_rows(basket_events)
    )
    streams = (
        topic(data_dir).stream(spark) for topic in (shop.event_topic, shop.order_topic)
    )
    job = BasketToOrder(str(tmp_path / "out"), lanes=2)
    state_row_count = count_join_state_rows(
        job.start(*streams, str(tmp_path / "checkpoint"))
    )
    assert 1 <= state_row_count / len(basket_events) / job.lanes <= 1.25


def test_basket_join_handles_time_bucket_boundaries_and_malformed_messages(
    spark, tmp_path
):
    # Every full hour around the epoch, and a microsecond to either side of it.
    times = [
        parse_utc("1970-01-01 00:00") + timedelta(hours=hour, microseconds=offset_us)
        for hour in range(-5, 6)
        for offset_us in (-1, 0, 1)
    ]
    times.append(times[0])
    iso_times = [time.isoformat() for time in times]
    line_items = [line_doc(), line_doc(), line_doc(None), None]
    basket_events = [
        basket_event_doc(timestamp) for timestamp in [*iso_times, None, "soon"]
    ]
    basket_events += [
        basket_event_doc(iso_times[0], None),
        basket_event_doc(iso_times[0], SessionId=None),
        None,
    ]
    orders = [
        order_doc(TimeStamp=timestamp, Products=line_items)
        for timestamp in [*iso_times, None, "soon"]
    ]
    orders += [{**orders[0], "SessionId": None}, {**orders[0], "Products": []}, None]
    data_dir = write_shop(
        tmp_path,
        event_messages=make_payload_rows(basket_events),
        purchase_messages=make_payload_rows(orders),
    )
    expected = [
        (
            event_offset,
            order_offset,
            "o",
            "p",
            (order_time - event_time).total_seconds(),
        )
        for event_offset, event_time in enumerate(times, 1)
        for order_offset, order_time in enumerate(times, 1)
        if event_time <= order_time <= event_time + timedelta(hours=1)
    ]
    assert_rows_equal(live.stream_basket_to_order(spark, data_dir), expected)


def test_existing_checkpoint_keeps_window_sized_time_buckets(
    spark, tmp_path, monkeypatch
):
    event_rows = make_payload_rows([basket_event_doc("2025-06-01T11:30:00")])
    data_dir = write_shop(tmp_path / "data", event_messages=event_rows)
    output = str(tmp_path / "out")
    with monkeypatch.context() as patch:
        patch.setattr(BasketToOrder, "_slot_length", lambda job, *_: job.within)
        live.stream_basket_to_order(spark, data_dir, output)
    append_table_rows(
        data_dir, shop.PURCHASE_MESSAGES, make_payload_rows([order_doc()])
    )
    assert rows(live.stream_basket_to_order(spark, data_dir, output)) == [
        (1, 1, "o", "p", 1800.0)
    ]
