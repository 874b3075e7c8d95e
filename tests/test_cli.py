"""Tests that the CLI runs jobs against the given input and output locations."""

import shlex

import pytest

from tests.support import (
    event,
    event_doc,
    line_doc,
    make_payload_rows,
    order,
    order_doc,
    rows,
    write_shop,
)
from tillroll import cli
from tillroll.sources.jdbc import get_session_database

TOPICS = {"event": "event_messages", "order": "purchase_messages"}


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to a directory containing a small shop dataset."""
    order_payload = order_doc(TotalPrice=700.0, Products=[line_doc("a"), line_doc("b")])
    write_shop(
        tmp_path,
        purchases=[order("o1", "ab", "u"), order("o2", "aac", "v", total=99)],
        user_events=[event(1)],
        stored_event_counts=[("gone", "PageVisited", 5)],
        event_messages=make_payload_rows([event_doc("a", EventName="AddedBasket")]),
        purchase_messages=make_payload_rows([order_payload]),
        event_requests=make_payload_rows([event_doc(), {}]),
        purchase_requests=make_payload_rows([[order_payload], [None]]),
    )
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)]
    )


@pytest.fixture
def read(spark, tmp_path):
    return lambda path: spark.read.parquet(str(tmp_path / path))


def test_order_pipeline_from_requests_to_report(run, read):
    path_args = "--order-topic @t --output @a --checkpoint @b"
    run(f"publish-orders --requests @purchase_requests.parquet {path_args}")
    run("ingest-orders --order-topic @t --output @out --checkpoint @c --threshold 500")
    assert read("out/alerts").count() == 1
    run("bought-together --store @out/valid --pairs 1 --save @pairs")
    assert rows(read("pairs")) == [(1, "a", "b", 1, "a & b")]


@pytest.mark.parametrize(
    ("line", "row"),
    [
        (
            "sales-report --as-of 2025-06-01T15:30+03:00",
            ("top_recent_customers", "v", 99.0, None),
        ),
        ("dashboard", ("payment_types", "Paypal", 5, 100.0)),
        ("segments --k 2 --seed 1", ("v", 99.0, 1, 1)),
        ("export-product-sales --url {url} --connections 2", (1, "a", 3)),
        ("export-repeat-purchases --url {url} --jdbc-option batchsize=10", (1, "a", 2)),
    ],
)
def test_order_store_analytics_commands(spark, run, read, line, row):
    run(
        line.format(url=get_session_database(spark).url)
        + " --store @purchases.parquet --save @result"
    )
    assert row in rows(read("result"))


def test_end_to_end_flows(run, read):
    path_args = "--output @out --checkpoint @checkpoint --save @result"
    order_args = "--requests @purchase_requests.parquet --history @purchases.parquet"
    run(
        f"order-flow {order_args} --order-topic @orders {path_args.replace('@', '@o-')}"
    )
    assert rows(read("o-result")) == [("a", 4, 1), ("b", 2, 1), ("c", 1, 0)]
    run(
        f"event-flow --requests @event_requests.parquet --event-topic @events {path_args}"
    )
    assert rows(read("result")) == [("u", "PageVisited", 1)]


@pytest.mark.parametrize(
    ("line", "topics"),
    [
        ("follow-orders pair-counts", ["order"]),
        ("follow-orders distinct-orders", ["order"]),
        ("follow-product-sales --store @purchases.parquet", ["order"]),
        ("follow-segments --store @purchases.parquet", ["order"]),
        ("follow-activity", ["event"]),
        ("match-baskets", ["event", "order"]),
        ("watch-topics", ["event", "order"]),
    ],
)
def test_streaming_commands_produce_output(run, read, line, topics):
    topic_args = " ".join(
        f"--{topic}-topic @{TOPICS[topic]}.parquet" for topic in topics
    )
    run(f"{line} {topic_args} --output @out --checkpoint @checkpoint --save @result")
    assert read("result").count() > 0


def test_results_are_printed_unless_saved(run, capsys):
    run("query payment_type_counts --data @")
    assert "|Paypal      |2 " in capsys.readouterr().out
    run("compact-orders --store @purchases.parquet --output @compacted")
    assert "|2025-06-01|2 " in capsys.readouterr().out


def test_every_flag_without_value_defaults_to_two_minutes():
    command = "count-events --event-topic t --output o --checkpoint c --every"
    assert cli.build_parser().parse_args(command.split()).every.total_seconds() == 120


def test_shop_flow_then_purge_dormant(spark, run, read):
    topic_args = (
        "--event-topic @event_messages.parquet --order-topic @purchase_messages.parquet"
    )
    url = get_session_database(spark).url
    run(
        f"shop-flow {topic_args} --output @a --checkpoint @b --url '{url}' --save @landings"
    )
    assert rows(read("landings")) == [("a", 1, 1, 700.0, 0)]
    table_args = "--events @a/events/raw --store @purchases.parquet --counts @stored_event_counts.parquet"
    run(f"purge-dormant {table_args} --cutoff 2026-01-01 --output @purged --save @gone")
    assert rows(read("gone").select("user_id", "events_removed")) == [
        ("u", 1),
        ("v", 0),
    ]
