"""Check hand-computed results for twelve synthetic order messages, two of them malformed."""

from datetime import UTC, datetime, timedelta

import pytest

from tests.support import (
    NOON,
    assert_rows_equal,
    parse_utc,
    event,
    make_df,
    line_doc,
    messages,
    order,
    order_doc,
    purchases,
    rows,
    stored_events,
)
from tillroll import schemas
from tillroll.jobs import upkeep
from tillroll.operators import baskets, customers, decoding, quality, sales
from tillroll.plans.scratch import checkpoint


def make_order_message(order_id, user_id, time, total_price, payment_type, *line_items):
    return order_doc(
        OrderId=order_id,
        UserId=user_id,
        TimeStamp=f"2025-06-01T{time}",
        TotalPrice=total_price,
        PaymentType=payment_type,
        Products=[
            line_doc(product_id, ItemCount=count, ItemPrice=price)
            for product_id, count, price in line_items
        ],
    )


@pytest.fixture(scope="module")
def parsed(spark):
    high_value_items = ("p1", 1, 4000), ("p1", 1, 4000), ("p2", 1, 2000.01)
    messages_df = messages(
        spark,
        make_order_message(
            "o1", "u1", "11:00:00", 700, "CreditCard", ("p1", 2, 200), ("p2", 1, 300)
        ),
        make_order_message(
            "o2", "u1", "12:00:00", 10000, "Paypal", ("p2", 5, 1000), ("p3", 5, 1000)
        ),
        make_order_message(
            "o3", "u2", "10:59:59", 10000.01, "CreditCard", *high_value_items
        ),
        *[
            make_order_message(
                "o4", "u3", "12:00:01", 200, "CashOnDelivery", ("p3", 1, 200)
            )
        ]
        * 2,
        make_order_message("o5", "", "junk", 50, None),
        make_order_message("o6", None, "12:00:00", 20000, None),
        *[make_order_message("o7", "u4", "12:00:00", 0, None)] * 2,
        make_order_message("o8", "u4", "12:00:00", -5, None),
        "not json",
        '{"OrderId":',
    )
    return checkpoint(decoding.parse_purchases(messages_df))


@pytest.fixture
def valid(parsed):
    return quality.valid_purchases(parsed)


def collect_order_ids(orders_df):
    return [order_id for (order_id,) in rows(orders_df.select("order_id"))]


def test_splits_valid_and_invalid_orders(parsed, valid):
    assert collect_order_ids(valid) == ["o1", "o2", "o3", "o4", "o4", "o5"]
    assert collect_order_ids(quality.invalid_purchases(parsed)) == [
        "o6",
        "o7",
        "o8",
        None,
    ]
    assert quality.invalid_purchases(parsed, distinct=False).count() == 6
    assert rows(quality.batch_quality_counts(parsed)) == [(12, 6, 4, 1)]


def test_alerts_only_on_valid_orders_strictly_above_threshold(parsed):
    alerts_df = quality.high_value_alerts(parsed, template="%s placed %s for %.2f")
    assert rows(alerts_df.select("message")) == [("u2 placed o3 for 10000.01",)]


def test_totals_match_line_items_except_for_empty_order(valid):
    assert rows(quality.order_totals(valid).filter("NOT matches")) == [
        ("o5", 50.0, 0.0, False)
    ]


def test_last_hour_window_bounds_are_inclusive(valid):
    assert collect_order_ids(sales.recent_orders(valid, NOON)) == ["o1", "o2"]
    assert rows(sales.top_recent_customers(valid, NOON)) == [(1, "u1", 10700.0)]
    assert rows(sales.top_customers_by_largest_order(valid, NOON)) == [
        (1, "u1", 10000.0)
    ]
    time_range = parse_utc("2025-06-01 10:59:59"), parse_utc("2025-06-01 12:00:01")
    assert rows(sales.purchase_time_range(valid)) == [time_range]


def test_report_time_defaults_to_now(spark):
    now = datetime.now(UTC)
    orders = [order(str(m), time=now + timedelta(minutes=m)) for m in (-90, -30, 30)]
    assert collect_order_ids(sales.recent_orders(purchases(spark, *orders))) == ["-30"]


def test_units_sold_and_repeat_purchases(valid):
    assert rows(sales.top_products(valid)) == [(1, "p2", 7), (2, "p3", 7), (3, "p1", 4)]
    assert rows(sales.top_repeat_products(valid)) == [
        (1, "p3", 7),
        (2, "p2", 6),
        (3, "p1", 4),
    ]
    assert rows(sales.multi_repeat_customers(valid)) == [("u1", 3)]


def test_payment_types_by_order_and_by_line(valid):
    by_order = {"CashOnDelivery": 2, "CreditCard": 2, "Paypal": 1, None: 1}
    assert dict(rows(sales.payment_type_counts(valid))) == by_order
    by_line = [
        ("CashOnDelivery", 2, 22.2),
        ("CreditCard", 5, 55.6),
        ("Paypal", 2, 22.2),
    ]
    assert rows(sales.payment_type_share(valid)) == by_line


def test_payment_share_rounds_half_up_to_one_decimal(spark):
    orders_df = purchases(
        spark, order("1", "p" * 23, payment="a"), order("2", "p" * 1977)
    )
    assert rows(sales.payment_type_share(orders_df)) == [
        ("Paypal", 1977, 98.9),
        ("a", 23, 1.2),
    ]


def test_pair_counts_and_customer_features(valid):
    assert rows(baskets.product_pair_counts(valid)) == [
        ("p1", "p2", 2),
        ("p2", "p3", 1),
    ]
    expected_features = [
        ("", 50.0, 1),
        ("u1", 10700.0, 2),
        ("u2", 10000.01, 1),
        ("u3", 400.0, 2),
    ]
    assert_rows_equal(customers.customer_features(valid), expected_features)


def test_order_merge_is_idempotent(spark, tmp_path):
    stored_df = purchases(
        spark, order("same", "a"), order("raised", "a"), order("untouched", "a")
    )
    messages_df = messages(
        spark,
        order_doc(OrderId="same"),
        order_doc(OrderId="raised", TotalPrice=11),
        order_doc(OrderId="new"),
        order_doc(OrderId="untouched", TotalPrice=99, TimeStamp="junk"),
    )
    first_run_df = upkeep.merge_order_store(stored_df, messages_df, str(tmp_path))
    assert rows(first_run_df.select("order_id", "products.product_id", "action")) == [
        ("new", ["p"], "inserted"),
        ("raised", ["p"], "updated"),
        ("same", ["a"], "kept"),
        ("untouched", ["a"], "kept"),
    ]
    second_run_df = upkeep.merge_order_store(first_run_df, messages_df, str(tmp_path))
    assert rows(second_run_df) == [(*row[:-1], "kept") for row in rows(first_run_df)]


def test_event_count_upsert_is_idempotent(spark, tmp_path):
    events_df = stored_events(spark, event(1), event(2), event(3, user=None))
    stale_counts_df = make_df(
        spark, [("u", "PageVisited", 9), ("v", None, 4)], schemas.EVENT_COUNT_SCHEMA
    )
    first_run_df = upkeep.recount_events(events_df, stale_counts_df, str(tmp_path))
    second_run_df = upkeep.recount_events(events_df, first_run_df, str(tmp_path))
    expected_counts = [
        ("u", "PageVisited", 2),
        ("v", None, 4),
        (None, "PageVisited", 1),
    ]
    assert (
        [row[:3] for row in rows(first_run_df)]
        == [row[:3] for row in rows(second_run_df)]
        == expected_counts
    )
    assert [row[4] for row in rows(first_run_df)] == ["updated", "kept", "inserted"]
    assert [row[4] for row in rows(second_run_df)] == ["unchanged", "kept", "unchanged"]


def test_deduplication_keeps_first_event_unchanged(spark, tmp_path):
    null_struct_event = (*event(5)[:-1], None)
    null_fields_event = (*event(7)[:-1], (None, None, None))
    events_df = stored_events(
        spark, null_fields_event, null_struct_event, event(9), event(8)
    )
    deduplicated_df = upkeep.deduplicate_event_store(
        events_df, str(tmp_path / "events")
    )
    assert rows(deduplicated_df) == [(*null_struct_event, 2), (*event(8), 2)]
