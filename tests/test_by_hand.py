"""Small cases whose results were worked out by hand."""

import math

from tests.support import (
    assert_rows_equal,
    parse_utc,
    event,
    event_doc,
    make_df,
    messages,
    order,
    order_doc,
    purchases,
    rows,
    stored_events,
)
from tillroll import schemas
from tillroll.jobs import retention
from tillroll.operators import baskets, customers, decoding, networks, prices, versions
from tillroll.sources import shop


def june_timestamp(day, time="12:00"):
    return parse_utc(f"2025-06-{day:02d} {time}")


def test_rfm_scores_count_the_strictly_worse(spark):
    placed = [("a", 29, 50), ("a", 1, 50), ("b", 29, 100), ("c", 20, 5), ("d", 10, 500)]
    placed.append(("too late", 30, 9))
    orders = purchases(
        spark,
        *(order("o", user=u, time=june_timestamp(d), total=t) for u, d, t in placed),
    )
    expected = [
        ("a", 1, 2, 100.0, 3, 4, 2),
        ("b", 1, 1, 100.0, 3, 1, 2),
        ("c", 10, 1, 5.0, 2, 1, 1),
        ("d", 20, 1, 500.0, 1, 1, 4),
    ]
    assert_rows_equal(
        customers.rfm_scores(orders, june_timestamp(30, "00:00")), expected
    )


def test_the_trailing_hour_includes_both_ends(spark):
    placed = [
        ("10:00", 6000),
        ("11:00", 2500),
        ("11:00", 2500),
        ("11:01", 1),
        ("11:30", 10001),
    ]
    orders = purchases(
        spark,
        *(order("o", time=june_timestamp(1, t), total=total) for t, total in placed),
    )
    expected = [
        ("u", june_timestamp(1, "10:00"), 1, 6000.0, False),
        ("u", june_timestamp(1, "11:00"), 3, 11000.0, True),
        ("u", june_timestamp(1, "11:01"), 3, 5001.0, False),
        ("u", june_timestamp(1, "11:30"), 4, 15002.0, False),
    ]
    assert_rows_equal(customers.trailing_spend(orders), expected)


def test_one_step_of_pagerank_follows_the_weights(spark):
    orders = purchases(
        spark, order("1", "ab"), order("2", "ab"), order("3", "bc"), order("4", "d")
    )
    received = {"a": 2 / 9, "b": 2 / 3, "c": 1 / 9}
    expected = [(product, 0.05 + 0.85 * share) for product, share in received.items()]
    assert_rows_equal(networks.product_pagerank(orders, iterations=1), expected)


def test_the_backtest_tries_every_product_of_later_baskets(spark):
    history = [
        order(name, products)
        for name, products in (("1", "ab"), ("2", "ab"), ("3", "ac"))
    ]
    later = [
        order(n, products, time=june_timestamp(20))
        for n, products in (("4", "acz"), ("5", "b"))
    ]
    found = baskets.also_bought_backtest(
        purchases(spark, *history, *later), june_timestamp(16)
    )
    assert_rows_equal(found, [(1, 3, 1, 1 / 3), (5, 3, 2, 2 / 3), (10, 3, 2, 2 / 3)])


def test_reconciliation_gives_each_message_one_status(spark):
    sent = (
        order_doc(),
        order_doc(TotalPrice=11),
        order_doc(OrderId="new"),
        order_doc(TotalPrice=0),
    )
    parsed = decoding.parse_purchases(messages(spark, *sent))
    found = versions.reconcile(
        parsed, purchases(spark, order("o", "p"), order("o", "p"))
    )
    expected = [
        (1, "o", "stored"),
        (2, "o", "changed"),
        (3, "new", "missing"),
        (4, "o", "invalid"),
    ]
    assert_rows_equal(found, expected)


def test_only_the_models_leave_out_totals_that_are_not_finite(spark):
    placed = [("a", math.nan), ("b", 5), ("b", math.inf)]
    orders = purchases(
        spark, *(order("o", user=user, total=total) for user, total in placed)
    )
    assert_rows_equal(
        customers.customer_features(orders), [("a", math.nan, 1), ("b", math.inf, 2)]
    )
    assert_rows_equal(customers.finite_customer_features(orders), [("b", 5.0, 1)])


def test_a_price_that_returns_opens_a_new_period(spark, either_path):
    shown = [
        (1, 5.0),
        (2, 9.0),
        (2, 5.0),
        (3, 7.0),
        (4, math.nan),
        (5, 5.0),
        (6, 5.0),
        (6, 5.0),
    ]
    events = stored_events(
        spark, *(event(day, time=june_timestamp(day), price=p) for day, p in shown)
    )
    expected = [
        (june_timestamp(1), june_timestamp(3), 5.0, 2),
        (june_timestamp(3), june_timestamp(5), 7.0, 1),
        (june_timestamp(5), None, 5.0, 2),
    ]
    assert_rows_equal(prices.product_price_history(events).drop("product_id"), expected)


def test_a_purge_forgets_the_dormant_once_and_keeps_their_orders(
    spark, tmp_path, either_path
):
    seen = [("gone", june_timestamp(1)), ("gone", "junk"), ("back", june_timestamp(1))]
    seen += [("undated", None), (None, june_timestamp(1))]
    events = stored_events(
        spark, *(event(n, user=u, time=t) for n, (u, t) in enumerate(seen))
    )
    orders = purchases(
        spark,
        *[order("1", user="gone")] * 2,
        order("2", user="back", time=june_timestamp(2)),
    )
    counts = make_df(
        spark, [("gone", "x", 4), ("back", "x", 1)], schemas.EVENT_COUNT_SCHEMA
    )
    first = str(tmp_path / "first")
    second = str(tmp_path / "second")
    report = retention.purge_dormant_accounts(
        events, orders, counts, june_timestamp(2), first
    )
    assert rows(report) == [("gone", june_timestamp(1), 2, 1, 2)]

    readers = shop.user_events, shop.purchases, shop.stored_event_counts
    left = [read(spark, first) for read in readers]
    assert rows(left[0].select("doc_id")) == [(2,), (3,), (4,)]
    assert rows(left[1].select("user_id", "session_id")) == [
        ("back", "s"),
        *[("erased",) * 2] * 2,
    ]
    assert rows(left[2]) == [("back", "x", 1)]
    assert (
        rows(retention.purge_dormant_accounts(*left, june_timestamp(2), second)) == []
    )
