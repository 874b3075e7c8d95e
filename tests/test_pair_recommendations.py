"""Tests that votes are aggregated within each customer's partition, except for hot keys."""

import re

from tests.support import assert_rows_equal, line, order, purchases, settings
from tillroll.operators.baskets import customer_pair_recommendations
from tillroll.session import HOT_KEY_ROWS

VOTE_SHUFFLE_PATTERN = r"Exchange hashpartitioning\(user_id#\d+, partner_id"


def test_votes_are_summed_and_ranked_without_a_shuffle(spark, capsys):
    orders = purchases(spark, order("1", "abc"), order("2", "a", user="v"))
    customer_pair_recommendations(orders).explain()
    downstream_plan, generate_node, _ = capsys.readouterr().out.partition(
        "Generate inline"
    )
    assert (
        generate_node
        and "Window" in downstream_plan
        and "sum(pair_count" in downstream_plan
    )
    assert "Exchange" not in downstream_plan


def test_votes_are_shuffled_only_for_hot_key_customers(spark, capsys):
    guest_orders = [order(str(i), "ab", user="guest") for i in range(20)]
    orders = purchases(
        spark, *guest_orders, order("x", "bc"), order("y", "c", user="v")
    )
    with settings(spark, {HOT_KEY_ROWS: "30"}):
        result = customer_pair_recommendations(orders)
    result.explain()
    plan = capsys.readouterr().out
    assert "Union" in plan and len(re.findall(VOTE_SHUFFLE_PATTERN, plan)) == 1
    assert_rows_equal(
        result, [("guest", 1, "c", 1), ("u", 1, "a", 20), ("v", 1, "b", 1)]
    )


def test_handles_nulls_duplicates_and_empty_orders(spark, either_path):
    orders = purchases(
        spark,
        order("1", "abc"),
        order("1", "abc"),
        order("2", ["a", "a", None, line(None), "b"], user=None),
        order("3", "a", user=""),
        order("3", [""], user="v"),
        order("4", None, user="w"),
        order("5", [], user="w"),
        order("6", "z", user="w"),
    )
    expected = [
        ("u", 1, "", 1),
        (None, 1, "c", 2),
        (None, 2, "", 1),
        ("", 1, "b", 2),
        ("", 2, "", 1),
        ("v", 1, "a", 1),
    ]
    assert_rows_equal(customer_pair_recommendations(orders, n=2), expected)
    assert_rows_equal(customer_pair_recommendations(purchases(spark)), [])
