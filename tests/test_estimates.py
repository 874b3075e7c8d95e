"""Tests that approximate counts and quantiles are within tolerance of the exact results."""

from collections import defaultdict

import numpy as np
import pytest

from tests.support import rows
from tillroll.operators import sketches
from tillroll.operators.decoding import parse_events
from tillroll.queries import estimates
from tillroll.sources import shop


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_shop):
    return odd_shop if request.param == "odd" else str(data_root / "sf0.1")


def approx_user_count(users):
    return pytest.approx(len(users), rel=0.03)


def users_per_product(events):
    users = defaultdict(set)
    for user, product in rows(
        events.select("user_id", "attributes.product_id").dropna()
    ):
        users[product].add(user)
    return users


def test_product_reach_merges_stored_sketches_with_new_messages(
    spark, data_dir, tmp_path, monkeypatch
):
    old = users_per_product(shop.user_events(spark, data_dir))
    new = users_per_product(parse_events(shop.event_topic(data_dir).read(spark)))
    expected = {
        p: (approx_user_count(old[p]), approx_user_count(old[p] | new[p]))
        for p in old.keys() | new.keys()
    }
    estimates.approx_product_reach(spark, data_dir, str(tmp_path))
    monkeypatch.delattr(shop, "user_events")
    actual = rows(estimates.approx_product_reach(spark, data_dir, str(tmp_path)))
    assert {row[0]: row[1:] for row in actual} == expected


def assert_close_in_rank(quantiles, orders):
    totals = defaultdict(list)
    for payment_type, total in rows(orders.select("payment_type", "total_price")):
        totals[payment_type].append(total)
    actual = rows(quantiles)
    assert len(actual) == 6 * len(totals)
    for payment_type, percentile, size, value in actual:
        sorted_totals = np.sort(totals[payment_type])
        lower_rank, upper_rank = (
            np.searchsorted(sorted_totals, value, side) for side in ("left", "right")
        )
        assert size == len(sorted_totals) and lower_rank < upper_rank
        tolerance = 0.0002 * size + 1
        assert (
            lower_rank - tolerance <= percentile / 100 * size <= upper_rank + tolerance
        )


def test_order_value_quantiles(spark, data_dir):
    quantiles = estimates.approx_order_value_quantiles(spark, data_dir)
    assert_close_in_rank(quantiles, shop.purchases(spark, data_dir))


def test_quantiles_rank_nan_above_infinity(spark):
    orders = spark.range(120_000, numPartitions=5).selectExpr(
        "array('some', 'both', 'only')[id % 3] AS payment_type",
        """CASE WHEN id % 3 = 2 OR id % 10 = 0 THEN double('NaN')
                WHEN id % 3 = 1 AND id % 10 < 4 THEN double('inf')
                ELSE double(1 + id * 7919 % 100003) END AS total_price""",
    )
    assert_close_in_rank(sketches.order_value_quantiles(orders), orders)
