"""Tests that each query matches its reference SQL."""

import pytest

from tests.support import (
    FORCE_SKEW_HANDLING_CONF,
    assert_rows_equal,
    connect_duckdb,
    rows,
    run_checks_concurrently,
    settings,
)
from tillroll.queries.catalog import all_queries
from tillroll.queries.equivalents import build_equivalent_sql

# Queries with a dedicated execution plan for hot keys or oversized baskets.
SKEW_HANDLING_QUERIES = [
    "also_bought",
    "also_bought_backtest",
    "approx_frequent_pairs",
    "basket_pairs",
    "bought_together_report",
    "cross_sell_rules",
    "customer_pair_recommendations",
    "dormant_account_purge",
    "event_transitions",
    "frequent_itemsets",
    "last_event_before_purchase",
    "linked_accounts",
    "product_groups",
    "product_pagerank",
    "product_pair_counts",
    "product_price_history",
    "session_funnel",
    "similar_products",
    "stream_pair_counts",
    "topic_store_reconciliation",
]


def compare_with_sql(request, spark, data_dir):
    def assert_matches_sql(name):
        result_df = all_queries()[name](spark, str(data_dir))
        expected = connect_duckdb(data_dir).sql(build_equivalent_sql(name))
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, rows(expected))

    return run_checks_concurrently(request, assert_matches_sql)


@pytest.fixture(scope="module")
def sample_comparisons(request, spark, data_root):
    return compare_with_sql(request, spark, data_root / "sf0.01")


@pytest.fixture(scope="module")
def odd_comparisons(request, spark, odd_shop):
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        return compare_with_sql(request, spark, odd_shop)


@pytest.fixture(scope="module")
def hot_comparisons(request, spark, odd_shop):
    with settings(spark, FORCE_SKEW_HANDLING_CONF):
        return compare_with_sql(request, spark, odd_shop)


@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
def test_matches_sql_with_forced_skew_handling(hot_comparisons, name):
    hot_comparisons[name].result()


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_shop):
    return run_checks_concurrently(
        request, lambda name: rows(all_queries()[name](spark, empty_shop))
    )
