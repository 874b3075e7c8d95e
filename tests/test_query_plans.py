"""Check that physical plans keep the optimizations needed at scale."""

import re

import pytest

from tillroll.queries.catalog import all_queries


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name):
        all_queries()[name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_unused_line_item_fields_are_pruned(plan_of):
    read_schema = (
        "ReadSchema: struct<products:array<struct<product_id:string,item_count:int>>>"
    )
    assert read_schema in plan_of("product_sales")
    for name in (
        "sales_report",
        "dashboard_chart_data",
        "product_pair_counts",
        "recent_orders",
    ):
        assert not re.search("ReadSchema.*item_price", plan_of(name))


def test_time_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters.*GreaterThanOrEqual\(order_time", plan_of("recent_orders")
    )


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_products")
    for name in ("daily_top_products", "also_bought"):
        assert "row_number(), 10, Partial" in plan_of(name)


@pytest.mark.parametrize("name", ["sales_report", "dashboard_chart_data"])
def test_report_scans_store_twice(spark, data_root, capsys, name):
    report_df = all_queries()[name](spark, str(data_root / "sf0.001"))
    report_df.collect()
    report_df.explain()
    # Subqueries also print an initial plan. Each one spans a single indented block.
    initial_plan_pattern = r"(?m)^(.*)\+- == Initial Plan ==\n(?:\1   .*\n)*"
    executed_plan = re.sub(initial_plan_pattern, "", capsys.readouterr().out)
    assert executed_plan.count("FileScan") == 2, executed_plan


def test_filters_do_not_reparse_payloads(plan_of):
    filtered_plan = plan_of("valid_purchases")
    unfiltered_plan = plan_of("parse_purchases")
    assert filtered_plan.count("from_json") == unfiltered_plan.count("from_json") > 0


@pytest.mark.parametrize(
    "name",
    [
        "also_bought_backtest",
        "cross_sell_rules",
        "dashboard_chart_data",
        "last_event_before_purchase",
        "product_revenue_concentration",
        "similar_products",
        "standardize_features",
        "trailing_hour_spend",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan_of(name))
