"""Reports that combine several analyses of the order store into one long-format table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import round_to_cents
from tillroll.operators import sales
from tillroll.plans.ranking import top_n, top_n_per_group
from tillroll.sources.literals import create_literal_df


def sales_report(
    purchases: DataFrame, as_of: datetime | None = None, n: int = 10
) -> DataFrame:
    """Report top products, payment types, last-hour top customers, repeat customers and time range.

    Returns one row per `section` and `item`. Time range rows use `moment`; all others use `amount`.
    The store is scanned twice: once for order lines and once for order-level columns.
    """
    return _build_line_sections(purchases, n).union(
        _build_order_sections(purchases, as_of, n)
    )


def _build_line_sections(purchases: DataFrame, n: int) -> DataFrame:
    # Both sections read these rows unfiltered, so Spark can reuse a single shuffle exchange.
    unit_counts = sales.customer_product_counts(purchases)
    top_products = sales.top_stored_products(unit_counts, "total_count", n).selectExpr(
        "'top_products' AS section",
        "product_id AS item",
        "double(total_purchased_count) AS amount",
    )
    repeat_customers = (
        unit_counts.groupBy("user_id")
        .agg(F.expr("count_if(total_count > 1 AND product_id IS NOT NULL) AS repeated"))
        .filter("repeated > 1")
        .selectExpr("'multi_repeat_customers'", "user_id", "repeated")
    )
    return top_products.union(repeat_customers).selectExpr(
        "*", "timestamp(NULL) AS moment"
    )


def _build_order_sections(
    purchases: DataFrame, as_of: datetime | None, n: int
) -> DataFrame:
    recent_customer = F.when(sales.is_recent(as_of), F.struct("user_id")).alias(
        "spender"
    )
    partial_aggregates = purchases.groupBy("payment_type", recent_customer).agg(
        F.expr("double(count(*)) AS orders"),
        F.expr("sum(total_price) AS spent"),
        F.expr("min(order_time) AS earliest"),
        F.expr("max(order_time) AS latest"),
    )
    unpivot_sql = """stack(4,
        'payment_types', payment_type, orders, NULL,
        nvl2(spender, 'top_recent_customers', NULL), spender.user_id, spent, NULL,
        'time_range', 'min', NULL, earliest,
        'time_range', 'max', NULL, latest) AS (section, item, amount, moment)"""
    time_range_keys = [("time_range", bound) for bound in ("min", "max")]
    placeholder_rows = create_literal_df(
        purchases.sparkSession, time_range_keys, "section string, item string"
    )
    totals = (
        partial_aggregates.selectExpr(unpivot_sql)
        .filter("section IS NOT NULL")
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("section", "item")
        .agg(
            F.expr("sum(amount) AS amount"),
            F.expr("if(item = 'min', min(moment), max(moment)) AS moment"),
        )
        # Limit only customers to the top n. Every other item gets its own ranking group.
        .withColumn(
            "contest", F.expr("if(section = 'top_recent_customers', NULL, item)")
        )
    )
    ranked = top_n_per_group(
        totals, ["section", "contest"], [round_to_cents("amount").desc(), "item"], n
    )
    return ranked.select("section", "item", "amount", "moment")


def dashboard_chart_data(purchases: DataFrame, n: int = 10) -> DataFrame:
    """Return one row per `chart` and `label` for the top non-null products and the payment mix."""
    units_sold = (
        sales.product_sales(purchases).filter("product_id IS NOT NULL").fillna(0)
    )
    top_products = top_n(
        units_sold, [F.desc("total_sold"), "product_id"], n
    ).selectExpr(
        "'top_products' AS chart",
        "product_id AS label",
        "total_sold AS amount",
        "double(NULL) AS percent",
    )
    return top_products.union(
        sales.payment_type_share(purchases).selectExpr("'payment_types'", "*")
    )
