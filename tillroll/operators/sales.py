"""Sales aggregations by product, payment type and customer.

Rows are not deduplicated, and a null product or payment type forms its own group unless noted
otherwise. Rankings sort null amounts last and break ties by ascending ID.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import round_to_cents, to_money_decimal
from tillroll.functions.times import HOUR, timestamp_literal, utc_date
from tillroll.operators.lines import order_lines
from tillroll.operators.quality import HIGH_VALUE_THRESHOLD, is_high_value
from tillroll.plans.ordered import with_running_sums
from tillroll.plans.ranking import top_n, top_n_per_group
from tillroll.plans.scratch import checkpoint

_UNIT_SALES_FIELDS = ["product_id", "item_count"]


def product_sales(purchases: DataFrame) -> DataFrame:
    """Sum units sold per product as `total_sold`, which is null if all item counts are null."""
    lines = order_lines(purchases, _UNIT_SALES_FIELDS)
    return lines.groupBy("product_id").agg(F.expr("sum(item_count) AS total_sold"))


def top_products(purchases: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` products by units sold."""
    return top_n(product_sales(purchases), [F.desc("total_sold"), "product_id"], n)


def top_stored_products(
    df: DataFrame, units_col: str = "total_sold", n: int = 10
) -> DataFrame:
    """Return the top `n` products by `units_col`, summed over all rows for each product."""
    totals = df.groupBy("product_id").agg(
        F.sum(units_col).alias("total_purchased_count")
    )
    return top_n(totals, [F.desc("total_purchased_count"), "product_id"], n)


def daily_top_products(purchases: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` products per UTC date, dropping lines with a null time, product or count."""
    lines = order_lines(
        purchases, _UNIT_SALES_FIELDS, utc_date("order_time").alias("order_date")
    ).dropna()
    daily_sales = lines.groupBy("order_date", "product_id").agg(
        F.expr("sum(item_count) AS total_sold")
    )
    return top_n_per_group(
        daily_sales, ["order_date"], [F.desc("total_sold"), "product_id"], n
    )


def payment_type_counts(purchases: DataFrame) -> DataFrame:
    """Count orders per payment type."""
    return purchases.groupBy("payment_type").agg(F.expr("count(*) AS order_count"))


def payment_type_share(purchases: DataFrame) -> DataFrame:
    """Count order lines per non-null payment type, with `percent` of the total to one decimal."""
    counts = (
        purchases.filter("payment_type IS NOT NULL")
        .groupBy("payment_type")
        .agg(F.expr("sum(array_size(products.item_count)) AS line_count"))
        .filter("line_count > 0")
    )
    # Use integer arithmetic to round half up; floating-point error could round an exact half down.
    percent_sql = (
        "((2000 * line_count + all_lines) DIV (2 * all_lines)) / 10D AS percent"
    )
    with_total = counts.withColumn(
        "all_lines", counts.select(F.sum("line_count")).scalar()
    )
    return with_total.selectExpr("payment_type", "line_count", percent_sql)


def purchase_time_range(purchases: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest order times."""
    return purchases.selectExpr(
        "min(order_time) AS min_time", "max(order_time) AS max_time"
    )


def recent_orders(
    purchases: DataFrame, as_of: datetime | None = None, lookback: timedelta = HOUR
) -> DataFrame:
    """Return orders between `as_of - lookback` and `as_of` (default: now), inclusive."""
    return purchases.filter(is_recent(as_of, lookback))


def is_recent(as_of: datetime | None = None, lookback: timedelta = HOUR) -> Column:
    """Check whether an order falls within the inclusive `lookback` window ending at `as_of`."""
    as_of = as_of or datetime.now(UTC)
    return F.col("order_time").between(
        timestamp_literal(as_of, -lookback), timestamp_literal(as_of)
    )


def top_recent_customers(
    purchases: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = HOUR,
    n: int = 10,
) -> DataFrame:
    """Return the top `n` customers by total spend in the lookback window."""
    recent = recent_orders(purchases, as_of, lookback)
    customer_spend = recent.groupBy("user_id").agg(
        F.expr("sum(total_price) AS total_spent")
    )
    return top_n(customer_spend, [round_to_cents("total_spent").desc(), "user_id"], n)


def top_customers_by_largest_order(
    purchases: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = HOUR,
    n: int = 10,
) -> DataFrame:
    """Return the top `n` customers by largest single order in the lookback window."""
    recent = recent_orders(purchases, as_of, lookback)
    largest_orders = recent.groupBy("user_id").agg(
        F.expr("max(total_price) AS largest_order")
    )
    return top_n(largest_orders, [F.desc("largest_order"), "user_id"], n)


def customer_product_counts(purchases: DataFrame) -> DataFrame:
    """Sum units per customer and product as `total_count`."""
    lines = order_lines(purchases, _UNIT_SALES_FIELDS, "user_id")
    return lines.groupBy("user_id", "product_id").agg(
        F.expr("sum(item_count) AS total_count")
    )


def repeat_purchases(purchases: DataFrame) -> DataFrame:
    """Return customer-product pairs with more than one unit purchased, even in a single order."""
    return customer_product_counts(purchases).filter("total_count > 1")


def multi_repeat_customers(purchases: DataFrame) -> DataFrame:
    """Return customers with repeat purchases of multiple non-null products, and the product count."""
    repeats = repeat_purchases(purchases).filter("product_id IS NOT NULL")
    counts = repeats.groupBy("user_id").agg(F.expr("count(*) AS distinct_products"))
    return counts.filter("distinct_products > 1")


def top_repeat_products(purchases: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` products by units among repeat purchases."""
    return top_stored_products(repeat_purchases(purchases), "total_count", n)


def revenue_rollup(
    purchases: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Aggregate orders, customers and revenue by UTC date and payment type, with all subtotals.

    `level` distinguishes subtotal nulls from a null date or payment type in the data.
    """
    orders = purchases.withColumn("order_date", utc_date("order_time"))
    totals = orders.cube("order_date", "payment_type").agg(
        F.expr(
            "array('day_payment', 'day', 'payment', 'total')[grouping_id()] AS level"
        ),
        F.expr("count(*) AS order_count"),
        F.expr("count(DISTINCT user_id) AS customer_count"),
        F.count_if(is_high_value(threshold)).alias("high_value_count"),
        F.expr("sum(total_price) AS revenue"),
    )
    return totals.selectExpr("level", "* EXCEPT (level)")


def product_revenue_concentration(purchases: DataFrame) -> DataFrame:
    """Rank all products with positive revenue and compute their cumulative revenue share."""
    lines = order_lines(purchases, [*_UNIT_SALES_FIELDS, "item_price"]).filter(
        "product_id IS NOT NULL"
    )
    revenue = F.sum(to_money_decimal(F.col("item_price")) * F.col("item_count")).alias(
        "revenue"
    )
    product_revenue = checkpoint(
        lines.groupBy("product_id").agg(revenue).filter("revenue > 0")
    )
    running_sum_cols = {"rank": F.lit(1), "so_far": F.col("revenue")}
    ranked = with_running_sums(
        product_revenue, [F.desc("revenue"), "product_id"], running_sum_cols, by=None
    )
    return ranked.withColumn(
        "whole", product_revenue.select(F.sum("revenue")).scalar()
    ).selectExpr(
        "product_id",
        "double(revenue) AS revenue",
        "rank",
        "double(so_far) / double(whole) AS cumulative_share",
    )
