"""Sales queries over the order store: reports, chart data and SQL table exports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import exports
from tillroll.operators import lines, reports, sales
from tillroll.queries.period import REPORT_TIME
from tillroll.sources import shop
from tillroll.sources.jdbc import get_session_database


def sales_report(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Report best sellers, payment types, last-hour top customers, repeat buyers and time range."""
    return reports.sales_report(shop.purchases(spark, data_dir), as_of)


def dashboard_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products and each payment type's share of order lines."""
    return reports.dashboard_chart_data(shop.purchases(spark, data_dir))


def product_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the SQL table of units per product, and return its ten best sellers, ranked."""
    return exports.export_product_sales(
        shop.purchases(spark, data_dir), get_session_database(spark)
    )


def repeat_purchase_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the SQL table of repeat purchases, and return its ten best sellers, ranked."""
    return exports.export_repeat_purchases(
        shop.purchases(spark, data_dir), get_session_database(spark)
    )


def line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order line."""
    return lines.line_items(shop.purchases(spark, data_dir))


def explode_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line as a struct, with its customer and order."""
    return lines.explode_products(shop.purchases(spark, data_dir))


def order_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order ID and product ID of each order line."""
    return lines.order_product_ids(shop.purchases(spark, data_dir))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per product."""
    return sales.product_sales(shop.purchases(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold."""
    return sales.top_products(shop.purchases(spark, data_dir))


def daily_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per day."""
    return sales.daily_top_products(shop.purchases(spark, data_dir))


def payment_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per payment type."""
    return sales.payment_type_counts(shop.purchases(spark, data_dir))


def payment_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of order lines per payment type."""
    return sales.payment_type_share(shop.purchases(spark, data_dir))


def purchase_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest order timestamps."""
    return sales.purchase_time_range(shop.purchases(spark, data_dir))


def recent_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the orders placed in the last hour."""
    return lines.order_headers(
        sales.recent_orders(shop.purchases(spark, data_dir), as_of)
    )


def top_recent_customers(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the top ten customers by spend in the last hour."""
    return sales.top_recent_customers(shop.purchases(spark, data_dir), as_of)


def top_customers_by_largest_order(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the top ten customers by largest single order in the last hour."""
    return sales.top_customers_by_largest_order(shop.purchases(spark, data_dir), as_of)


def customer_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units purchased per customer and product."""
    return sales.customer_product_counts(shop.purchases(spark, data_dir))


def repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer-product pairs with more than one unit purchased."""
    return sales.repeat_purchases(shop.purchases(spark, data_dir))


def multi_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with repeat purchases of multiple products."""
    return sales.multi_repeat_customers(shop.purchases(spark, data_dir))


def top_repeat_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold in repeat purchases."""
    return sales.top_repeat_products(shop.purchases(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers and revenue by day and payment type, with all subtotals."""
    return sales.revenue_rollup(shop.purchases(spark, data_dir))


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with their cumulative revenue share."""
    return sales.product_revenue_concentration(shop.purchases(spark, data_dir))
