"""Order lines. A null element is a line with null fields; a null or empty list has no lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import ORDER_SCHEMA, ORDER_LINE_SCHEMA


def order_lines(
    purchases: DataFrame, fields: Sequence[str], *keep: Column | str
) -> DataFrame:
    """One row per line with the given line `fields`, after the order columns in `keep`.

    Each field is taken as an array of its own first. That way Parquet reads only those fields,
    which it would not if the structs were exploded.
    """
    narrow = purchases.select(
        *keep, *(F.expr(f"products.{name} AS {name}") for name in fields)
    )
    kept = narrow.columns[: len(keep)]
    return narrow.selectExpr(*kept, f"inline(arrays_zip({', '.join(fields)}))")


def explode_known_product_ids(purchases: DataFrame, *keep: Column | str) -> DataFrame:
    """One row per line that names a product: the columns in `keep`, then `product_id`."""
    lines = purchases.select(
        *keep, F.expr("explode(products.product_id) AS product_id")
    )
    return lines.filter("product_id IS NOT NULL")


def explode_products(purchases: DataFrame) -> DataFrame:
    """One row per line, with the line as the struct `product`."""
    return purchases.selectExpr("user_id", "order_id", "explode(products) AS product")


def line_items(purchases: DataFrame) -> DataFrame:
    """The flat table of all lines, with their order, customer and payment type."""
    return order_lines(
        purchases, ORDER_LINE_SCHEMA.names, "order_id", "user_id", "payment_type"
    )


def order_product_ids(purchases: DataFrame) -> DataFrame:
    """The `order_id` and `product_id` of every line, null products included."""
    return order_lines(purchases, ["product_id"], "order_id")


def order_headers(purchases: DataFrame) -> DataFrame:
    """Orders with `line_count` in place of their lines; it is null for a null list."""
    head = [name for name in ORDER_SCHEMA.names if name != "products"]
    return purchases.selectExpr(*head, "array_size(products.item_count) AS line_count")
