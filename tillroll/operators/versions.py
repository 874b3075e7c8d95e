"""Upsert, audit and reconcile orders that have replayed duplicates or multiple versions.

Two rows are the same version if all columns match, including nulls and the order of their lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.quality import is_valid
from tillroll.plans.scratch import checkpoint, materialize
from tillroll.plans.skew import size_aware_join, skew_join
from tillroll.schemas import ORDER_SCHEMA


def merge_orders(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming orders, marking each current version as 'inserted', 'updated' or 'kept'.

    Precedence is latest time, highest total, smallest user ID, then stored over incoming. The
    remaining columns break further ties, so the result is independent of input order.
    """
    versions = stored.selectExpr(*ORDER_SCHEMA.names, "false AS is_new").union(
        incoming.selectExpr(*ORDER_SCHEMA.names, "true AS is_new")
    )
    precedence_sql = """struct(
        order_time IS NULL, -unix_micros(order_time), NOT isnan(total_price), -total_price,
        user_id, is_new, session_id, payment_type, products, order_time, total_price)"""
    current_versions = versions.groupBy("order_id").agg(
        F.expr(f"min({precedence_sql}) AS winner"), F.expr("every(is_new) AS unknown")
    )
    return current_versions.selectExpr(
        "order_id",
        *(f"winner.{name}" for name in ORDER_SCHEMA.names if name != "order_id"),
        "CASE WHEN unknown THEN 'inserted' WHEN winner.is_new THEN 'updated' ELSE 'kept' END"
        " AS action",
    )


def repeated_order_audit(purchases: DataFrame) -> DataFrame:
    """Report row, version and user counts and overcounted revenue for each duplicated order ID."""
    versions = purchases.groupBy(*ORDER_SCHEMA.names).agg(F.expr("count(*) AS copies"))
    orders = versions.groupBy("order_id").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("count(*) AS version_count"),
        F.expr("count(DISTINCT user_id) AS user_count"),
        F.expr("sum(total_price * copies) - max(total_price) AS excess_revenue"),
    )
    return orders.filter("row_count > 1")


def reconcile(parsed: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compare messages to the store, setting `status` to 'stored', 'changed', 'missing' or 'invalid'.

    The store is far larger than the topic, so a semi join first filters it to the topic's order IDs.
    """
    version = F.struct(*ORDER_SCHEMA.names)
    messages = materialize(
        parsed.select(
            "msg_offset", "order_id", F.when(is_valid(), version).alias("version")
        )
    )
    valid = messages.filter("version IS NOT NULL")
    topic_ids = valid.select("order_id").distinct()
    matched_orders = size_aware_join(purchases, topic_ids, ["order_id"], "left_semi")
    distinct_orders = checkpoint(
        matched_orders.select(version.alias("version")).distinct()
    )

    stored_ids = distinct_orders.selectExpr(
        "version.order_id", "true AS known"
    ).distinct()
    stored_versions = distinct_orders.selectExpr("version", "true AS equal")
    joined = skew_join(valid, stored_versions, ["version"], "left").drop("version")
    joined = skew_join(joined, stored_ids, ["order_id"], "left", probe=valid)
    status_sql = "CASE WHEN equal THEN 'stored' WHEN known THEN 'changed' ELSE 'missing' END AS status"
    invalid = messages.filter("version IS NULL").selectExpr(
        "msg_offset", "order_id", "'invalid'"
    )
    return joined.selectExpr("msg_offset", "order_id", status_sql).union(invalid)
