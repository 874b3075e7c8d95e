"""Order validation, high-value alerts and topic health metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import HOUR, to_micros, time_bucket_start
from tillroll.schemas import ORDER_SCHEMA

HIGH_VALUE_THRESHOLD = 10_000.0

# The shop's alert text, in Turkish: a heading, then the user, the order ID and the amount in lira.
ALERT_TEMPLATE = (
    "🚨 Büyük Alışveriş Uyarısı!\nKullanıcı: %s\nSipariş ID: %s\nTutar: %.2f TL"
)

# SQL predicates by rejection reason. Empty strings pass, as does NaN, which sorts above all numbers.
_REJECTION_RULES = {
    "no_session": "session_id IS NULL",
    "no_user": "user_id IS NULL",
    "no_order": "order_id IS NULL",
    "no_total": "total_price IS NULL",
    "total_not_positive": "total_price <= 0",
}


def is_valid() -> Column:
    """Check that an order has session, user and order IDs and a positive total. Never null."""
    return F.expr(f"NOT ({' OR '.join(_REJECTION_RULES.values())})")


def is_high_value(threshold: float = HIGH_VALUE_THRESHOLD) -> Column:
    """Check whether an order's total is strictly above the threshold."""
    return F.col("total_price") > threshold


def valid_purchases(parsed: DataFrame) -> DataFrame:
    """Return valid orders, including duplicates."""
    return parsed.filter(is_valid())


def invalid_purchases(parsed: DataFrame, distinct: bool = True) -> DataFrame:
    """Return the `ORDER_SCHEMA` columns of invalid orders, deduplicated if `distinct` is true."""
    invalid = parsed.filter(~is_valid()).select(*ORDER_SCHEMA.names)
    return invalid.distinct() if distinct else invalid


def rejected_with_reasons(parsed: DataFrame) -> DataFrame:
    """Return each rejected message with all its rejection `reasons` and its raw payload."""
    rule_checks_sql = ", ".join(
        f"if({predicate}, '{reason}', NULL)"
        for reason, predicate in _REJECTION_RULES.items()
    )
    reasons_sql = (
        f"if(parseable, concat_ws(',', {rule_checks_sql}), 'unparseable') AS reasons"
    )
    return parsed.filter(~is_valid()).selectExpr("msg_offset", reasons_sql, "payload")


def high_value_orders(
    purchases: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return orders whose total is strictly above the threshold."""
    return purchases.filter(is_high_value(threshold))


def high_value_alerts(
    parsed: DataFrame,
    threshold: float = HIGH_VALUE_THRESHOLD,
    template: str = ALERT_TEMPLATE,
) -> DataFrame:
    """Build one alert per valid high-value message. `template` takes user ID, order ID and amount."""
    alert_cols = "user_id", "order_id", "total_price"
    high_value = high_value_orders(valid_purchases(parsed), threshold)
    return high_value.select(
        "msg_offset",
        *alert_cols,
        F.format_string(template, *alert_cols).alias("message"),
    )


def batch_quality_counts(
    parsed: DataFrame, *batch_cols: str, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return raw, valid, distinct invalid and high-value counts, grouped by `batch_cols`."""
    invalid_order = F.when(~is_valid(), F.struct(*ORDER_SCHEMA.names)).alias(
        "invalid_order"
    )
    partial_counts = parsed.groupBy(*batch_cols, invalid_order).agg(
        F.expr("count(*) AS messages"),
        F.count_if(is_high_value(threshold)).alias("large"),
    )
    return partial_counts.groupBy(*batch_cols).agg(
        F.expr("coalesce(sum(messages), 0) AS raw_count"),
        F.expr(
            "coalesce(sum(messages) FILTER (WHERE invalid_order IS NULL), 0) AS valid_count"
        ),
        F.expr("count(invalid_order) AS invalid_count"),
        F.expr(
            "coalesce(sum(large) FILTER (WHERE invalid_order IS NULL), 0) AS high_value_count"
        ),
    )


def order_totals(purchases: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Recompute each order's total from its lines, ignoring discounts, and compare to `total_price`.

    The recomputed total is null if any line, price or count is null.
    """
    line_amounts_sql = (
        "zip_with(products.item_price, products.item_count, (price, n) -> price * n)"
    )
    totals = purchases.selectExpr(
        "order_id",
        "total_price",
        f"aggregate({line_amounts_sql}, 0D, (so_far, amount) -> so_far + amount) AS computed_total",
    )
    return totals.withColumn(
        "matches", F.expr("abs(total_price - computed_total)") < tolerance
    )


def topic_health(
    messages: DataFrame, grace_period: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Count unparseable, undated, late and future-dated messages per `topic` and arrival hour."""
    delay_sql = "unix_micros(arrived_at) - unix_micros(sent_at)"
    return messages.groupBy(
        "topic", time_bucket_start("arrived_at", HOUR).alias("window_start")
    ).agg(
        F.expr("count(*) AS messages"),
        F.expr("count_if(NOT parseable) AS unparseable"),
        F.expr("count_if(parseable AND sent_at IS NULL) AS no_time"),
        F.expr(f"count_if({delay_sql} > {to_micros(grace_period)}) AS late"),
        F.expr(f"count_if({delay_sql} < -{to_micros(grace_period)}) AS ahead"),
    )
