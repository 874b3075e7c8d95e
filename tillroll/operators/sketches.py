"""Distinct counts, quantiles and heavy hitters computed from bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import utc_date
from tillroll.operators.baskets import build_basket_sets
from tillroll.operators.journeys import timed_events
from tillroll.plans import pairs
from tillroll.plans.scratch import materialize

REACH_SKETCH_SCHEMA = "product_id string, users binary"

# 2^14 HyperLogLog registers give a standard error of 0.8%, in at most 8 KB.
_HLL_PRECISION = 14
_QUANTILE_ACCURACY = 10_000


def _build_user_sketch() -> Column:
    """Build an HLL sketch of user IDs, hashing them first because the sketch skips empty strings."""
    return F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_PRECISION).alias("users")


def _build_union_estimate_sql(predicate: str) -> str:
    return f"hll_sketch_estimate(hll_union_agg(users) FILTER (WHERE {predicate}))"


def active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count events and estimate distinct users over trailing windows for each UTC date with events.

    Events are scanned once to build daily sketches, which are merged for longer windows.
    """
    user_events = timed_events(events.filter("user_id IS NOT NULL"), "user_id")
    daily_sketches = user_events.groupBy(utc_date("seen_at").alias("day")).agg(
        F.expr("count(*) AS events"), _build_user_sketch()
    )
    return (
        daily_sketches.withColumn(
            "age", F.expr(f"explode(sequence(0, {max(window_days) - 1}))")
        )
        .groupBy(F.date_add("day", "age").alias("event_date"))
        .agg(
            F.expr("sum(events) FILTER (WHERE age = 0) AS event_count"),
            *(
                F.expr(f"{_build_union_estimate_sql(f'age < {days}')} AS users_{days}d")
                for days in window_days
            ),
        )
        .filter("event_count IS NOT NULL")
    )


def reach_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of the `users` with any event for each product."""
    user_products = events.select("user_id", "attributes.product_id").dropna()
    return user_products.groupBy("product_id").agg(_build_user_sketch())


def product_reach(stored_sketches: DataFrame, new_events: DataFrame) -> DataFrame:
    """Estimate distinct users per product before and after merging new events into stored sketches."""
    all_sketches = stored_sketches.selectExpr(
        "product_id", "users", "true AS is_stored"
    ).union(reach_sketches(new_events).selectExpr("product_id", "users", "false"))
    return all_sketches.groupBy("product_id").agg(
        F.expr(f"{_build_union_estimate_sql('is_stored')} AS stored_users"),
        F.expr(f"{_build_union_estimate_sql('true')} AS total_users"),
    )


def order_value_quantiles(
    purchases: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate order total percentiles per payment type, with a rank error of at most 0.01%."""
    fractions = [percentile / 100 for percentile in percentiles]
    # The sketch cannot order NaN, so map it to infinity and restore it using the non-NaN count.
    sortable_total = F.nanvl("total_price", F.lit(float("inf")))
    summaries = purchases.groupBy("payment_type").agg(
        F.expr("count(*) AS order_count"),
        F.expr("count_if(NOT isnan(total_price)) AS numbers"),
        F.expr("max(total_price) FILTER (WHERE NOT isnan(total_price)) AS highest"),
        F.percentile_approx(sortable_total, fractions, _QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    quantiles = summaries.select(
        "*", F.explode(by_percentile).alias("percentile", "value")
    )
    value_sql = "if(percentile * order_count > 100 * numbers, double('NaN'), least(value, highest))"
    return quantiles.selectExpr(
        "payment_type", "percentile", "order_count", f"{value_sql} AS order_value"
    )


def heavy_hitter_pairs(
    purchases: DataFrame, support_denominator: int = 2000
) -> DataFrame:
    """Return product pairs that make up at least 1 / `support_denominator` of all pair occurrences.

    A pair cannot be more frequent than either product, and at most `2 * support_denominator`
    products reach the minimum count in multi-product baskets. Only pairs of those products are
    counted, so the number of counters is bounded regardless of data size and the counts are exact.
    """
    baskets = build_basket_sets(purchases).shared_only().reusable()
    total_pairs = (
        baskets.sizes().selectExpr("nvl(sum(size * (size - 1) DIV 2), 0)").first()[0]
    )
    min_count = max(1, -(-total_pairs // support_denominator))
    frequent_products = materialize(
        baskets.member_counts().filter(F.col("sets") >= min_count).select("member")
    )
    return pairs.count_pairs(
        baskets.restricted_to(frequent_products), min_count
    ).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "shared AS estimated_count",
        f"{total_pairs}L AS total_occurrences",
    )
