"""Customer spending, purchase frequency, recency and retention metrics."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import is_finite
from tillroll.functions.money import round_to_cents
from tillroll.functions.times import (
    HOUR,
    timestamp_literal,
    to_micros,
    time_bucket_index,
    utc_date,
    utc_week,
)
from tillroll.operators.lines import explode_known_product_ids
from tillroll.operators.quality import HIGH_VALUE_THRESHOLD
from tillroll.plans.ordered import with_running_sums
from tillroll.plans.scratch import checkpoint

_NUM_SCORE_BUCKETS = 5


def customer_features(purchases: DataFrame) -> DataFrame:
    """Compute `total_spending` and `order_count` per customer. NaN totals propagate to the sum."""
    return purchases.groupBy("user_id").agg(
        F.expr("sum(total_price) AS total_spending"), F.expr("count(*) AS order_count")
    )


def finite_customer_features(purchases: DataFrame) -> DataFrame:
    """Compute `customer_features` from orders with a finite total, for distance-based models."""
    return customer_features(purchases.filter(is_finite(F.col("total_price"))))


def trailing_spend(
    purchases: DataFrame,
    lookback: timedelta = HOUR,
    threshold: float = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Compute a customer's rolling order count and spend at each order time, bounds inclusive.

    `split_alert` flags windows whose total exceeds the threshold although no single order does.

    Time is split into buckets of length `lookback`. Each window is a prefix of its own bucket plus
    a suffix of the previous one, both computed as running totals. This partitions high-volume
    accounts by bucket and keeps the cost linear regardless of the number of orders per window.
    """
    order_totals = (
        purchases.filter("order_time IS NOT NULL")
        .groupBy("user_id", "order_time")
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("sum(total_price) AS spend"),
            F.count_if(F.col("total_price") > threshold).alias("large"),
        )
    )
    bucketed = order_totals.withColumn(
        "carried", F.expr("explode(array(false, true))")
    ).withColumns(
        {
            "slot": time_bucket_index("order_time", lookback)
            + F.col("carried").cast("int"),
            "offset": F.pmod(F.unix_micros("order_time"), F.lit(to_micros(lookback))),
        }
    )
    window = Window.partitionBy("user_id", "slot")

    def rolling_sum(name: str) -> Column:
        current_sum = F.expr(f"sum(if(carried, 0, {name}))").over(
            window.orderBy("offset")
        )
        previous_sum = F.expr(f"sum(if(carried, {name}, 0))").over(
            window.orderBy(F.desc("offset"))
        )
        return current_sum + previous_sum

    rolling_totals = bucketed.withColumns(
        {n: rolling_sum(n) for n in ("orders", "spend", "large")}
    )
    return rolling_totals.filter("NOT carried").select(
        "user_id",
        "order_time",
        F.col("orders").alias("order_count"),
        F.col("spend").alias("hour_spend"),
        ((round_to_cents("spend") > threshold) & (F.col("large") == 0)).alias(
            "split_alert"
        ),
    )


def rfm_scores(purchases: DataFrame, as_of: datetime) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to 5 using orders up to `as_of`.

    Each score is 1 plus the number of full quintiles of customers that rank strictly lower.
    """
    customers = checkpoint(
        purchases.filter(F.col("order_time") <= timestamp_literal(as_of))
        .groupBy("user_id")
        .agg(
            F.datediff(
                utc_date(timestamp_literal(as_of)), utc_date(F.max("order_time"))
            ).alias("recency_days"),
            F.expr("count(*) AS order_count"),
            F.expr("sum(total_price) AS total_spending"),
        )
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_count"),
        "m_score": round_to_cents("total_spending"),
    }
    boundaries = _compute_quintile_boundaries(customers, list(metrics.values()))
    return customers.withColumns(
        {
            name: sum(
                ((metric > boundary).cast("int") for boundary in metric_boundaries),
                F.lit(1),
            )
            for (name, metric), metric_boundaries in zip(metrics.items(), boundaries)
        }
    )


def _compute_quintile_boundaries(
    customers: DataFrame, metrics: list[Column]
) -> list[list[float]]:
    """Compute the four exact quintile boundaries of each metric."""
    customer_count = customers.count()
    histogram = (
        customers.select(F.posexplode(F.array(*metrics)).alias("merit", "value"))
        .groupBy("merit", "value")
        .count()
    )
    cumulative = with_running_sums(
        histogram, ["merit", "value"], {"so_far": F.col("count")}, by=None
    )
    positions = [
        -(-i * customer_count // _NUM_SCORE_BUCKETS)
        for i in range(1, _NUM_SCORE_BUCKETS)
    ]
    rows = (
        cumulative.withColumn("position", F.explode(F.lit(positions)))
        .filter(
            f"position + merit * {customer_count}L BETWEEN so_far - count + 1 AND so_far"
        )
        .select("merit", "value")
        .collect()
    )
    return [
        [value for metric, value in rows if metric == index]
        for index in range(len(metrics))
    ]


def weekly_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by the week of their first order."""
    # Partitions of both windows contain at most one row per calendar week.
    active_weeks = (
        purchases.select("user_id", utc_week("order_time").alias("week"))
        .dropna()
        .distinct()
    )
    cohorts = (
        active_weeks.selectExpr(
            "week", "min(week) OVER (PARTITION BY user_id) AS cohort_week"
        )
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) DIV 7) AS week_offset"),
        )
        .agg(F.expr("count(*) AS active_customers"))
    )
    cohort_size = F.expr("max(active_customers) OVER (PARTITION BY cohort_week)")
    return cohorts.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
    )


def product_repurchase_intervals(purchases: DataFrame) -> DataFrame:
    """Compute each product's buyers, repeat buyers (on a later day) and median repurchase gap."""
    # Each window partition has one row per calendar day; the median keeps a counter per distinct gap.
    lines = explode_known_product_ids(
        purchases, "user_id", utc_date("order_time").alias("day")
    ).dropna()
    over_clause = "OVER (PARTITION BY user_id, product_id ORDER BY day)"
    purchase_days = lines.distinct().selectExpr(
        "product_id",
        f"row_number() {over_clause} AS visit",
        f"datediff(day, lag(day) {over_clause}) AS gap",
    )
    return purchase_days.groupBy("product_id").agg(
        F.expr("count_if(visit = 1) AS buyers"),
        F.expr("count_if(visit = 2) AS repeat_buyers"),
        F.expr("median(gap) AS median_gap_days"),
    )
