"""Streaming queries that update a live table from its topic and return its contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.scratch import new_scratch_path
from tillroll.sources import shop
from tillroll.sources.topics import with_topic_names
from tillroll.streaming import activity, customers, sales
from tillroll.streaming.live import LiveTable


def _run_and_read(job: LiveTable, messages: DataFrame) -> DataFrame:
    job.start(messages, f"{job.output}/checkpoint").awaitTermination()
    return job.read(messages.sparkSession)


def stream_product_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return units sold per product, bootstrapped from stored orders and updated by the stream."""
    job = sales.LiveProductSales(output or new_scratch_path(spark, "product-sales"))
    job.adopt(shop.purchases(spark, data_dir))
    return _run_and_read(job, shop.order_topic(data_dir).stream(spark))


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate orders and revenue by hour and payment type, including late-arriving orders."""
    job = sales.LiveHourlyRevenue(output or new_scratch_path(spark, "hourly-revenue"))
    return _run_and_read(job, shop.order_topic(data_dir).stream(spark))


def stream_last_hour_top_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top ten customers by spend over a one-hour window sliding every 15 minutes."""
    job = sales.LiveTopCustomers(output or new_scratch_path(spark, "top-customers"))
    return _run_and_read(job, shop.order_topic(data_dir).stream(spark))


def stream_pair_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count co-purchased pairs in streamed orders, including products added to an order later."""
    job = sales.LivePairCounts(output or new_scratch_path(spark, "pair-counts"))
    return _run_and_read(job, shop.order_topic(data_dir).stream(spark))


def stream_customer_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return spend, order count, distinct products and latest order per customer in the stream."""
    job = customers.LiveCustomerFeatures(
        output or new_scratch_path(spark, "customer-features")
    )
    return _run_and_read(job, shop.order_topic(data_dir).stream(spark))


def stream_segment_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rescore customers with new orders using a segmentation model trained on stored orders."""
    job = customers.LiveSegments(output or new_scratch_path(spark, "segments"))
    job.adopt(shop.purchases(spark, data_dir))
    all_customers = _run_and_read(job, shop.order_topic(data_dir).stream(spark))
    return all_customers.filter("rescored").drop("rescored")


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count unparseable, undated, late and future-dated messages per hour on both topics."""
    job = activity.LiveTopicHealth(output or new_scratch_path(spark, "topic-health"))
    events = shop.event_topic(data_dir)
    orders = shop.order_topic(data_dir)
    return _run_and_read(
        job, with_topic_names(events.stream(spark), orders.stream(spark))
    )


def stream_activity_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each user's events, merging sessions when late events close the gap."""
    job = activity.LiveActivitySessions(
        output or new_scratch_path(spark, "activity-spells")
    )
    return _run_and_read(job, shop.event_topic(data_dir).stream(spark))


def stream_basket_to_order(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join basket additions to matching orders placed within one hour."""
    output = output or new_scratch_path(spark, "basket-to-order")
    job = activity.BasketToOrder(f"{output}/matches")
    events = shop.event_topic(data_dir)
    orders = shop.order_topic(data_dir)
    job.start(
        events.stream(spark), orders.stream(spark), f"{output}/checkpoint"
    ).awaitTermination()
    return job.read(spark)
