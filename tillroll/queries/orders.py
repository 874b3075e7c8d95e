"""Queries over order messages and the order store: parsing, validation, alerts and maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.times import HOUR, time_bucket_start
from tillroll.jobs import upkeep
from tillroll.operators import census, decoding, lines, quality, versions
from tillroll.plans.scratch import new_scratch_path
from tillroll.sources import shop
from tillroll.sources.topics import with_topic_names
from tillroll.streaming.orders import AlertOutbox, DistinctOrders, OrderIngest


def _read_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoding.parse_purchases(shop.order_topic(data_dir).read(spark))


def parse_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every order message into typed order and line columns, tolerating malformed JSON."""
    return decoding.message_lines(_read_parsed_messages(spark, data_dir))


def valid_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid orders on the topic, including duplicates."""
    return lines.order_headers(
        quality.valid_purchases(_read_parsed_messages(spark, data_dir))
    )


def invalid_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct invalid orders on the topic."""
    return lines.order_headers(
        quality.invalid_purchases(_read_parsed_messages(spark, data_dir))
    )


def high_value_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored orders above the alert threshold."""
    return lines.order_headers(
        quality.high_value_orders(shop.purchases(spark, data_dir))
    )


def batch_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw, valid, invalid and high-value orders per arrival hour."""
    parsed = _read_parsed_messages(spark, data_dir)
    hourly = parsed.withColumn("batch_start", time_bucket_start("arrived_at", HOUR))
    return quality.batch_quality_counts(hourly, "batch_start")


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored order's stated total with the sum of its line items."""
    return quality.order_totals(shop.purchases(spark, data_dir))


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types on each topic to detect schema drift."""
    events = shop.event_topic(data_dir)
    orders = shop.order_topic(data_dir)
    return census.message_field_census(
        with_topic_names(events.read(spark), orders.read(spark))
    )


def purchase_stream_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the order topic into valid and invalid folders, and return the orders in both."""
    output = output or new_scratch_path(spark, "order-ingest")
    job = OrderIngest(output)
    job.start(
        shop.order_topic(data_dir).stream(spark), f"{output}/checkpoint"
    ).awaitTermination()
    valid = lines.order_headers(job.valid.read(spark)).withColumn(
        "alerted", quality.is_high_value()
    )
    invalid = lines.order_headers(job.invalid.read(spark).distinct())
    return valid.selectExpr("'valid' AS folder", "*").union(
        invalid.selectExpr("'invalid'", "*", "false")
    )


def high_value_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream an alert for every high-value order into an outbox, and return its contents."""
    output = output or new_scratch_path(spark, "alerts")
    job = AlertOutbox(f"{output}/outbox")
    job.start(
        shop.order_topic(data_dir).stream(spark), f"{output}/checkpoint"
    ).awaitTermination()
    return job.read(spark)


def stream_order_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the order stream into a folder, and return the keys of the written orders."""
    output = output or new_scratch_path(spark, "distinct-orders")
    job = DistinctOrders(f"{output}/orders")
    job.start(
        shop.order_topic(data_dir).stream(spark), f"{output}/checkpoint"
    ).awaitTermination()
    return job.read(spark).select(*job.IDENTITY)


def quarantine_with_reasons(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every rejected order message with its raw payload and rejection reasons."""
    messages = shop.order_topic(data_dir).read(spark)
    return upkeep.quarantine_rejected(
        messages, output or new_scratch_path(spark, "quarantine")
    )


def purchase_store_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the topic and store into one current version per order, and report each action."""
    merged = upkeep.merge_order_store(
        shop.purchases(spark, data_dir),
        shop.order_topic(data_dir).read(spark),
        output or new_scratch_path(spark, "current-orders"),
    )
    return merged.select("order_id", "user_id", "order_time", "total_price", "action")


def purchase_store_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the order store by date, drop replayed duplicates, and report rows and revenue."""
    purchases = shop.purchases(spark, data_dir)
    return upkeep.compact_order_store(
        purchases, output or new_scratch_path(spark, "compacted-orders")
    )


def repeated_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders stored more than once, classified as exact replays or conflicts."""
    return versions.repeated_order_audit(shop.purchases(spark, data_dir))


def topic_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each order message is already in the store, for use before a replay."""
    return versions.reconcile(
        _read_parsed_messages(spark, data_dir), shop.purchases(spark, data_dir)
    )
