"""Queries over event messages, the raw event store and counts per user and event name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import upkeep
from tillroll.operators import decoding, events, prices
from tillroll.plans.scratch import new_scratch_path
from tillroll.sources import shop
from tillroll.streaming.events import EventCounter, EventDrain

_FLAT_EVENT_COLUMNS = (
    "user_id",
    "session_id",
    "event_name",
    "event_time",
    "attributes.*",
)


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every event message into typed columns, tolerating malformed JSON."""
    parsed = decoding.parse_events(shop.event_topic(data_dir).read(spark))
    return parsed.select("msg_offset", "parseable", *_FLAT_EVENT_COLUMNS)


def append_raw_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append event messages not consumed by earlier runs to a raw store, and return the store."""
    output = output or new_scratch_path(spark, "event-drain")
    job = EventDrain(output)
    job.start(
        shop.event_topic(data_dir).stream(spark), f"{output}/checkpoint"
    ).awaitTermination()
    return job.raw.read(spark).selectExpr("doc_id AS msg_offset", *_FLAT_EVENT_COLUMNS)


def event_ingest_and_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the event topic into the raw store, and return the count table after the upsert."""
    output = output or new_scratch_path(spark, "event-counter")
    job = EventCounter(output)
    job.adopt(
        shop.user_events(spark, data_dir), shop.stored_event_counts(spark, data_dir)
    )
    job.run(shop.event_topic(data_dir).stream(spark), f"{output}/checkpoint")
    return job.read(spark)


def user_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute counts per user and event name from the full raw store."""
    return events.user_event_counts(shop.user_events(spark, data_dir))


def upsert_event_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert recomputed counts into the stored count table, and report the change per key."""
    return upkeep.recount_events(
        shop.user_events(spark, data_dir),
        shop.stored_event_counts(spark, data_dir),
        output or new_scratch_path(spark, "event-counts"),
    )


def event_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored events, rejected payloads and cumulative keys per two-minute ingest run."""
    parsed = decoding.parse_events(shop.event_topic(data_dir).read(spark))
    return events.event_run_summary(shop.user_events(spark, data_dir), parsed)


def event_store_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the raw store without duplicates caused by retries, and list the retained rows."""
    output_path = output or new_scratch_path(spark, "distinct-events")
    deduplicated = upkeep.deduplicate_event_store(
        shop.user_events(spark, data_dir), output_path
    )
    return deduplicated.select("doc_id", "copies")


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's price intervals from events, since the shop stores no price list."""
    return prices.product_price_history(shop.user_events(spark, data_dir))
