"""Access the stores, topics and request logs in a shop's data folder, each at `NAME.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import logs, stores
from tillroll.sources.topics import FolderTopic

PURCHASES = "purchases"
USER_EVENTS = "user_events"
STORED_EVENT_COUNTS = "stored_event_counts"
EVENT_MESSAGES = "event_messages"
PURCHASE_MESSAGES = "purchase_messages"
EVENT_REQUESTS = "event_requests"
PURCHASE_REQUESTS = "purchase_requests"


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path, which may be a single file or a folder."""
    return f"{data_dir}/{table}.parquet"


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store of valid orders."""
    return stores.scan_purchases(spark, table_path(data_dir, PURCHASES))


def user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event store."""
    return stores.scan_events(spark, table_path(data_dir, USER_EVENTS))


def stored_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event count table written by a previous run."""
    return stores.scan_event_counts(spark, table_path(data_dir, STORED_EVENT_COUNTS))


def event_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event API requests, each containing one event."""
    return logs.read_requests(spark, table_path(data_dir, EVENT_REQUESTS))


def purchase_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the purchase API requests, each containing an array of orders."""
    return logs.read_requests(spark, table_path(data_dir, PURCHASE_REQUESTS))


def event_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event requests as a stream."""
    return logs.stream_requests(spark, table_path(data_dir, EVENT_REQUESTS))


def purchase_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the purchase requests as a stream."""
    return logs.stream_requests(spark, table_path(data_dir, PURCHASE_REQUESTS))


def event_topic(data_dir: str) -> FolderTopic:
    """Return the topic of event messages."""
    return FolderTopic(table_path(data_dir, EVENT_MESSAGES))


def order_topic(data_dir: str) -> FolderTopic:
    """Return the topic of order messages."""
    return FolderTopic(table_path(data_dir, PURCHASE_MESSAGES))
