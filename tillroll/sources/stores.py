"""Read the shop's Parquet stores with explicit schemas."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.functions.times import utc_date
from tillroll.sources import files


def scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder, dropping partition columns that are not in the schema."""
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def scan_store(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like `scan`, but skip uncommitted batches from in-progress or failed writes."""
    return _read_store(spark, path, schema).selectExpr(*schema.names)


def scan_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Read stored orders, whether partitioned by batch, partitioned by date or unpartitioned."""
    return scan_store(spark, path, schemas.ORDER_SCHEMA)


def scan_purchases_between(
    spark: SparkSession, path: str, start: date, end: date
) -> DataFrame:
    """Read orders in an inclusive UTC date range, pruning partitions if the store is compacted."""
    orders = _read_store(spark, path, schemas.ORDER_SCHEMA)
    order_date = (
        F.col("order_date")
        if "order_date" in orders.columns
        else utc_date("order_time")
    )
    return orders.filter(order_date.between(start, end)).select(
        *schemas.ORDER_SCHEMA.names
    )


def scan_events(spark: SparkSession, path: str) -> DataFrame:
    """Read stored events, including the `doc_id` assigned by the store."""
    return scan_store(spark, path, schemas.STORED_EVENT_SCHEMA)


def scan_event_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain Parquet table of counts per user and event name."""
    return scan_store(spark, path, schemas.EVENT_COUNT_SCHEMA)


def _read_store(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*files.list_readable_paths(spark, path))
