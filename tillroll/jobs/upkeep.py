"""Store maintenance jobs. Input is never modified, and output is committed only when complete."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.times import utc_date
from tillroll.operators import events, quality, sketches, versions
from tillroll.operators.decoding import parse_events, parse_purchases
from tillroll.sources import files
from tillroll.sources.stores import scan
from tillroll.sources.tables import KeyedTable


def _write_and_read(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    files.write_new_folder(df, path, partition_by)
    return scan(df.sparkSession, path, df.schema)


def _replace_and_read(df: DataFrame, path: str, *keys: str) -> DataFrame:
    table = KeyedTable(path, df.schema, keys)
    table.replace(df, uuid4().hex)
    return table.read(df.sparkSession)


def merge_order_store(
    stored_orders: DataFrame, messages: DataFrame, table_path: str
) -> DataFrame:
    """Upsert valid orders, then write and return a new table version with one row per order.

    `stored_orders` may be the previous version of the same table.
    """
    incoming_orders = quality.valid_purchases(parse_purchases(messages))
    return _replace_and_read(
        versions.merge_orders(stored_orders, incoming_orders), table_path, "order_id"
    )


def recount_events(
    stored_events: DataFrame, stored_counts: DataFrame, table_path: str
) -> DataFrame:
    """Recount the raw events, then write and return a new version of the count table."""
    merged_counts = events.upsert_event_counts(
        stored_counts, events.user_event_counts(stored_events)
    )
    return _replace_and_read(merged_counts, table_path, *events.COUNT_KEY)


def compact_order_store(purchases: DataFrame, output_path: str) -> DataFrame:
    """Rewrite orders without exact duplicates, partitioned by UTC date, and return daily stats.

    Rebalancing writes one file for a small partition and splits a large one as needed.
    """
    dated_df = purchases.select(
        *schemas.ORDER_SCHEMA.names, utc_date("order_time").alias("order_date")
    )
    deduplicated_df = dated_df.distinct().hint("rebalance", "order_date")
    sorted_df = deduplicated_df.sortWithinPartitions("order_date", "order_time")
    compacted_df = _write_and_read(sorted_df, output_path, "order_date")
    input_df = dated_df.selectExpr(
        "order_date", "true AS is_input", "NULL AS total_price"
    )
    return (
        input_df.union(compacted_df.selectExpr("order_date", "false", "total_price"))
        .groupBy("order_date")
        .agg(
            F.expr("count_if(is_input) AS rows_before"),
            F.expr("count_if(NOT is_input) AS rows_after"),
            F.expr("sum(total_price) AS revenue"),
        )
    )


def deduplicate_event_store(stored_events: DataFrame, output_path: str) -> DataFrame:
    """Write and return deduplicated events, with each event's occurrence count in `copies`."""
    return _write_and_read(events.drop_event_copies(stored_events), output_path)


def quarantine_rejected(messages: DataFrame, output_path: str) -> DataFrame:
    """Write and return invalid order messages with their rejection reasons and raw text."""
    return _write_and_read(
        quality.rejected_with_reasons(parse_purchases(messages)), output_path
    )


def store_reach_sketches(stored_events: DataFrame, output_path: str) -> None:
    """Write a compact distinct-user sketch per product, for use by `reach_with_messages`."""
    files.write_once(sketches.reach_sketches(stored_events), output_path)


def reach_with_messages(sketch_path: str, messages: DataFrame) -> DataFrame:
    """Return product reach before and after new event messages, without rereading old events."""
    spark = messages.sparkSession
    resolved_path = files.find_committed_folder(spark, sketch_path) or sketch_path
    stored_sketches = scan(
        spark, resolved_path, schemas.as_struct(sketches.REACH_SKETCH_SCHEMA)
    )
    return sketches.product_reach(stored_sketches, parse_events(messages))
