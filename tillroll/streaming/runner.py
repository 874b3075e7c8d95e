"""Helpers for starting streaming queries.

Each job takes a `checkpoint` location that tracks its progress, and a `trigger_interval`. With an
interval, the query keeps running on a processing-time trigger. With None, it processes all
available data and stops.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.functions.times import to_micros
from tillroll.session import stream_defaults

BatchHandler = Callable[[DataFrame, str], None]

_QUERY_ID = "sql.streaming.queryId"
_DEDUP_SALT_BUCKETS = 64


def for_each_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    trigger_interval: timedelta | None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Call `handler` with each non-empty batch (cached) and a tag that is stable across retries.

    For aggregations, each batch contains the updated groups with their running totals.
    Stream-stream joins require the `append` output mode.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, but the query ID also changes, keeping tags unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID)
        batch_df.persist()
        try:
            # The count also commits the batch's state, even if the handler skips the batch.
            if batch_df.count():
                handler(batch_df, f"{query_id}-{batch_id:010d}")
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(stream, writer, checkpoint, trigger_interval)


def append_to_folder(
    stream: DataFrame, path: str, checkpoint: str, trigger_interval: timedelta | None
) -> StreamingQuery:
    """Append a stream to a Parquet folder, with exactly-once semantics for Spark readers."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return _start_query(stream, writer, checkpoint, trigger_interval)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by `keys`, keeping state indefinitely. Requires a `msg_offset` column.

    Streaming deduplication has no map-side combine, so all duplicates of a hot key would go to one
    task. To avoid this skew, rows are first deduplicated within salt buckets.
    """
    salted = stream.withColumn(
        "_lane", F.pmod(F.hash("msg_offset"), F.lit(_DEDUP_SALT_BUCKETS))
    )
    return (
        salted.dropDuplicates([*keys, "_lane"]).drop("_lane").dropDuplicates(list(keys))
    )


def _start_query(
    stream: DataFrame,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{to_micros(trigger_interval)} microseconds"
        )
    with stream_defaults(stream.sparkSession):
        return writer.option("checkpointLocation", checkpoint).start()
