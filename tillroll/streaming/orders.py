"""Streaming jobs that ingest the order topic into order stores and an alert outbox."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import quality
from tillroll.operators.decoding import parse_purchases
from tillroll.schemas import ORDER_SCHEMA
from tillroll.sources.literals import create_literal_df
from tillroll.sources.tables import AppendTable, append_all
from tillroll.streaming.runner import (
    append_to_folder,
    deduplicate_stream,
    for_each_batch,
)

ALERT_SCHEMA = "msg_offset bigint, user_id string, order_id string, total_price double, message string"
REJECTION_SCHEMA = "msg_offset bigint, reasons string, payload string"
_BATCH_COUNTS_SCHEMA = """batch_tag string, raw_count bigint, valid_count bigint, invalid_count bigint,
                   high_value_count bigint"""


def valid_orders(messages: DataFrame) -> DataFrame:
    """Parse the messages and return the valid orders with their `msg_offset`."""
    return quality.valid_purchases(parse_purchases(messages)).selectExpr(
        "msg_offset", *ORDER_SCHEMA.names
    )


class OrderIngest:
    """Routes order messages to tables under `output`.

    - `valid`: every valid order, including duplicates. This is the order store.
    - `invalid`: invalid orders with the same schema, deduplicated within each batch.
    - `alerts`: one message per valid order above the threshold, for a notifier to consume.
    - `batch_counts`: one row per non-empty batch, written after the other tables.
    - `rejected`: with `keep_payloads`, each invalid message's raw payload and rejection reasons.
    """

    def __init__(
        self,
        output: str,
        threshold: float = quality.HIGH_VALUE_THRESHOLD,
        keep_payloads: bool = False,
    ) -> None:
        self.threshold = threshold
        self.keep_payloads = keep_payloads
        self.valid = AppendTable(f"{output}/valid", ORDER_SCHEMA)
        self.invalid = AppendTable(f"{output}/invalid", ORDER_SCHEMA)
        self.alerts = AppendTable(f"{output}/alerts", ALERT_SCHEMA)
        self.batch_counts = AppendTable(f"{output}/batch_counts", _BATCH_COUNTS_SCHEMA)
        self.rejected = AppendTable(f"{output}/rejected", REJECTION_SCHEMA)

    def start(
        self,
        messages: DataFrame,
        checkpoint: str,
        trigger_interval: timedelta | None = None,
    ) -> StreamingQuery:
        """Ingest a stream of order messages."""
        parsed = parse_purchases(messages)
        projected = parsed if self.keep_payloads else parsed.drop("payload")
        return for_each_batch(projected, self._process, checkpoint, trigger_interval)

    def _process(self, parsed: DataFrame, tag: str) -> None:
        counts = quality.batch_quality_counts(parsed, threshold=self.threshold).first()
        appends = []
        if counts.valid_count:
            appends.append((self.valid, quality.valid_purchases(parsed)))
        if counts.invalid_count:
            appends.append((self.invalid, quality.invalid_purchases(parsed)))
        if counts.invalid_count and self.keep_payloads:
            appends.append((self.rejected, quality.rejected_with_reasons(parsed)))
        if counts.high_value_count:
            appends.append(
                (self.alerts, quality.high_value_alerts(parsed, self.threshold))
            )
        append_all(appends, tag)
        counts_df = create_literal_df(
            parsed.sparkSession, [(tag, *counts)], _BATCH_COUNTS_SCHEMA
        )
        self.batch_counts.append(counts_df, tag)


class AlertOutbox:
    """Writes only high-value order alerts, so they are not delayed by order store writes."""

    def __init__(
        self, output: str, threshold: float = quality.HIGH_VALUE_THRESHOLD
    ) -> None:
        self.threshold = threshold
        self.table = AppendTable(output, ALERT_SCHEMA)

    def start(
        self,
        messages: DataFrame,
        checkpoint: str,
        trigger_interval: timedelta | None = None,
    ) -> StreamingQuery:
        """Generate alerts from a stream of order messages."""
        alerts = quality.high_value_alerts(parse_purchases(messages), self.threshold)
        return append_to_folder(alerts, self.table.path, checkpoint, trigger_interval)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the alerts written so far."""
        return self.table.read(spark)


class DistinctOrders:
    """Deduplicates valid orders, regardless of how far apart the duplicates arrive.

    Duplicates have the same order ID, user, total and time. An order ID that is resent with a
    different user, total or time is kept.
    """

    IDENTITY = ("order_id", "user_id", "order_time", "total_price")

    def __init__(self, output: str) -> None:
        self.table = AppendTable(output, ORDER_SCHEMA)

    def start(
        self,
        messages: DataFrame,
        checkpoint: str,
        trigger_interval: timedelta | None = None,
    ) -> StreamingQuery:
        """Deduplicate a stream of order messages."""
        orders = deduplicate_stream(valid_orders(messages), self.IDENTITY).drop(
            "msg_offset"
        )
        return append_to_folder(orders, self.table.path, checkpoint, trigger_interval)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the deduplicated orders written so far."""
        return self.table.read(spark)
