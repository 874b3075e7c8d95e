"""Validate API requests, publish accepted ones to a topic and write a receipt for every request."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import intake
from tillroll.sources.tables import AppendTable
from tillroll.sources.topics import Topic
from tillroll.streaming.runner import for_each_batch

_EVENT_RECEIPT_SCHEMA = "request_id bigint, accepted boolean, errors string"
_PURCHASE_RECEIPT_SCHEMA = """request_id bigint, accepted boolean, order_count int, bad_orders int,
                       first_bad int, n_sent int"""


@dataclass(frozen=True)
class Intake:
    """Validates and publishes one request type. Create it with `for_events` or `for_purchases`."""

    topic: Topic
    receipts: AppendTable
    check: Callable[[DataFrame], DataFrame]
    to_messages: Callable[[DataFrame], DataFrame]

    @classmethod
    def for_events(cls, topic: Topic, receipts_path: str) -> Intake:
        """Create an intake that publishes one message per accepted event.

        Each receipt lists the fields that failed validation.
        """
        table = AppendTable(receipts_path, _EVENT_RECEIPT_SCHEMA)
        return cls(topic, table, intake.check_event_contract, intake.event_messages)

    @classmethod
    def for_purchases(cls, topic: Topic, receipts_path: str) -> Intake:
        """Create an intake that publishes one message per order in an accepted request.

        Each receipt records the number of messages sent.
        """
        table = AppendTable(receipts_path, _PURCHASE_RECEIPT_SCHEMA)
        return cls(
            topic, table, intake.check_purchase_contract, intake.split_purchase_requests
        )

    def start(
        self,
        requests: DataFrame,
        checkpoint: str,
        trigger_interval: timedelta | None = None,
    ) -> StreamingQuery:
        """Start validating and publishing a stream of requests."""
        self.topic.create(requests.sparkSession)
        return for_each_batch(
            self.check(requests), self._process, checkpoint, trigger_interval
        )

    def _process(self, validated: DataFrame, tag: str) -> None:
        """Publish a batch, then write its receipts. A batch with receipts is never republished."""
        if not self.receipts.holds(validated.sparkSession, tag):
            self.topic.publish(self.to_messages(validated), tag)
            self.receipts.append(validated, tag)
