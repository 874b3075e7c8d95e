"""Base class for tables that are updated incrementally from a stream.

Client clocks can be off by years in either direction, so no job uses a watermark. Late data is
never dropped, and results do not depend on batch boundaries or arrival order.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.tables import KeyedTable
from tillroll.streaming.runner import for_each_batch


class LiveTable(ABC):
    """A keyed table under `output`, updated by upserting each micro-batch's changed rows."""

    SCHEMA: ClassVar[str]
    KEYS: ClassVar[Sequence[str]]
    TABLE: ClassVar[type[KeyedTable]] = KeyedTable

    def __init__(self, output: str) -> None:
        self.output = output
        self.table = self.TABLE(f"{output}/table", self.SCHEMA, self.KEYS)

    def start(
        self,
        messages: DataFrame,
        checkpoint: str,
        trigger_interval: timedelta | None = None,
    ) -> StreamingQuery:
        """Start updating the table from a stream of messages."""
        return for_each_batch(
            self._changes(messages), self._apply, checkpoint, trigger_interval
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read(spark)

    @abstractmethod
    def _changes(self, messages: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `_apply`."""

    def _apply(self, changes: DataFrame, tag: str) -> None:
        self.table.upsert(changes, tag)
