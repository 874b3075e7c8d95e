"""Streaming jobs for user sessionization, basket-to-order conversion and topic health."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.times import HOUR, to_micros, seconds_between, time_bucket_index
from tillroll.operators.decoding import parse_events, parse_message_times
from tillroll.operators.journeys import IS_ADD, timed_events
from tillroll.operators.quality import topic_health
from tillroll.sources import files
from tillroll.sources.tables import AppendTable
from tillroll.streaming.lanes import salted_stream_join, resolve_salt_buckets
from tillroll.streaming.live import LiveTable
from tillroll.streaming.orders import valid_orders
from tillroll.streaming.runner import append_to_folder

# Longer time slots replicate fewer basket additions, but compare more rows for sessions that
# stay active for hours.
_WINDOWS_PER_SLOT = 4


class LiveTopicHealth(LiveTable):
    """Counts unparseable, undated, late and future-dated messages per topic and arrival hour.

    The input must have a `topic` column, as added by `with_topic_names`.
    """

    SCHEMA = """topic string, window_start timestamp, messages bigint, unparseable bigint,
                no_time bigint, late bigint, ahead bigint"""
    KEYS = ("topic", "window_start")

    def _changes(self, messages: DataFrame) -> DataFrame:
        return topic_health(parse_message_times(messages))


class LiveActivitySessions(LiveTable):
    """Sessionizes each user's events, ending a session after more than `gap` of inactivity.

    Events in the same time slot of length `gap` always belong to the same session. The stream
    therefore aggregates by user and slot, with partial aggregation before the shuffle, and `read`
    merges adjacent slots into sessions. A late event updates one slot, and merges two sessions if
    it closes the gap between them.
    """

    SCHEMA = """user_id string, slot bigint, first_time timestamp, last_time timestamp,
                event_count bigint, basket_adds bigint"""
    KEYS = ("user_id", "slot")

    def __init__(self, output: str, gap: timedelta = timedelta(minutes=30)) -> None:
        super().__init__(output)
        self.gap = gap

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per user and session, including sessions that are still open."""
        # Skew is bounded: even the most active user has at most one row per time slot.
        user_window = Window.partitionBy("user_id").orderBy("slot")
        idle_seconds = seconds_between(
            F.lag("last_time").over(user_window), "first_time"
        )
        return (
            self.table.read(spark)
            .withColumn("starts_anew", idle_seconds > self.gap.total_seconds())
            .withColumn("spell", F.count_if("starts_anew").over(user_window))
            .groupBy("user_id", "spell")
            .agg(
                F.expr("min(first_time) AS first_time"),
                F.expr("max(last_time) AS last_time"),
                F.expr("sum(event_count) AS event_count"),
                F.expr("sum(basket_adds) AS basket_adds"),
            )
            .drop("spell")
        )

    def _changes(self, messages: DataFrame) -> DataFrame:
        events = parse_events(messages).filter("user_id IS NOT NULL")
        return (
            timed_events(events, "user_id", "event_name")
            .groupBy("user_id", time_bucket_index("seen_at", self.gap).alias("slot"))
            .agg(
                F.expr("min(seen_at) AS first_time"),
                F.expr("max(seen_at) AS last_time"),
                F.expr("count(*) AS event_count"),
                F.expr(f"count_if({IS_ADD}) AS basket_adds"),
            )
        )


class BasketToOrder:
    """Joins basket additions to orders for the same session and product up to `within` later.

    Both sides are buffered in streaming state, so either may arrive first. The join key is session,
    product and time slot, which reduces skew from crawler sessions. A slot is several times longer
    than `within`, so most additions are stored in only one slot. Heavily duplicated additions or
    orders are spread across `lanes` salt buckets. By default, that count is derived from the Spark
    session's shuffle partitions on the first run. `within` must not change once a checkpoint
    exists.
    """

    SCHEMA = """event_offset bigint, order_offset bigint, order_id string, product_id string,
                seconds_to_order double"""

    def __init__(
        self, output: str, within: timedelta = HOUR, lanes: int | None = None
    ) -> None:
        self.table = AppendTable(output, self.SCHEMA)
        self.within = within
        self.lanes = lanes

    def start(
        self,
        event_messages: DataFrame,
        order_messages: DataFrame,
        checkpoint: str,
        trigger_interval: timedelta | None = None,
    ) -> StreamingQuery:
        """Start the stream-stream join of event messages and order messages."""
        slot_length = self._slot_length(event_messages.sparkSession, checkpoint)
        streams = self._additions(event_messages, slot_length), self._ordered(
            order_messages, slot_length
        )
        join_keys = ["session_id", "product_id", "slot"]
        salt_cols = ("event_offset", "order_offset")
        salt_buckets = resolve_salt_buckets(
            event_messages.sparkSession, checkpoint, self.lanes
        )
        matches = (
            salted_stream_join(*streams, join_keys, salt_cols, salt_buckets)
            .withColumn("seconds_to_order", seconds_between("seen_at", "order_time"))
            .filter(F.col("seconds_to_order").between(0, self.within.total_seconds()))
            .select(
                "event_offset",
                "order_offset",
                "order_id",
                "product_id",
                "seconds_to_order",
            )
        )
        return append_to_folder(matches, self.table.path, checkpoint, trigger_interval)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the matches found so far."""
        return self.table.read(spark)

    def _slot_length(self, spark: SparkSession, checkpoint: str) -> timedelta:
        """Return the slot length used by the checkpoint's state, fixed on the first run."""
        # Checkpoints created without this marker use one window per slot.
        windows = (
            1 if files.exists(spark, f"{checkpoint}/offsets") else _WINDOWS_PER_SLOT
        )
        stored = files.get_or_create_marker(
            spark, f"{checkpoint}/windows-per-slot", str(windows)
        )
        return int(stored) * self.within

    def _additions(self, messages: DataFrame, slot_length: timedelta) -> DataFrame:
        """Assign each basket addition to its slot, and to the next if its order may fall there."""
        adds = (
            parse_events(messages)
            .filter(IS_ADD)
            .withColumnRenamed("msg_offset", "event_offset")
        )
        deadline = F.timestamp_micros(F.unix_micros("seen_at") + to_micros(self.within))
        slots = F.sequence(
            time_bucket_index("seen_at", slot_length),
            time_bucket_index(deadline, slot_length),
        )
        timed_adds = timed_events(
            adds, "event_offset", "session_id", "attributes.product_id"
        )
        return timed_adds.withColumn("slot", F.explode(slots))

    def _ordered(self, messages: DataFrame, slot_length: timedelta) -> DataFrame:
        """Explode each valid order into one row per distinct product."""
        return valid_orders(messages).select(
            F.expr("msg_offset AS order_offset"),
            "order_id",
            "session_id",
            "order_time",
            time_bucket_index("order_time", slot_length).alias("slot"),
            F.expr("explode(array_distinct(products.product_id)) AS product_id"),
        )
