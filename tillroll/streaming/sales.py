"""Streaming sales aggregates from the order topic. All valid messages count, even duplicates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import round_to_cents
from tillroll.functions.times import HOUR, time_bucket_start
from tillroll.operators.lines import order_lines, explode_known_product_ids
from tillroll.operators.sales import product_sales
from tillroll.plans.ranking import top_n_per_group
from tillroll.sources.tables import CounterTable
from tillroll.streaming.lanes import salted_stream_join, resolve_salt_buckets
from tillroll.streaming.live import LiveTable
from tillroll.streaming.orders import valid_orders
from tillroll.streaming.runner import deduplicate_stream, for_each_batch


class LiveProductSales(LiveTable):
    """Units sold per product. Each micro-batch increments the totals without reading the table."""

    SCHEMA = "product_id string, total_sold bigint"
    KEYS = ("product_id",)
    TABLE = CounterTable

    def adopt(self, purchases: DataFrame) -> None:
        """Seed the totals from stored orders. Only takes effect before the first run."""
        self.table.adopt(product_sales(purchases))

    def _changes(self, messages: DataFrame) -> DataFrame:
        return order_lines(valid_orders(messages), ["product_id", "item_count"])

    def _apply(self, lines: DataFrame, batch_tag: str) -> None:
        increments = lines.groupBy("product_id").agg(
            F.expr("sum(item_count) AS total_sold")
        )
        self.table.upsert(increments, batch_tag)


class LiveHourlyRevenue(LiveTable):
    """Order count and revenue per event-time hour (UTC) and payment type."""

    SCHEMA = """window_start timestamp, payment_type string, order_count bigint, revenue double,
                largest_order double"""
    KEYS = ("window_start", "payment_type")

    def _changes(self, messages: DataFrame) -> DataFrame:
        return (
            valid_orders(messages)
            .filter("order_time IS NOT NULL")
            .groupBy(
                time_bucket_start("order_time", HOUR).alias("window_start"),
                "payment_type",
            )
            .agg(
                F.expr("count(*) AS order_count"),
                F.expr("sum(total_price) AS revenue"),
                F.expr("max(total_price) AS largest_order"),
            )
        )


class LiveTopCustomers(LiveTable):
    """Top N customers by spend per one-hour window, sliding every 15 minutes.

    All customer totals are kept in streaming state, and only the top N are written to the table.
    Totals never decrease, so a window's new top N can be computed from its previous top N and the
    customers updated in the current micro-batch.
    """

    SCHEMA = "window_start timestamp, rank int, user_id string, total_spent double"
    KEYS = ("window_start", "rank")

    def __init__(self, output: str, n: int = 10) -> None:
        super().__init__(output)
        self.n = n

    def _changes(self, messages: DataFrame) -> DataFrame:
        return (
            valid_orders(messages)
            .groupBy(F.window("order_time", "1 hour", "15 minutes"), "user_id")
            .agg(F.expr("sum(total_price) AS total_spent"))
            .selectExpr("window.start AS window_start", "user_id", "total_spent")
        )

    def _apply(self, totals: DataFrame, batch_tag: str) -> None:
        previous_top_n = self.table.lookup(totals.select("window_start")).drop("rank")
        candidates = (
            totals.union(previous_top_n)
            .groupBy("window_start", "user_id")
            .agg(F.expr("max(total_spent) AS total_spent"))
        )
        order_by = [round_to_cents("total_spent").desc(), "user_id"]
        self.table.upsert(
            top_n_per_group(candidates, ["window_start"], order_by, self.n), batch_tag
        )


class LivePairCounts(LiveTable):
    """Number of orders containing each product pair, including products added to an order later.

    The products seen per order are kept in streaming state. Only products new to an order are
    joined with its other products, so each pair is emitted once and duplicate messages emit none.
    """

    SCHEMA = "product_a string, product_b string, pair_count bigint"
    KEYS = ("product_a", "product_b")
    TABLE = CounterTable

    def start(
        self, messages: DataFrame, checkpoint: str, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start the streaming query that updates the table from order messages."""
        items = self._changes(messages)
        join_sides = (items.toDF("order_id", name) for name in self.KEYS)
        salt_buckets = resolve_salt_buckets(messages.sparkSession, checkpoint)
        pairs = salted_stream_join(
            *join_sides, ["order_id"], self.KEYS, salt_buckets, mirrored=True
        )
        return for_each_batch(
            pairs.select(*self.KEYS), self._apply, checkpoint, interval, "append"
        )

    def _changes(self, messages: DataFrame) -> DataFrame:
        lines = explode_known_product_ids(
            valid_orders(messages), "order_id", "msg_offset"
        )
        return deduplicate_stream(lines, ["order_id", "product_id"]).drop("msg_offset")

    def _apply(self, pairs: DataFrame, batch_tag: str) -> None:
        # A pair can arrive as (a, b) or (b, a). The union processes each ordering in separate
        # tasks, which halves the number of pairs one task counts for a very large order.
        swapped = pairs.select("product_b", "product_a")
        ordered = pairs.union(swapped).filter("product_a < product_b")
        self.table.upsert(
            ordered.groupBy(*self.KEYS).agg(F.expr("count(*) AS pair_count")), batch_tag
        )
