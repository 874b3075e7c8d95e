"""Customer features and segments, updated incrementally from the order topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import is_finite
from tillroll.models.segments import FEATURES, SegmentModel, fit_segment_model
from tillroll.operators.customers import finite_customer_features
from tillroll.operators.lines import explode_known_product_ids
from tillroll.plans.scratch import checkpoint
from tillroll.sources import files
from tillroll.streaming.live import LiveTable
from tillroll.streaming.orders import valid_orders
from tillroll.streaming.runner import deduplicate_stream


class LiveCustomerFeatures(LiveTable):
    """Tracks each customer's total spending, order count, distinct products and latest order.

    State holds one row per customer and product, avoiding per-customer sets that could grow large.
    """

    SCHEMA = """user_id string, total_spending double, order_count bigint, distinct_products bigint,
                last_order_id string, last_order_time timestamp"""
    KEYS = ("user_id",)

    def _changes(self, messages: DataFrame) -> DataFrame:
        orders = valid_orders(messages)
        order_totals = orders.selectExpr(
            "user_id",
            "total_price",
            "struct(order_time, msg_offset, order_id) AS placed",
        )
        order_lines = explode_known_product_ids(orders, "user_id", "msg_offset")
        new_products = deduplicate_stream(
            order_lines, ["user_id", "product_id"]
        ).select("user_id")
        return (
            order_totals.unionByName(new_products, allowMissingColumns=True)
            .groupBy("user_id")
            .agg(
                F.expr("sum(total_price) AS total_spending"),
                F.expr("count(placed) AS order_count"),
                F.expr("count_if(placed IS NULL) AS distinct_products"),
                F.expr("max(placed) AS latest"),
            )
            .selectExpr(
                "* EXCEPT (latest)",
                "latest.order_id AS last_order_id",
                "latest.order_time AS last_order_time",
            )
        )


class LiveSegments(LiveTable):
    """Assigns each customer a segment using a saved model, which the stream never retrains.

    `rescored` flags customers who have ordered since the model was trained. Their totals are kept
    in streaming state, seeded once from the initial snapshot, so batches never re-read the table.
    """

    SCHEMA = """user_id string, total_spending double, order_count bigint, segment int,
                rescored boolean"""
    KEYS = ("user_id",)

    def __init__(self, output: str, k: int = 3, seed: int = 42) -> None:
        super().__init__(output)
        self.k = k
        self.seed = seed
        self.model_path = f"{output}/model"

    def adopt(self, purchases: DataFrame) -> None:
        """Train on stored orders and segment their customers. Call once before the first run."""
        spark = purchases.sparkSession
        if self.table.is_created(spark):
            return
        features = checkpoint(finite_customer_features(purchases))
        if not files.find_committed_folder(spark, self.model_path):
            fit_segment_model(features, self.k, self.seed).save(spark, self.model_path)
        segments = self.model(spark).assign(features)
        self.table.adopt(segments.withColumn("rescored", F.lit(False)))

    def model(self, spark: SparkSession) -> SegmentModel:
        """Load the saved model."""
        return SegmentModel.load(spark, self.model_path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, adding each segment's cluster centre."""
        return self.model(spark).with_centres(super().read(spark))

    def _changes(self, messages: DataFrame) -> DataFrame:
        orders = valid_orders(messages).filter(is_finite(F.col("total_price")))
        initial_state = self.table.adopted_stream(messages.sparkSession).drop("segment")
        return (
            initial_state.union(
                orders.selectExpr("user_id", "total_price", "1L", "true")
            )
            .groupBy("user_id")
            .agg(
                *(F.sum(c).alias(c) for c in FEATURES),
                F.expr("max(rescored) AS rescored"),
            )
            .filter("rescored")
        )

    def _apply(self, totals: DataFrame, tag: str) -> None:
        self.table.upsert(self.model(totals.sparkSession).assign(totals), tag)
