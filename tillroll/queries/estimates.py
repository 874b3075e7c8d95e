"""Approximate queries backed by bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import upkeep
from tillroll.operators import sketches
from tillroll.plans.scratch import new_scratch_path
from tillroll.sources import files, shop


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and four-week active users for each day."""
    return sketches.active_users(shop.user_events(spark, data_dir))


def approx_product_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct users per product, reusing any sketches already in `output`."""
    output = output or new_scratch_path(spark, "product-reach")
    sketch_path = f"{output}/sketches"
    if not files.find_committed_folder(spark, sketch_path):
        upkeep.store_reach_sketches(shop.user_events(spark, data_dir), sketch_path)
    return upkeep.reach_with_messages(
        sketch_path, shop.event_topic(data_dir).read(spark)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per payment type, to help set the high-value threshold."""
    return sketches.order_value_quantiles(shop.purchases(spark, data_dir))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter product pairs across all baskets without counting every pair."""
    return sketches.heavy_hitter_pairs(shop.purchases(spark, data_dir))
