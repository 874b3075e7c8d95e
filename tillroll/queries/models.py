"""ML queries: segmentation, recommendations, predictions and anomaly scores."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import anomalies, embeddings, predictions, recommender, segments
from tillroll.operators.customers import finite_customer_features
from tillroll.plans.scratch import checkpoint
from tillroll.queries.period import FORECAST_WEEK, HOLDOUT_START, RETURN_CUTOFF
from tillroll.sources import shop


def _load_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return finite_customer_features(shop.purchases(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and standardized spend and order count per customer."""
    return segments.standardize_features(
        checkpoint(_load_customer_features(spark, data_dir))
    )


def customer_segments(
    spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42
) -> DataFrame:
    """Cluster customers by spend and order count into segments such as rare, regular and top."""
    return segments.customer_segments(_load_customer_features(spark, data_dir), k, seed)


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, average spend and average order count of each of the three segments."""
    return segments.segment_profiles(customer_segments(spark, data_dir))


def segment_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate clustering fit for two to eight segments, to help choose k."""
    return segments.segment_count_selection(_load_customer_features(spark, data_dir))


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each of the three segments."""
    features = checkpoint(_load_customer_features(spark, data_dir))
    model = segments.fit_segment_model(features)
    ranked = segments.segment_top_products(
        shop.purchases(spark, data_dir), model.assign(features)
    )
    return model.with_centres(ranked)


def learned_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Recommend ten new products per customer using collaborative filtering."""
    return recommender.learned_recommendations(shop.purchases(spark, data_dir), cutoff)


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn product embeddings from co-occurrence in sessions and baskets."""
    events = shop.user_events(spark, data_dir)
    purchases = shop.purchases(spark, data_dir)
    return embeddings.product_embeddings(events, purchases)


def session_purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict each recent session's purchase probability from its events."""
    events = shop.user_events(spark, data_dir)
    purchases = shop.purchases(spark, data_dir)
    return predictions.session_purchase_propensity(events, purchases, cutoff)


def repeat_buyer_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETURN_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of ordering again within four weeks."""
    return predictions.repeat_buyer_prediction(shop.purchases(spark, data_dir), cutoff)


def product_demand_forecast(
    spark: SparkSession, data_dir: str, target_week: date = FORECAST_WEEK
) -> DataFrame:
    """Forecast units sold per product in the target week from the preceding eleven weeks."""
    return predictions.product_demand_forecast(
        shop.purchases(spark, data_dir), target_week
    )


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each order from its total and line count."""
    return anomalies.unusual_order_scores(shop.purchases(spark, data_dir))
