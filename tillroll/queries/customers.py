"""Customer queries: spending, retention, similarity and conversion funnels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import retention
from tillroll.operators import customers, journeys, networks
from tillroll.plans.scratch import new_scratch_path
from tillroll.queries.period import REPORT_TIME, RETURN_CUTOFF
from tillroll.sources import shop


def _read_events_and_purchases(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return shop.user_events(spark, data_dir), shop.purchases(spark, data_dir)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend and order count per customer."""
    return customers.customer_features(shop.purchases(spark, data_dir))


def trailing_hour_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's trailing one-hour spend per order, to detect split large orders."""
    return customers.trailing_spend(shop.purchases(spark, data_dir))


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(shop.purchases(spark, data_dir), as_of)


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each weekly first-purchase cohort who buy again in later weeks."""
    return customers.weekly_cohort_retention(shop.purchases(spark, data_dir))


def product_repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who repurchase each product on a later day, and measure the interval."""
    return customers.product_repurchase_intervals(shop.purchases(spark, data_dir))


def lookalike_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each customer to another who bought a nearly identical set of products."""
    return networks.lookalike_customers(shop.purchases(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs that are linked by shared sessions."""
    return networks.linked_accounts(*_read_events_and_purchases(spark, data_dir))


def customer_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize browsing activity, orders and spend per user."""
    return journeys.customer_activity_profile(
        *_read_events_and_purchases(spark, data_dir)
    )


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions in the visit-basket-order funnel, with and without review views."""
    return journeys.session_funnel(*_read_events_and_purchases(spark, data_dir))


def abandoned_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products added to the basket but not ordered in the same session."""
    return journeys.abandoned_baskets(*_read_events_and_purchases(spark, data_dir))


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions with page views, review views, basket additions and purchases per product."""
    return journeys.product_conversion(*_read_events_and_purchases(spark, data_dir))


def last_event_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchased product to the buyer's last prior event for it and the price shown."""
    return journeys.last_event_before_purchase(
        *_read_events_and_purchases(spark, data_dir)
    )


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between event types within a session, including elapsed time."""
    return journeys.event_transitions(shop.user_events(spark, data_dir))


def dormant_account_purge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = RETURN_CUTOFF,
) -> DataFrame:
    """Rewrite the stores without users last active before the cutoff, and return those users."""
    return retention.purge_dormant_accounts(
        *_read_events_and_purchases(spark, data_dir),
        shop.stored_event_counts(spark, data_dir),
        cutoff,
        output or new_scratch_path(spark, "purged-stores"),
    )
