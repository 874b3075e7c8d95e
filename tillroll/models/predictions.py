"""Purchase propensity, repeat purchase and product demand models.

Each model is trained on data before a cutoff, and its predictions are returned alongside the actual
outcomes after the cutoff, so every run doubles as a backtest.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import (
    DAY,
    timestamp_literal,
    parse_time,
    seconds_between,
    utc_date,
)
from tillroll.models.linear import predicted_probability, predicted_value
from tillroll.operators.journeys import IS_ADD, IS_REVIEW, IS_VISIT
from tillroll.operators.lines import order_lines
from tillroll.plans.scratch import checkpoint

_SESSION_FEATURES = (
    "adds > 0",
    "adds > 1",
    "log1p(adds)",
    "adds / event_count",
    "reviews > 0",
    "log1p(reviews)",
    "log1p(visits)",
    "log1p(seconds)",
)
_CUSTOMER_FEATURES = (
    "log(orders)",
    "log1p(days_since_last)",
    "log1p(days_since_first)",
)
_DEMAND_FEATURES = ("log_mean", "mean_log", "recent_log", "last_log")
_RECENT_WEEKS = 4
_TRAINING_WEEKS = 3


def session_purchase_propensity(
    events: DataFrame, purchases: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the purchase `probability` of each session starting at or after the cutoff."""
    session_events = events.filter("session_id IS NOT NULL").withColumn(
        "at", parse_time(F.col("event_time"))
    )
    activity = session_events.groupBy("session_id").agg(
        (F.min("at") < timestamp_literal(cutoff)).alias("is_past"),
        F.expr("count(*) AS event_count"),
        F.expr(f"count_if({IS_ADD}) AS adds"),
        F.expr(f"count_if({IS_REVIEW}) AS reviews"),
        F.expr(f"count_if({IS_VISIT}) AS visits"),
        seconds_between(F.min("at"), F.max("at")).alias("seconds"),
    )
    labels = purchases.selectExpr("session_id", "true AS bought").distinct()
    sessions = checkpoint(
        activity.join(labels, "session_id", "left").fillna({"bought": False})
    )
    probability = predicted_probability(
        sessions.filter("is_past"), _SESSION_FEATURES, "bought"
    )
    return sessions.filter("NOT is_past").select(
        "session_id", "event_count", "bought", probability.alias("probability")
    )


def repeat_buyer_prediction(
    purchases: DataFrame, cutoff: datetime, horizon: timedelta = timedelta(weeks=4)
) -> DataFrame:
    """Predict the `probability` that each customer known at the cutoff reorders within the horizon.

    The model is trained on a snapshot taken one horizon earlier, so all training labels are known
    by the cutoff.
    """
    training = _build_customer_snapshot(purchases, cutoff, -horizon, horizon)
    probability = predicted_probability(training, _CUSTOMER_FEATURES, "came_back")
    return _build_customer_snapshot(purchases, cutoff, timedelta(), horizon).select(
        "user_id",
        F.expr("orders AS past_orders"),
        "came_back",
        probability.alias("probability"),
    )


def _build_customer_snapshot(
    purchases: DataFrame, cutoff: datetime, offset: timedelta, horizon: timedelta
) -> DataFrame:
    """Build customer features as of `cutoff + offset`, with a `came_back` label for the horizon."""
    as_of = timestamp_literal(cutoff, offset)
    past_time = F.when(F.col("order_time") < as_of, F.col("order_time"))
    return (
        purchases.filter(
            F.col("order_time") < timestamp_literal(cutoff, offset + horizon)
        )
        .groupBy("user_id")
        .agg(
            F.count(past_time).alias("orders"),
            (seconds_between(F.max(past_time), as_of) / DAY.total_seconds()).alias(
                "days_since_last"
            ),
            (seconds_between(F.min(past_time), as_of) / DAY.total_seconds()).alias(
                "days_since_first"
            ),
            (F.max("order_time") >= as_of).alias("came_back"),
        )
        .filter("orders > 0")
    )


def product_demand_forecast(
    purchases: DataFrame, target_week: date, weeks: int = 11
) -> DataFrame:
    """Forecast units for the week starting at `target_week`, per product sold in the prior `weeks`.

    A single regression across all products predicts log weekly units from the overall average,
    recent average and last value of the preceding weeks.
    """
    start_date = F.lit(target_week - timedelta(weeks=weeks))
    week = F.floor(F.datediff(utc_date("order_time"), start_date) / 7).alias("week")
    sales = checkpoint(
        order_lines(purchases, ["product_id", "item_count"], week)
        .filter(
            f"product_id IS NOT NULL AND item_count > 0 AND week BETWEEN 0 AND {weeks}"
        )
        .groupBy("product_id")
        .agg(
            *(
                F.expr(f"sum(if(week = {w}, item_count, 0)) AS week_{w}")
                for w in range(weeks + 1)
            )
        )
    )
    training_exprs = [
        _build_week_features_sql(w)
        for w in range(max(1, weeks - _TRAINING_WEEKS), weeks)
    ]
    if not training_exprs:
        raise ValueError("a forecast needs at least two weeks of history")
    training = sales.selectExpr(f"inline(array({', '.join(training_exprs)}))").filter(
        "log_mean > 0"
    )
    log_forecast = F.coalesce(
        predicted_value(training, _DEMAND_FEATURES, "log1p(units)"), "mean_log"
    )
    forecast = F.greatest(F.expm1(log_forecast), F.lit(0.0))
    return (
        sales.selectExpr(
            "product_id",
            f"week_{weeks - 1}",
            f"inline(array({_build_week_features_sql(weeks)}))",
        )
        .filter("log_mean > 0")
        .select("product_id", f"week_{weeks - 1}", "units", forecast)
        .toDF("product_id", "last_week_units", "actual_units", "forecast_units")
    )


def _build_week_features_sql(week: int) -> str:
    """Build the SQL for a struct of one week's `units` and features from the preceding weeks."""

    def build_mean_sql(terms: list[str]) -> str:
        return f"({' + '.join(terms)}) / {len(terms)}"

    unit_cols = [f"week_{prior_week}" for prior_week in range(week)]
    log_exprs = [f"log1p({name})" for name in unit_cols]
    return f"""struct(
        week_{week} AS units, log1p({build_mean_sql(unit_cols)}) AS log_mean, {build_mean_sql(log_exprs)} AS mean_log,
        {build_mean_sql(log_exprs[-_RECENT_WEEKS:])} AS recent_log, {log_exprs[-1]} AS last_log)"""
