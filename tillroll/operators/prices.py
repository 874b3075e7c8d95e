"""Product price history, reconstructed from the prices observed in events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import is_finite
from tillroll.operators.journeys import timed_events
from tillroll.plans.ordered import with_running_sums, with_previous
from tillroll.plans.skew import HotKeys


def product_price_history(events: DataFrame) -> DataFrame:
    """Build contiguous SCD Type 2 price periods per product; the latest has a null `valid_to`.

    Events with the same product and timestamp count once in `observations`, at their lowest price.
    """
    price_events = events.select(
        "attributes.product_id", "attributes.price", "event_time"
    ).filter(F.isnotnull("product_id") & is_finite(F.col("price")))
    hot_keys = HotKeys.find(price_events, ["product_id"])
    grouped_events = timed_events(price_events, "product_id", "price").groupBy(
        "product_id", "seen_at"
    )
    with_change_flags = with_previous(
        grouped_events.agg(F.expr("min(price) AS price")),
        ["seen_at"],
        {"before": F.col("price")},
        hot_keys,
    ).withColumn("opens", F.expr("price IS DISTINCT FROM before"))
    with_period_ids = with_running_sums(
        with_change_flags, ["seen_at"], {"period": F.col("opens").cast("int")}, hot_keys
    )
    # Emit each period's first observation twice, since it also closes the previous period.
    closing_flags = F.expr("explode(if(opens, array(false, true), array(false)))")
    period_rows = with_period_ids.withColumn("closes", closing_flags)
    return (
        period_rows.groupBy("product_id", F.expr("period - int(closes) AS period"))
        .agg(
            F.expr("min(seen_at) AS valid_from"),
            F.expr("max(if(closes, seen_at, NULL)) AS valid_to"),
            F.expr("min_by(price, seen_at) AS price"),
            F.expr("count_if(NOT closes) AS observations"),
        )
        .filter("period > 0")
        .drop("period")
    )
