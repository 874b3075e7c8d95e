"""Data retention: purge dormant users from all stores in a single job."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import timestamp_literal, parse_time
from tillroll.plans.scratch import materialize
from tillroll.plans.skew import skew_join
from tillroll.session import run_concurrently
from tillroll.sources import files, shop

ERASED = "erased"


def purge_dormant_accounts(
    events: DataFrame,
    purchases: DataFrame,
    counts: DataFrame,
    cutoff: datetime,
    output_dir: str,
) -> DataFrame:
    """Write the three stores to `output_dir`, purging users last seen before `cutoff`.

    Their events and counts are dropped. Their orders are kept to preserve sales totals, with user
    and session IDs masked as `erased`. Users with no known timestamp are not considered dormant.
    Verifies the output and returns each dormant user with `last_seen` and affected row counts.
    """
    spark = events.sparkSession
    dormant_users = materialize(_find_dormant_users(events, purchases, counts, cutoff))
    erasure_markers = dormant_users.select("user_id", F.lit(ERASED).alias("mark"))

    def drop_dormant_users(df: DataFrame) -> DataFrame:
        return skew_join(df, erasure_markers, ["user_id"], "left_anti").select(
            *df.columns
        )

    mask_exprs = {name: F.coalesce("mark", name) for name in ("user_id", "session_id")}
    masked_df = skew_join(purchases, erasure_markers, ["user_id"], "left").withColumns(
        mask_exprs
    )
    purged_tables = {
        shop.USER_EVENTS: drop_dormant_users(events),
        shop.STORED_EVENT_COUNTS: drop_dormant_users(counts),
        shop.PURCHASES: masked_df.select(*purchases.columns),
    }
    write_tasks = (
        partial(files.write_new_folder, df, shop.table_path(output_dir, table))
        for table, df in purged_tables.items()
    )
    run_concurrently(spark, write_tasks)
    _verify_purge(dormant_users, purchases.count(), output_dir)
    return dormant_users


def _find_dormant_users(
    events: DataFrame, purchases: DataFrame, counts: DataFrame, cutoff: datetime
) -> DataFrame:
    seen_at = parse_time(F.col("event_time")).alias("seen_at")
    activity = (
        events.select("user_id", seen_at, F.lit("event").alias("kind"))
        .union(counts.selectExpr("user_id", "NULL", "'count'"))
        .union(purchases.selectExpr("user_id", "order_time", "'order'"))
    )
    activity_by_user = activity.filter(F.col("user_id") != ERASED).groupBy("user_id")
    return activity_by_user.agg(
        F.expr("max(seen_at) AS last_seen"),
        F.expr("count_if(kind = 'event') AS events_removed"),
        F.expr("count_if(kind = 'count') AS counts_removed"),
        F.expr("count_if(kind = 'order') AS orders_masked"),
    ).filter(F.col("last_seen") < timestamp_literal(cutoff))


def _verify_purge(
    dormant_users: DataFrame, expected_orders: int, output_dir: str
) -> None:
    spark = dormant_users.sparkSession
    for read_store in (shop.user_events, shop.stored_event_counts, shop.purchases):
        if (
            not read_store(spark, output_dir)
            .select("user_id")
            .distinct()
            .join(dormant_users, "user_id")
            .isEmpty()
        ):
            raise RuntimeError(
                f"a dormant user remains in {read_store.__name__} under {output_dir}"
            )
    if shop.purchases(spark, output_dir).count() != expected_orders:
        raise RuntimeError(
            f"the order store under {output_dir} does not hold all {expected_orders} orders"
        )
