"""Running sums and lagged values over ordered rows, without sorting a hot key in one task.

Rows with hot keys are range-partitioned into consecutive slices. Each slice is aggregated to one
row, and the aggregate of all preceding slices is prepended to it as a carry-in row. A window per
key and slice then gives the same result as a window per key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.scratch import checkpoint
from tillroll.plans.skew import HotKeys
from tillroll.session import get_shuffle_partitions


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    by: HotKeys | None,
) -> DataFrame:
    """Add a running sum of each expression in `sums`, up to and including the current row.

    `by` gives the window's partition columns and their hot keys; if None, the sums run over the
    whole table. `order_by` must have no ties.
    """
    return _prefix_scan(
        df.withColumns(dict(sums)), order_by, list(sums), by, F.sum, F.sum, 0
    )


def with_previous(
    df: DataFrame, order_by: Sequence[str], values: Mapping[str, Column], by: HotKeys
) -> DataFrame:
    """Add the previous non-null value of each expression in `values`, within the same key.

    `order_by` is ascending and must have no ties among rows with a non-null value.
    """

    def last_non_null_in_slice(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*order_by)))

    def last_non_null_in_window(name: str) -> Column:
        return F.last(name, ignorenulls=True)

    values_df = df.withColumns(dict(values))
    return _prefix_scan(
        values_df,
        order_by,
        list(values),
        by,
        last_non_null_in_slice,
        last_non_null_in_window,
        -1,
    )


def _prefix_scan(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    by: HotKeys | None,
    slice_agg: Callable[[str], Column],
    window_agg: Callable[[str], Column],
    frame_end: int,
) -> DataFrame:
    def apply_window(input_df: DataFrame, window: Window, end: int) -> DataFrame:
        frame = window.rowsBetween(Window.unboundedPreceding, end)
        return input_df.withColumns(
            {name: window_agg(name).over(frame) for name in value_cols}
        )

    keys = [] if by is None else by.keys
    if by is not None and not by:
        return apply_window(df, Window.partitionBy(*keys).orderBy(*order_by), frame_end)

    is_hot = F.lit(True) if by is None else by.matches()
    sliced = checkpoint(
        df.filter(is_hot)
        .repartitionByRange(get_shuffle_partitions(df.sparkSession), *keys, *order_by)
        .withColumn("_slice", F.spark_partition_id())
    )
    summaries = sliced.groupBy(*keys, "_slice").agg(
        *(slice_agg(c).alias(c) for c in value_cols)
    )
    carry_in = apply_window(summaries, Window.partitionBy(*keys).orderBy("_slice"), -1)
    combined = sliced.unionByName(
        df.filter(~is_hot), allowMissingColumns=True
    ).unionByName(
        carry_in.withColumn("_opening", F.lit(True)), allowMissingColumns=True
    )
    window = Window.partitionBy(*keys, "_slice").orderBy(
        F.asc_nulls_last("_opening"), *order_by
    )
    result = apply_window(combined, window, frame_end)
    return result.filter(F.isnull("_opening")).drop("_slice", "_opening")
