"""Top-N rows, overall or per group. Each task keeps only its local top N before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows in the given order, with a 1-based `rank` as the first column."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per group: the keys, a 1-based `rank`, then the other columns."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in keys]
    return df.select(*keys, rank.alias("rank"), *other_cols).filter(F.col("rank") <= n)
