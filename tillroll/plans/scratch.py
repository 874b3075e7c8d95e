"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import is_local


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`.

    If no checkpoint directory is set, a local session falls back to a temporary directory. On a
    cluster this raises RuntimeError, because nodes cannot read each other's local files.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir or urlparse(configured_dir).path.strip("./") in current_dir
    ):
        return current_dir
    if not configured_dir and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` and truncate its lineage, for results read more than once."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, truncating its lineage.

    Unlike `checkpoint`, this gives Spark accurate size statistics. That lets it choose broadcast
    joins and keeps size estimates from compounding across loop iterations.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_counts(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int, int]:
    """Return the materialized `df`, its row count and the number of rows matching `condition`."""
    materialized = materialize(df)
    return (
        materialized,
        *materialized.selectExpr("count(*)", f"count_if({condition})").first(),
    )
