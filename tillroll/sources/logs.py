"""Batch and streaming readers for Parquet logs of JSON payloads (API requests, folder topics)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.sources import files
from tillroll.sources.stores import scan

# Split a backlog into micro-batches so that a failure reprocesses only part of it.
_FILES_PER_BATCH = 1000


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a log file or folder. The schema's first column must be a row ID or offset."""
    df = scan(spark, path, schema)
    return _repartition_for_parsing(df) if files.is_file(spark, path) else df


def stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single file, or all existing and future files under a folder."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files.is_file(spark, path):
        # The streaming file source only accepts folders and globs.
        folder, separator, filename = path.rpartition("/")
        return _repartition_for_parsing(
            reader.parquet(f"{folder}{separator}{{{filename}}}")
        )
    return reader.option(
        "maxFilesPerTrigger", files_per_batch or _FILES_PER_BATCH
    ).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw, unvalidated API request log."""
    return read(spark, path, schemas.REQUEST_SCHEMA)


def stream_requests(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the API request log as a stream."""
    return stream(spark, path, schemas.REQUEST_SCHEMA, files_per_batch)


def _repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition by the first column to parallelize JSON parsing.

    A single file may be read by just one task, and parsing costs far more than the shuffle.
    """
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, df.columns[0]
    )
