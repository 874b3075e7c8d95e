"""SparkSession setup with tuned defaults, and accessors for the library's configuration."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

BROADCAST_BYTES = "spark.tillroll.broadcastBytes"
HOT_KEY_ROWS = "spark.tillroll.hotKeyRows"
PAIR_TILE_SIZE = "spark.tillroll.pairTileSize"

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# These do not affect results. Microsecond timestamps have the statistics Parquet needs for row
# group pruning. Sketches fit in memory for far more than Spark's default of 128 groups per task.
_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Streaming state never expires, so store it on disk in RocksDB rather than on the heap.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = Lock()


def build_session(
    name: str = "tillroll", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, applying the recommended defaults for unset config keys."""
    spark = (
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(config or {}))
        .getOrCreate()
    )
    _apply_defaults(spark, _SESSION_DEFAULTS)
    return spark


@contextmanager
def stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults; a query copies the session config when it starts."""
    with _STREAM_START_LOCK:
        shuffle_config = {_SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark))}
        applied_keys = _apply_defaults(spark, {**_STREAM_DEFAULTS, **shuffle_config})
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def _apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps that submit Spark jobs concurrently, and wait for all of them.

    The steps inherit the caller's job group, so cancelling that group also cancels their jobs.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, or the default parallelism if unset in local mode."""
    if spark.conf.get(_SHUFFLE_PARTITIONS, None) is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_BYTES, str(16 << 20)))


def get_hot_key_threshold(spark: SparkSession, total_rows: int) -> float:
    """Return the row count above which a hot key is split.

    Defaults to the average rows per shuffle partition, with a floor because small keys are not
    worth splitting.
    """
    configured = spark.conf.get(HOT_KEY_ROWS, None)
    return (
        int(configured)
        if configured
        else max(25_000, total_rows / get_shuffle_partitions(spark))
    )


def get_pair_tile_size(spark: SparkSession) -> int:
    """Return the maximum basket size for generating pairs in one row; larger baskets are tiled."""
    return int(spark.conf.get(PAIR_TILE_SIZE, "1000"))
