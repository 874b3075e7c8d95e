"""Helpers for any Hadoop-compatible file system. No data is ever deleted or overwritten.

Object stores cannot rename a folder atomically, so a table is written directly to its final path
and is considered committed only once Spark has written the `_SUCCESS` marker.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

ATTEMPT_SEPARATOR = "~"

_SUCCESS_MARKER = "_SUCCESS"
_TEMPORARY_DIR = "_temporary"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if the path does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def last_name(path: str) -> str:
    """Return the last component (basename) of a path."""
    return path.rpartition("/")[2]


def write_marker(spark: SparkSession, folder: str, note: str) -> None:
    """Store a short string atomically as the name of an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{note}")
    fs.create(hadoop_path, False).close()


def read_marker(spark: SparkSession, folder: str) -> str | None:
    """Return the name of the marker file in the folder, or None if there is none."""
    return next(map(last_name, glob_paths(spark, f"{folder}/[!.]*")), None)


def get_or_create_marker(spark: SparkSession, folder: str, note: str) -> str:
    """Return the folder's existing marker, or write `note` as its marker and return it."""
    if existing_marker := read_marker(spark, folder):
        return existing_marker
    write_marker(spark, folder, note)
    return note


def write_new_folder(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet and a `_SUCCESS` marker to a new folder, failing if the path exists."""
    if exists(rows.sparkSession, path):
        raise FileExistsError(path)
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(path, partitionBy=list(partition_by) or None)


def write_once(rows: DataFrame, path: str) -> str:
    """Write idempotently, skipping an already committed path, and return the committed folder.

    Failed attempts are left uncommitted, and retries write to `path~1`, `path~2`, ...
    """
    folder, is_committed = _resolve_attempt_folder(rows.sparkSession, path)
    if not is_committed:
        write_new_folder(rows, folder)
    return folder


def find_committed_folder(spark: SparkSession, path: str) -> str | None:
    """Return the folder that `write_once` committed for this path, or None."""
    folder, is_committed = _resolve_attempt_folder(spark, path)
    return folder if is_committed else None


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the folders that match a glob pattern and contain a `_SUCCESS` marker."""
    return [
        marker.rpartition("/")[0]
        for marker in glob_paths(spark, f"{pattern}/{_SUCCESS_MARKER}")
    ]


def list_readable_paths(spark: SparkSession, path: str) -> list[str]:
    """Return a store's committed batch folders, or its own path if not partitioned by batch."""
    if is_file(spark, path) or exists(spark, f"{path}/{_SUCCESS_MARKER}"):
        return [path]
    if exists(spark, f"{path}/{_TEMPORARY_DIR}"):
        raise OSError(f"{path} has not been written to its end")
    batch_glob = f"{path}/batch=*"
    return list_committed_folders(spark, batch_glob) or (
        [] if glob_paths(spark, batch_glob) else [path]
    )


def _resolve_attempt_folder(spark: SparkSession, path: str) -> tuple[str, bool]:
    for attempt in count():
        folder = f"{path}{ATTEMPT_SEPARATOR}{attempt}" if attempt else path
        if not exists(spark, folder):
            return folder, False
        if exists(spark, f"{folder}/{_SUCCESS_MARKER}"):
            return folder, True
