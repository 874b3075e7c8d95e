"""Parquet tables with idempotent writes, so retrying a batch never duplicates data.

Each write is identified by a tag, goes to a new folder, and becomes visible once its commit marker
exists. A write whose tag is already committed is skipped. Each table supports one writer at a time
and any number of readers, which see each write atomically.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.plans.lookups import rows_with_keys
from tillroll.schemas import as_struct
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.literals import create_literal_df
from tillroll.sources.stores import scan, scan_store

_ADOPTED = "adopted"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one folder per batch."""

    path: str
    schema: StructType | str

    def holds(self, spark: SparkSession, tag: str) -> bool:
        """Return whether the batch with this tag has been committed."""
        return (
            files.find_committed_folder(spark, f"{self.path}/batch={tag}") is not None
        )

    def append(self, df: DataFrame, tag: str) -> None:
        """Append a batch unless its tag is already committed."""
        files.write_once(
            df.selectExpr(*as_struct(self.schema).names), f"{self.path}/batch={tag}"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all rows, or an empty DataFrame if nothing has been appended yet."""
        schema = as_struct(self.schema)
        if not files.exists(spark, self.path):
            return create_literal_df(spark, [], schema)
        return scan_store(spark, self.path, schema)


def append_all(appends: Sequence[tuple[AppendTable, DataFrame]], tag: str) -> None:
    """Append to several tables concurrently, so a batch only waits for the slowest write."""
    if appends:
        writes = (partial(table.append, df, tag) for table, df in appends)
        run_concurrently(appends[0][1].sparkSession, writes)


class _TableVersion(NamedTuple):
    """A version folder containing the merged result of writes `first` through `number`."""

    number: int
    first: int
    tag: str
    folder: str

    @classmethod
    def named(cls, number: int, first: int, tag: str) -> _TableVersion:
        return cls(number, first, tag, f"version={number:010d}-{first}-{tag}")

    @classmethod
    def parse(cls, folder: str) -> _TableVersion:
        name = folder.removeprefix("version=").partition(files.ATTEMPT_SEPARATOR)[0]
        number, first, tag = name.split("-", 2)
        return cls(int(number), int(first), tag, folder)

    @property
    def writes(self) -> int:
        return self.number - self.first + 1


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Null is treated as a regular key value.

    An upsert writes only the changed rows, and readers take the latest row per key. Every `fan_in`
    folders covering the same number of writes are compacted into one, so read and write
    amplification are logarithmic in the number of writes. Write n is committed once the marker
    `_commits/n` points to its folder, which avoids listing all folders.
    """

    path: str
    schema: StructType | str
    keys: Sequence[str]
    fan_in: int = 8

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("a merge needs at least two folders")

    def is_created(self, spark: SparkSession) -> bool:
        """Return whether the table has at least one commit."""
        return self._version(spark, 0) is not None

    def adopt(self, df: DataFrame) -> None:
        """Initialize the table from `df` unless it already exists."""
        if not self.is_created(df.sparkSession):
            self._write(df, _TableVersion.named(0, 0, _ADOPTED))

    def adopted_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the rows written by `adopt` as the first batch, to seed a job's state."""
        initial = self._version(spark, 0)
        folder = (
            initial.folder if initial and initial.tag == _ADOPTED else "nothing-adopted"
        )
        # A glob tolerates a missing folder, so the folder can expire after the first batch.
        reader = spark.readStream.schema(as_struct(self.schema)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self.path}/{{{folder}}}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame if nothing has been written yet."""
        version_dfs = self._parts(spark, self._current(spark))
        return (
            self._merge(version_dfs)
            if version_dfs
            else create_literal_df(spark, [], self.schema)
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching `keys_df`, which has some or all of the key columns.

        Rows are filtered before versions are merged, so only matching rows are shuffled.
        """
        version_dfs = self._parts(
            keys_df.sparkSession, self._current(keys_df.sparkSession)
        )
        if not version_dfs:
            return create_literal_df(keys_df.sparkSession, [], self.schema)
        matched = rows_with_keys(self._stack(version_dfs), keys_df)
        return self._collapse(matched) if len(version_dfs) > 1 else matched.drop("_age")

    def upsert(self, df: DataFrame, tag: str) -> None:
        """Upsert `df`, which must have unique keys. Rows with other keys are unchanged."""
        spark = df.sparkSession
        current = self._current(spark)
        if any(version.tag == tag for version in current):
            return
        to_compact = self._due_for_merge(current)
        number = current[0].number + 1 if current else 0
        version = _TableVersion.named(
            number, to_compact[-1].first if to_compact else number, tag
        )
        self._write(self._merge([df, *self._parts(spark, to_compact)]), version)

    def replace(self, df: DataFrame, tag: str) -> None:
        """Overwrite the table with `df`. Readers see the previous snapshot until the commit."""
        current = self._current(df.sparkSession)
        if all(version.tag != tag for version in current):
            self._write(
                df, _TableVersion.named(current[0].number + 1 if current else 0, 0, tag)
            )

    def superseded(self, spark: SparkSession) -> list[str]:
        """List folders that new readers no longer use, for a storage retention policy to expire."""
        current = self._current(spark)
        live = {version.folder for version in current}
        latest = current[0].number if current else -1
        names = map(files.last_name, files.glob_paths(spark, f"{self.path}/version=*"))
        candidates = (
            name for name in names if _TableVersion.parse(name).number <= latest
        )
        return [f"{self.path}/{name}" for name in candidates if name not in live]

    def _combine(self, column: str) -> Column:
        return F.min_by(column, "_age")

    def _version(self, spark: SparkSession, number: int) -> _TableVersion | None:
        folder = files.read_marker(spark, f"{self.path}/_commits/{number}")
        return _TableVersion.parse(folder) if folder else None

    def _newest(self, spark: SparkSession) -> _TableVersion | None:
        """Find the latest version by exponential search, relying on contiguous version numbers."""
        latest = self._version(spark, 0)
        step = 1
        expanding = True
        while latest and step:
            candidate = self._version(spark, latest.number + step)
            latest = candidate or latest
            expanding = expanding and candidate is not None
            step = step * 2 if expanding else step // 2
        return latest

    def _current(self, spark: SparkSession) -> list[_TableVersion]:
        """Return the versions that together cover every write exactly once, newest first."""
        current, version = [], self._newest(spark)
        while version:
            current.append(version)
            version = self._version(spark, version.first - 1) if version.first else None
        return current

    def _due_for_merge(self, current: list[_TableVersion]) -> list[_TableVersion]:
        end, tier_writes, width = 0, 1, self.fan_in - 1
        while [version.writes for version in current[end : end + width]] == [
            tier_writes
        ] * width:
            end += width
            tier_writes *= self.fan_in
        return current[:end]

    def _parts(
        self, spark: SparkSession, versions: list[_TableVersion]
    ) -> list[DataFrame]:
        schema = as_struct(self.schema)
        return [
            scan(spark, f"{self.path}/{version.folder}", schema) for version in versions
        ]

    def _merge(self, newest_first: list[DataFrame]) -> DataFrame:
        if len(newest_first) == 1:
            return newest_first[0]
        return self._collapse(self._stack(newest_first))

    def _stack(self, newest_first: list[DataFrame]) -> DataFrame:
        columns = as_struct(self.schema).names
        ranked = (
            df.selectExpr(*columns, f"{age} AS _age")
            for age, df in enumerate(newest_first)
        )
        return reduce(DataFrame.union, ranked)

    def _collapse(self, unioned: DataFrame) -> DataFrame:
        columns = as_struct(self.schema).names
        agg_exprs = [
            self._combine(name).alias(name) for name in columns if name not in self.keys
        ]
        return unioned.groupBy(*self.keys).agg(*agg_exprs).selectExpr(*columns)

    def _write(self, df: DataFrame, version: _TableVersion) -> None:
        columns = as_struct(self.schema).names
        folder = files.write_once(
            df.selectExpr(*columns), f"{self.path}/{version.folder}"
        )
        commit_path = f"{self.path}/_commits/{version.number}"
        files.write_marker(df.sparkSession, commit_path, files.last_name(folder))


class CounterTable(KeyedTable):
    """A keyed table whose upserts increment the stored values, avoiding a read before writing."""

    def _combine(self, column: str) -> Column:
        return F.sum(column)
