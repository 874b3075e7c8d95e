"""Parallel reads and writes of SQL tables over JDBC."""

from __future__ import annotations

import os
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.scratch import checkpoint
from tillroll.session import is_local

JDBC_URL = "spark.tillroll.jdbc.url"

_WRITE_ATTEMPTS = 3
# Up to this row count, a single scan is faster than building an index and planning range reads.
_ROWS_PER_READ = 500_000
_IN_PROCESS_URL = "jdbc:derby:memory:tillroll;create=true"
# Rename statements for dialects that do not use ALTER TABLE ... RENAME TO, by JDBC subprotocol.
_RENAME_SQL_BY_DIALECT = {
    "db2": "RENAME TABLE {0} TO {1}",
    "derby": "RENAME TABLE {0} TO {1}",
    "mysql": "RENAME TABLE {0} TO {2}",
    "sqlserver": "EXEC sp_rename '{0}', '{1}'",
}
_SPARK_JDBC_PACKAGE = "org.apache.spark.sql.execution.datasources.jdbc"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. `options` are Spark's JDBC options, such as `user` and `password`.

    `connections` is the maximum number of concurrent connections per read or write.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8


def write_jdbc(
    df: DataFrame, database: Database, table: str, split_by: str | None = None
) -> None:
    """Atomically replace a table's data and schema; a failure leaves it unchanged.

    Rows are written to a staging table, which is swapped in within one transaction. A task whose
    executor is lost just after committing inserts duplicates on retry, so the staged row count is
    validated first and the write is retried on a mismatch. A large table is indexed on `split_by`
    for partitioned reads in `read_jdbc`.
    """
    spark, df = df.sparkSession, checkpoint(df)
    row_count = df.count()
    staging_table = f"{table}_{uuid4().hex[:8]}"
    options = {
        "numPartitions": str(database.connections),
        "batchsize": "10000",
        **database.options,
    }
    ddl = _DdlExecutor(spark, database, table)
    try:
        for _ in range(_WRITE_ATTEMPTS):
            df.write.jdbc(database.url, staging_table, "overwrite", options)
            if _count_rows(spark, database, staging_table) == row_count:
                ddl.swap(
                    staging_table,
                    table,
                    split_by if row_count > _ROWS_PER_READ else None,
                )
                return
        raise RuntimeError(
            f"{staging_table} does not hold the {row_count} rows written to it"
        )
    finally:
        ddl.discard(staging_table)


def read_jdbc(
    spark: SparkSession, database: Database, table: str, split_by: str | None = None
) -> DataFrame:
    """Read a table, range-partitioning a large one evenly on the integer column `split_by`."""
    options = {"fetchsize": "10000", **database.options}
    if split_by is None or _count_rows(spark, database, table) <= _ROWS_PER_READ:
        return spark.read.jdbc(database.url, table, properties=options)
    column = _DdlExecutor(spark, database, table).quoted(split_by)
    query = f"(SELECT {column} AS held, COUNT(*) AS times FROM {table} GROUP BY {column}) tally"
    fractions = [i / database.connections for i in range(1, database.connections)] or [
        1.0
    ]
    quantiles = F.percentile("held", fractions, F.col("times").cast("long"))
    raw_bounds = (
        spark.read.jdbc(database.url, query, properties=options)
        .select(quantiles)
        .first()[0]
    )
    bounds = sorted({int(bound) for bound in raw_bounds or [0]})
    predicates = [
        f"{column} <= {bounds[0]} OR {column} IS NULL",
        *(f"{column} > {low} AND {column} <= {high}" for low, high in pairwise(bounds)),
        f"{column} > {bounds[-1]}",
    ]
    return spark.read.jdbc(
        database.url, table, predicates=predicates, properties=options
    )


def get_session_database(spark: SparkSession) -> Database:
    """Return the database configured by `spark.tillroll.jdbc.url`.

    A local session falls back to an in-memory Derby database. Executors in other processes cannot
    access that database, so the setting is required on a cluster.
    """
    url = spark.conf.get(JDBC_URL, None)
    if url:
        return Database(url)
    if not is_local(spark):
        raise RuntimeError(
            f"set {JDBC_URL} to a database that every executor can reach"
        )
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", os.devnull
    )
    return Database(_IN_PROCESS_URL)


def _count_rows(spark: SparkSession, database: Database, table: str) -> int:
    query = f"(SELECT COUNT(*) AS row_count FROM {table}) counted"
    return spark.read.jdbc(
        database.url, query, properties=dict(database.options)
    ).first()[0]


class _DdlExecutor:
    """Runs table DDL that Spark's JDBC source does not expose, using Spark's JDBC dialects."""

    def __init__(self, spark: SparkSession, database: Database, table: str) -> None:
        self._jvm, self._database = spark._jvm, database
        self._dialect = self._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            database.url
        )
        self._connections = self._dialect.createConnectionFactory(self._options(table))

    def quoted(self, column: str) -> str:
        return self._dialect.quoteIdentifier(column)

    def swap(self, staging_table: str, table: str, index_col: str | None) -> None:
        index_name = f"{staging_table.rpartition('.')[2]}_split"
        index_ddl = (
            [f"CREATE INDEX {index_name} ON {staging_table} ({self.quoted(index_col)})"]
            if index_col
            else []
        )
        new_name = table.rpartition(".")[2]
        # Spark's own rename statement quotes the new name, but its reads and writes do not.
        rename_sql = _RENAME_SQL_BY_DIALECT.get(
            self._database.url.split(":")[1], "ALTER TABLE {0} RENAME TO {1}"
        )
        self._execute(
            [
                *index_ddl,
                *self._dropping(table),
                rename_sql.format(staging_table, new_name, table),
            ]
        )

    def discard(self, staging_table: str) -> None:
        self._execute(self._dropping(staging_table))

    def _dropping(self, table: str) -> list[str]:
        with closing(self._connections.apply(-1)) as connection:
            jdbc_utils = getattr(self._jvm, f"{_SPARK_JDBC_PACKAGE}.JdbcUtils")
            exists = jdbc_utils.tableExists(connection, self._options(table))
        return [f"DROP TABLE {table}"] if exists else []

    def _execute(self, statements: list[str]) -> None:
        with closing(self._connections.apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _options(self, table: str):
        options = {
            **self._database.options,
            "url": self._database.url,
            "dbtable": table,
        }
        scala_options = self._jvm.PythonUtils.toScalaMap(options)
        return getattr(self._jvm, f"{_SPARK_JDBC_PACKAGE}.JdbcOptionsInWrite")(
            scala_options
        )
