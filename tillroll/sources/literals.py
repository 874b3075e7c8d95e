"""Build small DataFrames from driver-side values, such as batch counts or cluster centres."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillroll.schemas import as_struct


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows of JSON-serializable values.

    Unlike `createDataFrame`, this does not start a Python worker.
    """
    struct = as_struct(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    values = F.from_json(F.lit(json.dumps(records)), ArrayType(struct))
    return (
        spark.range(1, numPartitions=1)
        .filter(F.lit(bool(records)))
        .select(F.inline(values))
    )
