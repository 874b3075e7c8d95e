"""Column expressions and naming helpers shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def text_digest(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(null_to_empty(text), 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any columns of the same names."""
    temp_name = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_name, struct_col)
    fields = {
        name: F.col(temp_name)[name]
        for name in struct_df.schema[temp_name].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_name)
