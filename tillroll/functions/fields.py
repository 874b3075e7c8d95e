"""Strict validation and casting of request fields against their expected JSON schema.

String fields must be JSON strings. Numeric fields accept JSON numbers or decimal strings,
and an integer may be written as 2, 2.0 or "2". Invalid fields become null.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructType,
    VariantType,
)

from tillroll.schemas import build_struct

_DECIMAL_NUMBER = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"


def to_raw_type(schema: DataType) -> DataType:
    """Return the type to parse into before validation: variant for strings, string for numbers."""
    if isinstance(schema, StructType):
        return build_struct(
            **{field.name: to_raw_type(field.dataType) for field in schema}
        )
    if isinstance(schema, ArrayType):
        return ArrayType(to_raw_type(schema.elementType))
    return VariantType() if isinstance(schema, StringType) else StringType()


def validate_and_cast(value: Column, schema: DataType) -> Column:
    """Cast a value of type `to_raw_type(schema)` to typed fields, setting invalid ones to null."""
    if isinstance(schema, StructType):
        fields = [
            validate_and_cast(value[field.name], field.dataType).alias(field.name)
            for field in schema
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(schema, ArrayType):
        return F.transform(
            value, lambda element: validate_and_cast(element, schema.elementType)
        )
    if isinstance(schema, StringType):
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    number = F.when(value.rlike(_DECIMAL_NUMBER), value.try_cast("double"))
    if isinstance(schema, DoubleType):
        return number
    return F.when(
        number.isNotNull() & _is_integer(value), value.try_cast("decimal(38,0)")
    )


def _is_integer(number_str: Column) -> Column:
    """Check for an integer by inspecting the digits, since a double can lose a small fraction."""
    digits = F.regexp_replace(number_str, r"[eE].*|\D", "")
    significant_length = F.length(F.rtrim(digits, F.lit("0")))
    decimal_places = F.length(F.regexp_extract(number_str, r"\.(\d*)", 1)) - (
        F.length(digits) - significant_length
    )
    exponent = F.regexp_extract(number_str, "[eE](.*)", 1).try_cast("double")
    is_integer_literal = number_str.rlike(r"\A-?\d+\z")
    return (
        is_integer_literal
        | (significant_length == 0)
        | (decimal_places <= F.coalesce(exponent, F.lit(0)))
    )


def is_complete(value: Column, schema: DataType) -> Column:
    """Return whether a validated value has no nulls at any nesting level. Never returns null."""
    if isinstance(schema, StructType):
        return reduce(
            and_, (is_complete(value[field.name], field.dataType) for field in schema)
        )
    if isinstance(schema, ArrayType):
        all_complete = F.forall(
            value, lambda element: is_complete(element, schema.elementType)
        )
        return value.isNotNull() & all_complete
    return value.isNotNull()


def invalid_field_names(
    value: Column, schema: StructType, prefix: str = ""
) -> list[Column]:
    """Return one column per field of a validated struct: its dotted path if invalid, else null.

    Fields nested inside an invalid struct are not reported.
    """
    names = []
    for field in schema:
        field_value = value[field.name]
        names.append(
            F.when(value.isNotNull() & field_value.isNull(), prefix + field.name)
        )
        if isinstance(field.dataType, StructType):
            names += invalid_field_names(
                field_value, field.dataType, f"{prefix}{field.name}."
            )
    return names
