"""JSON payload parsing that distinguishes malformed documents from field type mismatches.

`from_json` reports both errors the same way and ignores anything after the first value. Each
payload is therefore parsed inside an envelope: an array whose second and last element must be a
sentinel. A payload that closes the array early loses the sentinel, and it cannot forge the sentinel
or the array because their names are randomly generated.
"""

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tillroll.schemas import build_struct

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|{JSON_STRING}(?=\s*+:))*+){JSON_STRING}'
_SENTINEL = f"s{token_hex(8)}"
_STRING_ARRAY = ArrayType(StringType())
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_envelope(payload: Column, schema: StructType | ArrayType) -> Column:
    """Parse a payload in an envelope. Store the result in a column before extracting content."""
    extended_schema, sentinel_json = _add_sentinel(schema)
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), payload, F.lit(f",{sentinel_json}]}}")
    )
    envelope_schema = build_struct(
        **{_SENTINEL: ArrayType(extended_schema)}, fault=StringType()
    )
    return F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)


def get_permissive_content(envelope: Column, schema: StructType | ArrayType) -> Column:
    """Return the parseable part of the payload, with nulls for fields of the wrong type."""
    return _drop_sentinel(F.get(envelope[_SENTINEL], 0), schema)


def get_strict_content(envelope: Column, schema: StructType | ArrayType) -> Column:
    """Return the payload if it is one well-formed value fully matching the schema, else null."""
    body = envelope[_SENTINEL]
    has_sentinel = (F.array_size(body) == 2) & (
        _get_sentinel(F.get(body, 1), schema) == _SENTINEL
    )
    return F.when(
        envelope["fault"].isNull() & has_sentinel,
        get_permissive_content(envelope, schema),
    )


def parse_strict(payload: Column, schema: StructType | ArrayType) -> Column:
    """Parse and apply `get_strict_content` in one step, when partial results are not needed."""
    parsed = F.array(parse_envelope(payload, schema))
    return F.get(
        F.transform(parsed, lambda envelope: get_strict_content(envelope, schema)), 0
    )


def is_json_object(payload: Column) -> Column:
    """Return whether the payload is exactly one well-formed JSON object. Never null."""
    return parse_strict(payload, StructType()).isNotNull()


def blank_string_values(payload: Column) -> Column:
    """Replace every string value in well-formed JSON with an empty string, preserving keys."""
    return F.regexp_replace(payload, _UP_TO_STRING_VALUE, '$1""')


def extract_array_objects(payload: Column) -> Column:
    """Return the text of each object in a well-formed JSON array, with null for other elements."""
    return _nullify_non_objects(
        parse_strict(payload, _STRING_ARRAY),
        parse_strict(blank_string_values(payload), _STRING_ARRAY),
    )


def parse_objects_individually(
    payload: Column, field: str, schema: StructType
) -> Column:
    """Parse each object in the `field` array separately, so a bad element affects no others."""

    def parse_elements(document: Column) -> Column:
        return F.from_json(
            document, build_struct(**{field: _STRING_ARRAY}), _STRICT_JSON_OPTIONS
        )[field]

    objects = _nullify_non_objects(
        parse_elements(payload), parse_elements(blank_string_values(payload))
    )
    return F.transform(
        objects, lambda text: F.from_json(text, schema, _STRICT_JSON_OPTIONS)
    )


def _nullify_non_objects(elements: Column, blanked_elements: Column) -> Column:
    """Null out non-objects. The blanked copy tells real objects from strings that contain JSON."""
    return F.zip_with(
        elements,
        blanked_elements,
        lambda text, blanked: F.when(blanked.startswith("{"), text),
    )


def _add_sentinel(schema: StructType | ArrayType | StringType) -> tuple:
    """Return the schema extended to hold the sentinel, and the JSON of a matching sentinel."""
    if isinstance(schema, ArrayType):
        element_type, sentinel_json = _add_sentinel(schema.elementType)
        return ArrayType(element_type), f"[{sentinel_json}]"
    if isinstance(schema, StructType):
        extended_schema = StructType([*schema, StructField(_SENTINEL, StringType())])
        return extended_schema, f'{{"{_SENTINEL}":"{_SENTINEL}"}}'
    return schema, f'"{_SENTINEL}"'


def _drop_sentinel(
    value: Column, schema: StructType | ArrayType | StringType
) -> Column:
    if isinstance(schema, ArrayType):
        return F.transform(
            value, lambda element: _drop_sentinel(element, schema.elementType)
        )
    return (
        value.dropFields(_SENTINEL)
        if isinstance(schema, StructType) and schema.fields
        else value
    )


def _get_sentinel(value: Column, schema: StructType | ArrayType | StringType) -> Column:
    if isinstance(schema, ArrayType):
        return _get_sentinel(F.get(value, 0), schema.elementType)
    return value[_SENTINEL] if isinstance(schema, StructType) else value
