"""Schema drift detection: profile the field names and JSON types found in message payloads.

Messages have many distinct values but few distinct structures. Values are therefore masked and
identical masked payloads are counted, so fields are extracted only once per distinct structure.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.payloads import JSON_STRING, is_json_object, blank_string_values

_UP_TO_NUMBER = rf'\G((?:[^"\d-]++|{JSON_STRING})*+)[\d-][\d.eE+-]*+'


def _mask_json_values(payload: Column) -> Column:
    """Blank the string values and set numbers to 0 in well-formed JSON, preserving its keys."""
    return F.regexp_replace(blank_string_values(payload), _UP_TO_NUMBER, "$1 0")


def _extract_json_entries(masked_json: Column, prefix: str) -> Column:
    """Extract an object's `field` names and JSON `value` text; duplicate keys keep the last value."""
    parsed = F.from_json(masked_json, "map<string,string>")

    def deduplicate_entries(entries: Column) -> Column:
        keys = F.reverse(F.map_keys(entries))
        values = F.reverse(F.map_values(entries))
        return F.transform(
            F.array_distinct(keys),
            lambda key: F.struct(
                F.concat(F.lit(prefix), key).alias("field"),
                F.element_at(values, F.array_position(keys, key).cast("int")).alias(
                    "value"
                ),
            ),
        )

    return F.flatten(F.transform(F.array_compact(F.array(parsed)), deduplicate_entries))


def message_field_census(messages: DataFrame) -> DataFrame:
    """Return the message count and first offset per `topic`, `field` and `json_type`.

    Covers top-level keys, keys of `Attributes`, and keys of the objects in `Products`.
    """
    payload = F.col("payload")
    masked_json = F.when(is_json_object(payload), _mask_json_values(payload)).alias(
        "outline"
    )
    structure_counts = messages.groupBy("topic", masked_json).agg(
        F.expr("count(*) AS messages"), F.expr("min(msg_offset) AS first_offset")
    )
    base_cols = "topic", "messages", "first_offset"
    field, value = F.col("field"), F.col("value")
    elements = F.from_json(value, "array<string>")
    line_entries = F.transform(
        elements, lambda line: _extract_json_entries(line, "Products.")
    )
    nested_entries = F.when(
        field == "Attributes", _extract_json_entries(value, "Attributes.")
    ).when(field == "Products", F.flatten(line_entries))
    all_entries = F.array_append(
        F.coalesce(nested_entries, F.array()), F.struct(field, value)
    )
    json_type = """CASE left(value, 1)
        WHEN '' THEN 'string' WHEN '0' THEN 'number' WHEN '{' THEN 'object' WHEN '[' THEN 'array'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'null' END AS json_type"""
    return (
        structure_counts.select(
            *base_cols, F.inline(_extract_json_entries(F.col("outline"), ""))
        )
        .select(*base_cols, F.inline(all_entries))
        .selectExpr(*base_cols, "field", json_type)
        .distinct()
        .groupBy("topic", "field", "json_type")
        .agg(
            F.expr("sum(messages) AS message_count"),
            F.expr("min(first_offset) AS first_offset"),
        )
    )
