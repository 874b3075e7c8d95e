"""Permissive parsing of topic messages, so malformed payloads never fail a job or get dropped.

A missing, null or mistyped field becomes null without affecting other fields. If a payload is not a
single well-formed JSON object, `parseable` is false and all fields are null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tillroll import schemas
from tillroll.functions import payloads
from tillroll.functions.columns import evaluate_once
from tillroll.functions.times import parse_time


def with_json_object(
    df: DataFrame, schema: StructType, **fallbacks: Column
) -> DataFrame:
    """Add `doc`, the parsed payload, or null if the payload is not a JSON object.

    Payloads that match the schema are parsed once. Only the rest are checked for well-formedness
    and have null fields filled from the corresponding expressions in `fallbacks`.
    """
    envelope = F.col("_envelope")
    partial_doc = payloads.get_permissive_content(envelope, schema)
    for name, fallback in fallbacks.items():
        partial_doc = partial_doc.withField(
            name, F.coalesce(partial_doc[name], fallback)
        )
    permissive_doc = F.when(payloads.is_json_object(F.col("payload")), partial_doc)
    strict_doc = payloads.get_strict_content(envelope, schema)
    return (
        df.withColumn("_envelope", payloads.parse_envelope(F.col("payload"), schema))
        .withColumn("doc", evaluate_once(F.coalesce(strict_doc, permissive_doc)))
        .drop("_envelope")
    )


def parse_purchases(messages: DataFrame) -> DataFrame:
    """Parse order messages, adding `parseable` and the stored order columns."""
    lines = payloads.parse_objects_individually(
        F.col("payload"), "Products", schemas.ORDER_LINE_JSON_SCHEMA
    )
    return with_json_object(messages, schemas.ORDER_JSON_SCHEMA, Products=lines).select(
        *messages.columns,
        F.expr("doc IS NOT NULL AS parseable"),
        F.expr("doc.OrderId AS order_id"),
        F.expr("doc.UserId AS user_id"),
        F.expr("doc.SessionId AS session_id"),
        parse_time(F.col("doc.TimeStamp")).alias("order_time"),
        F.expr("doc.TotalPrice AS total_price"),
        F.expr("doc.PaymentType AS payment_type"),
        F.col("doc.Products")
        .cast(ArrayType(schemas.ORDER_LINE_SCHEMA))
        .alias("products"),
    )


def parse_events(messages: DataFrame) -> DataFrame:
    """Parse event messages, adding `parseable` and the stored event columns."""
    return (
        with_json_object(messages, schemas.EVENT_JSON_SCHEMA)
        .withColumn("doc", F.col("doc").cast(schemas.EVENT_SCHEMA))
        .selectExpr(*messages.columns, "doc IS NOT NULL AS parseable", "doc.*")
    )


def parse_message_times(messages: DataFrame) -> DataFrame:
    """Add `parseable` and the client timestamp `sent_at` to messages from either topic."""
    return with_json_object(
        messages, schemas.build_struct(TimeStamp=StringType())
    ).select(
        *messages.columns,
        F.expr("doc IS NOT NULL AS parseable"),
        parse_time(F.col("doc.TimeStamp")).alias("sent_at"),
    )


def message_lines(parsed: DataFrame) -> DataFrame:
    """Explode order messages into lines with a 1-based `line_no` (0 for a message with no lines)."""
    header_cols = (
        "order_id",
        "user_id",
        "session_id",
        "order_time",
        "total_price",
        "payment_type",
    )
    lines = parsed.selectExpr(
        "msg_offset", *header_cols, "posexplode_outer(products) AS (at, line)"
    )
    return lines.selectExpr(
        "msg_offset", "coalesce(at + 1, 0) AS line_no", *header_cols, "line.*"
    )
