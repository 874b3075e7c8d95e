"""Strict validation of API requests and conversion of accepted requests to topic messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillroll.functions import payloads
from tillroll.functions.columns import evaluate_once
from tillroll.functions.fields import (
    validate_and_cast,
    invalid_field_names,
    is_complete,
    to_raw_type,
)
from tillroll.operators.decoding import with_json_object
from tillroll.schemas import EVENT_JSON_SCHEMA, ORDER_JSON_SCHEMA


def check_event_contract(requests: DataFrame) -> DataFrame:
    """Validate event requests, returning `accepted`, `errors` and the `event` per `request_id`.

    `errors` lists the invalid fields, or is "payload" if the payload is not a JSON object.
    """
    event = F.col("event")
    errors = F.when(event.isNull(), "payload").otherwise(
        F.concat_ws(",", *invalid_field_names(event, EVENT_JSON_SCHEMA))
    )
    return (
        with_json_object(requests, to_raw_type(EVENT_JSON_SCHEMA))
        .select(
            "request_id",
            evaluate_once(validate_and_cast(F.col("doc"), EVENT_JSON_SCHEMA)).alias(
                "event"
            ),
        )
        .withColumn("errors", errors)
        .selectExpr("request_id", "errors = '' AS accepted", "errors", "event")
    )


def check_purchase_contract(requests: DataFrame) -> DataFrame:
    """Validate purchase requests, returning `accepted` and the `orders` per `request_id`.

    One invalid order rejects the whole request. `order_count`, `bad_orders` and `first_bad` (a
    0-based index) are null if the payload is not a JSON array. `n_sent` is the number of messages
    the request produces.
    """
    orders = _parse_order_elements(F.col("payload"))
    complete_flags = F.transform(
        "orders", lambda order: is_complete(order, ORDER_JSON_SCHEMA)
    )
    return (
        requests.select("request_id", evaluate_once(orders).alias("orders"))
        .withColumn("complete", evaluate_once(complete_flags))
        .withColumn(
            "accepted", F.expr("coalesce(NOT array_contains(complete, false), false)")
        )
        .selectExpr(
            "request_id",
            "accepted",
            "array_size(complete) AS order_count",
            "array_size(array_remove(complete, true)) AS bad_orders",
            "CAST(nullif(array_position(complete, false), 0) - 1 AS INT) AS first_bad",
            "if(accepted, array_size(complete), 0) AS n_sent",
            "orders",
        )
    )


def _parse_order_elements(payload: Column) -> Column:
    """Parse the order array in one pass, falling back to per-element parsing on schema mismatch."""
    schema = ArrayType(ORDER_JSON_SCHEMA)
    parsed_array = payloads.parse_strict(payload, to_raw_type(schema))
    parsed_elements = F.transform(
        payloads.extract_array_objects(payload),
        lambda order_json: payloads.parse_strict(
            order_json, to_raw_type(ORDER_JSON_SCHEMA)
        ),
    )
    return validate_and_cast(F.coalesce(parsed_array, parsed_elements), schema)


def event_messages(checked_events: DataFrame) -> DataFrame:
    """Serialize each accepted event to a message `payload` with exactly the schema's fields."""
    return checked_events.filter("accepted").selectExpr(
        "request_id", "to_json(event) AS payload"
    )


def split_purchase_requests(checked_purchases: DataFrame) -> DataFrame:
    """Explode accepted requests into one `payload` per order, with its `position` and `n_sent`."""
    return (
        checked_purchases.filter("accepted")
        .selectExpr("request_id", "n_sent", "posexplode(orders) AS (position, one)")
        .selectExpr("request_id", "position", "to_json(one) AS payload", "n_sent")
    )
