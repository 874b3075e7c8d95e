"""Schemas for requests, messages and stored rows, plus the shop's topic and event names."""

from functools import cache

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EVENT_TOPIC = "UserEvents"
ORDER_TOPIC = "PurchasedItem"

# Event names sent by the shop's clients.
PAGE_VISITED = "PageVisited"
ADDED_BASKET = "AddedBasket"
CHECKED_REVIEWS = "CheckedProductReviews"

_parse_ddl = cache(StructType.fromDDL)


def build_struct(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def as_struct(schema: StructType | str) -> StructType:
    """Return the schema as a StructType, parsing it if it is a DDL string."""
    return _parse_ddl(schema) if isinstance(schema, str) else schema


REQUEST_SCHEMA = build_struct(
    request_id=LongType(), received_at=TimestampType(), payload=StringType()
)

MESSAGE_SCHEMA = build_struct(
    msg_offset=LongType(), arrived_at=TimestampType(), payload=StringType()
)

ORDER_LINE_SCHEMA = build_struct(
    product_id=StringType(),
    item_count=IntegerType(),
    item_price=DoubleType(),
    item_discount=DoubleType(),
)

ORDER_SCHEMA = build_struct(
    order_id=StringType(),
    user_id=StringType(),
    session_id=StringType(),
    order_time=TimestampType(),
    total_price=DoubleType(),
    payment_type=StringType(),
    products=ArrayType(ORDER_LINE_SCHEMA),
)

EVENT_SCHEMA = build_struct(
    user_id=StringType(),
    session_id=StringType(),
    event_name=StringType(),
    event_time=StringType(),
    attributes=build_struct(
        product_id=StringType(), price=DoubleType(), discount=DoubleType()
    ),
)

STORED_EVENT_SCHEMA = StructType([StructField("doc_id", LongType()), *EVENT_SCHEMA])

EVENT_COUNT_SCHEMA = build_struct(
    user_id=StringType(), event_name=StringType(), event_count=LongType()
)

# JSON payload schemas. Field order matches the stored columns so a cast renames them by position.
ORDER_LINE_JSON_SCHEMA = build_struct(
    ProductId=StringType(),
    ItemCount=IntegerType(),
    ItemPrice=DoubleType(),
    ItemDiscount=DoubleType(),
)

ORDER_JSON_SCHEMA = build_struct(
    OrderId=StringType(),
    UserId=StringType(),
    SessionId=StringType(),
    TimeStamp=StringType(),
    TotalPrice=DoubleType(),
    PaymentType=StringType(),
    Products=ArrayType(ORDER_LINE_JSON_SCHEMA),
)

EVENT_JSON_SCHEMA = build_struct(
    UserId=StringType(),
    SessionId=StringType(),
    EventName=StringType(),
    TimeStamp=StringType(),
    Attributes=build_struct(
        ProductId=StringType(), Price=DoubleType(), Discount=DoubleType()
    ),
)
