"""Helpers for building small test tables and comparing results. All data is synthetic."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll import schemas
from tillroll.session import BROADCAST_BYTES, HOT_KEY_ROWS, PAIR_TILE_SIZE
from tillroll.sources import shop

TABLE_SCHEMAS = {
    shop.PURCHASES: schemas.ORDER_SCHEMA,
    shop.USER_EVENTS: schemas.STORED_EVENT_SCHEMA,
    shop.STORED_EVENT_COUNTS: schemas.EVENT_COUNT_SCHEMA,
    shop.EVENT_MESSAGES: schemas.MESSAGE_SCHEMA,
    shop.PURCHASE_MESSAGES: schemas.MESSAGE_SCHEMA,
    shop.EVENT_REQUESTS: schemas.REQUEST_SCHEMA,
    shop.PURCHASE_REQUESTS: schemas.REQUEST_SCHEMA,
}

# Trigger hot-key and oversized-basket handling on tiny inputs, and disable broadcast joins.
FORCE_SKEW_HANDLING_CONF = {
    BROADCAST_BYTES: "-1",
    HOT_KEY_ROWS: "2",
    PAIR_TILE_SIZE: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


NOON = parse_utc("2025-06-01 12:00")


def line(product, count=1, price=10.0, discount=0.0):
    return product, count, price, discount


def order(
    order_id,
    products=(),
    user="u",
    session="s",
    time=NOON,
    total=10.0,
    payment="Paypal",
):
    """Build a stored order row. A product given as a string becomes a line item with quantity 1."""
    if products is not None:
        products = [line(item) if isinstance(item, str) else item for item in products]
    return order_id, user, session, time, float(total), payment, products


def event(
    doc_id, name="PageVisited", user="u", session="s", time=NOON, product="p", price=5.0
):
    """Build a stored event row."""
    timestamp_str = time.isoformat() if isinstance(time, datetime) else time
    return doc_id, user, session, name, timestamp_str, (product, price, 0.0)


def line_doc(product="p", **changes):
    return {
        "ProductId": product,
        "ItemCount": 1,
        "ItemPrice": 10.0,
        "ItemDiscount": 0.0,
        **changes,
    }


def order_doc(**changes):
    """Build a complete client order payload, with optional field overrides."""
    return {
        "SessionId": "s",
        "TimeStamp": "2025-06-01T12:00:00",
        "UserId": "u",
        "TotalPrice": 10.0,
        "OrderId": "o",
        "PaymentType": "Paypal",
        "Products": [line_doc()],
        **changes,
    }


def event_doc(product="p", **changes):
    """Build a complete client event payload, with optional field overrides."""
    return {
        "UserId": "u",
        "SessionId": "s",
        "EventName": "PageVisited",
        "TimeStamp": "2025-06-01T12:00:00",
        "Attributes": {"ProductId": product, "Price": 5.0, "Discount": 0.0},
        **changes,
    }


def make_payload_rows(payloads, start_id=1, time=NOON):
    """Build message or request rows. Strings and None pass through; other values are JSON-encoded."""
    serialized = (
        item if isinstance(item, str | None) else json.dumps(item) for item in payloads
    )
    return [
        (row_id, time, payload) for row_id, payload in enumerate(serialized, start_id)
    ]


def make_arrow_table(table_rows, schema):
    records = [dict(zip(schema.names, row, strict=True)) for row in table_rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, table_rows, schema):
    schema = schemas.as_struct(schema)
    return spark.createDataFrame(make_arrow_table(table_rows, schema), schema)


def purchases(spark, *orders):
    return make_df(spark, orders, schemas.ORDER_SCHEMA)


def stored_events(spark, *events):
    return make_df(spark, events, schemas.STORED_EVENT_SCHEMA)


def messages(spark, *payloads):
    return make_df(spark, make_payload_rows(payloads), schemas.MESSAGE_SCHEMA)


def requests(spark, *payloads):
    return make_df(spark, make_payload_rows(payloads), schemas.REQUEST_SCHEMA)


def append_table_rows(data_dir, table, table_rows):
    """Append rows to a table in the shop data directory as a new Parquet file."""
    table_dir = Path(shop.table_path(str(data_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(table_rows, pa.Table):
        table_rows = make_arrow_table(table_rows, TABLE_SCHEMAS[table])
    pq.write_table(
        table_rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_shop(data_dir, **tables):
    """Write all shop tables to `data_dir` and return its path. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        append_table_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def connect_duckdb(data_dir):
    """Return a DuckDB connection loaded with the tables in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLE_SCHEMAS:
        connection.from_arrow(
            pq.read_table(shop.table_path(str(data_dir), table))
        ).create(table)
    return connection


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_checks_concurrently(request, check):
    """Run `check(name)` for each selected test using the requesting fixture; return futures by name.

    A query on small tables leaves most cores idle, so the checks run concurrently.
    """
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in names}


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    return value


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.8g}" for value in row if isinstance(value, float)
    ]


def rows(result):
    """Collect a DataFrame or DuckDB relation as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if hasattr(type(result), "toArrow") else pa.table(result)
    return sorted(
        (_normalize_value(record) for record in table.to_pylist()), key=_sort_key
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_rows_equal(result, expected):
    """Assert that the rows match in any order, including duplicate counts.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    actual_rows = rows(result)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:3],
        expected_rows[len(actual_rows) :][:3],
    )
