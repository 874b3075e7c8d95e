"""Tests for payload and timestamp parsing. The malformed JSON samples are synthetic."""

import json
import random
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    parse_utc,
    event_doc,
    make_df,
    line_doc,
    messages,
    order_doc,
    requests,
    rows,
)
from tillroll.functions.times import parse_time
from tillroll.operators import census, decoding, intake

INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "7",
    '[{"UserId": "u"}]',
    '{"UserId": "u"',
    '{"UserId": "u",}',
    "{'UserId': 'u'}",
    '{"UserId": "u"} trailing',
    '{"UserId": "u"}{"UserId": "v"}',
    '{"UserId": "u"}, {"UserId": "v"}',
    '{"UserId": "u"}]}',
    '{"UserId": "u"}],"x":[1',
    '{"UserId": "u"},{}],"x":[1',
    '{"UserId": "u"},{}]} junk',
    '{"UserId": "u"}],"closed":true} junk',
    '{}],"body":[{"UserId": "u"}',
    '{"UserId": "u", "TotalPrice": NaN}',
    '{"UserId": "u", "TotalPrice": 01}',
    '{"UserId": "line\nbreak"}',
    '{"Products": [{"ItemCount": oops}], "Attributes": {"Price": oops}, "UserId": "u"}',
]


def with_duplicate_key(doc):
    return json.dumps(doc).replace("{", '{"Note": 1, "Note": 2, ', 1)


def collect_sorted_by_id(df, *columns):
    return [row[1:] for row in sorted(rows(df.select(df.columns[0], *columns)))]


@pytest.mark.parametrize("parse", [decoding.parse_events, decoding.parse_purchases])
def test_only_a_single_well_formed_object_is_parseable(spark, parse):
    parsed = parse(
        messages(spark, *INVALID_JSON_OBJECTS, ' \n{"UserId":\t"\\u00fc"} ', "{}")
    )
    expected = [(False, None)] * len(INVALID_JSON_OBJECTS) + [(True, "ü"), (True, None)]
    assert collect_sorted_by_id(parsed, "parseable", "user_id") == expected


def test_type_mismatch_nulls_only_the_affected_field(spark):
    lines = [
        line_doc(7, ItemCount=2.0),
        line_doc(ItemCount=2**31, ItemPrice="1.5"),
        None,
    ]
    doc = order_doc(
        UserId={"id": [1, True]}, TotalPrice="10", TimeStamp=1750000000, Products=lines
    )
    parsed = decoding.parse_purchases(messages(spark, doc))
    products = [("7", None, 10.0, 0.0), ("p", None, None, 0.0), None]
    assert collect_sorted_by_id(
        parsed, "user_id", "order_id", "total_price", "order_time", "products"
    ) == [('{"id":[1,true]}', "o", None, None, products)]


def test_non_object_element_nulls_only_its_own_line_item(spark):
    mixed_lines = [
        5,
        [line_doc("inner")],
        json.dumps(line_doc("quoted")),
        line_doc("kept"),
    ]
    docs = [
        order_doc(Products=value)
        for value in (mixed_lines, "none", line_doc(), json.dumps([]))
    ]
    parsed = decoding.parse_purchases(messages(spark, *docs))
    expected = [[None, None, None, ("kept", 1, 10.0, 0.0)], None, None, None]
    assert collect_sorted_by_id(parsed, "products", "total_price") == [
        (lines, 10.0) for lines in expected
    ]


def test_line_items_parse_despite_duplicate_key_and_non_object_element(spark):
    lines = f"[5, {with_duplicate_key(line_doc('a'))}, {json.dumps(line_doc('b'))}]"
    parsed = decoding.parse_purchases(messages(spark, f'{{"Products": {lines}}}'))
    assert collect_sorted_by_id(parsed, "products.product_id") == [([None, "a", "b"],)]


def damaged(doc, count):
    """Yield randomly mutated JSON for `doc` with its `json.loads` result, or None if invalid."""
    fragments = [*'[]{},:"\\ 0e-', "", "null", '],"x":[', '},{"a":', '"Extra":1,']
    rng = random.Random(count)
    for _ in range(count):
        text = json.dumps(doc)
        for _ in range(rng.randint(1, 2)):
            pos = rng.choice([len(text), *(rng.randrange(len(text)) for _ in range(5))])
            text = (
                text[:pos]
                + rng.choice(fragments)
                + text[pos + rng.choice([0, 0, 1, 9]) :]
            )
        try:
            yield text, json.loads(text)
        except ValueError:
            yield text, None


@pytest.mark.parametrize(
    ("doc", "table", "read", "is_well_formed"),
    [
        (event_doc(), messages, decoding.parse_events, "parseable"),
        (order_doc(), messages, decoding.parse_purchases, "parseable"),
        (event_doc(), requests, intake.check_event_contract, "errors != 'payload'"),
        (
            [order_doc(), 5],
            requests,
            intake.check_purchase_contract,
            "order_count IS NOT NULL",
        ),
        (
            [order_doc()],
            requests,
            intake.check_purchase_contract,
            "order_count IS NOT NULL",
        ),
    ],
)
def test_fuzzed_payload_validity_matches_strict_parser(
    spark, doc, table, read, is_well_formed
):
    texts, values = zip(*damaged(doc, 3000))
    results = collect_sorted_by_id(read(table(spark, *texts)), F.expr(is_well_formed))
    cases = zip(texts, values, results, strict=True)
    assert [
        text
        for text, value, (actual,) in cases
        if actual != isinstance(value, type(doc))
    ] == []


def test_parse_time(spark):
    expected = {
        "2025-06-01T12:00:00": parse_utc("2025-06-01 12:00"),
        "2025-06-01T12:00:00Z": parse_utc("2025-06-01 12:00"),
        "2025-06-01T01:00:00.25+03:00": parse_utc("2025-05-31 22:00:00.25"),
        "2025-06-01T12:00:00.123456789-05:30": parse_utc("2025-06-01 17:30:00.123456"),
        "2024-02-29T00:00:00": parse_utc("2024-02-29 00:00"),
        **dict.fromkeys(
            ["2025-02-29T00:00:00", "2025-06-01T24:00:00", "2025-06-01T12:00:00EST"]
        ),
        **dict.fromkeys(["2025", "12:00:00", "epoch", "now", "", None]),
    }
    df = make_df(spark, [(text,) for text in expected], "text string")
    assert dict(rows(df.select("text", parse_time(F.col("text"))))) == expected


def test_event_contract_reports_invalid_fields(spark):
    def event_with_price(price):
        return event_doc(Attributes={"ProductId": "p", "Price": price, "Discount": 0})

    cases = [
        (event_doc(Extra=1, UserId="", TimeStamp="junk"), ""),
        (event_with_price("12.50"), ""),
        (event_with_price(-1e20), ""),
        (json.dumps(event_doc()).replace("{", '{"UserId": 7, ', 1), ""),
        *(
            (event_with_price(bad), "Attributes.Price")
            for bad in ("12,50", "", "NaN", "1d", True, None, [1])
        ),
        (event_doc(UserId=7, EventName=None), "UserId,EventName"),
        (event_doc(SessionId=["s"], Attributes="none"), "SessionId,Attributes"),
        (
            event_doc(Attributes={}),
            "Attributes.ProductId,Attributes.Price,Attributes.Discount",
        ),
        ({}, "UserId,SessionId,EventName,TimeStamp,Attributes"),
        *((payload, "payload") for payload in INVALID_JSON_OBJECTS),
    ]
    validated = intake.check_event_contract(
        requests(spark, *(payload for payload, _ in cases))
    )
    assert collect_sorted_by_id(validated, "accepted", "errors") == [
        (not errors, errors) for _, errors in cases
    ]


def test_one_invalid_order_rejects_the_whole_request(spark):
    def order_with_count(count):
        return order_doc(Products=[line_doc(), line_doc(ItemCount=count)])

    valid = order_doc()
    non_array_result = (False, None, None, None, 0)
    cases = [
        ([], (True, 0, 0, None, 0)),
        ([order_with_count(2.0), order_with_count("3")], (True, 2, 0, None, 2)),
        ([order_doc(TotalPrice=-5, Products=[])], (True, 1, 0, None, 1)),
        (
            [
                valid,
                order_with_count(1.5),
                order_with_count(True),
                order_with_count("1.5"),
            ],
            (False, 4, 3, 1, 0),
        ),
        (
            [order_with_count("1.0000000000000000001"), order_with_count("15e-1")],
            (False, 2, 2, 0, 0),
        ),
        (
            [order_with_count(text) for text in ("1.50e1", "300e-2", "-0.0", "+2.")],
            (True, 4, 0, None, 4),
        ),
        (f"[{with_duplicate_key(valid)}, 5]", (False, 2, 1, 1, 0)),
        *(
            (json.dumps([valid]) + suffix, non_array_result)
            for suffix in ('],"x":[1', ",[{}]]} junk")
        ),
        ([None, valid], (False, 2, 1, 0, 0)),
        (
            [valid, 5, [valid], json.dumps(valid), order_with_count("2")],
            (False, 5, 3, 1, 0),
        ),
        (
            [valid, order_doc(Products="none"), order_doc(Products=[7])],
            (False, 3, 2, 1, 0),
        ),
        ([order_doc(Products=[None]), order_doc(Products=None)], (False, 2, 2, 0, 0)),
        (
            [{key.lower(): value for key, value in valid.items()}, 1],
            (False, 2, 2, 0, 0),
        ),
        *(
            (payload, non_array_result)
            for payload in (valid, None, "", "[", "[] []", "[],[]", "null")
        ),
    ]
    validated = intake.check_purchase_contract(
        requests(spark, *(payload for payload, _ in cases))
    )
    actual = collect_sorted_by_id(
        validated, "accepted", "order_count", "bad_orders", "first_bad", "n_sent"
    )
    assert actual == [expected for _, expected in cases]


def test_published_orders_drop_unknown_fields_and_cast_numbers(spark):
    lines = [
        line_doc("b", ItemCount="3", Gift=True),
        line_doc("a", ItemCount=2.0, ItemPrice="1.5"),
    ]
    raw_order = order_doc(
        UserId='ü"\n', TotalPrice="12.50", Products=lines, Note="dropped"
    )
    validated = intake.check_purchase_contract(
        requests(spark, [raw_order, order_doc()])
    )
    first, second = rows(intake.split_purchase_requests(validated))
    assert (first[:2], second[:2], first[3]) == ((1, 0), (1, 1), 2)
    expected_lines = [
        line_doc("b", ItemCount=3),
        line_doc("a", ItemCount=2, ItemPrice=1.5),
    ]
    assert json.loads(first[2]) == order_doc(
        UserId='ü"\n', TotalPrice=12.5, Products=expected_lines
    )
    assert '"ItemCount":2,' in first[2]


class JsonObjectPairs(list):
    """A JSON object stored as a list of key-value pairs to allow duplicate keys."""


def json_text(value):
    if isinstance(value, JsonObjectPairs):
        return (
            "{" + ",".join(f"{json.dumps(k)} :\n{json_text(v)}" for k, v in value) + "}"
        )
    if isinstance(value, list):
        return "[" + ", ".join(map(json_text, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


TRICKY_TEXT = st.text('ab1-:{}[]"\\ ü,', max_size=6)
KEYS = st.sampled_from(["Attributes", "Products", "a", "Products.a"]) | TRICKY_TEXT
NUMBERS = st.integers() | st.floats(allow_nan=False, allow_infinity=False)


def json_objects(values):
    return st.lists(st.tuples(KEYS, values), max_size=4).map(JsonObjectPairs)


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | NUMBERS | TRICKY_TEXT,
    lambda children: st.lists(children, max_size=3) | json_objects(children),
    max_leaves=6,
)
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
}


def iter_fields(doc):
    yield from doc.items()
    if isinstance(doc.get("Attributes"), dict):
        yield from (
            (f"Attributes.{key}", value) for key, value in doc["Attributes"].items()
        )
    if isinstance(doc.get("Products"), list):
        for item in doc["Products"]:
            if isinstance(item, dict):
                yield from ((f"Products.{key}", value) for key, value in item.items())


@settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        json_objects(JSON_VALUES | st.lists(json_objects(JSON_VALUES), max_size=2)),
        min_size=20,
        max_size=30,
    )
)
def test_field_census_matches_stdlib_json_parser(spark, docs):
    payloads = [json_text(doc) for doc in docs]
    offsets = defaultdict(set)
    for offset, payload in enumerate(payloads, 1):
        for field, value in iter_fields(json.loads(payload)):
            json_type = (
                "null" if value is None else JSON_TYPES.get(type(value), "array")
            )
            offsets["t", field, json_type].add(offset)
    actual = census.message_field_census(
        messages(spark, *payloads).withColumn("topic", F.lit("t"))
    )
    assert set(rows(actual)) == {
        (*key, len(seen), min(seen)) for key, seen in offsets.items()
    }


def test_large_payloads_are_parsed_without_truncation(spark):
    doc = order_doc(Products=[line_doc()] * 5000, Note='a "b" \\' * 50_000, Last=True)
    messages_df = messages(spark, doc)
    assert collect_sorted_by_id(
        decoding.parse_purchases(messages_df), F.size("products")
    ) == [(5000,)]
    fields = rows(
        census.message_field_census(messages_df.withColumn("topic", F.lit("t")))
    )
    assert ("t", "Last", "boolean", 1, 1) in fields
