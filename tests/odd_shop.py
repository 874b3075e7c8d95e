"""Generator for a small synthetic shop dataset with frequent edge cases.

IDs have low cardinality, which produces duplicate keys and ranking ties. Timestamps fall on the
boundaries used by the queries. Many payloads are deliberately corrupted.
"""

import json
import random
from datetime import timedelta, timezone

from tests.support import parse_utc, write_shop

NAN, INF = float("nan"), float("inf")

# The last two IDs sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = [
    "",
    " a",
    "A",
    "a",
    "é",
    "é",
    "x" * 400,
    'say "hi"\\',
    "～",
    "\U0001f600",
]
USERS = [*EDGE_CASE_IDS, *(f"u{n}" for n in range(25))]
SESSIONS = [*EDGE_CASE_IDS[:4], *(f"s{n}" for n in range(150))]
PRODUCTS = [*EDGE_CASE_IDS, *(f"p{n}" for n in range(40))]
EVENT_NAMES = ["PageVisited", "AddedBasket"] * 4 + [
    "CheckedProductReviews",
    "addedbasket",
    "",
    None,
]
PAYMENT_TYPES = ["CreditCard", "CreditCard", "Paypal", "paypal ", "", None]
TOTALS = [
    0.1,
    0.2,
    0.3,
    25.0,
    2519.3500000000004,
    5000.0,
    9999.99,
    10000.0,
    10000.01,
    25000.5,
]
BASE_TIMESTAMPS = [
    "1969-12-31 23:30",
    "2025-04-07 00:00",
    "2025-05-04 23:30",
    "2025-06-02 00:00",
    "2025-06-16 00:00",
    "2025-06-23 00:00",
    "2025-06-29 23:00",
    "2025-06-30 00:00",
    "2035-03-11 08:00",
]
OFFSET_SECONDS = [
    0,
    0,
    0,
    -1e-6,
    1e-6,
    0.5,
    120,
    900,
    1800,
    1800.000001,
    3600,
    3600.000001,
    -3600,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2025-02-30T10:00:00",
    "30/06/2025 10.00",
    "2025",
    "now",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{",
    "ping",
    "{'UserId': 'u'}",
    '{"a":1} x',
]
MISTYPED_VALUES = [
    None,
    7,
    2.0,
    1.5,
    "12.50",
    "3",
    "12,50",
    "",
    True,
    [1],
    {"a": [1, "b"]},
    3_000_000_000,
]


class EdgeCaseShopGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, values, hot_value=None):
        """Return a random element of `values`, or `hot_value` (if given) with probability 1/3."""
        return (
            hot_value
            if hot_value is not None and self.sometimes(1 / 3)
            else self.random.choice(values)
        )

    def sometimes(self, probability):
        return self.random.random() < probability

    def or_null(self, value):
        return None if self.sometimes(0.06) else value

    def with_copies(self, items):
        with_duplicates = (
            items + self.random.choices(items, k=len(items) // 8) + items[:1] * 10
        )
        self.random.shuffle(with_duplicates)
        return with_duplicates

    def moment(self):
        return parse_utc(self.pick(BASE_TIMESTAMPS, "2025-06-29 23:00")) + timedelta(
            seconds=self.pick(OFFSET_SECONDS)
        )

    def time_text(self, timestamp):
        if timestamp is None:
            return self.pick(INVALID_TIMESTAMPS)
        naive_iso = timestamp.replace(tzinfo=None).isoformat()
        local_time = timestamp.astimezone(
            timezone(timedelta(minutes=self.pick([180, -330])))
        )
        return self.pick([naive_iso, naive_iso + "Z", local_time.isoformat()])

    def visitor(self):
        """Return a (user, session) pair. Most sessions have one user to avoid linking all accounts."""
        session = self.pick(SESSIONS, "s0")
        owner = USERS[SESSIONS.index(session) % len(USERS)]
        return self.pick(USERS) if self.sometimes(0.02) else owner, session

    def line(self):
        fields = (
            self.pick(PRODUCTS, "p0"),
            self.pick([1, 1, 1, 2, 3, 0, -1]),
            self.pick([0.1, 19.99, 19.990000000000002, 0.125, -0.375, 250.0]),
            self.pick([0.0, 5.0]),
        )
        return self.or_null(tuple(map(self.or_null, fields)))

    def order(self):
        lines = [self.line() for _ in range(self.pick([0, 1, 1, 1, 2, 2, 2, 3, 4, 9]))]
        order_id = (
            self.pick(EDGE_CASE_IDS)
            if self.sometimes(0.05)
            else f"o{self.random.randrange(500)}"
        )
        time = self.or_null(self.moment())
        total = self.pick(TOTALS)
        payment = self.pick(PAYMENT_TYPES)
        return order_id, *self.visitor(), time, total, payment, self.or_null(lines)

    def event(self):
        attributes = self.pick(PRODUCTS[:15], "p0"), self.pick([5.0, 7.5]), 0.0
        return (
            *map(self.or_null, self.visitor()),
            self.pick(EVENT_NAMES),
            self.time_text(self.or_null(self.moment())),
            self.or_null(tuple(map(self.or_null, attributes))),
        )

    def order_doc(self, order):
        order_id, user, session, time, total, payment, lines = order
        field_names = "ProductId", "ItemCount", "ItemPrice", "ItemDiscount"
        return {
            "SessionId": session,
            "TimeStamp": self.time_text(time),
            "UserId": user,
            "TotalPrice": self.pick([0, -5.5]) if self.sometimes(0.05) else total,
            "OrderId": order_id,
            "PaymentType": payment,
            "Products": lines
            and [line and dict(zip(field_names, line)) for line in lines],
        }

    def event_doc(self, event):
        *fields, attributes = event
        doc = dict(zip(("UserId", "SessionId", "EventName", "TimeStamp"), fields))
        attributes_doc = attributes and dict(
            zip(("ProductId", "Price", "Discount"), attributes)
        )
        return {**doc, "Attributes": attributes_doc}

    def damaged(self, value):
        """Return a copy with a few fields, at any depth, mistyped, misnamed or missing."""
        if self.sometimes(0.015):
            return self.pick(MISTYPED_VALUES)
        if isinstance(value, list):
            return [self.damaged(item) for item in value]
        if not isinstance(value, dict):
            return value
        keys = self.random.sample(list(value), len(value) - self.sometimes(0.02))
        return {
            k.lower() if self.sometimes(0.005) else k: self.damaged(value[k])
            for k in keys
        }

    def payload(self, doc):
        json_options = {
            "ensure_ascii": self.sometimes(0.5),
            "indent": self.pick([None, None, 1]),
        }
        text = json.dumps(self.damaged(doc), **json_options)
        if self.sometimes(0.1):
            return self.pick(
                [
                    *MALFORMED_PAYLOADS,
                    text[: len(text) // 2],
                    text[:-1],
                    f"[{text}]",
                    text + text,
                ]
            )
        return text

    def log(self, docs):
        payloads = self.with_copies([self.payload(doc) for doc in docs])
        return [
            (3 * index, self.moment(), payload)
            for index, payload in enumerate(payloads)
        ]

    def tables(self):
        orders = [self.order() for _ in range(300)]
        recent_time = parse_utc("2025-06-29 23:30")
        non_finite_orders = [
            (
                "o1",
                "u1",
                "s7",
                recent_time,
                NAN,
                None,
                [("p1", 1, NAN, 0.0), ("only", None, 1.0, 0.0)],
            ),
            (
                "o1",
                "u2",
                "s8",
                recent_time,
                INF,
                "Paypal",
                [("p2", 2**31 - 1, INF, 0.0)] * 2,
            ),
        ]
        events = self.with_copies([self.event() for _ in range(700)])
        doc_ids = self.random.sample(range(10_000), len(events))
        published_orders = orders[:60] + [self.order() for _ in range(250)]
        keys = sorted(
            {(user, self.pick(EVENT_NAMES)) for user in [*USERS, "gone", None] * 2},
            key=repr,
        )
        return {
            "purchases": self.with_copies(orders + non_finite_orders),
            "user_events": [(doc_id, *event) for doc_id, event in zip(doc_ids, events)],
            "stored_event_counts": [(*key, self.pick([1, 2, 3, 99])) for key in keys],
            "event_messages": self.log(
                self.event_doc(self.event()) for _ in range(400)
            ),
            "purchase_messages": self.log(map(self.order_doc, published_orders)),
            "event_requests": self.log(
                self.event_doc(self.event()) for _ in range(300)
            ),
            "purchase_requests": self.log(
                [
                    self.order_doc(self.order())
                    for _ in range(self.pick([0, 1, 1, 1, 2, 3]))
                ]
                for _ in range(300)
            ),
        }


def write_edge_case_shop(data_dir, seed=7):
    return write_shop(data_dir, **EdgeCaseShopGenerator(seed).tables())
