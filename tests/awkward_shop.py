"""A small shop in which the unusual is usual. All of it is made up for the tests.

It has few ids, one of them on a third of the rows and some needing 64 bits; nulls in every column that may
have them; ties and replays; and times that fall on every limit, or one microsecond beside it.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

TICK = timedelta(microseconds=1)

CUSTOMER_IDS = [13] * 6 + [1, 2, 3, 4, 5, 6, 9, 10, -1, 2**40, 2**53 + 1, 777]
PRODUCT_IDS = [7] * 7 + [1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 0, 2**53 + 1, 888]
CATEGORIES = ["Books", "Books", "Electronics", "Books ", "", "Ébène", "🧺", "￮"]
COUNTRIES = ["India", "India", "USA", "England", "usa", "Brazil"]
STATUSES = ["completed"] * 7 + ["canceled", "canceled", "pending", "Completed", ""]
PRICES = [
    Decimal(text)
    for text in (
        "10.00",
        "10.00",
        "9.00",
        "9.01",
        "11.00",
        "12.50",
        "0.00",
        "-3.30",
        "500.00",
    )
]
TEXTS = [
    "Lamp",
    "",
    " padded ",
    'a "quote", a \\ and a\nbreak',
    "Чу 🧺",
    "\r\n\t\x7f",
    "null",
    "\\N",
    '""',
    "#",
]
NAMES = ["Ann Lee", " ann lee", "Bo", "Dr. Éva  Kør", "ЧУ Мел", "чу мел ", " ", ""]

# Day, week, month and quarter boundaries, plus dates around daylight saving time transitions.
_ANCHORS = [
    datetime.fromisoformat(text)
    for text in (
        "2024-02-29T23:30 2024-03-09T06:30 2024-04-01T00:00 2024-06-30T23:00 2024-09-30T23:30 2024-11-03T05:30 "
        "2024-11-24T00:00"
    ).split()
]
_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 5, 30, 60, 90, 120, 168 * 60, 169 * 60, 720 * 60)
]
_HOUR = timedelta(hours=1)
_DELAYS = [timedelta(0)] * 4 + [
    _HOUR / 2,
    _HOUR,
    _HOUR,
    _HOUR + TICK,
    -_HOUR / 2,
    -_HOUR * 2,
    timedelta(days=70),
]


class _TestDataGenerator(random.Random):
    def time(self) -> datetime:
        return (
            self.choice(_ANCHORS)
            + self.choice(_OFFSETS)
            + self.choice([0, 0, 0, 1, -1]) * TICK
        )

    def row(self, **choices) -> dict:
        """Generate a row from a sequence of choices or a callable per column, occasionally injecting nulls."""
        sampled = {
            name: values() if callable(values) else self.choice(values)
            for name, values in choices.items()
        }
        return {
            name: None if self.random() < 0.04 else value
            for name, value in sampled.items()
        }

    def product(self) -> dict:
        return self.row(
            product_id=PRODUCT_IDS,
            pname=TEXTS,
            category=CATEGORIES,
            price=PRICES,
            supplier=TEXTS,
        )

    def purchase(self) -> dict:
        return self.product() | self.row(
            transaction_id=range(1, 400),
            customer_id=CUSTOMER_IDS,
            quantity=[1, 1, 2, 5, 0, -1, 40],
            date_time=self.time,
            status=STATUSES,
            payment_method=["PayPal", "credit card", ""],
            country=COUNTRIES,
            region=["Asia", "Europe", ""],
        )

    def view(self) -> dict:
        return self.product() | self.row(
            view_id=range(1, 600),
            customer_id=CUSTOMER_IDS,
            cname=NAMES,
            event_time=self.time,
            view_duration=[1, 4, 0, -1, 2**31 - 1],
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows + self.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 5)
        )
        return self.sample(with_duplicates, len(with_duplicates))

    def stored(self, events: list[dict], time_col: str) -> list[dict]:
        """Return the events plus replayed duplicates and a few empty documents, sorted by processing time."""
        rows = [
            event
            | {
                "doc_id": doc_id,
                "processing_time": (event.get(time_col) or self.time())
                + self.choice(_DELAYS),
            }
            for doc_id, event in enumerate(self.with_copies(events) + [{}] * 3, start=1)
        ]
        return sorted(rows, key=lambda row: row["processing_time"])

    def exported(self, documents: list[dict]) -> list[dict]:
        """Assign each document a randomly ordered export id and an object id that may be duplicated."""
        export_ids = self.sample(range(1, 5 * len(documents)), len(documents))
        object_ids = [f"{self.randrange(8 * len(documents)):024x}" for _ in documents]
        return [
            {"export_id": number, "_id": id_} | doc
            for number, id_, doc in zip(export_ids, object_ids, documents)
        ]

    def messages(self, events: list[dict], topic: str) -> list[dict]:
        rows, offset = [], 2**18 - 60
        for event in self.with_copies(events):
            offset += self.choice([1] * 20 + [2, 2**19])
            fields = {
                "timestamp" if name == "event_time" else name: value
                for name, value in event.items()
            }
            if self.random() < 0.2:
                fields[self.choice(list(fields))] = self.choice(
                    ["12", 12.0, 10**20, "n/a", True, [1], 10.455]
                )
            text = json.dumps(
                fields,
                default=lambda v: (
                    v.isoformat() if isinstance(v, datetime) else float(v)
                ),
            )
            payloads = [text.encode()] * 50 + [
                None,
                b"",
                b"\x8f\xfe",
                text[:30].encode(),
                f"[{text}]".encode(),
            ]
            envelope = {
                "msg_offset": offset,
                "msg_partition": len(rows) // 90,
                "topic": topic,
                "msg_time": self.time(),
            }
            rows.append(envelope | {"msg_value": self.choice(payloads)})
        return rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    gen = _TestDataGenerator(seed)
    purchases = [gen.purchase() for _ in range(400)]
    views = [gen.view() for _ in range(600)]
    known_customers = CUSTOMER_IDS[:-1] + list(range(20, 50))
    known_products = PRODUCT_IDS[:-1] + [1, 2, 30, 31]
    person = {
        "customer_name": NAMES,
        "address": TEXTS,
        "age": [17, 18, 29, 30, 59, 70, 71],
        "gender": ["Other", ""],
    }

    def generate_iso_timestamp() -> str:
        valid = [gen.time().isoformat() + zone for zone in ("", "", "Z", "+05:30")]
        return gen.choice([*valid, "2025-02-30T10:15:00"])

    customers = [
        {"doc_id": 100 - position, "customer_id": customer_id}
        | gen.row(
            **person,
            email=[f"{name}@mail.example" for name in "abcdefghijklmnopqrstABC"]
            + [" a@mail.example", "", " "],
            account_created=[
                date(2024, 1, 2),
                date(2024, 1, 3),
                date(2025, 1, 1),
                date(2025, 1, 2),
            ],
        )
        for position, customer_id in enumerate(known_customers)
    ]
    products = [
        {"doc_id": 100 - position, "product_id": product_id}
        | gen.row(
            product_name=TEXTS,
            category=CATEGORIES,
            price=PRICES,
            supplier=TEXTS,
            rating=[Decimal("1.0"), Decimal("4.9"), Decimal("-0.5")],
        )
        for position, product_id in enumerate(known_products)
    ]
    raw_purchases = [
        {"request_id": 3 * number, "received_time": gen.time()}
        | gen.row(
            customer_id=[
                "13",
                " 13 ",
                "007",
                str(2**63 - 1),
                str(2**63),
                "-1",
                "1.0",
                "",
                "١٢",
                "12\n",
            ],
            product_id=PRODUCT_IDS,
            quantity=[1, 0],
            date_time=generate_iso_timestamp,
            status=STATUSES,
            payment_method=TEXTS,
            country=COUNTRIES,
        )
        for number in range(120)
    ]
    raw_views = [
        {"request_id": 3 * number, "received_time": gen.time()}
        | gen.row(
            customer_id=CUSTOMER_IDS,
            product_id=PRODUCT_IDS,
            event_time=gen.time,
            view_duration=[1, 4],
        )
        for number in range(150)
    ]
    signups = [
        {"signup_id": 2 * number}
        | gen.row(
            **person,
            account_created=[
                "2025-02-01",
                "2025-02-31",
                "2025-2-1",
                "2025-02-01T00:00",
                "unknown",
            ],
        )
        for number in range(60)
    ]
    feed = [
        {"feed_id": 2 * number, "feed_time": gen.time()}
        | gen.row(
            product_id=PRODUCT_IDS + [None] * 20 + [999],
            product_name=TEXTS + ["zor's 4k-BOX"],
            category=CATEGORIES,
            price=[
                Decimal(text)
                for text in ("10.125", "10.135", "10.1251", "0.004", "0", "-1.995")
            ],
            supplier=TEXTS,
            rating=[
                Decimal(text)
                for text in ("1.25", "1.35", "5", "1", "0.99", "5.01", "9.99")
            ],
        )
        for number in range(80)
    ]
    interactions = [
        {"interaction_id": f"interaction-{number}"}
        | gen.row(
            customer_id=CUSTOMER_IDS,
            product_id=PRODUCT_IDS,
            event_time=gen.time,
            interaction_type=["wishlist_addition"] * 3
            + ["review"] * 2
            + ["rating", "Review"],
            details=lambda: " ".join(
                gen.choices(
                    ["Éva", "éva", "ЧУ", "it's", "4k", "👍", "zor", "mel", "ko"], k=2
                )
            ),
        )
        for number in range(300)
    ]
    levels = ["ERROR", "ERROR", "INFO", "INFO", "WARNING", "error"]
    logs = [
        {"log_id": f"log-{number}"}
        | gen.row(event_time=gen.time, log_level=levels, message=TEXTS)
        for number in range(700)
    ]
    return {
        "shop_customers": customers,
        "shop_products": products,
        "shop_transactions": gen.stored(purchases, "date_time"),
        "product_views": gen.stored(views, "event_time"),
        "transaction_messages": gen.messages(
            purchases[:50] + [gen.purchase() for _ in range(150)], "transactions"
        ),
        "view_messages": gen.messages(views[:200], "product_views"),
        "raw_purchases": gen.with_copies(raw_purchases),
        "raw_views": gen.with_copies(raw_views),
        "customer_signups": gen.with_copies(signups),
        "product_feed": gen.with_copies(feed),
        "user_interactions": gen.with_copies(interactions),
        "system_logs": gen.with_copies(logs),
        **_generate_edge_case_export(gen),
    }


def _generate_edge_case_export(gen: _TestDataGenerator) -> dict[str, list[dict]]:
    ids = [
        "7",
        "13",
        "9",
        "10",
        " 13 ",
        "+007",
        "-1",
        "",
        "1.0",
        "1e2",
        "12\n",
        "١٢",
        "x",
        str(2**63),
    ]
    prices = [
        "12.5",
        " 12.555 ",
        "-0.005",
        "12.",
        ".5",
        "1.2E+2",
        "1e-3",
        "1e12",
        "9999999999.995",
        "NaN",
        "",
    ]
    floats = [10.1, 2.675, 1.005, 4.25, -4.25, 9.95, 1e15, float("nan"), float("inf")]
    customers = [
        {"customer_id": customer_id}
        | gen.row(
            name=NAMES, location=TEXTS, account_created=["2024-01-02", "2024-1-2"]
        )
        for customer_id in (-1, 1, 1, 2, 2, 3, 4)
    ]
    products = [
        {"product_id": number % 6} | gen.row(name=TEXTS, price=floats, rating=floats)
        for number in range(40)
    ]
    purchases = [
        gen.purchase() | gen.row(customer_id=ids, price=[12.0]) for _ in range(60)
    ]
    views = [
        gen.row(
            view_id=ids,
            customer_id=ids,
            product_id=ids,
            price=prices,
            timestamp=gen.time,
        )
        | {"processingTime": gen.time()}
        for _ in range(90)
    ]
    return {
        "customer_documents": gen.exported(customers),
        "product_documents": gen.exported(products),
        "transaction_documents": gen.exported(purchases),
        "view_documents": gen.exported(views),
    }
