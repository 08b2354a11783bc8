"""Generate a small adversarial shop dataset with frequent key collisions and edge cases.

Keys have low cardinality, timestamps fall on or within a microsecond of business-rule boundaries, numbers reach the
limits of their types, and any column except the primary key can be null. All data, including malformed JSON, is synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.plans.order_state import STATUSES
from tillhouse.sources.schemas import FEEDS, JSON, TABLES, TIMESTAMP_TYPE, TableSpec

ROW_COUNTS = {
    "login_events": 700,
    "signup_events": 25,
    "session_events": 1_500,
    "shop_orders": 360,
    "order_items": 1_000,
    "products": 6,
    "products_revised": 4,
    "order_status_events": 1_800,
    "refund_return_events": 80,
    "checkout_terms": 900,
    "return_requests": 900,
    "inbound_records": 1_500,
}

_ANCHOR_TIMES = [
    "2025-09-29",
    "2025-11-29",
    "2025-12-01",
    "2025-12-22 02:00",
    "2025-12-29",
    "2026-01-05 02:00",
]
_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, 600, 1_200, 1_800, -86_400, 518_400, 604_800)
]
_AMOUNTS = ["0", "2.50", "2.50", "10.00", "25.49", "-3.33", "99999999.99"]
_EVENT_TYPES = (
    ["add_to_cart"] * 5
    + ["remove_from_cart"] * 4
    + ["product_view", "search", "checkout_start"] * 2
)
_CHOICES = {
    ("login_events", "status"): ["success", "failed", "failed", "failed", "Success"],
    ("order_status_events", "status"): [
        *STATUSES,
        *STATUSES[:-1],
        "delivered",
        *["returned"] * 3,
        "new",
        "Shipped",
    ],
    ("refund_return_events", "status"): ["completed", "completed", "pending"],
    ("refund_return_events", "event_type"): ["return", "refund"],
    ("session_events", "event_type"): [
        *_EVENT_TYPES,
        "purchase",
        "review_submit",
        "PURCHASE",
        "",
    ],
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    TIMESTAMP_TYPE: pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(4,2)": pa.decimal128(4, 2),
}


class _RandomDataGenerator:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def value(self, table: str, column: str, dtype: str):
        choice = self.rng.choice
        randrange = self.rng.randrange
        if randrange(14) == 0:
            return None
        if (table, column) in _CHOICES:
            return choice(_CHOICES[table, column])
        if dtype == TIMESTAMP_TYPE:
            return (
                datetime.fromisoformat(choice(_ANCHOR_TIMES))
                + choice(_OFFSETS)
                + timedelta(microseconds=choice([0, 0, 1, -1]))
            )
        generators = {
            "user_id": lambda: choice(["", "é", "1 ", *[f"{randrange(40):012}"] * 3]),
            "session_id": lambda: choice(["", f"s{randrange(9)}", f"s{randrange(90)}"]),
            "order_id": lambda: f"ORDER_{randrange(1_200 if table == 'session_events' else 480):012X}",
            "order_item_id": lambda: randrange(ROW_COUNTS["order_items"]) * 3,
            "product_id": lambda: f"PROD_{choice([0, 0, 1, randrange(8)]):04}",
            "quantity": lambda: choice([1, 1, 1, 1, 2, 0, -1, 2**31 - 1]),
            "discount_rate": lambda: Decimal(
                choice(["0", "0.05", "0.10", "-0.05", "99.99"])
            ),
        }
        if column in generators:
            return generators[column]()
        if dtype.startswith("decimal"):
            return Decimal(choice(_AMOUNTS))
        return (
            choice(["", "Mug", "mug", " mug ", "Élan 5%", "🌿", "￮"])
            if randrange(60)
            else "x" * 101
        )

    def number(self, *numeric_values):
        return self.rng.choice([*numeric_values * 4, None, "n/a"])

    def line(self) -> dict:
        string_fields = {
            name: self.value("", name, "string")
            for name in ("product_id", "product_name", "product_category")
        }
        price = self.number(2.495, 10, 59.96999999999999, -0.005, 99999999.99, 1e9)
        price_fields = dict.fromkeys(
            ["price", "product_price", "unit_price", "refund_amount"], price
        )
        return {
            **string_fields,
            "quantity": self.value("", "quantity", "int"),
            **price_fields,
        }

    def payload(self, table: str):
        line_items = [self.line() for _ in range(self.rng.randrange(4))]
        if table == "refund_return_events":
            return line_items
        if table == "login_events":
            string_fields = {
                name: self.value("", name, "string")
                for name in ("device_type", "os", "login_method", "country")
            }
            mac_address = self.rng.choice(
                [
                    "",
                    "02:00:00:00:00:00",
                    *[f"{c}{self.rng.randrange(2_500)}" for c in "aA"],
                ]
            )
            return {
                **string_fields,
                "mac_address": mac_address,
                "failure_reason": self.rng.choice(["network_error", "other", None]),
            }
        string_fields = {
            name: self.value(table, name, "string")
            for name in ("search_query", "order_id")
        }
        numeric_fields = {
            "rating": self.number(0, 1, 5, 6),
            "items_count": self.number(0, 1),
            "cart_total": self.number(0, 10),
        }
        return {
            **self.line(),
            **string_fields,
            **numeric_fields,
            "order_contents": line_items,
        }

    def as_json(self, value) -> str | None:
        text = json.dumps(value, default=str)
        return (
            text
            if self.rng.randrange(12)
            else self.rng.choice([None, "null", "[]", "{}", text[:-1], text + "x"])
        )

    def row(self, spec: TableSpec) -> dict:
        return {
            name: (
                self.payload(spec.name)
                if dtype == JSON
                else self.value(spec.name, name, dtype)
            )
            for name, dtype in spec.columns.items()
        }

    def stored_row(self, spec: TableSpec, row_index: int) -> dict:
        row = self.row(spec)
        row |= {name: self.as_json(row[name]) for name in spec.columns_of_type(JSON)}
        if spec.name == "inbound_records":
            feed = self.rng.choice([*FEEDS, "status", "status"])
            row |= {
                "feed": self.rng.choice([feed] * 20 + ["other", None]),
                "body": self.as_json(self.row(FEEDS[feed])),
            }
        keys = {
            "order_id": f"ORDER_{row_index:012X}",
            "product_id": f"PROD_{row_index:04}",
        }
        return row | {spec.key: keys.get(spec.key, row_index * 3)}


def write_adversarial_dataset(target_dir: Path, seed: int = 0) -> str:
    """Write every table of the adversarial dataset as Parquet and return the directory."""
    generator = _RandomDataGenerator(seed)
    for name, spec in TABLES.items():
        rows = [
            generator.stored_row(spec, row_index)
            for row_index in range(ROW_COUNTS[name])
        ]
        if name in ("checkout_terms", "return_requests", "inbound_records"):
            rows += rows[::5]
        generator.rng.shuffle(rows)
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in spec.stored_types.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
