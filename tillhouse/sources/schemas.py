"""Explicit schemas for all tables and payloads. The library never infers a schema from input data."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from tillhouse.functions.money import MONEY
from tillhouse.functions.payloads import JSON

TIMESTAMP_TYPE = "timestamp_ntz"

_VARCHAR_PATTERN = re.compile(r"varchar\((\d+)\)")


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and their declared types. The first column is the primary key.

    ``varchar(n)`` and ``json`` columns are stored as strings; their constraints are enforced at load time.
    """

    name: str
    columns: Mapping[str, str]
    serial: bool = False
    """Whether the primary key is generated by the warehouse."""
    by_day: bool = False
    """Whether loads are partitioned by day, using the row's ``time`` column or else a date supplied by the loader."""

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def time(self) -> str | None:
        """The name of the first timestamp column, if any."""
        return next(iter(self.columns_of_type(TIMESTAMP_TYPE)), None)

    @property
    def text_limits(self) -> dict[str, int]:
        """The maximum length, in characters, of each ``varchar`` column."""
        matches = {
            name: _VARCHAR_PATTERN.fullmatch(data_type)
            for name, data_type in self.columns.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    @property
    def stored_types(self) -> dict[str, str]:
        """The Spark type of each column."""
        max_lengths = self.text_limits
        return {
            name: "string" if name in max_lengths or data_type == JSON else data_type
            for name, data_type in self.columns.items()
        }

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.stored_types.items()
        )

    @property
    def supplied_columns(self) -> list[str]:
        """The columns supplied by the producer, which exclude an auto-generated key."""
        return list(self.columns)[1:] if self.serial else list(self.columns)

    def columns_of_type(self, data_type: str) -> list[str]:
        return [
            name
            for name, declared_type in self.columns.items()
            if declared_type == data_type
        ]


LOGIN_EVENTS = TableSpec(
    "login_events",
    {
        "event_id": "bigint",
        "event_time": TIMESTAMP_TYPE,
        "user_id": "varchar(12)",
        "session_id": "varchar(50)",
        "status": "varchar(20)",
        "ip_address": "varchar(45)",
        "parameters": JSON,
    },
    serial=True,
    by_day=True,
)

SIGNUP_EVENTS = TableSpec(
    "signup_events",
    {
        "signup_id": "bigint",
        "user_id": "varchar(12)",
        "event_time": TIMESTAMP_TYPE,
        "email": "varchar(100)",
        "first_name": "varchar(50)",
        "last_name": "varchar(50)",
        "address": "varchar(200)",
        "city": "varchar(100)",
        "state": "varchar(50)",
        "postal_code": "varchar(20)",
        "country": "varchar(10)",
        "signup_method": "varchar(50)",
    },
    serial=True,
    by_day=True,
)

SESSION_EVENTS = TableSpec(
    "session_events",
    {
        "event_id": "bigint",
        "event_time": TIMESTAMP_TYPE,
        "user_id": "varchar(12)",
        "session_id": "varchar(50)",
        "event_type": "varchar(50)",
        "parameters": JSON,
    },
    serial=True,
    by_day=True,
)

SHOP_ORDERS = TableSpec(
    "shop_orders",
    {
        "order_id": "varchar(50)",
        "order_date": TIMESTAMP_TYPE,
        "user_id": "varchar(12)",
        "session_id": "varchar(50)",
        "subtotal": MONEY,
        "discount_amount": MONEY,
        "tax": MONEY,
        "shipping": MONEY,
        "total": MONEY,
    },
    by_day=True,
)

ORDER_ITEMS = TableSpec(
    "order_items",
    {
        "order_item_id": "bigint",
        "order_id": "varchar(50)",
        "product_id": "varchar(20)",
        "product_name": "varchar(200)",
        "product_category": "varchar(100)",
        "quantity": "int",
        "unit_price": MONEY,
        "line_total": MONEY,
    },
    serial=True,
    by_day=True,
)

PRODUCTS = TableSpec(
    "products",
    {
        "product_id": "varchar(20)",
        "product_name": "varchar(200)",
        "product_category": "varchar(100)",
        "product_price": MONEY,
        "product_brand": "varchar(100)",
        "created_at": TIMESTAMP_TYPE,
    },
)

ORDER_STATUS_EVENTS = TableSpec(
    "order_status_events",
    {
        "status_event_id": "bigint",
        "order_id": "varchar(50)",
        "status": "varchar(50)",
        "event_time": TIMESTAMP_TYPE,
        "tracking_number": "varchar(100)",
        "carrier": "varchar(50)",
        "notes": "string",
    },
    serial=True,
    by_day=True,
)

REFUND_RETURN_EVENTS = TableSpec(
    "refund_return_events",
    {
        "event_id": "bigint",
        "order_id": "varchar(50)",
        "event_type": "varchar(20)",
        "event_date": TIMESTAMP_TYPE,
        "refund_amount": MONEY,
        "returned_items": JSON,
        "reason": "varchar(100)",
        "status": "varchar(20)",
    },
    serial=True,
    by_day=True,
)

RAW_TABLES = (
    LOGIN_EVENTS,
    SIGNUP_EVENTS,
    SESSION_EVENTS,
    SHOP_ORDERS,
    ORDER_ITEMS,
    PRODUCTS,
    ORDER_STATUS_EVENTS,
    REFUND_RETURN_EVENTS,
)

# Tables from upstream systems. Except in the revised catalog, redelivered rows are exact duplicates, key included.
PRODUCTS_REVISED = TableSpec("products_revised", PRODUCTS.columns)
CHECKOUT_TERMS = TableSpec(
    "checkout_terms",
    {
        "quote_id": "bigint",
        "order_id": "string",
        "discount_rate": "decimal(4,2)",
        "shipping": MONEY,
    },
)
RETURN_REQUESTS = TableSpec(
    "return_requests",
    {
        "request_id": "bigint",
        "order_item_id": "bigint",
        "reason": "string",
        "requested_at": TIMESTAMP_TYPE,
    },
)
INBOUND_RECORDS = TableSpec(
    "inbound_records",
    {
        "record_id": "bigint",
        "feed": "string",
        "received_at": TIMESTAMP_TYPE,
        "body": "string",
    },
)

TABLES = {
    spec.name: spec
    for spec in (
        *RAW_TABLES,
        PRODUCTS_REVISED,
        CHECKOUT_TERMS,
        RETURN_REQUESTS,
        INBOUND_RECORDS,
    )
}

FEEDS = {
    "login": LOGIN_EVENTS,
    "signup": SIGNUP_EVENTS,
    "session": SESSION_EVENTS,
    "status": ORDER_STATUS_EVENTS,
    "product": PRODUCTS,
}
"""The target raw table for each inbound feed."""

CLICK_FIELDS = {
    "page_name": "string",
    "page_url": "string",
    "referrer_url": "string",
    "search_query": "string",
    "results_count": "int",
    "product_id": "string",
    "product_name": "string",
    "product_category": "string",
    "product_price": MONEY,
    "quantity": "int",
    "cart_total": MONEY,
    "items_count": "int",
    "order_id": "string",
    "order_contents": JSON,
    "rating": "int",
    "review_length": "int",
}
"""The fields of all clickstream payloads. ``order_contents`` is a nested array of ``PURCHASED_LINE_FIELDS`` objects."""

_LINE_FIELDS = {
    "product_id": "string",
    "product_name": "string",
    "product_category": "string",
    "quantity": "int",
}
PURCHASED_LINE_FIELDS = {**_LINE_FIELDS, "price": MONEY}
RETURNED_LINE_FIELDS = {**_LINE_FIELDS, "unit_price": MONEY, "refund_amount": MONEY}
