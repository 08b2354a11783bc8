"""Tests for the order lifecycle: booking, status jobs and refunds."""

import json
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pytest

from tests.support import parse_timestamp, stopped_at, table, values
from tillhouse.jobs import booking, refunds, status
from tillhouse.plans import fulfilment, order_state
from tillhouse.plans.order_steps import (
    backfill_timed_transitions,
    get_resume_day,
    build_timed_transitions,
)
from tillhouse.sources.append_table import AppendTable


def append_raw_rows(warehouse, table_name, *rows):
    warehouse.raw(table_name).append(table(warehouse.spark, table_name, *rows))


def purchase(event_id, order_id, *lines):
    contents = [
        {"product_id": product, "quantity": quantity, "price": price}
        for product, quantity, price in lines
    ]
    return (
        event_id,
        "2025-10-01",
        "u",
        "s",
        "purchase",
        {"order_id": order_id, "order_contents": contents},
    )


def make_status_events(*events):
    return [(event_id, *event) for event_id, event in enumerate(events, 1)]


def amounts(*raw_amounts):
    return tuple(amount and Decimal(amount) for amount in raw_amounts)


def test_order_amounts_are_rounded_to_cents(spark, warehouse):
    basket = [("mug", 3, 10.0), ("lamp", 1, 25.5)]
    purchases = [
        purchase(1, "A", *basket),
        purchase(2, "B", *basket),
        purchase(3, "C", ("pen", 1, 2.495)),
    ]
    purchases += [
        purchase(4, "D", ("pen", 2, 2.5)),
        purchase(5, "E", ("yacht", 2, 90_000_000)),
    ]
    append_raw_rows(warehouse, "session_events", *purchases)
    terms_rows = [
        (1, "A", "0.05", 9),
        (2, "A", "0.10", None),
        (3, "B", "0.05", "7.99"),
        (3, "B", "0.05", "7.99"),
    ]
    terms_df = table(
        spark, "checkout_terms", *terms_rows, (4, "C", "0.05", 5), (5, "E", "0.10", 0)
    )
    booked_df = booking.book_purchases(warehouse, terms_df)
    assert values(
        booked_df, "order_id", "subtotal", "discount_amount", "tax", "shipping", "total"
    ) == [
        ("A", *amounts("55.50", "5.55", "4.00", "0", "53.95")),
        ("B", *amounts("55.50", "2.78", "4.22", "7.99", "64.93")),
        ("C", *amounts("2.50", "0.13", "0.19", "5", "7.56")),
        ("D", *amounts("5.00", "0", "0.40", "0", "5.40")),
        ("E", *amounts(None, "18000000", "12960000", "0", None)),
    ]


def test_booking_accepts_only_valid_first_purchases_and_recovers_from_crash(
    spark, reopen
):
    warehouse, line = reopen(), ("mug", 1, 10)
    append_raw_rows(warehouse, "shop_orders", ("STORED",))
    append_raw_rows(warehouse, "order_items", (7, "HAS_LINES", "old"))
    append_raw_rows(
        warehouse,
        "session_events",
        purchase(1, "Z", ("pen", 1, 1), line, line),
        purchase(2, "Z", ("retry", 1, 1)),
        purchase(3, "A", line),
        purchase(4, "SPOILED", line, ("pen", "n/a", 1)),
        purchase(5, "SPOILED", line),
        purchase(6, "UNPRICED", ("pen", 1, None)),
        purchase(7, "EMPTY"),
        purchase(8, "", line),
        purchase(9, "STORED", line),
        purchase(10, "HAS_LINES", line),
    )
    terms_df = table(spark, "checkout_terms")
    with stopped_at(AppendTable, "append", call=2):
        booking.book_purchases(warehouse, terms_df)
    assert values(booking.book_purchases(reopen(), terms_df), "order_id") == [
        "A",
        "HAS_LINES",
        "Z",
    ]
    assert booking.book_purchases(reopen(), terms_df).isEmpty()
    lines = values(
        warehouse.raw("order_items").read(), "order_item_id", "order_id", "product_id"
    )
    assert lines == [
        (7, "HAS_LINES", "old"),
        (8, "Z", "pen"),
        (9, "Z", "mug"),
        (10, "Z", "mug"),
        (11, "A", "mug"),
    ]


def test_booking_scans_each_clickstream_load_once(spark, warehouse, monkeypatch):
    terms_df = table(spark, "checkout_terms")
    original_read_part = AppendTable.read_part
    scanned_part_ids = []

    def spy_read_part(self, part_id):
        scanned_part_ids.append(part_id)
        return original_read_part(self, part_id)

    monkeypatch.setattr(AppendTable, "read_part", spy_read_part)
    append_raw_rows(
        warehouse,
        "session_events",
        purchase(1, "A", ("mug", 1, 10)),
        purchase(2, "EMPTY"),
    )
    booking.book_purchases(warehouse, terms_df)
    append_raw_rows(
        warehouse,
        "session_events",
        purchase(3, "B", ("mug", 1, 10)),
        purchase(4, "EMPTY", ("mug", 1, 10)),
    )
    assert values(booking.book_purchases(warehouse, terms_df), "order_id") == ["B"]
    assert sorted(scanned_part_ids) == sorted(
        warehouse.raw("session_events").part_ids()
    )


@pytest.fixture
def three_orders(spark):
    orders = [
        ("1", "2025-10-01 00:30"),
        ("2", "2025-10-04 00:20"),
        ("3", "2025-10-04 09:20"),
        ("undated",),
    ]
    events = make_status_events(
        ("1", "placed", "2025-10-01 00:30"),
        ("1", "processing", "2025-10-01 06:30"),
        ("1", "shipped", "2025-10-03 06:30"),
        ("1", "delivered", "2025-10-06 10:30"),
        ("1", "final", "2025-10-20 10:30"),
        ("2", "placed", "2025-10-05 00:00"),
        ("2", "processing", "2025-10-05 00:00"),
        ("2", "cancelled", "2025-10-06 08:20"),
        ("2", "shipped", "2025-10-07 05:20"),
        ("2", "delivered", None),
    )
    return table(spark, "shop_orders", *orders), table(
        spark, "order_status_events", *events
    )


def test_order_closed_after_as_of_has_status_but_is_not_open(three_orders):
    as_of = parse_timestamp("2025-10-05")
    statuses = values(
        order_state.status_as_of(*three_orders, as_of), "order_id", "current_status"
    )
    assert statuses == [("1", "shipped"), ("2", "processing"), ("3", "new")]
    due_orders_df = order_state.orders_due(*three_orders, as_of)
    assert values(due_orders_df, "order_id", "urgency") == [
        ("2", "waiting"),
        ("3", "due"),
    ]
    transitions = values(
        build_timed_transitions(*three_orders, as_of),
        "order_id",
        "status",
        "event_time",
    )
    assert transitions == [("3", "placed", parse_timestamp("2025-10-04 09:20"))]


def test_only_invalid_transitions_are_flagged(three_orders):
    transitions_df = fulfilment.pair_with_previous_status(three_orders[1])
    assert values(
        transitions_df.filter("NOT is_allowed"), "from_status", "to_status"
    ) == [("cancelled", "shipped")]


def test_timed_pass_finalizes_after_exactly_fourteen_days_and_is_idempotent(warehouse):
    as_of = parse_timestamp("2026-01-05 02:00")
    append_raw_rows(
        warehouse,
        "shop_orders",
        *[(order_id, "2025-12-01") for order_id in "ABCD"],
        ("FUTURE", "2026-01-05 02:00:01"),
    )
    status_events = make_status_events(
        ("A", "delivered", "2025-12-22 02:00:00"),
        ("A", None, "2025-12-23"),
        ("B", "delivered", "2025-12-22 02:00:00.000001"),
        ("D", "refunded", None),
    )
    append_raw_rows(warehouse, "order_status_events", *status_events)
    result = status.run_timed_pass(warehouse, as_of)
    transitions = values(
        result.steps, "status_event_id", "order_id", "status", "event_time"
    )
    assert transitions == [
        (5, "A", "final", as_of),
        (6, "C", "placed", parse_timestamp("2025-12-01")),
    ]
    assert (
        result.counts["final_count"],
        result.counts["shipped_count"],
        result.counts["total_changes"],
    ) == (1, 0, 2)
    assert status.run_timed_pass(warehouse, as_of).steps.isEmpty()


def test_notifications_apply_one_transition_per_order_per_pass(spark, reopen):
    warehouse = reopen()
    append_raw_rows(warehouse, "shop_orders", ("A", "2026-01-01"), ("B", "2026-01-01"))
    status_events = make_status_events(
        ("A", "placed", "2026-01-02"), ("B", "shipped", "2026-01-02", "T1", "Drukel")
    )
    append_raw_rows(warehouse, "order_status_events", *status_events)
    status_updates = [
        ("A", "processing", 1),
        ("A", "shipped", 4),
        ("A", "processing", 3),
        ("B", "delivered", 3),
    ]
    payloads = [
        {
            "order_id": order_id,
            "status": new_status,
            "event_time": f"2026-01-0{day} 00:00:00",
            "tracking_number": "T2",
        }
        for order_id, new_status, day in status_updates
    ]
    notifications_df = table(
        spark,
        "inbound_records",
        *[
            (record_id, "status", None, payload)
            for record_id, payload in enumerate(payloads)
        ],
    )

    def run_pass(as_of):
        transitions_df = status.run_notification_pass(
            reopen(), notifications_df, parse_timestamp(as_of)
        ).steps
        return values(
            transitions_df,
            "status_event_id",
            "order_id",
            "record_id",
            "status",
            "tracking_number",
        )

    assert run_pass("2026-01-05") == [
        (3, "A", 2, "processing", "T2"),
        (4, "B", 3, "delivered", "T1"),
    ]
    assert run_pass("2026-01-05") == []
    assert run_pass("2026-01-06") == [(5, "A", 1, "shipped", "T2")]


def test_backfill_matches_sequential_daily_passes(spark):
    rng = random.Random(7)
    start = parse_timestamp("2025-12-01")
    num_days = 6

    def random_timestamp(max_half_days):
        return start + timedelta(hours=12 * rng.randrange(max_half_days))

    orders_df = table(
        spark, "shop_orders", *[(f"{i}", random_timestamp(50)) for i in range(150)]
    )
    statuses = ["delivered"] * 5 + ["shipped", "final", None]
    status_events = [
        (f"{rng.randrange(150)}", rng.choice(statuses), random_timestamp(30))
        for _ in range(150)
    ]
    initial_events_df = table(
        spark, "order_status_events", *make_status_events(*status_events)
    )
    (resume_day,) = values(get_resume_day(orders_df, initial_events_df))
    assert resume_day == date(2025, 12, 16)

    expected = []
    for day_offset in range(num_days):
        day = resume_day + timedelta(days=day_offset)
        events_df = table(
            spark, "order_status_events", *make_status_events(*status_events)
        )
        transitions_df = build_timed_transitions(
            orders_df, events_df, datetime.combine(day, time.min)
        )
        new_transitions = values(transitions_df, "order_id", "status", "event_time")
        status_events += new_transitions
        expected += [
            (*transition, day_offset + 1, day) for transition in new_transitions
        ]
    assert {transition[3] for transition in expected} == set(range(1, num_days + 1))
    assert values(
        backfill_timed_transitions(orders_df, initial_events_df, resume_day, num_days)
    ) == sorted(expected)


def test_backfill_without_events_starts_at_first_order_date(warehouse):
    append_raw_rows(
        warehouse, "shop_orders", ("A", "2025-10-01 09:00"), ("B", "2025-12-01")
    )
    result = status.run_catch_up(warehouse, 3)
    assert result.resume_day == date(2025, 10, 1)
    assert values(result.steps, "order_id", "pass_number") == [("A", 2)]
    assert status.run_catch_up(warehouse, 3).steps.isEmpty()


def test_each_order_is_refunded_once_as_cancellation_or_return(spark, warehouse):
    orders = [
        {"order_id": order_id, "total": "53.95"}
        for order_id in ("CANCELLED", "RETURNED", "PAID")
    ]
    append_raw_rows(warehouse, "shop_orders", *orders)
    status_events = make_status_events(
        ("CANCELLED", "cancelled", "2025-10-01"),
        ("CANCELLED", "shipped", "2025-10-02"),
        ("CANCELLED", "refunded", "2025-10-03"),
        ("CANCELLED", "returned", "2025-10-03"),
        ("CANCELLED", "refunded", "2025-10-04"),
        ("RETURNED", "cancelled", "2025-10-01"),
        ("RETURNED", "returned", "2025-10-02"),
        ("RETURNED", "refunded", "2025-10-02"),
        ("PAID", "cancelled", "2025-10-01"),
        ("PAID", "refunded", "2025-10-02"),
    )
    append_raw_rows(warehouse, "order_status_events", *status_events)
    lines = [
        (1, "mug", 3, "10.00"),
        (2, "lamp", 1, "25.50"),
        (3, "kept", 1, "1.00"),
        (4, "unpriced", 1, None),
    ]
    append_raw_rows(
        warehouse,
        "order_items",
        *[
            (item_id, "RETURNED", product, None, None, *rest)
            for item_id, product, *rest in lines
        ],
    )
    append_raw_rows(warehouse, "refund_return_events", (5, "PAID"))
    requests_df = table(
        spark,
        "return_requests",
        (1, 4, "ignored"),
        (2, 2, None),
        (3, 1, "defective"),
        (4, 1, "again"),
    )
    for _ in range(2):
        refunds.refund_cancellations(warehouse)
        refunds.refund_returns(warehouse, requests_df)

    _, cancellation_refund, return_refund = values(
        warehouse.raw("refund_return_events").read()
    )
    assert cancellation_refund[:5] == (
        6,
        "CANCELLED",
        "refund",
        parse_timestamp("2025-10-03"),
        Decimal("53.95"),
    )
    assert cancellation_refund[5:] == (None, "customer_cancelled", "completed")
    assert return_refund[:5] == (
        7,
        "RETURNED",
        "return",
        parse_timestamp("2025-10-02"),
        Decimal("55.50"),
    )
    returned_items = [
        (line["product_id"], line["refund_amount"])
        for line in json.loads(return_refund[5])
    ]
    assert returned_items == [("mug", 30), ("lamp", 25.5)]
    assert return_refund[6:] == (None, "completed")


def test_notification_pass_requires_as_of_to_keep_restarts_idempotent(spark, warehouse):
    with pytest.raises(TypeError, match="as_of"):
        status.run_notification_pass(warehouse, table(spark, "inbound_records"))
