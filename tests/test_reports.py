"""Tests that compare reports on a small sample dataset with hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import parse_timestamp, table, values, write_tables
from tillhouse.jobs import marts, violations
from tillhouse.plans import (
    audits,
    closing,
    customers,
    fulfilment,
    funnels,
    order_lines,
    sales,
)
from tillhouse.sources.warehouse import MARTS_NAMESPACE

MONDAY = date(2025, 12, 22)
TUESDAY = date(2025, 12, 23)
WEDNESDAY = date(2025, 12, 24)
MOBILE_LOGIN_PARAMS = {"device_type": "mobile", "login_method": "sso"}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("reports"),
        signup_events=[
            {
                "signup_id": 1,
                "user_id": "ann",
                "event_time": "2025-12-28 23:00",
                "country": "FR",
            },
            {
                "signup_id": 2,
                "user_id": "ann",
                "event_time": "2025-12-30",
                "country": "DE",
            },
            {"signup_id": 3, "user_id": "bob", "event_time": "2025-12-22"},
        ],
        login_events=[
            (1, "2025-12-22 08:00", "ann", "s1", "success", None, MOBILE_LOGIN_PARAMS),
            (
                2,
                "2025-12-22 08:00",
                "ann",
                "s1",
                "success",
                None,
                {"device_type": "retried"},
            ),
            (3, "2025-12-22 23:00", "bob", None, "failed", None, MOBILE_LOGIN_PARAMS),
            (4, "2025-12-29 08:00", "bob", "s2", "success", None, MOBILE_LOGIN_PARAMS),
        ],
        session_events=[
            (1, "2025-12-22 08:01", "ann", "s1", "add_to_cart"),
            (
                2,
                "2025-12-22 08:02",
                "ann",
                "s1",
                "purchase",
                {"order_id": "A", "order_contents": [{}, {}]},
            ),
            (
                3,
                "2025-12-22 08:03",
                "ann",
                "s1",
                "purchase",
                {"order_id": "B", "order_contents": [{}, {}]},
            ),
            (
                4,
                None,
                None,
                None,
                "purchase",
                {"order_id": "D", "order_contents": [{}]},
            ),
        ],
        shop_orders=[
            ("A", "2025-12-22 09:00", "ann", "s1", 30, 3, 0, 0, 27),
            ("B", "2025-12-22 10:00", "ann", "s1", 5, None, 0, 0, 5),
            ("C", None, "bob", None, 7, 0, 0, 0, 7),
        ],
        order_items=[
            (1, "A", "P", None, None, 1, 10, 10),
            (2, "A", "Q", None, None, 2, 10, 20),
            (3, "B", "P", None, None, 1, 5, 5),
            (4, "X", "P", None, None, 1, 9, 9),
        ],
        products=[("P", None, "Books")],
        order_status_events=[
            (1, "A", "processing", "2025-12-22 10:00"),
            (2, "A", "cancelled", "2025-12-22 12:00"),
            (3, "A", "refunded", "2025-12-24 12:00"),
            (4, "B", "processing", "2025-12-22 11:00"),
            (5, "B", "shipped", "2025-12-28 11:00"),
            (6, "C", "refunded", None),
        ],
        refund_return_events=[
            (1, "A", "refund", "2025-12-24 12:00", 30, None, None, "completed"),
            (2, "B", "refund", "2025-12-27 12:00", 5, None, None, "pending"),
            (3, "X", "refund", "2025-12-24 12:00", 1, None, None, "completed"),
        ],
    )


def test_conversion_by_device(spark, shop):
    assert values(funnels.conversion_by_device(spark, shop)) == [
        ("mobile", "sso", 2, 1, 1, 1, 32, 0.5)
    ]


def test_cohort_retention(spark, shop):
    weekly_retention = values(customers.signup_cohort_retention(spark, shop))
    assert weekly_retention == [(MONDAY, 0, 2, 1, 1, 0.5), (MONDAY, 1, 2, 1, 0, 0.5)]


def test_refund_audit(spark, shop):
    assert values(audits.refund_audit(spark, shop)) == [
        ("A", 1, 30, 27, "exceeds_total"),
        ("B", 1, 5, 5, "no_refunded_status"),
        ("C", 0, 0, 7, "missing_payout"),
        ("X", 1, 1, None, "unknown_order"),
    ]


def test_daily_and_calendar_revenue(spark, shop):
    assert values(sales.daily_revenue(spark, shop)) == [
        (MONDAY, 2, 1, 3, 32, 0, 32, 32),
        (TUESDAY, 0, 0, 0, 0, 0, 0, 32),
        (WEDNESDAY, 0, 0, 0, 0, 31, -31, 1),
    ]
    days = values(
        sales.calendar_sales(spark, shop),
        "date",
        "day_of_week",
        "order_count",
        "revenue",
    )
    assert len(days) == 2_190 and [day for day in days if day[2:] != (0, 0)] == [
        (MONDAY, 1, 2, 32)
    ]


def test_purchase_order_audit(spark, shop):
    assert values(audits.purchase_order_audit(spark, shop)) == [
        ("B", 3, 2, 1, "line_count_differs"),
        ("C", None, None, 0, "header_without_lines"),
        ("D", 4, 1, 0, "not_booked"),
        ("X", None, None, 1, "lines_without_header"),
    ]


def test_lifecycle_step_rates(spark, shop):
    assert values(fulfilment.lifecycle_step_rates(spark, shop)) == [
        ("cancelled", "refunded", 1, 1.0, 48, 48, 48),
        ("processing", "cancelled", 1, 0.5, 2, 2, 2),
        ("processing", "shipped", 1, 0.5, 144, 144, 144),
    ]


def test_fact_user_days(spark, shop):
    assert values(marts.fact_user_days(spark, shop)) == [
        ("ann", MONDAY, 2, 0, 1, 0, 1, 2, 32, 0, 32, None),
        ("ann", WEDNESDAY, 0, 0, 0, 0, 0, 0, 0, 30, 2, 2),
        ("bob", MONDAY, 1, 1, 0, 0, 0, 0, 0, 0, 0, None),
        ("bob", date(2025, 12, 29), 1, 0, 0, 0, 0, 0, 0, 0, 0, 7),
    ]


def test_sales_cube_counts_distinct_orders_across_categories(spark, shop):
    cube = values(order_lines.sales_cube(spark, shop))
    assert len(cube) == 12 and cube[-1] == (7, None, None, None, 3, 4, 35, 2, 1)
    december = date(2025, 12, 1)
    assert cube[:2] == [
        (0, december, "Books", "FR", 2, 2, 15, 2, 1),
        (0, december, None, "FR", 1, 2, 20, 1, 1),
    ]


def test_closing_report_counts_full_day_activity_and_open_orders(spark, shop):
    for as_of, expected_counts in [
        ("2025-12-22 10:30", (3, 2, 1, 3, 2, 3, 0, 1, 1, 0)),
        ("2025-12-27 12:00", (0, 0, 0, 0, 0, 0, 1, 1, 0, 1)),
    ]:
        assert values(
            closing.daily_closing_report(spark, shop, parse_timestamp(as_of))
        ) == [(parse_timestamp(as_of), *expected_counts)]


def test_allocated_charges_sum_to_order_amounts_with_zero_weights_or_large_values(
    spark,
):
    max_amount = Decimal("99999999.99")
    orders = [
        {"order_id": "A", "discount_amount": -1, "shipping": 0.02},
        {"order_id": "B", "tax": max_amount},
    ]
    lines = enumerate(
        [
            ("A", None),
            ("A", 0),
            ("A", -5),
            ("B", max_amount),
            ("B", max_amount),
            ("B", -1),
        ]
    )
    items_df = table(
        spark,
        "order_items",
        *[
            {"order_item_id": i, "order_id": order_id, "line_total": total}
            for i, (order_id, total) in lines
        ],
    )
    charges_df = order_lines.allocate_line_charges(
        items_df, table(spark, "shop_orders", *orders)
    )
    assert [
        [int(100 * amount) for amount in row[4:]] for row in values(charges_df)
    ] == [
        [-33, 0, 0, 33],
        [-33, 0, 1, 34],
        [-34, 0, 1, -465],
        [0, 4_999_999_999, 0, 14_999_999_998],
        [0, 5_000_000_000, 0, 14_999_999_999],
        [0, 0, 0, -100],
    ]


def test_constraint_audit_reports_violations_without_rejecting_rows(spark, warehouse):
    warehouse.raw("shop_orders").append(
        table(spark, "shop_orders", ("O" * 51,), ("twice",), ("twice",), (None,))
    )
    # The malformed payloads are synthetic test data.
    logins = [
        {"event_id": event_id, "parameters": payload}
        for event_id, payload in [(10, "{} x"), (9, ""), (8, " 17 "), (7, None)]
    ]
    warehouse.raw("login_events").append(table(spark, "login_events", *logins))
    summary = values(violations.audit_constraints(warehouse))
    assert len(summary) == 47 and [row for row in summary if row[4]] == [
        ("login_events", "parameters", "json", 3, 2, "9", None),
        ("shop_orders", "order_id", "key", 3, 3, "twice", None),
        ("shop_orders", "order_id", "length", 3, 1, "O" * 51, 51),
    ]
    stored_violations = values(
        warehouse.rebuilt_table(MARTS_NAMESPACE, "raw_violations")
    )
    assert (
        len(stored_violations) == 6
        and ("shop_orders", "O" * 51, "order_id", "length") in stored_violations
    )
    assert warehouse.raw("shop_orders").read().count() == 4
