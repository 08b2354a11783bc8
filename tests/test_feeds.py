"""Tests for loading inbound feed records. All record bodies, including the malformed ones, are synthetic."""

import json
from decimal import Decimal

import pytest

from tests.support import parse_timestamp, stopped_at, table, values
from tillhouse.jobs.feeds import load_feed, rejected_records
from tillhouse.sources.append_table import AppendTable

CLOCK = parse_timestamp("2026-01-05 02:00")


def inbound(spark, feed, *bodies, first_id=1):
    records = [
        (record_id, feed, None, body) for record_id, body in enumerate(bodies, first_id)
    ]
    other_feed_records = [(900, feed.upper(), None, {}), (901, None, None, {})]
    return table(
        spark, "inbound_records", *reversed(records), *records[:2], *other_feed_records
    )


def outcomes(load_result):
    return [
        outcome for _, outcome in values(load_result.outcomes, "record_id", "outcome")
    ]


def test_logins_are_validated_and_assigned_ids_in_record_order(spark, warehouse):
    warehouse.raw("login_events").append(table(spark, "login_events", (41,)))
    cases = [
        (
            {
                "event_time": "2026-01-04 10:00:00.5",
                "user_id": "🌿" * 12,
                "event_id": 7,
                "extra": 1,
            },
            "loaded",
        ),
        ('{"user_id": "1"', "bad_json"),
        (None, "bad_json"),
        ("[]", "bad_json"),
        ({"event_time": "2025-11-31 10:00:00", "user_id": "1" * 13}, "bad_time"),
        ({"event_time": ""}, "bad_time"),
        ({"user_id": "1" * 12 + " "}, "too_long"),
        ({}, "loaded"),
        ({}, "loaded"),
    ]
    result = load_feed(
        warehouse, inbound(spark, "login", *[body for body, _ in cases]), "login"
    )
    assert outcomes(result) == [outcome for _, outcome in cases]
    assert result.counts == {"loaded": 3, "bad_json": 3, "bad_time": 2, "too_long": 1}
    stored = values(
        warehouse.raw("login_events").read(), "event_id", "event_time", "user_id"
    )
    assert stored == [
        (41, None, None),
        (42, parse_timestamp("2026-01-04 10:00:00.5"), "🌿" * 12),
        (43, None, None),
        (44, None, None),
    ]
    assert values(rejected_records(warehouse).read(), "record_id", "body", "reason")[
        0
    ] == (2, cases[1][0], "bad_json")


def test_nested_payload_is_stored_as_equivalent_json(spark, warehouse):
    payloads = [
        '{"list": [1, {"é": null}], "long": 0.12345678901234567890123}',
        "[]",
        '"text"',
        "3",
    ]
    bodies = [f'{{"parameters": {payload}}}' for payload in [*payloads, "null"]]
    bodies.append('{"a": 1, "a": 2, "parameters": {"b": 1}}')
    result = load_feed(warehouse, inbound(spark, "session", *bodies), "session")
    rows = values(result.outcomes, "event_id", "parameters")
    stored = [text and json.loads(text, parse_float=Decimal) for _, text in rows]
    assert stored == [
        *[json.loads(payload, parse_float=Decimal) for payload in payloads],
        None,
        {"b": 1},
    ]


def make_signup_records(spark, warehouse):
    logins = [
        (1, "2026-01-02", "late"),
        (2, "2026-01-01", "early"),
        (3, None, "a_undated"),
        (4, None, "known"),
        (5,),
    ]
    warehouse.raw("login_events").append(table(spark, "login_events", *logins))
    warehouse.raw("signup_events").append(
        table(spark, "signup_events", (9, "known"), (10, None))
    )
    users = ["late", "late", "a_undated", "early", "known", "stranger", None]
    return inbound(
        spark,
        "signup",
        {"user_id": "late", "country": "x" * 11},
        *[{"user_id": user} for user in users],
    )


EXPECTED_SIGNUP_OUTCOMES = [
    "too_long",
    "loaded",
    "duplicate",
    "loaded",
    "loaded",
    "known_user",
    "no_login",
    "no_login",
]
EXPECTED_SIGNUPS = [
    (9, "known"),
    (10, None),
    (11, "early"),
    (12, "late"),
    (13, "a_undated"),
]


def test_signup_load_assigns_ids_by_first_login_and_is_idempotent(spark, warehouse):
    records_df = make_signup_records(spark, warehouse)
    assert load_feed(warehouse, records_df, "signup").counts["loaded"] == 3
    rerun_result = load_feed(warehouse, records_df, "signup")
    assert rerun_result.counts == {}
    assert outcomes(rerun_result) == EXPECTED_SIGNUP_OUTCOMES
    assert (
        values(warehouse.raw("signup_events").read(), "signup_id", "user_id")
        == EXPECTED_SIGNUPS
    )


def test_rerun_recovers_from_crash_between_writes(spark, reopen):
    records_df = make_signup_records(spark, reopen())
    with stopped_at(AppendTable, "append", call=2):
        load_feed(reopen(), records_df, "signup")
    assert (
        outcomes(load_feed(reopen(), records_df, "signup")) == EXPECTED_SIGNUP_OUTCOMES
    )
    assert (
        values(reopen().raw("signup_events").read(), "signup_id", "user_id")
        == EXPECTED_SIGNUPS
    )


def test_incremental_load_appends_only_new_records(spark, warehouse):
    load_feed(warehouse, inbound(spark, "session", {}, {}, "", first_id=5), "session")
    incremental_result = load_feed(
        warehouse, inbound(spark, "session", {}, "", {}, first_id=6), "session"
    )
    assert incremental_result.counts == {"loaded": 1}
    late_arrival_result = load_feed(
        warehouse, inbound(spark, "session", {}, first_id=2), "session"
    )
    assert values(late_arrival_result.outcomes, "record_id", "event_id") == [
        (2, 4),
        (5, 1),
        (6, 2),
        (7, None),
        (8, 3),
    ]


def test_product_feed_validates_prices_keys_and_timestamps(spark, warehouse):
    warehouse.raw("products").append(table(spark, "products", ("OLD",)))
    cases = [
        ({"product_id": "A", "product_price": "ask us"}, "bad_price"),
        ({"product_id": "A", "product_price": 35.615}, "loaded"),
        ({"product_id": "A"}, "duplicate_key"),
        ({"product_id": "OLD"}, "duplicate_key"),
        (
            {
                "product_id": "B",
                "product_price": 99999999.994,
                "created_at": "2025-01-01 00:00:00",
            },
            "loaded",
        ),
        ({"product_price": 99999999.995}, "bad_price"),
        ({"product_id": "C", "product_price": True}, "bad_price"),
        ({"product_id": None}, "null_key"),
        ({"product_id": "D", "created_at": "soon"}, "bad_time"),
    ]
    result = load_feed(
        warehouse,
        inbound(spark, "product", *[body for body, _ in cases]),
        "product",
        CLOCK,
    )
    assert outcomes(result) == [outcome for _, outcome in cases]
    assert values(
        warehouse.raw("products").read(), "product_id", "product_price", "created_at"
    ) == [
        ("A", Decimal("35.62"), CLOCK),
        ("B", Decimal("99999999.99"), parse_timestamp("2025-01-01")),
        ("OLD", None, None),
    ]


def test_status_feed_cannot_bypass_lifecycle_validation(spark, warehouse):
    with pytest.raises(ValueError, match="status"):
        load_feed(warehouse, inbound(spark, "status", {}), "status")
