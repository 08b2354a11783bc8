"""Test the built-in queries against synthetic malformed and adversarial JSON payloads."""

from decimal import Decimal

import pytest

from tests.support import values, write_tables
from tillhouse.jobs import booking, feeds, nightly, views
from tillhouse.plans import carts, clickstream, products, search
from tillhouse.streaming import carts as live_carts
from tillhouse.streaming import routing

TIME = "2025-12-01 10:00:00"
HUGE, TINY = '"1e2147483647"', '"1e-2147483647"'
INJECTION_PAYLOAD = '{"user_id":"1","os":"x"},{"__end_of_payload":""}] junk'

CLICKS = [
    ("add_to_cart", f'{{"product_id": "P", "quantity": 1, "product_price": {HUGE}}}'),
    (
        "add_to_cart",
        '{"product_id": "P", "quantity": 2, "product_price": 1.00499999999999999999}',
    ),
    (
        "checkout_start",
        f'{{"cart_total": {HUGE}, "product_price": {TINY}, "items_count": 2}}',
    ),
    ("search", '{"search_query": 1.50}'),
]
PURCHASES = [
    f'{{"order_id": "DEAR", "order_contents": [{{"quantity": 1, "price": {HUGE}}}]}}',
    f'{{"order_id": "FREE", "order_contents": [{{"quantity": 1, "price": {TINY}}}]}}',
    '{"order_id": "TEXT", "order_contents": "[{\\"quantity\\":1,\\"price\\":2}] junk"}',
    '{"order_id": "QUOTED", "order_contents": "[{\\"quantity\\":1,\\"price\\":2}]"}',
]
RECORDS = [
    ("login", INJECTION_PAYLOAD),
    ("login", '{"user_id": 1234567890.5, "parameters": {"n": 1e400}}'),
    ("product", f'{{"product_id": "N", "product_price": {HUGE}}}'),
]
LOGINS = ['{"app_version": 2.10}', '{"app_version": 20250101.5}', INJECTION_PAYLOAD]
RETURNED = [
    f'[{{"product_id": "P", "quantity": 1, "unit_price": {HUGE}, "refund_amount": {HUGE}}}]'
]
RETURNED += ['[{"product_id": "P", "quantity": 5}] junk']


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    clicks = [("s", *click) for click in CLICKS] + [
        ("t", "purchase", payload) for payload in PURCHASES
    ]
    return write_tables(
        tmp_path_factory.mktemp("hostile"),
        session_events=[(n, TIME, "u", *click) for n, click in enumerate(clicks, 1)],
        login_events=[
            {"event_id": n, "parameters": payload}
            for n, payload in enumerate(LOGINS, 1)
        ],
        inbound_records=[
            (n, feed, TIME, body) for n, (feed, body) in enumerate(RECORDS, 1)
        ],
        products=[("P", "Cable 1.50 m"), ("Q", "Cable 1.5 m")],
        refund_return_events=[
            (n, f"R{n}", "return", TIME, 1, items) for n, items in enumerate(RETURNED)
        ],
    )


def test_json_numbers_keep_original_formatting(spark, shop):
    staged = values(
        views.stg_login_events(spark, shop),
        "event_id",
        "app_version",
        "operating_system",
    )
    assert staged == [(1, "2.10", None), (2, "20250101.5", None), (3, None, None)]
    assert values(search.search_result_counts(spark, shop), "search_query") == ["1.50"]


def test_unparseable_amounts_and_arrays_are_null(spark, shop):
    events = {
        row.event_id: row
        for row in clickstream.typed_session_events(spark, shop).collect()
    }
    assert [events[n].product_price for n in (1, 2, 3)] == [None, Decimal("1.00"), 0]
    assert (events[3].cart_total, events[3].items_count, events[4].search_query) == (
        None,
        2,
        "1.50",
    )
    assert [events[n].order_contents[0].price for n in (5, 6)] == [None, 0]
    assert events[7].order_contents is events[8].order_contents is None


def test_feeds_validate_each_record(spark, shop):
    logins = values(
        feeds.load_login_events(spark, shop),
        "record_id",
        "outcome",
        "user_id",
        "parameters",
    )
    assert logins == [
        (1, "bad_json", None, None),
        (2, "loaded", "1234567890.5", '{"n":1e400}'),
    ]
    assert values(feeds.load_products(spark, shop), "outcome") == ["bad_price"]
    assert values(
        routing.stream_inbound_routing(spark, shop).filter("record_id = 1"),
        "destination",
    ) == ["bad_json"]


def test_booking_requires_order_contents_to_be_a_json_array(spark, shop):
    assert values(booking.book_orders(spark, shop), "order_id", "total") == [
        ("DEAR", None),
        ("FREE", 0),
    ]
    assert values(booking.book_order_items(spark, shop), "order_id", "unit_price") == [
        ("DEAR", None),
        ("FREE", 0),
    ]
    assert ("shop_orders", 0, 2) in values(nightly.nightly_run(spark, shop))


def test_carts_and_returns_tolerate_overflowing_prices(spark, shop):
    assert values(carts.replay_carts(spark, shop), "line_number", "unit_price") == [
        (1, None),
        (2, 1),
    ]
    assert values(
        live_carts.stream_open_carts(spark, shop), "items_count", "units", "cart_total"
    ) == [(2, 3, 2)]
    assert (
        carts.checkout_total_audit(spark, shop).count()
        == carts.abandoned_products(spark, shop).count()
        == 1
    )
    assert values(
        products.product_return_rates(spark, shop).filter("product_id = 'P'"),
        "units_returned",
    ) == [1]
