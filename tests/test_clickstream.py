"""Tests for cart reconstruction, search queries and session path analysis."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise, takewhile

import pytest

from tests.datasets import connect
from tests.support import parse_timestamp, table, values
from tillhouse.plans import carts, clickstream, funnels, search

START = parse_timestamp("2025-10-01")


def session(spark, *events):
    rows = [
        (event_id, START + timedelta(seconds=event_id), "u", "s", *event)
        for event_id, event in enumerate(events, 1)
    ]
    return table(spark, "session_events", *rows)


def add(product, quantity, price):
    return "add_to_cart", {
        "product_id": product,
        "quantity": quantity,
        "product_price": price,
    }


def remove(product, quantity):
    return "remove_from_cart", {"product_id": product, "quantity": quantity}


def test_remove_deletes_only_earliest_matching_cart_line(spark):
    events_df = session(
        spark,
        remove("lamp", 1),
        add("mug", 1, 10),
        add("lamp", 1, 25.5),
        add("mug", 1, 10),
        add("mug", 2, 10),
        remove("mug", 1),
        remove("pen", 1),
        add("pen", "n/a", 1),
        ("checkout_start", {"cart_total": 55.499999999999, "items_count": 3}),
    )
    lines = values(
        carts.final_carts(events_df),
        "line_number",
        "add_event_id",
        "product_id",
        "quantity",
    )
    assert lines == [(1, 3, "lamp", 1), (2, 4, "mug", 1), (3, 5, "mug", 2)]
    assert values(
        carts.audit_checkouts(events_df), "items_count", "cart_total", "agrees"
    ) == [(3, Decimal("55.5"), True)]


def test_carts_with_skewed_sessions_match_sequential_replay(spark, as_if_large):
    rng = random.Random(8)
    rows = []
    for event_id in range(900):
        line = rng.choice("ab"), rng.choice([1, 2])
        event = rng.choice(
            [add(*line, rng.choice([1, 2.5, 7, None])), remove(*line)] * 4
            + [("checkout_start", {})]
        )
        session_id = rng.choice(["crawler", f"s{rng.randrange(40)}"])
        rows.append(
            (
                event_id,
                START + timedelta(seconds=rng.randrange(30)),
                "u",
                session_id,
                *event,
            )
        )

    carts_by_session = defaultdict(list)
    expected_checkouts = []
    for event_id, _, _, session_id, event_type, payload in sorted(
        rows, key=lambda row: (row[1], row[0])
    ):
        cart, line = carts_by_session[session_id], (
            payload.get("product_id"),
            payload.get("quantity"),
        )
        if event_type == "add_to_cart":
            cart.append((line, event_id, (payload["product_price"] or 0) * line[1]))
        elif event_type == "checkout_start":
            expected_checkouts.append(
                (event_id, len(cart), sum(amount for *_, amount in cart))
            )
        elif matches := [entry for entry in cart if entry[0] == line]:
            cart.remove(matches[0])

    events_df = table(spark, "session_events", *rows)
    expected_lines = [
        (session_id, line_number, entry[1])
        for session_id, cart in carts_by_session.items()
        for line_number, entry in enumerate(cart, 1)
    ]
    assert values(
        carts.final_carts(events_df), "session_id", "line_number", "add_event_id"
    ) == sorted(expected_lines)
    assert values(
        carts.audit_checkouts(events_df), "event_id", "items_count", "cart_total"
    ) == sorted(expected_checkouts)


def test_search_uses_case_insensitive_literal_match(spark):
    names = ["Élan 100% Mug", "ÉLAN Lamp", "elan_mug", "elan_mug", "", None]
    products_df = table(
        spark, "products", *[(f"{i}", name) for i, name in enumerate(names)]
    )
    expected = {"élan": 2, "MUG": 3, "%": 1, "_": 2, ".*": 0, "mug ": 0, "": 5, None: 0}
    events_df = session(
        spark,
        *[
            ("search", {"search_query": query, "results_count": 99})
            for query in expected
        ],
    )
    assert (
        dict(
            values(
                search.count_search_results(events_df, products_df),
                "search_query",
                "results_count",
            )
        )
        == expected
    )


def test_attribution_includes_searches_with_null_query(spark):
    view = ("product_view", {})
    events_df = session(
        spark,
        view,
        ("search", {"search_query": " Mug "}),
        view,
        ("search", {}),
        view,
        view,
    )
    assert values(
        search.attribute_events_to_searches(events_df), "search_term", "views"
    ) == [("mug", 1), (None, 2)]


def test_deduplicating_retries_twice_removes_no_further_rows(spark):
    events_df = table(
        spark, "session_events", (3,), (1,), (2, START), (4, START, "u"), (5, START)
    )
    deduplicated_df = clickstream.deduplicate_retries(events_df)
    assert values(deduplicated_df, "event_id", "copies") == [(1, 2), (2, 2), (4, 1)]
    assert values(
        clickstream.deduplicate_retries(deduplicated_df), "event_id", "copies"
    ) == [(1, 1), (2, 1), (4, 1)]


def test_purchase_probability_is_weighted_mean_over_next_states(spark, medium_dir):
    session_paths = connect(medium_dir).sql("""
        SELECT list([event_type, parameters ->> 'product_id'] ORDER BY event_time, event_id) FROM session_events
        WHERE session_id IS NOT NULL AND event_time IS NOT NULL AND event_type <> 'review_submit' GROUP BY session_id
        """)
    transitions = defaultdict(Counter)
    for (path,) in session_paths.fetchall():
        pre_purchase_states = [
            tuple(state)
            for state in takewhile(lambda state: state[0] != "purchase", path)
        ]
        for state, next_state in pairwise(
            [
                *pre_purchase_states,
                "bought" if len(pre_purchase_states) < len(path) else "left",
            ]
        ):
            transitions[state][next_state] += 1

    actual = funnels.purchase_reach_probability(spark, medium_dir).collect()
    assert {row[:2]: row.visits for row in actual} == {
        state: next_counts.total() for state, next_counts in transitions.items()
    }
    probabilities = {row[:2]: row.purchase_probability for row in actual} | {
        "bought": 1,
        "left": 0,
    }
    for state, next_counts in transitions.items():
        weighted_mean = (
            sum(
                probabilities[next_state] * count
                for next_state, count in next_counts.items()
            )
            / next_counts.total()
        )
        assert probabilities[state] == pytest.approx(weighted_mean, rel=1e-9, abs=0)
