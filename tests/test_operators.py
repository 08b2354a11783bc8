"""Test the general-purpose operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import parse_timestamp, make_df, values
from tillhouse.operators import calendar, temporal
from tillhouse.operators.absorption import ConvergenceError, absorption_probabilities
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import count_repeated_pairs
from tillhouse.operators.substrings import count_containing, build_inverted_index


def test_date_ranges_are_empty_when_start_is_after_end(spark):
    early, late = date(2025, 1, 1), date(2025, 1, 3)
    assert values(calendar.date_spine(spark, early, late)) == [early, date(2025, 1, 2)]
    assert calendar.date_spine(spark, late, early).isEmpty()
    assert (
        spark.range(1)
        .select(calendar.explode_date_range(F.lit(late), F.lit(early)))
        .isEmpty()
    )


def test_null_timestamps_sort_last_in_both_directions(spark):
    df = make_df(
        spark,
        "id int, t timestamp_ntz",
        [(1, "2025-01-02"), (2, None), (3, "2025-01-01"), (4, "2025-01-02")],
    )
    assert [row.id for row in temporal.sort_by_time(df, "t", "id").collect()] == [
        3,
        1,
        4,
        2,
    ]
    assert values(temporal.top_k_recent(df, "t", "id", 3), "recency_rank", "id") == [
        (1, 4),
        (2, 1),
        (3, 3),
    ]


@pytest.mark.parametrize("same_time_counts", [True, False])
def test_mark_followed_within(spark, same_time_counts):
    rng = random.Random(2)
    window = timedelta(seconds=4)

    def generate_rows(count):
        timestamps = [
            None,
            *[
                parse_timestamp("2025-10-01") + timedelta(seconds=i / 2)
                for i in range(200)
            ],
        ]
        return [
            (row_id, rng.choice(["a", "b", None]), rng.choice(timestamps))
            for row_id in range(count)
        ]

    def is_followed_by(key, time, event_key, event_time):
        if None in (key, time, event_time) or key != event_key:
            return False
        return time < event_time <= time + window or (
            same_time_counts and time == event_time
        )

    rows = generate_rows(600)
    events = generate_rows(50)
    schema = "id int, key string, t timestamp_ntz"
    marked = temporal.mark_followed_within(
        make_df(spark, schema, rows),
        "t",
        make_df(spark, schema, events),
        "t",
        ["key"],
        window,
        "hit",
        same_time_counts,
    )
    expected = [
        (row_id, any(is_followed_by(*row, *event[1:]) for event in events))
        for row_id, *row in rows
    ]
    assert values(marked, "id", "hit") == expected


def test_substring_counts(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("ab%_\\.é🌿 ", k=rng.randrange(45))) for _ in range(60)
    ] + ["", "twin", "twin"]
    starts = [(text, rng.randrange(len(text) + 1)) for text in texts * 3]
    needles = [text[start : start + rng.randrange(40)] for text, start in starts]
    needles += ["", "zz", *[needle + "a" for needle in needles]]
    actual = count_containing(
        make_df(spark, "needle string", [(needle,) for needle in [*needles, None]]),
        make_df(spark, "text string", [(text,) for text in [*texts, None]]),
    )
    expected = {needle: sum(needle in text for text in texts) for needle in needles}
    assert dict(actual.collect()) == {
        needle: count for needle, count in expected.items() if count
    }


def test_inverted_index_contains_only_requested_ngrams(spark):
    texts = make_df(spark, "text string", [("red mug",), ("red mug",), ("blue rug",)])
    index = build_inverted_index(
        texts, make_df(spark, "gram string", [("ug",), ("ug",), ("blue",), ("x",)])
    )
    expected = [("blue", "blue rug", 1), ("ug", "blue rug", 1), ("ug", "red mug", 2)]
    assert values(index, "gram", "text", "copies") == expected


def test_skewed_ngram_counts_are_summed_across_blocks(spark, as_if_large):
    texts = make_df(spark, "text string", [(f"mug {i}",) for i in range(200)])
    needles = make_df(spark, "needle string", [("",), ("mug",), ("g 1",), ("rug",)])
    assert dict(count_containing(needles, texts, block_texts=7).collect()) == {
        "": 200,
        "mug": 200,
        "g 1": 111,
    }


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = list(pairwise(rng.sample(range(200), 200))) + [
        (300, leaf) for leaf in range(250, 400)
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    actual = connected_components(
        make_df(spark, "a int, b int", [*edges, *edges[:9], (900, 900), (1, None)]),
        "a",
        "b",
    )
    assert values(actual) == sorted(
        (node, min(members)) for node, members in components.items() if len(members) > 1
    )


@pytest.mark.parametrize(
    "tile_items", [3, 128], ids=["more large baskets than bits", "no large basket"]
)
def test_count_repeated_pairs(spark, tile_items):
    rng = random.Random(5)
    sizes = [90, 70, *[rng.randrange(1, 12) for _ in range(120)]]
    baskets = [sorted(rng.sample(range(150), size)) for size in sizes]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    actual = count_repeated_pairs(
        make_df(spark, "basket int, item int", basket_items), tile_items
    )
    assert values(actual) == sorted(
        (*pair, count) for pair, count in counts.items() if count > 1
    )


def test_full_catalog_basket_is_not_exploded_into_pairs(spark):
    """The basket has five billion pairs, too many to enumerate in a test run."""
    catalog = spark.range(100_000)
    basket_items = catalog.selectExpr("-1 AS basket", "id AS item").union(
        catalog.selectExpr("id DIV 2", "id")
    )
    assert values(
        count_repeated_pairs(basket_items)
        .groupBy(F.expr("item_b - item_a"), "baskets")
        .count()
    ) == [(1, 2, 50_000)]


def test_absorption_probabilities(spark):
    rng = random.Random(6)
    weights = [100] * 8 + [1] * 4
    walks = [
        (rng.choices(range(12), weights, k=rng.randrange(1, 6)), rng.random() < 0.3)
        for _ in range(600)
    ]
    walks += [([12, 13, 12, 13], False), ([0, 12], False), ([14], True)]
    counts = np.zeros((15, 16))
    successes = np.zeros(15)
    for walk, succeeded in walks:
        for state, next_state in pairwise([*walk, 15]):
            counts[state, next_state] += 1
        successes[walk[-1]] += succeeded
    transitions = [
        (
            (state, None, counts[state, 15], successes[state])
            if dst == 15
            else (state, dst, counts[state, dst], 0)
        )
        for state, dst in zip(*counts.nonzero())
    ]
    df = make_df(
        spark, "state int, next_state int, moves bigint, successes bigint", transitions
    )
    actual = values(absorption_probabilities(df))
    expected = np.linalg.solve(np.diag(counts.sum(axis=1)) - counts[:, :15], successes)
    assert [row[:2] for row in actual] == list(enumerate(counts.sum(axis=1)))
    assert [row[2] for row in actual] == pytest.approx(expected, abs=1e-10)
    assert actual[12][2] == actual[13][2] == 0
    with pytest.raises(ConvergenceError, match="after 2 passes"):
        absorption_probabilities(df, max_passes=2)


def test_long_cycles_converge_and_unreachable_success_has_zero_probability(spark):
    def make_clique(first_state, successes):
        internal = [
            (first_state + a, first_state + b, 1_000_000, 0)
            for a in range(3)
            for b in range(3)
        ]
        return [*internal, (first_state, None, 4, successes)]

    cycle = [
        (10 + n, 10 + (n + 1) % 3_001, 50 - 5 * (n == 3_000), 0) for n in range(3_001)
    ] + [(3_010, None, 5, 2)]
    transitions = [*make_clique(0, successes=3), *make_clique(3, successes=0), *cycle]
    df = make_df(
        spark, "state int, next_state int, moves bigint, successes bigint", transitions
    )
    actual = [row[2] for row in values(absorption_probabilities(df, max_passes=20))]
    assert actual[3:6] == [0, 0, 0]
    assert actual == pytest.approx([0.75] * 3 + [0] * 3 + [0.4] * 3_001, abs=1e-7)


def test_cycle_with_tiny_exit_probability_converges(spark):
    transitions = [(0, 1, 1_000_000, 0), (1, 0, 999_996, 0), (1, None, 4, 1)]
    df = make_df(
        spark, "state int, next_state int, moves bigint, successes bigint", transitions
    )
    assert values(absorption_probabilities(df), "probability") == pytest.approx(
        [0.25, 0.25], abs=1e-9
    )
