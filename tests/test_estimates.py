"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

from tests.datasets import connect
from tests.support import table, values
from tillhouse.jobs import activity_sketches
from tillhouse.plans import estimates


def test_distinct_counts_are_within_five_percent(spark, large_dir):
    expected = connect(large_dir).sql("""
        SELECT grain, date_trunc(grain, event_time)::DATE, count(*), count(DISTINCT user_id), count(DISTINCT session_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM session_events WHERE event_time IS NOT NULL)
        GROUP BY ALL ORDER BY ALL
        """)
    actual = values(activity_sketches.approx_active_users(spark, large_dir))
    for row, expected_row in zip(actual, expected.fetchall(), strict=True):
        assert row[:3] == expected_row[:3]
        assert all(
            abs(estimate - exact) <= max(2, 0.05 * exact)
            for estimate, exact in zip(row[3:], expected_row[3:])
        )


def test_weekly_estimates_merge_separately_upserted_daily_sketches(spark, warehouse):
    monday = [(1, "2025-10-06", "a"), (2, "2025-10-06", ""), (3, None, "z")]
    tuesday = [(4, "2025-10-07", "a"), (5, "2025-10-07", None)]
    for daily_rows in (monday, tuesday, tuesday):
        activity_sketches.upsert_daily_sketches(
            warehouse, table(spark, "session_events", *daily_rows)
        )
    activity_df = activity_sketches.estimate_activity_by_period(
        activity_sketches.sketch_table(warehouse).read()
    )
    assert values(activity_df.filter("grain = 'week'")) == [
        ("week", date(2025, 10, 6), 4, 2, 0)
    ]


def test_gap_quantiles_are_observed_values_within_rank_error(spark, large_dir):
    expected = connect(large_dir).sql("""
        SELECT event_type, list(gap ORDER BY gap) FROM (
            SELECT event_type, date_diff('microsecond', event_time,
                lead(event_time) OVER (PARTITION BY session_id ORDER BY event_time, event_id)) / 1e6 AS gap
            FROM session_events
            WHERE session_id IS NOT NULL AND event_time IS NOT NULL AND event_type <> 'review_submit'
        ) WHERE gap IS NOT NULL GROUP BY ALL ORDER BY event_type
        """)
    actual = values(estimates.approx_event_gap_quantiles(spark, large_dir))
    for (event_type, count, *quantiles), (expected_type, gaps) in zip(
        actual, expected.fetchall(), strict=True
    ):
        assert (event_type, count) == (expected_type, len(gaps))
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip(estimates.GAP_QUANTILES.values(), quantiles):
            assert estimate in gaps
            assert bisect_left(gaps, estimate) <= (probability + 0.005) * count + 1
            assert bisect_right(gaps, estimate) >= (probability - 0.005) * count - 1


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    assert [row[0] for row in actual] == list(range(1, min(20, len(exact_counts)) + 1))
    assert actual == sorted(actual, key=lambda row: (-row[2], row[1]))
    assert all(
        abs(estimate - exact_counts[user]) <= 0.001 * total and total_events == total
        for _, user, estimate, total_events in actual
    )
    top_users = {row[1] for row in actual}
    max_omitted_count = max(
        (count for user, count in exact_counts.items() if user not in top_users),
        default=0,
    )
    assert (
        len(top_users) == len(actual)
        and max_omitted_count <= min(map(exact_counts.get, top_users)) + 0.002 * total
    )


def test_heavy_hitters_on_sample_dataset(spark, large_dir):
    exact_counts = connect(large_dir).sql(
        "SELECT user_id, count(*) FROM session_events WHERE user_id IS NOT NULL GROUP BY 1"
    )
    assert_heavy_hitters(
        values(estimates.approx_heavy_users(spark, large_dir)),
        dict(exact_counts.fetchall()),
    )


def test_heavy_hitters_on_long_tail_distribution(spark):
    for user_id_expr in (
        "if(id % 3 = 0, id % 90, id)",
        "if(id % 3 = 0, 0, id)",
        "nullif(id % 4, 0)",
    ):
        events_df = spark.range(150_000).selectExpr(
            f"CAST({user_id_expr} AS STRING) AS user_id"
        )
        exact_counts = dict(
            events_df.filter("user_id IS NOT NULL").groupBy("user_id").count().collect()
        )
        assert_heavy_hitters(
            values(estimates.top_users_by_events(events_df)), exact_counts
        )


def test_empty_input_has_no_heavy_hitters(spark):
    assert estimates.top_users_by_events(table(spark, "session_events")).isEmpty()
