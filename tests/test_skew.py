"""Tests that sliced windows and salted joins match standard Spark results and spread hot keys across tasks."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import make_df, settings, values
from tillhouse.operators import ordered
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.skew import find_hot_keys
from tillhouse.sources.schemas import LOGIN_EVENTS, SESSION_EVENTS
from tillhouse.streaming.logins import quick_purchases

NUM_ROWS = 3_000
FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: about a third of rows share a hot key, a third have a null key, and half share one time."""
    rng = random.Random(1)
    keys = [
        rng.choice(["hot", None, f"k{rng.randrange(300)}"]) for _ in range(NUM_ROWS)
    ]
    records = [
        (
            row_id,
            key,
            rng.choice([5, 5, None, rng.randrange(10)]),
            rng.choice("ab"),
            rng.choice([None, None, -2, 1, 3]),
        )
        for row_id, key in enumerate(keys)
    ]
    return make_df(
        spark, "id int, key string, time int, kind string, amount int", records
    )


def max_partition_fraction(df):
    partition_sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.struct(*df.columns))
    )
    return max(row[1] for row in partition_sizes_df.collect()) / NUM_ROWS


def test_hot_keys_are_detected_only_in_skewed_columns(rows, as_if_large):
    assert values(
        rows.filter(find_hot_keys(rows, ["key"]).matches()).select("key").distinct()
    ) == ["hot", None]
    assert find_hot_keys(rows, ["id"]) is None


def test_small_input_uses_standard_window(rows):
    assert not ordered.OrderedGroups(rows, ["key"], ["time", "id"]).is_sliced


@pytest.mark.parametrize(
    ("keys", "within"), [(["key"], []), (["key"], ["kind"]), ([], [])]
)
def test_sliced_scans_match_standard_windows(rows, as_if_large, keys, within):
    amount = F.col("amount")
    sparse_id = F.when(F.col("id") % 500 == 0, F.col("id"))
    groups = ordered.OrderedGroups(rows, keys, ["time", "id"])
    assert groups.is_sliced
    actual_df = groups.scan(
        rows,
        within,
        number=ordered.running_count(),
        total=ordered.running_sum(amount),
        lowest=ordered.running_min(-sparse_id),
        seen=ordered.last_non_null(sparse_id),
        before=ordered.previous_row("amount"),
        after=ordered.next_row("amount"),
    )
    window = Window.partitionBy(*keys, *within).orderBy("time", "id")
    expected_df = rows.select(
        "*",
        F.row_number().over(window),
        F.coalesce(F.sum(amount).over(window), F.lit(0)),
        F.min(-sparse_id).over(window),
        F.last(sparse_id, ignorenulls=True).over(window),
        F.lag(F.struct(amount)).over(window),
        F.lead(F.struct(amount)).over(window),
    )
    assert values(actual_df) == values(expected_df)


def test_hot_keys_are_spread_across_partitions(spark, rows, as_if_large):
    with settings(spark, FIXED_PARTITIONS_CONF):
        numbered_df = ordered.scan_groups(
            rows, ["key"], ["time", "id"], number=ordered.running_count()
        )
        assert max_partition_fraction(numbered_df) < 0.12
        assert (
            max_partition_fraction(
                lookup_join(rows, rows.groupBy("key").count(), "key")
            )
            < 0.12
        )
        assert (
            max_partition_fraction(
                rows.join(rows.groupBy("key").count(), "key", "left")
            )
            > 0.3
        )


def test_login_join_spreads_hot_session_across_partitions(spark):
    login = {
        "session_id": "kiosk",
        "user_id": "u",
        "event_time": "2025-03-01 10:00",
        "status": "success",
    }
    purchase = {
        "event_id": 1,
        "session_id": "kiosk",
        "event_time": "2025-03-01 10:05",
        "event_type": "purchase",
    }
    logins_df = make_df(
        spark,
        LOGIN_EVENTS.schema,
        [login | {"event_id": event_id} for event_id in range(NUM_ROWS)],
    )
    with settings(
        spark, FIXED_PARTITIONS_CONF | {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_df = quick_purchases(
            logins_df, make_df(spark, SESSION_EVENTS.schema, [purchase])
        )
        assert values(joined_df, "login_event_id") == list(range(NUM_ROWS))
        assert max_partition_fraction(joined_df) < 0.4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_standard_join(rows, as_if_large, how):
    key_counts_df = rows.groupBy("key").count().filter("count <> 3")
    assert values(lookup_join(rows, key_counts_df, "key", how)) == values(
        rows.join(key_counts_df, "key", how)
    )


def test_salting_supports_special_column_names_and_complex_types(rows, as_if_large):
    special_columns = {
        "a.b": F.lit(1),
        "c`d": F.array(F.create_map("kind", "id")),
        "payload": F.parse_json(F.lit("{}")),
    }
    joined_df = lookup_join(
        rows.withColumns(special_columns), rows.groupBy("key").count(), "key"
    )
    assert set(joined_df.columns) == {*rows.columns, *special_columns, "count"}
    assert values(joined_df, "id", "count") == values(
        rows.join(rows.groupBy("key").count(), "key", "left"), "id", "count"
    )


def test_serial_ids_continue_without_gaps(spark, rows, as_if_large):
    existing_df = make_df(spark, "serial bigint", [(4,), (70,)])
    numbered_df = ordered.assign_serial_ids(
        rows.repartition(5), existing_df, "serial", ["id"]
    )
    assert values(numbered_df, "id", "serial") == [
        (row_id, row_id + 71) for row_id in range(NUM_ROWS)
    ]


def test_exact_quantiles_match_nearest_rank_values(rows, as_if_large):
    input_df = rows.withColumn("value", F.col("id") * F.col("amount") % 400)
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    values_by_key = {}
    for key, value in values(
        input_df.filter(F.col("value").isNotNull()), "key", "value"
    ):
        values_by_key.setdefault(key, []).append(value)
    expected = [
        (
            key,
            *[
                sorted_values[math.ceil(q * len(sorted_values)) - 1]
                for q in quantiles.values()
            ],
        )
        for key, sorted_values in values_by_key.items()
    ]
    assert values(exact_quantiles(input_df, ["key"], "value", quantiles)) == expected
