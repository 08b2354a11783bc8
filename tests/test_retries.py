"""Tests that retry deduplication keeps the data per task bounded, regardless of clickstream size or duplicate rate."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import parse_timestamp, settings, table, values, write_tables
from tillhouse.operators.grouping import aggregate_many_groups
from tillhouse.operators.skew import SMALL_INPUT_BYTES_KEY
from tillhouse.plans.clickstream import deduplicate_retries
from tillhouse.sources.files import read_table
from tillhouse.sources.schemas import SESSION_EVENTS

NOON = parse_timestamp("2025-10-01 12:00")


@pytest.fixture(autouse=True)
def two_shuffle_partitions(spark):
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 2}
    ):
        yield


def count_shuffled_rows(executed_df):
    def sum_shuffle_records(node):
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(index))
            for index in range(node.children().size())
        )

    return sum_shuffle_records(executed_df._jdf.queryExecution().executedPlan())


def test_partition_size_stays_bounded_as_clickstream_grows(spark, tmp_path_factory):
    def get_max_partition_size(num_events):
        # Use synthetic random payloads so that a small number of rows produces a large file.
        rng = random.Random(num_events)
        events = [
            (event_id, NOON, "u", "s", "search", rng.randbytes(2_000).hex())
            for event_id in range(num_events)
        ]
        data_dir = write_tables(
            tmp_path_factory.mktemp("clicks"), session_events=events
        )
        deduplicated_df = deduplicate_retries(
            read_table(spark, data_dir, "session_events")
        )
        partition_sizes = values(
            deduplicated_df.groupBy(F.spark_partition_id()).count(), "count"
        )
        assert sum(partition_sizes) == num_events
        return max(partition_sizes)

    assert get_max_partition_size(16_000) < 1.25 * get_max_partition_size(4_000)


def test_unique_events_skip_partial_aggregation(spark):
    deduplicated_df = deduplicate_retries(
        table(spark, "session_events", (1, NOON, "u"), (2, NOON, "v"))
    )
    _, pre_shuffle_plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Exchange")
    )
    assert "Aggregate" not in pre_shuffle_plan


def test_heavily_duplicated_events_are_aggregated_before_shuffle(spark, as_if_large):
    hot_events = [(NOON, "u", "s", "search", "{}"), (None, "u", None, None, None)]
    near_duplicates = [
        (parse_timestamp("2025-10-01 12:00:00.000001"), "u", "s", "search", "{}"),
        (NOON, "u", "s", "search", "{ }"),
        (NOON, "U", "s", "search", "{}"),
        (None, None, "u", None, None),
        (None, "u", "", None, None),
        (None, None, None, None, None),
    ]
    events = hot_events * 1_500 + near_duplicates * 2
    random.Random(1).shuffle(events)
    ids_by_event = defaultdict(list)
    for event_id, event in enumerate(events):
        ids_by_event[event].append(event_id)

    events_df = table(
        spark,
        "session_events",
        *[(event_id, *event) for event_id, event in enumerate(events)],
    )
    deduplicated_df = deduplicate_retries(events_df)
    assert values(deduplicated_df) == [
        (event_ids[0], *event, len(event_ids))
        for event, event_ids in ids_by_event.items()
    ]
    assert 0 < count_shuffled_rows(deduplicated_df) < 100


def test_input_of_unknown_size_uses_configured_shuffle_partitions(spark):
    events_rdd = spark.sparkContext.parallelize(
        [(event_id, NOON, "u", "s", "search", "{}") for event_id in (1, 2)]
    )
    deduplicated_df = deduplicate_retries(
        spark.createDataFrame(events_rdd, SESSION_EVENTS.schema)
    )
    assert values(deduplicated_df, "event_id", "copies") == [(1, 2)]
    assert deduplicated_df.rdd.getNumPartitions() == 2


@pytest.mark.parametrize(
    ("gigabytes", "partitions"), [(1, 128), (4, 200), (16, 2_048), (1_024, 8_192)]
)
def test_partition_size_grows_within_limit_to_avoid_shuffle_buffering(
    spark, gigabytes, partitions
):
    size_bytes = gigabytes << 30
    with settings(spark, {SMALL_INPUT_BYTES_KEY: size_bytes}):
        aggregated_df = aggregate_many_groups(
            spark.range(size_bytes // 8), ["id"], F.count("*")
        )
    assert aggregated_df.rdd.getNumPartitions() == partitions
