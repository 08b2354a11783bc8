"""Incrementally maintain per-user login statistics."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import to_calendar_date
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.files import read_table
from tillhouse.sources.folded_table import MergeOnReadTable
from tillhouse.sources.warehouse import MARTS_NAMESPACE, Warehouse

_NUM_REPLAY_LOADS = 3

_SCHEMA = (
    "user_id string, login_dates array<date>, total_logins bigint, last_event_id bigint"
)

# collect_list stays small: the table has few parts, each with at most one row per user.
_MERGE_SQL = """
    SELECT user_id, array_distinct(flatten(collect_list(login_dates))) AS login_dates,
           sum(total_logins) AS total_logins, max(last_event_id) AS last_event_id
    FROM {changes} GROUP BY user_id
"""


def _login_stats_table(warehouse: Warehouse) -> MergeOnReadTable:
    return warehouse.folded_table(
        MARTS_NAMESPACE, "user_login_stats", _SCHEMA, _MERGE_SQL
    )


def merge_login_load(warehouse: Warehouse, logins: DataFrame) -> None:
    """Merge a load of logins into the stored statistics. Loads must arrive in event ID order.

    A late-arriving row can fall on a date that is already counted, so the table stores each user's distinct dates. That
    array is bounded by the number of calendar days, regardless of login volume. Rows at or below the user's high-water
    mark (``last_event_id``) are skipped, so repeated or overlapping loads are not double-counted.
    """
    table = _login_stats_table(warehouse)
    events = logins.filter(F.col("user_id").isNotNull()).select(
        "event_id", "user_id", "event_time"
    )
    # Only high-water marks at or above the load's minimum ID can exclude a row, so file statistics can prune older parts.
    overlapping = table.read_changes().filter(
        F.col("last_event_id") >= events.agg(F.min("event_id")).scalar()
    )
    new_stats = (
        lookup_join(
            events,
            overlapping.groupBy("user_id").agg(
                F.max("last_event_id").alias("last_event_id")
            ),
            "user_id",
        )
        .filter(
            F.col("last_event_id").isNull()
            | (F.col("event_id") > F.col("last_event_id"))
        )
        .groupBy("user_id")
        .agg(
            F.collect_set(to_calendar_date("event_time")).alias("login_dates"),
            F.count("event_time").alias("total_logins"),
            F.max("event_id").alias("last_event_id"),
        )
    )
    table.merge(new_stats)


def read_login_stats(warehouse: Warehouse) -> DataFrame:
    """Return the stored login statistics, one row per user."""
    stats = _login_stats_table(warehouse).read()
    return stats.select(
        "user_id",
        F.array_min("login_dates").alias("first_login_date"),
        F.array_max("login_dates").alias("last_login_date"),
        "total_logins",
        F.size("login_dates").cast("bigint").alias("login_days"),
        "last_event_id",
    )


def user_login_stats_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full login history as three loads in event ID order and return the resulting statistics."""
    warehouse = Warehouse.sandbox(spark)
    logins = read_table(spark, data_dir, "login_events")
    min_id, max_id = logins.agg(F.min("event_id"), F.max("event_id")).first()
    if min_id is not None:
        bounds = [
            min_id + (max_id + 1 - min_id) * i // _NUM_REPLAY_LOADS
            for i in range(_NUM_REPLAY_LOADS + 1)
        ]
        for start, end in pairwise(bounds):
            merge_login_load(
                warehouse, logins.filter(F.col("event_id").between(start, end - 1))
            )
    return read_login_stats(warehouse)
