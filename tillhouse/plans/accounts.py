"""Account security: detecting brute-force login attempts and accounts linked by shared devices."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import add_interval, time_bucket
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.temporal import mark_followed_within
from tillhouse.plans.logins import (
    distinct_users,
    is_failure,
    is_success,
    with_login_fields,
)
from tillhouse.sources.files import read_table
from tillhouse.sources.scratch import pin

BURST_GAP = timedelta(minutes=10)
BURST_FAILURES = 5

PLACEHOLDER_DEVICE = "02:00:00:00:00:00"
"""Placeholder MAC address that phones report when the real one is hidden."""


def normalize_mac_address(mac_address: Column) -> Column:
    """Lowercase the MAC address, returning null for empty or placeholder values."""
    address = F.lower(mac_address)
    return F.when(~address.isin("", PLACEHOLDER_DEVICE), address)


def find_failure_bursts(
    logins: DataFrame, gap: timedelta = BURST_GAP, min_failures: int = BURST_FAILURES
) -> DataFrame:
    """Find bursts of at least ``min_failures`` failed logins on one account, each within ``gap`` of the previous one.

    ``then_succeeded`` indicates whether a successful login followed within ``gap``. Failures in the same ``gap``-wide
    time bucket always belong to the same burst, so they are pre-aggregated. The window therefore processes one row per
    bucket for an account under attack, regardless of the number of attempts.
    """
    attempts = logins.filter(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )
    failures = attempts.filter(is_failure()).withColumn(
        "bucket", time_bucket("event_time", gap)
    )
    buckets = failures.groupBy("user_id", "bucket").agg(
        F.min("event_time").alias("first_at"),
        F.max("event_time").alias("last_at"),
        F.count("*").alias("count"),
    )
    user_window = Window.partitionBy("user_id").orderBy("bucket")
    continues_burst = F.col("first_at") <= add_interval(
        F.lag("last_at").over(user_window), gap
    )
    burst_window = Window.partitionBy("user_id", "started_at")
    burst_buckets = pin(
        buckets.withColumn(
            "opens_at", F.when(continues_burst, None).otherwise(F.col("first_at"))
        )
        .withColumn("started_at", F.max("opens_at").over(user_window))
        .withColumns(
            {
                "ended_at": F.max("last_at").over(burst_window),
                "failures": F.sum("count").over(burst_window),
            }
        )
        .filter(F.col("failures") >= min_failures)
        .select("user_id", "bucket", "started_at", "ended_at", "failures")
    )
    flagged_buckets = mark_followed_within(
        burst_buckets,
        "ended_at",
        attempts.filter(is_success()),
        "event_time",
        keys=["user_id"],
        span=gap,
        name="then_succeeded",
        same_time_counts=True,
    )
    return (
        lookup_join(
            failures.select("event_id", "user_id", "bucket", "ip_address"),
            flagged_buckets,
            ["user_id", "bucket"],
            "inner",
        )
        .groupBy("user_id", "started_at", "ended_at", "failures")
        .agg(
            F.count_distinct("ip_address").alias("addresses"),
            F.max("then_succeeded").alias("then_succeeded"),
        )
    )


def group_linked_accounts(logins: DataFrame) -> DataFrame:
    """Assign each user to a group of accounts linked by shared devices. The group ID is its smallest user ID."""
    user_logins = with_login_fields(
        logins.filter(F.col("user_id").isNotNull()), "mac_address"
    )
    user_devices = pin(
        user_logins.select(
            "user_id", normalize_mac_address(F.col("mac_address")).alias("device")
        ).distinct()
    )
    valid_user_devices = user_devices.filter(F.col("device").isNotNull())
    # Linking each user to the device's smallest user ID yields the same connected components as linking all pairs.
    shared_devices = (
        valid_user_devices.groupBy("device")
        .agg(F.min("user_id").alias("anchor"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    components = connected_components(
        lookup_join(valid_user_devices, shared_devices, "device", "inner"),
        "user_id",
        "anchor",
    )
    components_with_size = lookup_join(
        components, components.groupBy("component").count(), "component", "inner"
    )
    return (
        distinct_users(user_devices)
        .join(components_with_size, F.col("user_id") == F.col("node"), "left")
        .select(
            "user_id",
            F.coalesce("component", "user_id").alias("group_id"),
            F.coalesce("count", F.lit(1)).alias("group_size"),
        )
    )


def failed_login_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bursts of failed logins per account and whether a successful login followed."""
    return find_failure_bursts(read_table(spark, data_dir, "login_events"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of accounts linked by logins from the same device."""
    return group_linked_accounts(read_table(spark, data_dir, "login_events"))
