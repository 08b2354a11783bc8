"""Live tables derived from the login stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.times import (
    to_calendar_date,
    seconds_between,
    add_interval,
    time_bucket,
)
from tillhouse.plans.clickstream import events_of_type, timed_events, with_click_fields
from tillhouse.plans.logins import successful_logins, unregistered_users
from tillhouse.sources.folded_table import MergeOnReadTable
from tillhouse.sources.keyed_table import CopyOnWriteTable
from tillhouse.sources.warehouse import LIVE_NAMESPACE, Warehouse
from tillhouse.streaming.dedupe import deduplicate_stream
from tillhouse.streaming.runner import (
    create_foreach_batch_writer,
    read_file_sink,
    replay_job,
    create_file_sink_writer,
)

QUICK_PURCHASE_WINDOW = timedelta(minutes=30)
LOGIN_SALT_BUCKETS = 8


def forward_successful_logins(
    logins: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Return a writer that appends each successful login to a file sink exactly once."""
    return create_file_sink_writer(
        successful_logins(logins), warehouse, "successful_logins"
    )


def read_successful_logins(warehouse: Warehouse) -> DataFrame:
    """Read the successful logins committed to the file sink."""
    schema = (
        "event_id bigint, session_id string, user_id string, event_time timestamp_ntz"
    )
    return read_file_sink(warehouse, "successful_logins", schema)


def get_daily_activity_table(warehouse: Warehouse) -> CopyOnWriteTable:
    """Return the live table of daily login attempts and exact distinct user counts, partitioned by year."""
    schema = "event_date date, events bigint, unique_users bigint"
    return warehouse.keyed_table(
        LIVE_NAMESPACE, "daily_activity", schema, ["event_date"], F.year("event_date")
    )


def track_daily_activity(logins: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that maintains the ``daily_activity`` table. Late rows count toward their event date.

    Streaming aggregations do not support exact distinct counts, so (date, user) pairs are deduplicated and then
    counted. The state store holds those pairs and the daily totals; each micro-batch upserts the totals that changed.
    """
    dated_logins = logins.filter(F.col("event_time").isNotNull()).select(
        to_calendar_date("event_time").alias("event_date"), "user_id"
    )
    attempts = dated_logins.select(
        "event_date", F.lit(None).cast("string").alias("user_id")
    )
    daily_users = deduplicate_stream(
        dated_logins.filter(F.col("user_id").isNotNull()), ["event_date", "user_id"]
    )
    totals = (
        attempts.union(daily_users)
        .groupBy("event_date")
        .agg(
            F.count_if(F.col("user_id").isNull()).alias("events"),
            F.count("user_id").alias("unique_users"),
        )
    )
    table = get_daily_activity_table(warehouse)
    return create_foreach_batch_writer(
        totals, warehouse, "daily_activity", lambda batch, _: table.merge(batch)
    )


def get_new_users_table(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the live table of users who logged in without a signup, with their first login time."""
    first_login_sql = "SELECT user_id, min(first_login) AS first_login FROM {changes} GROUP BY user_id"
    return warehouse.folded_table(
        LIVE_NAMESPACE,
        "new_users",
        "user_id string, first_login timestamp_ntz",
        first_login_sql,
    )


def track_new_users(
    logins: DataFrame, signups: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Return a writer that maintains the ``new_users`` table.

    Taking the minimum timestamp is idempotent, so no streaming state is needed.
    """
    table = get_new_users_table(warehouse)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(unregistered_users(batch, signups), batch_id)

    return create_foreach_batch_writer(logins, warehouse, "new_users", process_batch)


def quick_purchases(
    logins: DataFrame,
    events: DataFrame,
    max_delay: timedelta = QUICK_PURCHASE_WINDOW,
    num_salts: int = LOGIN_SALT_BUCKETS,
) -> DataFrame:
    """Join each successful login to the purchases made in the same session at most ``max_delay`` later.

    Accepts streaming or batch DataFrames. The join key includes a time bucket of width ``max_delay``, which spreads a
    long, busy session across tasks and compares a purchase only with logins in the same or the previous bucket. Skew
    within a bucket is handled by salting: each login is hashed to one of ``num_salts`` values, and the far fewer
    purchases are replicated across all of them. Buckets and salts are part of the streaming state, so changing either
    parameter requires a new checkpoint.
    """
    bucket = time_bucket("event_time", max_delay)
    salted_logins = timed_events(successful_logins(logins)).select(
        F.col("event_id").alias("login_event_id"),
        "session_id",
        "user_id",
        F.col("event_time").alias("login_time"),
        bucket.alias("bucket"),
        F.pmod(F.hash("event_id"), F.lit(num_salts)).alias("salt"),
    )
    purchases = with_click_fields(
        events_of_type(timed_events(events), "purchase"), "order_id"
    ).select(
        F.col("event_id").alias("purchase_event_id"),
        "session_id",
        "order_id",
        F.col("event_time").alias("purchase_time"),
        F.explode(F.array(bucket, bucket - 1)).alias("bucket"),
    )
    purchases = purchases.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return (
        salted_logins.join(purchases, ["session_id", "bucket", "salt"])
        .filter(
            F.col("purchase_time").between(
                F.col("login_time"), add_interval("login_time", max_delay)
            )
        )
        .select(
            "login_event_id",
            "purchase_event_id",
            "session_id",
            "user_id",
            "order_id",
            seconds_between("login_time", "purchase_time")
            .cast("double")
            .alias("seconds_to_purchase"),
        )
    )


def match_logins_to_purchases(
    logins: DataFrame, events: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Return a writer that appends each ``quick_purchases`` match exactly once, as soon as both events have arrived."""
    return create_file_sink_writer(
        quick_purchases(logins, events), warehouse, "quick_purchases"
    )


def read_quick_purchases(warehouse: Warehouse) -> DataFrame:
    """Read the login-purchase matches committed to the file sink."""
    schema = (
        "login_event_id bigint, purchase_event_id bigint, session_id string, user_id string, order_id string, "
        "seconds_to_purchase double"
    )
    return read_file_sink(warehouse, "quick_purchases", schema)


def stream_successful_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the login events and return the successful logins written to the sink."""
    return read_successful_logins(
        replay_job(spark, data_dir, forward_successful_logins, ["login_events"])
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the login events and return the live table of login attempts and distinct users per day."""
    return get_daily_activity_table(
        replay_job(spark, data_dir, track_daily_activity, ["login_events"])
    ).read()


def stream_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the login events and return the live table of users without a signup."""
    return get_new_users_table(
        replay_job(
            spark, data_dir, track_new_users, ["login_events"], ["signup_events"]
        )
    ).read()


def stream_login_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the login events and the clickstream, and return the purchases made within 30 minutes of a login."""
    warehouse = replay_job(
        spark, data_dir, match_logins_to_purchases, ["login_events", "session_events"]
    )
    return read_quick_purchases(warehouse)
