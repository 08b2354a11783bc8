"""Clickstream payload parsing, retry deduplication, session summaries and event transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import any_true, safe_divide
from tillhouse.functions.payloads import parse_json_array, with_payload
from tillhouse.functions.times import seconds_between
from tillhouse.operators.grouping import aggregate_many_groups
from tillhouse.operators.ordered import OrderedGroups, next_row, previous_row
from tillhouse.sources.files import read_table
from tillhouse.sources.schemas import (
    CLICK_FIELDS,
    PURCHASED_LINE_FIELDS,
    SESSION_EVENTS,
)

SHORT_SESSION_EVENTS = 5
MEDIUM_SESSION_EVENTS = 15

EVENT_COLUMNS = ("session_id", "event_time", "event_id", "event_type")
"""The session key, the sort keys within a session, and the event type."""


def is_type(*event_types: str) -> Column:
    """Return a predicate that is true when ``event_type`` exactly matches one of ``event_types``."""
    return F.col("event_type").isin(*event_types)


def events_of_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Filter to events whose type exactly matches one of ``event_types``."""
    return events.filter(is_type(*event_types))


def timed_events(events: DataFrame) -> DataFrame:
    """Filter to events that can be ordered within a session: those with a non-null session ID and timestamp."""
    return events.filter(
        F.col("session_id").isNotNull() & F.col("event_time").isNotNull()
    )


def filter_browsing_events(events: DataFrame) -> DataFrame:
    """Filter to non-review events with a session, timestamp and type. Reviews reuse the session ID up to three days later."""
    return timed_events(events).filter(~is_type("review_submit"))


def with_click_fields(
    events: DataFrame, *keys: str, only_where: Column | None = None
) -> DataFrame:
    """Add the given payload fields as typed columns."""
    return with_payload(
        events, {key: CLICK_FIELDS[key] for key in keys}, only_where=only_where
    )


def ordered_sessions(events: DataFrame) -> OrderedGroups:
    """Group ``events`` by session, ordered by event time and then event ID."""
    return OrderedGroups(events, ["session_id"], ["event_time", "event_id"])


def flatten_payloads(events: DataFrame) -> DataFrame:
    """Flatten the fields of all eight payload schemas into typed columns, null where they do not apply."""
    parsed_events = with_click_fields(events, *CLICK_FIELDS).drop("parameters")
    return parsed_events.withColumn(
        "order_contents", parse_json_array("order_contents", PURCHASED_LINE_FIELDS)
    )


def deduplicate_retries(events: DataFrame) -> DataFrame:
    """Deduplicate events that differ only by ID, keeping the lowest ID and the row count as ``copies``."""
    dedup_keys = SESSION_EVENTS.supplied_columns
    deduplicated = aggregate_many_groups(
        events,
        dedup_keys,
        F.min("event_id").alias("event_id"),
        F.count("*").alias("copies"),
    )
    return deduplicated.select("event_id", *dedup_keys, "copies")


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session. Reviews count as events but are excluded from the start, end and duration.

    Spark uses a sort-based aggregate for the minimum of a string, so events are pre-aggregated by session and user.
    """
    browsing_time = F.when(
        ~F.col("event_type").eqNullSafe("review_submit"), F.col("event_time")
    )
    session_user_stats = (
        events.filter(F.col("session_id").isNotNull())
        .groupBy("session_id", "user_id")
        .agg(
            F.min(browsing_time).alias("started_at"),
            F.max(browsing_time).alias("ended_at"),
            F.count("*").alias("event_count"),
            F.count_if(is_type("product_view")).alias("product_views"),
            F.count_if(is_type("add_to_cart")).alias("cart_adds"),
            any_true(is_type("purchase")).alias("purchased"),
        )
    )
    started_at = F.min("started_at")
    ended_at = F.max("ended_at")
    event_count = F.sum("event_count")
    length_band = (
        F.when(event_count <= SHORT_SESSION_EVENTS, "short")
        .when(event_count <= MEDIUM_SESSION_EVENTS, "medium")
        .otherwise("long")
    )
    return session_user_stats.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        started_at.alias("started_at"),
        ended_at.alias("ended_at"),
        seconds_between(started_at, ended_at).cast("double").alias("duration_seconds"),
        event_count.alias("event_count"),
        F.sum("product_views").alias("product_views"),
        F.sum("cart_adds").alias("cart_adds"),
        any_true(F.col("purchased")).alias("purchased"),
        length_band.alias("length_band"),
    )


def browsing_transitions(events: DataFrame) -> DataFrame:
    """Return each browsing event's type and session entry flag, with the next event's type and the gap in seconds."""
    browsing_events = filter_browsing_events(events).select(*EVENT_COLUMNS)
    with_adjacent_events = ordered_sessions(browsing_events).scan(
        browsing_events,
        before=previous_row("event_id"),
        after=next_row("event_type", "event_time"),
    )
    return with_adjacent_events.select(
        F.col("before").isNull().alias("is_entry"),
        F.col("event_type").alias("from_type"),
        F.col("after.event_type").alias("to_type"),
        seconds_between("event_time", "after.event_time").alias("seconds"),
    )


def count_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between event types. A null ``from_type`` is a session entry; a null ``to_type`` is an exit."""
    partial_counts = (
        browsing_transitions(events)
        .groupBy("is_entry", "from_type", "to_type")
        .agg(F.count("*").alias("moves"), F.sum("seconds").alias("seconds"))
    )
    outgoing = F.struct("from_type", "to_type", "seconds")
    entry = F.struct(
        F.lit(None).alias("from_type"),
        F.col("from_type").alias("to_type"),
        F.lit(None).alias("seconds"),
    )
    transition_counts = (
        partial_counts.select(
            "moves",
            F.inline(
                F.when(F.col("is_entry"), F.array(outgoing, entry)).otherwise(
                    F.array(outgoing)
                )
            ),
        )
        .groupBy("from_type", "to_type")
        .agg(F.sum("moves").alias("moves"), F.sum("seconds").alias("seconds"))
    )
    return transition_counts.select(
        "from_type",
        "to_type",
        "moves",
        safe_divide(
            "moves", F.sum("moves").over(Window.partitionBy("from_type"))
        ).alias("move_share"),
        safe_divide(F.col("seconds").cast("double"), "moves").alias("mean_seconds"),
    )


def typed_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clickstream with its payloads flattened into typed columns."""
    return flatten_payloads(read_table(spark, data_dir, "session_events"))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end, activity counts, purchase flag and length band of each session."""
    return summarize_sessions(read_table(spark, data_dir, "session_events"))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transition statistics between event types, including session entries and exits."""
    return count_transitions(read_table(spark, data_dir, "session_events"))
