"""Time-based filtering, sorting and matching."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import (
    to_calendar_date,
    add_interval,
    time_bucket,
    time_literal,
)
from tillhouse.operators.joins import lookup_join


def rows_on_day(df: DataFrame, time_col: str, day: date) -> DataFrame:
    """Filter to one calendar day. Timestamp filters do not prune the scan, so read only that day where possible."""
    return rows_between_days(df, time_col, day, day)


def rows_between_days(
    df: DataFrame, time_col: str, first_day: date, last_day: date
) -> DataFrame:
    """Filter to rows from ``first_day`` through ``last_day``, inclusive."""
    return df.filter(to_calendar_date(time_col).between(first_day, last_day))


def rows_as_of(df: DataFrame, time_col: str, as_of: datetime) -> DataFrame:
    """Filter to rows with a timestamp at or before ``as_of``."""
    return df.filter(F.col(time_col) <= time_literal(as_of))


def sort_by_time(df: DataFrame, time_col: str, *tie_breakers: str) -> DataFrame:
    """Sort by ``time_col`` ascending, with nulls last."""
    return df.orderBy(F.asc_nulls_last(time_col), *tie_breakers)


def top_k_recent(df: DataFrame, time_col: str, id_col: str, k: int) -> DataFrame:
    """Return the ``k`` most recent rows with a ``recency_rank``. Higher IDs win ties, and null timestamps rank last."""
    newest_first = [F.desc_nulls_last(time_col), F.desc(id_col)]
    latest_df = df.orderBy(newest_first).limit(k)
    return latest_df.select(
        F.row_number().over(Window.orderBy(*newest_first)).alias("recency_rank"), "*"
    )


def mark_followed_within(
    df: DataFrame,
    time_col: str,
    events: DataFrame,
    event_time_col: str,
    keys: Sequence[str],
    span: timedelta,
    name: str,
    same_time_counts: bool,
) -> DataFrame:
    """Add a boolean column ``name`` that is true if an event with the same ``keys`` follows the row within ``span``.

    A range join would pair every row for a key with every event for that key. Instead, time is bucketed by ``span``,
    so each row needs to check only two events: the last in its own bucket and the first in the next bucket.
    """
    event_bucket = time_bucket(event_time_col, span)
    is_same_bucket = F.col("__bucket") == event_bucket
    boundary_events = (
        events.filter(F.col(event_time_col).isNotNull())
        .select(
            *keys,
            event_time_col,
            F.explode(F.array(event_bucket, event_bucket - 1)).alias("__bucket"),
        )
        .groupBy(*keys, "__bucket")
        .agg(
            F.max(F.when(is_same_bucket, F.col(event_time_col))).alias("__last_here"),
            F.min(F.when(~is_same_bucket, F.col(event_time_col))).alias("__first_next"),
        )
    )
    joined_df = lookup_join(
        df.withColumn("__bucket", time_bucket(time_col, span)),
        boundary_events,
        [*keys, "__bucket"],
    )
    same_bucket_match = (
        F.col("__last_here") >= F.col(time_col)
        if same_time_counts
        else F.col("__last_here") > F.col(time_col)
    )
    next_bucket_match = F.col("__first_next") <= add_interval(time_col, span)
    return joined_df.select(
        *df.columns,
        F.coalesce(same_bucket_match | next_bucket_match, F.lit(False)).alias(name),
    )
