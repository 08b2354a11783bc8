"""Column expressions for wall-clock timestamps (``timestamp_ntz``).

Several built-ins, including ``date_trunc`` and ``timestampdiff``, convert through the session time zone and give wrong
results around daylight saving transitions. These helpers avoid that, so results are the same in every session.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def time_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal; ``lit`` would interpret it in the system time zone."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def parse_time(text: Column | str) -> Column:
    """Parse a valid ``YYYY-MM-DD HH:MM:SS[.fraction]`` timestamp, returning null for any other string."""
    text = _to_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def round_to_second_sql(timestamp_expr: str) -> str:
    """Build SQL that rounds ``timestamp_expr`` half-up to the nearest second. Returns a string for use in views."""
    origin = f"TIMESTAMP_NTZ '{datetime.min.isoformat(' ')}'"
    whole_seconds = (
        f"CAST({timestamp_expr} - {origin} + INTERVAL '0.5' SECOND AS BIGINT)"
    )
    return f"{origin} + CAST({whole_seconds} AS INTERVAL SECOND)"


def to_calendar_date(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp`` without rounding it first."""
    return _to_column(timestamp).cast("date")


def ceil_to_date(timestamp: Column | str) -> Column:
    """Return the date of the first midnight at or after ``timestamp``."""
    return F.date_add(
        to_calendar_date(add_interval(timestamp, timedelta(microseconds=-1))), 1
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(to_calendar_date(timestamp), "week")


def date_key(timestamp: Column | str) -> Column:
    """Convert a date or timestamp to a YYYYMMDD integer."""
    day = to_calendar_date(timestamp)
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def add_interval(timestamp: Column | str, interval: timedelta) -> Column:
    """Add ``interval`` to ``timestamp``."""
    return _to_column(timestamp) + F.lit(interval)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of seconds from ``start`` to ``end`` as an exact decimal."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed, fractional number of hours from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def whole_periods_between(
    start: Column | str, end: Column | str, period: timedelta
) -> Column:
    """Count complete periods (of whole seconds) between two timestamps. ``datediff`` counts date boundaries instead."""
    whole_seconds = (_to_column(end) - _to_column(start)).cast("bigint")
    return F.call_function("div", whole_seconds, F.lit(int(period.total_seconds())))


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    return whole_periods_between(time_literal(datetime.min), timestamp, width)
