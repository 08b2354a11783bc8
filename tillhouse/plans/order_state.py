"""The order state machine and point-in-time order status.

Orders have no status column; the status comes from the latest event. Timestamp ties go to the higher event ID, and
events with a null timestamp sort before all others.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import defaults
from tillhouse.functions.aggregates import any_true
from tillhouse.functions.times import ceil_to_date, time_literal, whole_periods_between
from tillhouse.operators.calendar import explode_date_range
from tillhouse.operators.temporal import rows_as_of
from tillhouse.sources.files import read_tables

NEW = "new"
"""The status of an order that has no event yet."""

STATUSES = (
    "placed",
    "processing",
    "shipped",
    "delivered",
    "cancelled",
    "returned",
    "refunded",
    "final",
)
TERMINAL_STATUSES = ("final", "refunded")

# Allowed status transitions, triggered either by elapsed time or by an update from a warehouse or carrier.
TIME_DRIVEN_TRANSITIONS = ((NEW, "placed"), ("delivered", "final"))
EVENT_DRIVEN_TRANSITIONS = (
    ("placed", "processing"),
    ("processing", "cancelled"),
    ("processing", "shipped"),
    ("shipped", "delivered"),
    ("delivered", "returned"),
    ("cancelled", "refunded"),
    ("returned", "refunded"),
)

RETURN_PERIOD = timedelta(days=14)

# The (min, max) number of whole days that an order is expected to stay in each status.
EXPECTED_WAIT_DAYS = {
    "placed": (0, 1),
    "processing": (1, 4),
    "cancelled": (1, 3),
    "shipped": (2, 5),
    "delivered": (RETURN_PERIOD.days, RETURN_PERIOD.days),
    "returned": (1, 3),
}


def is_transition_in(
    from_status: Column, to_status: Column, transitions: Iterable[tuple[str, str]]
) -> Column:
    """Return whether ``(from_status, to_status)`` is in ``transitions``. The result is never null."""
    return F.array(from_status, to_status).isin(
        [F.array(F.lit(start), F.lit(end)) for start, end in transitions]
    )


def event_sort_key(*extra_cols: str) -> Column:
    """Build a struct that orders events by time and ID, so ``min`` and ``max`` return one event's ``extra_cols``."""
    return F.struct("event_time", "status_event_id", *extra_cols)


def first_shipment() -> Column:
    """Return an aggregate for the earliest ``shipped`` event (null timestamps last), or null if there is none."""
    is_time_null = F.col("event_time").isNull().alias("is_undated")
    shipment = F.struct(
        is_time_null, "event_time", "status_event_id", "tracking_number", "carrier"
    )
    return F.min(F.when(F.col("status") == "shipped", shipment))


def shipments(events: DataFrame) -> DataFrame:
    """Return one row per shipped order with its ``order_id`` and first ``shipment``."""
    shipped = events.filter(
        (F.col("status") == "shipped") & F.col("order_id").isNotNull()
    )
    return shipped.groupBy("order_id").agg(first_shipment().alias("shipment"))


def is_terminal() -> Column:
    """Return whether an event has a terminal status."""
    return F.col("status").isin(*TERMINAL_STATUSES)


def latest_status(events: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the latest event for each order, optionally limited to events at or before ``as_of``."""
    events = rows_as_of(events, "event_time", as_of) if as_of else events
    return (
        events.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(event_sort_key("status")).alias("latest"))
        .select(
            "order_id",
            "latest.status_event_id",
            "latest.status",
            F.col("latest.event_time").alias("status_timestamp"),
        )
    )


def with_latest_status(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Left join each order ID to its latest event, even if future-dated. Orders without events get nulls."""
    return orders.select("order_id").join(latest_status(events), "order_id", "left")


def status_as_of(orders: DataFrame, events: DataFrame, as_of: datetime) -> DataFrame:
    """Return the status at ``as_of`` of each order placed by that time."""
    placed_orders = rows_as_of(orders, "order_date", as_of)
    return placed_orders.join(latest_status(events, as_of), "order_id", "left").select(
        "order_id",
        "order_date",
        F.coalesce("status", F.lit(NEW)).alias("current_status"),
        "status_timestamp",
    )


def open_orders(orders: DataFrame, events: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows of ``status_as_of`` for orders that are still open.

    Any terminal event closes an order, even if its timestamp is null or after ``as_of``, so that jobs never process
    an order that is already recorded as closed. Use ``status_as_of`` for historical queries.
    """
    is_within_cutoff = F.col("event_time") <= time_literal(as_of)
    states = events.groupBy("order_id").agg(
        F.max(F.when(is_within_cutoff, event_sort_key("status"))).alias("latest"),
        any_true(is_terminal()).alias("is_closed"),
    )
    return (
        rows_as_of(orders, "order_date", as_of)
        .join(states, "order_id", "left")
        .filter(~F.col("is_closed").eqNullSafe(True))
        .select(
            "order_id",
            "order_date",
            F.coalesce("latest.status", F.lit(NEW)).alias("current_status"),
            F.col("latest.event_time").alias("status_timestamp"),
        )
    )


def orders_due(orders: DataFrame, events: DataFrame, as_of: datetime) -> DataFrame:
    """Return open orders with their whole days in the current status and an urgency based on the expected wait."""
    status_start = F.coalesce("status_timestamp", "order_date")
    status = F.col("current_status")
    days = F.col("days_in_state")
    urgency = F.when(status == NEW, "due")
    for name, (min_days, max_days) in EXPECTED_WAIT_DAYS.items():
        status_urgency = (
            F.when(days < min_days, "waiting")
            .when(days <= max_days, "due")
            .otherwise("overdue")
        )
        urgency = urgency.when(status == name, status_urgency)
    return (
        open_orders(orders, events, as_of)
        .withColumn(
            "days_in_state",
            whole_periods_between(
                status_start, time_literal(as_of), timedelta(days=1)
            ).cast("int"),
        )
        .withColumn("urgency", urgency.otherwise("unknown"))
    )


def get_order_status_by_day(
    orders: DataFrame, events: DataFrame, first_day: date, days: int
) -> DataFrame:
    """Compute ``status_as_of`` snapshots at the start (midnight) of each of ``days`` days in one pass over the events.

    Events are first reduced to the latest one per order and snapshot date, so each window partition has at most
    ``days`` + 1 rows. Each row is then forward-filled until the next one.
    """
    last_day = first_day + timedelta(days=days - 1)
    last_midnight = datetime.combine(last_day, time.min)

    def to_snapshot_date(column: str) -> Column:
        return F.greatest(ceil_to_date(column), F.lit(first_day))

    status_changes = (
        rows_as_of(events, "event_time", last_midnight)
        .groupBy("order_id", to_snapshot_date("event_time").alias("from_day"))
        .agg(F.max(event_sort_key("status")).alias("latest"))
    )
    # An order's initial row has a null from_day, so it sorts first and covers the days before the first event.
    initial_rows = rows_as_of(orders, "order_date", last_midnight).select(
        "order_id", to_snapshot_date("order_date").alias("order_day")
    )
    order_window = Window.partitionBy("order_id").orderBy("from_day")
    intervals = initial_rows.unionByName(
        status_changes, allowMissingColumns=True
    ).withColumns(
        {
            "order_day": F.first("order_day").over(order_window),
            "to_day": F.coalesce(
                F.date_sub(F.lead("from_day").over(order_window), 1), F.lit(last_day)
            ),
        }
    )
    return intervals.filter(F.col("order_day").isNotNull()).select(
        explode_date_range(F.greatest("from_day", "order_day"), F.col("to_day")).alias(
            "snapshot_date"
        ),
        "order_id",
        F.coalesce("latest.status", F.lit(NEW)).alias("current_status"),
        F.col("latest.event_time").alias("status_timestamp"),
    )


def _read_orders_and_events(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "shop_orders", "order_status_events")


def latest_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest status event for each order."""
    return with_latest_status(*_read_orders_and_events(spark, data_dir))


def order_status_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.LOOKBACK_TIME
) -> DataFrame:
    """Report each order's status at ``as_of``."""
    return status_as_of(*_read_orders_and_events(spark, data_dir), as_of)


def open_orders_due(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Report the fulfilment backlog at ``as_of``, which defaults to the nightly run time."""
    return orders_due(*_read_orders_and_events(spark, data_dir), as_of)


def daily_order_status(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Report each order's status at every midnight from ``HISTORY_START`` through ``as_of``."""
    days = (as_of.date() - defaults.HISTORY_START).days + 1
    return get_order_status_by_day(
        *_read_orders_and_events(spark, data_dir), defaults.HISTORY_START, days
    )
