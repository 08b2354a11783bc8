"""Build the order status transitions that the status jobs append."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.payloads import with_payload
from tillhouse.functions.times import (
    to_calendar_date,
    ceil_to_date,
    parse_time,
    add_interval,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.temporal import rows_as_of
from tillhouse.plans.order_state import (
    EVENT_DRIVEN_TRANSITIONS,
    RETURN_PERIOD,
    is_transition_in,
    open_orders,
    shipments,
)
from tillhouse.sources.schemas import ORDER_STATUS_EVENTS

_SHIPMENT_COLUMNS = ("tracking_number", "carrier")


def build_timed_transitions(
    orders: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the time-driven transitions due by ``as_of``, at most one per open order.

    An order with no status becomes ``placed`` at its order time. An order that stays delivered for the full return
    period becomes ``final`` at the end of that period. Events with a null status are ignored.
    """
    open_orders_df = open_orders(
        orders, events.filter(F.col("status").isNotNull()), as_of
    )
    is_new = F.col("status_timestamp").isNull()
    return_deadline = add_interval("status_timestamp", RETURN_PERIOD)
    transitions = open_orders_df.filter(
        is_new | (F.col("current_status") == "delivered")
    ).select(
        "order_id",
        "order_date",
        F.when(is_new, "placed").otherwise("final").alias("status"),
        F.when(is_new, F.col("order_date"))
        .otherwise(return_deadline)
        .alias("event_time"),
    )
    return rows_as_of(transitions, "event_time", as_of)


def get_resume_day(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row with ``resume_day``: the day after the latest status event, or the first order date if none."""
    first_order_day = orders.agg(to_calendar_date(F.min("order_date"))).scalar()
    latest = events.agg(F.max("event_time").alias("event_time"))
    return latest.select(
        F.coalesce(
            F.date_add(to_calendar_date("event_time"), 1), first_order_day
        ).alias("resume_day")
    )


def backfill_timed_transitions(
    orders: DataFrame, events: DataFrame, resume_day: date, days: int
) -> DataFrame:
    """Backfill the output of running ``build_timed_transitions`` at each of ``days`` midnights from ``resume_day``.

    All stored events precede ``resume_day`` and no time-driven transition triggers another, so evaluating only the
    last run finds every transition. Each is assigned to the first run at or after both its event time and order time.
    """
    last_midnight = datetime.combine(resume_day + timedelta(days=days - 1), time.min)
    due_day = ceil_to_date(F.greatest("event_time", "order_date"))
    run_date = F.greatest(due_day, F.lit(resume_day))
    return build_timed_transitions(orders, events, last_midnight).select(
        "order_id",
        "status",
        "event_time",
        (F.datediff(run_date, F.lit(resume_day)) + 1).alias("pass_number"),
        run_date.alias("pass_date"),
    )


def parse_status_updates(inbound: DataFrame) -> DataFrame:
    """Parse the status feed, dropping records with an invalid timestamp or an overlong tracking number or carrier."""
    fields = dict.fromkeys(ORDER_STATUS_EVENTS.supplied_columns, "string")
    updates = with_payload(inbound.filter(F.col("feed") == "status"), fields, "body")
    for name in _SHIPMENT_COLUMNS:
        updates = updates.filter(
            F.col(name).isNull()
            | (F.length(name) <= ORDER_STATUS_EVENTS.text_limits[name])
        )
    parsed = updates.withColumn("event_time", parse_time("event_time"))
    return parsed.filter(F.col("event_time").isNotNull()).select("record_id", *fields)


def build_feed_transitions(
    updates: DataFrame, orders: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Select the earliest update for each open order that is a valid transition from its status at ``as_of``.

    Updates that are stale, future-dated or skip a status are ignored. A delivery takes its tracking number and
    carrier from the order's shipment, not from the update.
    """
    open_orders_df = open_orders(orders, events, as_of).withColumnRenamed(
        "current_status", "from_status"
    )
    update = F.struct(
        "event_time", "record_id", "from_status", "status", *_SHIPMENT_COLUMNS, "notes"
    )
    transitions = (
        lookup_join(
            rows_as_of(updates, "event_time", as_of),
            open_orders_df,
            "order_id",
            "inner",
        )
        .filter(F.col("event_time") >= F.col("status_timestamp"))
        .filter(
            is_transition_in(
                F.col("from_status"), F.col("status"), EVENT_DRIVEN_TRANSITIONS
            )
        )
        .groupBy("order_id")
        .agg(F.min(update).alias("notice"))
        .select("order_id", "notice.*")
    )
    is_delivery = F.col("status") == "delivered"
    shipment = F.col("shipment")
    return transitions.join(shipments(events), "order_id", "left").select(
        "order_id",
        "from_status",
        "record_id",
        "status",
        "event_time",
        *[
            F.when(is_delivery, shipment[name]).otherwise(F.col(name)).alias(name)
            for name in _SHIPMENT_COLUMNS
        ],
        "notes",
    )
