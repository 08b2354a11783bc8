"""Order fulfilment reports: status transitions, milestones and carrier performance."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import safe_divide
from tillhouse.functions.times import (
    SECONDS_PER_HOUR,
    to_calendar_date,
    hours_between,
    seconds_between,
    week_start,
)
from tillhouse.operators.joins import join_null_safe, lookup_join
from tillhouse.operators.ordered import previous_row, scan_groups
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.temporal import top_k_recent
from tillhouse.plans.order_state import (
    EVENT_DRIVEN_TRANSITIONS,
    EXPECTED_WAIT_DAYS,
    NEW,
    STATUSES,
    TIME_DRIVEN_TRANSITIONS,
    is_transition_in,
    shipments,
)
from tillhouse.sources.files import read_table, read_tables
from tillhouse.sources.scratch import pin

LATE_THRESHOLD_HOURS = (EXPECTED_WAIT_DAYS["shipped"][1] + 1) * 24
"""A parcel is late when its transit time, in whole days, exceeds the expected maximum."""

RECENT_EVENT_LIMIT = 100

_EVENT_COLUMNS = ("status_event_id", "order_id", "status", "event_time")


def status_counters() -> list[Column]:
    """Return aggregate expressions for the count of each of the eight statuses (zero if absent) and their total."""
    count_aggs = [
        F.count_if(F.col("status") == status).alias(f"{status}_count")
        for status in STATUSES
    ]
    return [
        *count_aggs,
        F.count_if(F.col("status").isin(*STATUSES)).alias("total_changes"),
    ]


def count_changes_by_day(events: DataFrame) -> DataFrame:
    """Compute ``status_counters`` for each day that has a status event."""
    dated_events = events.filter(F.col("event_time").isNotNull())
    return dated_events.groupBy(
        to_calendar_date("event_time").alias("status_date")
    ).agg(*status_counters())


def pair_with_previous_status(events: DataFrame) -> DataFrame:
    """Return each dated event with the previous status, the dwell time in it and whether the transition is allowed."""
    dated_events = events.filter(
        F.col("order_id").isNotNull() & F.col("event_time").isNotNull()
    ).select(*_EVENT_COLUMNS)
    with_previous = scan_groups(
        dated_events,
        ["order_id"],
        ["event_time", "status_event_id"],
        previous=previous_row("status", "event_time"),
    )
    from_status = F.when(F.col("previous").isNull(), NEW).otherwise(
        F.col("previous.status")
    )
    return with_previous.select(
        "status_event_id",
        "order_id",
        "event_time",
        from_status.alias("from_status"),
        F.col("status").alias("to_status"),
        seconds_between("previous.event_time", "event_time")
        .cast("double")
        .alias("dwell_seconds"),
        is_transition_in(
            from_status,
            F.col("status"),
            TIME_DRIVEN_TRANSITIONS + EVENT_DRIVEN_TRANSITIONS,
        ).alias("is_allowed"),
    )


def summarize_transitions(events: DataFrame) -> DataFrame:
    """Return each allowed transition's count, share of the allowed transitions from its source status, and dwell time.

    The result describes the observed order lifecycle, including cancellation and return rates.
    """
    dwell_hours = F.col("dwell_seconds") / SECONDS_PER_HOUR
    transition_count = F.count("*")
    return (
        pair_with_previous_status(events)
        .filter("is_allowed")
        .groupBy("from_status", "to_status")
        .agg(
            transition_count.alias("steps"),
            safe_divide(
                transition_count,
                F.sum(transition_count).over(Window.partitionBy("from_status")),
            ).alias("step_share"),
            F.min(dwell_hours).alias("min_hours"),
            F.avg(dwell_hours).alias("mean_hours"),
            F.max(dwell_hours).alias("max_hours"),
        )
    )


def propagate_tracking_to_deliveries(events: DataFrame) -> DataFrame:
    """Return all events, replacing each delivery's tracking number and carrier with those of the order's first shipment.

    Only deliveries are joined, so the other events are not shuffled.
    """
    tracking_events = events.select(*_EVENT_COLUMNS, "tracking_number", "carrier")
    is_delivery = F.col("status").eqNullSafe("delivered")
    shipment = F.col("shipment")
    deliveries = lookup_join(
        tracking_events.filter(is_delivery), shipments(events), "order_id"
    ).select(
        *_EVENT_COLUMNS,
        *[
            F.when(shipment.isNotNull(), shipment[name])
            .otherwise(F.col(name))
            .alias(name)
            for name in ("tracking_number", "carrier")
        ],
        shipment["status_event_id"].alias("shipment_event_id"),
    )
    return deliveries.unionByName(
        tracking_events.filter(~is_delivery), allowMissingColumns=True
    )


def compute_milestones(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per order with the time it first reached each status, and the hours to ship and in transit."""
    milestones = events.groupBy("order_id").agg(
        *[
            F.min(F.when(F.col("status") == status, F.col("event_time"))).alias(
                f"{status}_at"
            )
            for status in STATUSES
        ]
    )
    return (
        orders.select("order_id", "order_date")
        .join(milestones, "order_id", "left")
        .withColumn("hours_to_ship", hours_between("order_date", "shipped_at"))
        .withColumn("hours_in_transit", hours_between("shipped_at", "delivered_at"))
    )


def parcel_transit_times(events: DataFrame) -> DataFrame:
    """Return each shipped order's carrier, ship week and hours to the first subsequent delivery (null if in transit)."""
    dated_events = events.filter(F.col("event_time").isNotNull())
    shipped_orders = shipments(dated_events).select(
        "order_id", "shipment.carrier", F.col("shipment.event_time").alias("shipped_at")
    )
    deliveries = dated_events.filter(F.col("status") == "delivered").select(
        "status_event_id", "order_id", "event_time"
    )
    first_deliveries = (
        lookup_join(deliveries, shipped_orders, "order_id", "inner")
        .filter(F.col("event_time") >= F.col("shipped_at"))
        .groupBy("order_id")
        .agg(F.min("event_time").alias("delivered_at"))
    )
    return shipped_orders.join(first_deliveries, "order_id", "left").select(
        "carrier",
        week_start("shipped_at").alias("ship_week"),
        hours_between("shipped_at", "delivered_at").alias("transit_hours"),
    )


def carrier_scorecard(events: DataFrame) -> DataFrame:
    """Return shipped, delivered and late counts, and exact median and p90 transit hours, by carrier and ship week."""
    group_keys = ["carrier", "ship_week"]
    parcels = pin(parcel_transit_times(events))
    counts = parcels.groupBy(group_keys).agg(
        F.count("*").alias("shipments"),
        F.count("transit_hours").alias("delivered"),
        F.count_if(F.col("transit_hours") >= LATE_THRESHOLD_HOURS).alias("late"),
    )
    probabilities = {"median_hours": Fraction(1, 2), "p90_hours": Fraction(9, 10)}
    return join_null_safe(
        counts,
        exact_quantiles(parcels, group_keys, "transit_hours", probabilities),
        group_keys,
        "left",
    )


def status_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of status changes, by status."""
    return count_changes_by_day(read_table(spark, data_dir, "order_status_events"))


def recent_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent status events."""
    events = read_table(spark, data_dir, "order_status_events").select(*_EVENT_COLUMNS)
    return top_k_recent(events, "event_time", "status_event_id", RECENT_EVENT_LIMIT)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged status transition with its dwell time and whether it is allowed."""
    return pair_with_previous_status(read_table(spark, data_dir, "order_status_events"))


def lifecycle_step_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and dwell time of each allowed order lifecycle transition."""
    return summarize_transitions(read_table(spark, data_dir, "order_status_events"))


def carry_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status log with shipment details copied onto delivery events."""
    return propagate_tracking_to_deliveries(
        read_table(spark, data_dir, "order_status_events")
    )


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time at which each order first reached each status."""
    return compute_milestones(
        *read_tables(spark, data_dir, "shop_orders", "order_status_events")
    )


def carrier_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly delivery times and late parcel counts for each carrier."""
    return carrier_scorecard(read_table(spark, data_dir, "order_status_events"))
