"""Advance orders through their lifecycle by appending transitions to the status log."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import defaults
from tillhouse.jobs.inserts import append_with_serial_keys
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.fulfilment import status_counters
from tillhouse.plans.order_state import is_terminal
from tillhouse.plans.order_steps import (
    build_feed_transitions,
    backfill_timed_transitions,
    get_resume_day,
    parse_status_updates,
    build_timed_transitions,
)
from tillhouse.sources.append_table import SOURCE_RECORD_COLUMN
from tillhouse.sources.files import read_table
from tillhouse.sources.scratch import pin
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CATCH_UP_DAYS = 30


@dataclass(frozen=True)
class StatusPassResult:
    """The transitions appended by one run of a status job."""

    steps: DataFrame
    """One row per transitioned order, with the ``status_event_id`` assigned to the transition."""
    counts: dict[str, int]
    """The number of new events per status, including zeros, and the total."""
    resume_day: date | None = None
    """The start date of a catch-up run."""


def _read_orders_and_events(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    return (
        warehouse.raw("shop_orders").read(),
        warehouse.raw("order_status_events").read(),
    )


def _materialize_open_orders(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Materialize the orders with no terminal event, and their events, so that each pass need not rescan the history."""
    orders, events = _read_orders_and_events(warehouse)
    closed_order_ids = events.filter(is_terminal()).select("order_id").distinct()
    open_orders = pin(
        orders.select("order_id", "order_date").join(
            closed_order_ids, "order_id", "left_anti"
        )
    )
    return open_orders, pin(
        lookup_join(events, open_orders.select("order_id"), "order_id", "left_semi")
    )


def _append_transitions(
    warehouse: Warehouse,
    transitions: DataFrame,
    load_id: str | None = None,
    resume_day: date | None = None,
) -> StatusPassResult:
    transitions = pin(transitions)
    new_events = append_with_serial_keys(
        warehouse.raw("order_status_events"), transitions, ["order_id"], load_id
    )
    counts = new_events.agg(*status_counters()).first().asDict()
    log.info("new status events: %s", counts)
    return StatusPassResult(
        new_events.select("status_event_id", "order_id").join(transitions, "order_id"),
        counts,
        resume_day,
    )


def _apply_notifications(
    warehouse: Warehouse,
    inbound: DataFrame,
    orders: DataFrame,
    events: DataFrame,
    as_of: datetime,
) -> StatusPassResult:
    load_id = f"notices-{as_of:%Y%m%dT%H%M%S%f}"
    transitions = build_feed_transitions(
        parse_status_updates(inbound), orders, events, as_of
    )
    if warehouse.raw("order_status_events").find_load(load_id) is not None:
        transitions = transitions.filter(F.lit(False))
        load_id = None
    return _append_transitions(
        warehouse,
        transitions.withColumn(SOURCE_RECORD_COLUMN, F.col("record_id")),
        load_id,
    )


def run_timed_pass(
    warehouse: Warehouse, as_of: datetime | None = None
) -> StatusPassResult:
    """Place new orders and close those whose return period has expired by ``as_of`` (default: now)."""
    return _append_transitions(
        warehouse,
        build_timed_transitions(
            *_read_orders_and_events(warehouse), as_of or datetime.now()
        ),
    )


def run_notification_pass(
    warehouse: Warehouse, inbound: DataFrame, as_of: datetime
) -> StatusPassResult:
    """Apply at most one transition from the status feed to each open order.

    After a transition, an order's next notification becomes applicable, so a retry could advance it again. To prevent
    this, ``as_of`` is required and serves as the idempotency key: rerunning with the same value is a no-op.
    """
    return _apply_notifications(
        warehouse, inbound, *_read_orders_and_events(warehouse), as_of
    )


def run_both_passes(warehouse: Warehouse, inbound: DataFrame, as_of: datetime) -> None:
    """Run the equivalent of ``run_notification_pass`` then ``run_timed_pass`` on one materialized set of open orders."""
    orders, events = _materialize_open_orders(warehouse)
    feed_transitions = _apply_notifications(
        warehouse, inbound, orders, events, as_of
    ).steps
    _append_transitions(
        warehouse,
        build_timed_transitions(
            orders, events.union(feed_transitions.select(events.columns)), as_of
        ),
    )


def run_catch_up(warehouse: Warehouse, num_days: int) -> StatusPassResult:
    """Backfill the midnight timed passes for ``num_days`` days, starting the day after the latest stored event."""
    if num_days < 1:
        raise ValueError(f"A catch-up covers at least one day, not {num_days}.")
    orders, events = _read_orders_and_events(warehouse)
    resume_day = get_resume_day(orders, events).first()["resume_day"]
    log.info("status catch-up resumes on %s", resume_day)
    # A null resume day means that no order has a date, so any fallback date yields no transitions.
    return _append_transitions(
        warehouse,
        backfill_timed_transitions(
            orders, events, resume_day or date.today(), num_days
        ),
        resume_day=resume_day,
    )


def advance_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly timed pass and return the ``placed`` and ``final`` events that it appended."""
    transitions = run_timed_pass(
        Warehouse.sandbox(spark, data_dir), defaults.RUN_TIME
    ).steps
    return transitions.select("status_event_id", "order_id", "status", "event_time")


def apply_status_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the status feed and return each transition with the notification that triggered it."""
    inbound = read_table(spark, data_dir, "inbound_records")
    transitions = run_notification_pass(
        Warehouse.sandbox(spark, data_dir), inbound, defaults.RUN_TIME
    ).steps
    return transitions.drop("status_event_id", SOURCE_RECORD_COLUMN)


def order_status_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill thirty days of timed passes and return the appended events with the pass that produced each."""
    return run_catch_up(Warehouse.sandbox(spark, data_dir), CATCH_UP_DAYS).steps.drop(
        "status_event_id"
    )
