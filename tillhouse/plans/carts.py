"""Reconstruct shopping carts from add and remove events.

An add always creates a new line. A remove deletes the earliest active line with the same product and quantity, and is
a no-op if there is none. Checkouts and purchases do not empty the cart.

Each session is modeled as one FIFO queue per product and quantity: the k-th matched remove deletes the k-th add. Both
sequence numbers come from running sums, so a session's events never have to be collected and iterated over.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import money_or_zero, money_sum
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import (
    OrderedGroups,
    running_count,
    running_min,
    running_sum,
)
from tillhouse.operators.temporal import mark_followed_within
from tillhouse.plans.clickstream import (
    events_of_type,
    is_type,
    ordered_sessions,
    timed_events,
    with_click_fields,
)
from tillhouse.sources.files import read_table, read_tables
from tillhouse.sources.scratch import pin

RECOVERY_PERIOD = timedelta(days=7)

_CART_EVENT_TYPES = ("add_to_cart", "remove_from_cart")
_LINE_MATCH_KEYS = ("product_id", "quantity")
_CART_EVENT_FIELDS = (*_LINE_MATCH_KEYS, "product_price")
_ADD_COLUMNS = ("event_time", "event_id", "user_id", "unit_price")


def _cart_events(events: DataFrame) -> DataFrame:
    return events_of_type(timed_events(events), *_CART_EVENT_TYPES)


def _line_value() -> Column:
    return F.col("unit_price") * F.col("quantity")


def _replayable_events(parsed_events: DataFrame) -> DataFrame:
    has_match_keys = F.col("product_id").isNotNull() & F.col("quantity").isNotNull()
    return parsed_events.filter(is_type(*_CART_EVENT_TYPES) & has_match_keys).select(
        "session_id",
        "event_time",
        "event_id",
        "user_id",
        is_type("add_to_cart").alias("is_add"),
        *_LINE_MATCH_KEYS,
        F.col("product_price").alias("unit_price"),
    )


def cart_moves(events: DataFrame) -> DataFrame:
    """Return the replayable add and remove events: those with a session, timestamp, product and integer quantity."""
    return _replayable_events(
        with_click_fields(_cart_events(events), *_CART_EVENT_FIELDS)
    )


def _replay_cart_events(sessions: OrderedGroups, moves: DataFrame) -> DataFrame:
    """Return one row per add, with the timestamp and ID of the matching remove, or nulls if the line is still active."""
    is_add = F.col("is_add")
    with_counts = sessions.scan(
        sessions.gather(moves),
        _LINE_MATCH_KEYS,
        adds=running_count(is_add),
        removes=running_count(~is_add),
    )
    # A remove is unmatched exactly when it takes the balance to a new minimum, so the running minimum counts those removes.
    balance = F.col("adds") - F.col("removes")
    previous_balance = balance - F.when(is_add, 1).otherwise(-1)
    with_min_balance = sessions.scan(
        sessions.gather(with_counts),
        _LINE_MATCH_KEYS,
        low=running_min(previous_balance),
    )
    sequence_number = F.when(is_add, F.col("adds")).otherwise(
        F.col("removes") + F.col("low")
    )
    return (
        with_min_balance.filter(balance >= F.col("low"))
        .groupBy("session_id", *_LINE_MATCH_KEYS, sequence_number.alias("number"))
        .agg(
            *[F.max(F.when(is_add, F.col(name))).alias(name) for name in _ADD_COLUMNS],
            F.max(F.when(~is_add, F.col("event_time"))).alias("removed_at"),
            F.max(F.when(~is_add, F.col("event_id"))).alias("removed_by"),
        )
    )


def _remaining_lines(sessions: OrderedGroups, moves: DataFrame) -> DataFrame:
    return (
        _replay_cart_events(sessions, moves)
        .filter(F.col("removed_by").isNull())
        .select("session_id", *_LINE_MATCH_KEYS, *_ADD_COLUMNS)
    )


def _numbered_lines(sessions: OrderedGroups, moves: DataFrame) -> DataFrame:
    return sessions.scan(
        sessions.gather(_remaining_lines(sessions, moves)), line_number=running_count()
    )


def _with_running_cart_totals(
    sessions: OrderedGroups, moves: DataFrame, checkouts: DataFrame
) -> DataFrame:
    """Add the cart's line count and value to each checkout, using running sums of add and remove deltas."""

    def build_delta(time_col: str, id_col: str, sign: int) -> Column:
        sort_keys = F.col(time_col).alias("event_time"), F.col(id_col).alias("event_id")
        return F.struct(
            *sort_keys,
            F.lit(sign).alias("lines"),
            (sign * _line_value()).alias("value"),
        )

    line_deltas = F.array(
        build_delta("event_time", "event_id", 1),
        build_delta("removed_at", "removed_by", -1),
    )
    deltas = (
        _replay_cart_events(sessions, moves)
        .select("session_id", F.inline(line_deltas))
        .filter(F.col("event_id").isNotNull())
    )
    timeline = sessions.gather(deltas.unionByName(checkouts, allowMissingColumns=True))
    totals = sessions.scan(
        timeline,
        items_count=running_sum(F.col("lines")),
        cart_total=running_sum(F.col("value")),
    )
    return totals.filter(F.col("lines").isNull())


def active_cart_lines(moves: DataFrame, probe: DataFrame | None = None) -> DataFrame:
    """Return the cart lines remaining after replaying ``moves``. ``probe`` is a cheaper DataFrame to sample instead."""
    return ordered_sessions(moves if probe is None else probe).chain(
        _remaining_lines, moves
    )


def final_carts(events: DataFrame) -> DataFrame:
    """Return the lines remaining in each session's cart, numbered in the order they were added."""
    lines = ordered_sessions(_cart_events(events)).chain(
        _numbered_lines, cart_moves(events)
    )
    return lines.select(
        "session_id",
        F.col("line_number").cast("int"),
        F.col("event_id").alias("add_event_id"),
        *_LINE_MATCH_KEYS,
        "unit_price",
    )


def cart_totals(lines: DataFrame) -> DataFrame:
    """Aggregate active cart ``lines`` by session: line count, units, total value and latest add time."""
    return lines.groupBy("session_id").agg(
        F.count("*").alias("items_count"),
        F.sum("quantity").alias("units"),
        money_sum(_line_value()).alias("cart_total"),
        F.max("event_time").alias("last_added_at"),
    )


def audit_checkouts(events: DataFrame) -> DataFrame:
    """Reconcile each checkout's logged line count and total with the cart replayed up to that event."""
    audit_events = events_of_type(
        timed_events(events), *_CART_EVENT_TYPES, "checkout_start"
    )
    # Materializing the few parsed fields is much cheaper than rescanning the payload column for the checkouts.
    parsed_events = pin(
        with_click_fields(
            audit_events, *_CART_EVENT_FIELDS, "items_count", "cart_total"
        ).drop("parameters")
    )
    checkouts = events_of_type(parsed_events, "checkout_start").select(
        "session_id",
        "event_time",
        "event_id",
        F.struct("items_count", "cart_total").alias("logged"),
    )
    logged = F.col("logged")
    count_matches = logged["items_count"].eqNullSafe(F.col("items_count"))
    total_matches = logged["cart_total"].eqNullSafe(F.col("cart_total"))
    return (
        ordered_sessions(parsed_events)
        .chain(_with_running_cart_totals, _replayable_events(parsed_events), checkouts)
        .select(
            "event_id",
            "session_id",
            "items_count",
            money_or_zero("cart_total").alias("cart_total"),
            logged["items_count"].alias("logged_items_count"),
            logged["cart_total"].alias("logged_cart_total"),
            (count_matches & total_matches).alias("agrees"),
        )
    )


def abandonment_by_product(
    events: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Aggregate the remaining cart lines of sessions without a purchase, by product.

    A line is recovered if the user who added it orders the product within the following week.
    """
    cart_events = _cart_events(events)
    converted_sessions = (
        events_of_type(events, "purchase").select("session_id").distinct()
    )
    moves = lookup_join(
        cart_moves(events),
        converted_sessions,
        "session_id",
        "left_anti",
        probe=cart_events,
    )
    abandoned_lines = pin(active_cart_lines(moves, probe=cart_events))
    order_lines = lookup_join(
        items.select("order_item_id", "order_id", "product_id"),
        orders.select("order_id", "user_id", "order_date"),
        "order_id",
        "inner",
    )
    flagged_lines = mark_followed_within(
        abandoned_lines,
        "event_time",
        order_lines,
        "order_date",
        keys=["user_id", "product_id"],
        span=RECOVERY_PERIOD,
        name="is_recovered",
        same_time_counts=False,
    )
    return flagged_lines.groupBy("product_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count("*").alias("abandoned_lines"),
        F.sum("quantity").alias("units"),
        money_sum(_line_value()).alias("abandoned_value"),
        F.count_if("is_recovered").alias("recovered_lines"),
    )


def replay_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines remaining in each session's cart."""
    return final_carts(read_table(spark, data_dir, "session_events"))


def checkout_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each checkout's logged totals against the cart reconstructed from its session's events."""
    return audit_checkouts(read_table(spark, data_dir, "session_events"))


def abandoned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cart abandonment by product, including the lines recovered within a week."""
    return abandonment_by_product(
        *read_tables(spark, data_dir, "session_events", "shop_orders", "order_items")
    )
