"""Session conversion funnels and purchase probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import any_true, safe_divide
from tillhouse.functions.money import money_sum
from tillhouse.operators.absorption import absorption_probabilities
from tillhouse.operators.ordered import next_row, running_count
from tillhouse.plans.clickstream import (
    EVENT_COLUMNS,
    filter_browsing_events,
    is_type,
    ordered_sessions,
    with_click_fields,
)
from tillhouse.plans.logins import is_success, with_login_fields
from tillhouse.sources.files import read_table, read_tables

FUNNEL_STAGES = (
    "product_view",
    "add_to_cart",
    "checkout_start",
    "purchase",
    "review_submit",
)


def funnel(events: DataFrame) -> DataFrame:
    """Count the sessions with an event of each funnel stage, with their share of all sessions and of the previous stage."""
    stage_counts = (
        events.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(*[any_true(is_type(stage)).alias(stage) for stage in FUNNEL_STAGES])
        .agg(
            F.count("*").alias("all_sessions"),
            *[F.count_if(stage).alias(stage) for stage in FUNNEL_STAGES],
        )
    )
    previous_stage_counts = [F.lit(None), *map(F.col, FUNNEL_STAGES)]
    stage_structs = [
        F.struct(
            F.lit(index + 1).alias("stage_number"),
            F.lit(stage).alias("stage"),
            F.col(stage).alias("sessions"),
            safe_divide(stage, "all_sessions").alias("share_of_all"),
            safe_divide(stage, previous_stage_counts[index]).alias("share_of_previous"),
        )
        for index, stage in enumerate(FUNNEL_STAGES)
    ]
    return stage_counts.select(F.inline(F.array(*stage_structs)))


def device_funnel(logins: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """Count sessions that browsed, added to cart and ordered, by the device and method of their first successful login."""
    session_logins = logins.filter(is_success() & F.col("session_id").isNotNull())
    sessions = (
        with_login_fields(session_logins, "device_type", "login_method")
        .groupBy("session_id")
        .agg(
            F.min_by(F.struct("device_type", "login_method"), "event_id").alias("login")
        )
    )
    session_activity = events.groupBy("session_id").agg(
        any_true(is_type("add_to_cart")).alias("has_carted")
    )
    session_revenue = orders.groupBy("session_id").agg(
        money_sum("total").alias("revenue")
    )
    return (
        sessions.join(session_activity, "session_id", "left")
        .join(session_revenue, "session_id", "left")
        .groupBy("login.device_type", "login.login_method")
        .agg(
            F.count("*").alias("sessions"),
            F.count("has_carted").alias("browsed"),
            F.count_if("has_carted").alias("carted"),
            F.count("revenue").alias("ordered"),
            money_sum("revenue").alias("revenue"),
        )
        .withColumn("conversion_rate", safe_divide("ordered", "sessions"))
    )


def step_conversion_probabilities(events: DataFrame) -> DataFrame:
    """Compute the probability of reaching a purchase from each browsing step (an event type and product pair).

    Sessions are truncated at their first purchase and modeled as a Markov chain with two absorbing states: purchase and exit.
    """
    browsing_events = filter_browsing_events(events)
    steps = with_click_fields(browsing_events, "product_id").select(
        *EVENT_COLUMNS, "product_id"
    )
    transitions = ordered_sessions(browsing_events).scan(
        steps,
        purchases=running_count(is_type("purchase")),
        after=next_row("event_type", "product_id"),
    )
    next_is_purchase = F.col("after.event_type").eqNullSafe("purchase")
    transition_counts = (
        transitions.filter(F.col("purchases") == 0)
        .groupBy(
            F.struct("event_type", "product_id").alias("state"),
            F.when(~next_is_purchase, F.col("after")).alias("next_state"),
        )
        .agg(
            F.count("*").alias("moves"), F.count_if(next_is_purchase).alias("successes")
        )
    )
    return absorption_probabilities(transition_counts).select(
        "state.*", "visits", F.col("probability").alias("purchase_probability")
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session counts for the view, cart, checkout, purchase and review stages."""
    return funnel(read_table(spark, data_dir, "session_events"))


def conversion_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion and revenue by device type and login method."""
    return device_funnel(
        *read_tables(spark, data_dir, "login_events", "session_events", "shop_orders")
    )


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each browsing step eventually leads to a purchase."""
    return step_conversion_probabilities(read_table(spark, data_dir, "session_events"))
