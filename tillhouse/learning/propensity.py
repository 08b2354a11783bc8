"""Predict whether a session ends in a purchase from its first few events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import defaults
from tillhouse.functions.aggregates import any_true
from tillhouse.functions.times import to_calendar_date
from tillhouse.learning.classifier import fit_logistic_regression
from tillhouse.plans.clickstream import is_type, timed_events
from tillhouse.sources.files import read_table
from tillhouse.sources.scratch import pin

NUM_INITIAL_EVENTS = 5

_OUTCOME_TYPES = ("checkout_start", "purchase", "review_submit")
_COUNTED_TYPES = (
    "page_view",
    "search",
    "product_view",
    "add_to_cart",
    "remove_from_cart",
)


def build_session_features(events: DataFrame) -> DataFrame:
    """Return each session's start date, purchase label and counts by event type over its first five events.

    Checkouts, purchases and reviews are excluded from those five events to prevent label leakage.
    """
    timed_df = timed_events(events)
    labels = timed_df.groupBy("session_id").agg(
        to_calendar_date(F.min("event_time")).alias("first_day"),
        any_true(is_type("purchase")).alias("purchased"),
    )
    # Spark also applies the rank filter before the shuffle, so each task shuffles at most five rows per session.
    event_rank = F.row_number().over(
        Window.partitionBy("session_id").orderBy("event_time", "event_id")
    )
    initial_event_counts = (
        timed_df.filter(F.col("event_type").isNull() | ~is_type(*_OUTCOME_TYPES))
        .withColumn("step", event_rank)
        .filter(F.col("step") <= NUM_INITIAL_EVENTS)
        .groupBy("session_id")
        .agg(
            F.count("*").alias("steps"),
            *[F.count_if(is_type(name)).alias(name) for name in _COUNTED_TYPES],
        )
    )
    return labels.join(initial_event_counts, "session_id", "left")


def score_sessions(events: DataFrame, cutoff: date) -> DataFrame:
    """Train on sessions that started before ``cutoff`` and predict the purchase probability of later ones."""
    sessions = pin(build_session_features(events))
    is_train = F.col("first_day") < cutoff
    features = [
        *map(F.col, _COUNTED_TYPES),
        F.col("steps") == NUM_INITIAL_EVENTS,
        F.col("add_to_cart") > 0,
    ]
    score = fit_logistic_regression(
        sessions.filter(is_train), F.col("purchased"), features
    )
    return sessions.filter(~is_train).select(
        "session_id", "purchased", score.alias("score")
    )


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted purchase probability and actual outcome of each holdout session."""
    return score_sessions(
        read_table(spark, data_dir, "session_events"), defaults.HOLDOUT_START
    )
