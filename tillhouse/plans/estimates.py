"""Clickstream statistics that use map-side aggregation, so only partial aggregates are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.plans.clickstream import browsing_transitions
from tillhouse.sources.files import read_table

GAP_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

QUANTILE_ACCURACY = 2_000
"""Accuracy for ``percentile_approx``. The relative rank error is at most ``1 / QUANTILE_ACCURACY``."""

HEAVY_USERS = 20


def gap_quantiles(events: DataFrame) -> DataFrame:
    """Return the count and approximate quantiles of the gaps, in seconds, to the session's next event, by event type."""
    gap_seconds = F.col("seconds").cast("double")
    quantiles = F.percentile_approx(
        gap_seconds, list(GAP_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        browsing_transitions(events)
        .filter(gap_seconds.isNotNull())
        .groupBy(F.col("from_type").alias("event_type"))
        .agg(
            F.count("*").alias("gaps"),
            *[quantiles[index].alias(name) for index, name in enumerate(GAP_QUANTILES)],
        )
    )


def top_users_by_events(events: DataFrame, k: int = HEAVY_USERS) -> DataFrame:
    """Return the top ``k`` users by event count in a single scan.

    The counts are exact. Each task pre-aggregates by user, so a hot key such as a kiosk shuffles only one row per task.
    The rollup adds a grand total row with a null user ID, which sorts first.
    """
    counts = (
        events.filter(F.col("user_id").isNotNull())
        .rollup("user_id")
        .agg(F.count("*").alias("approx_events"))
    )
    sort_order = [F.desc("approx_events"), F.col("user_id")]
    rank_window = Window.orderBy(*sort_order)
    rank = F.row_number().over(rank_window) - 1
    total = F.first("approx_events").over(rank_window)
    top_counts = counts.orderBy(sort_order).limit(k + 1)
    return top_counts.select(
        rank.alias("activity_rank"), "*", total.alias("total_events")
    ).filter(F.col("activity_rank") > 0)


def approx_event_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate dwell time quantiles for each event type."""
    return gap_quantiles(read_table(spark, data_dir, "session_events"))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 users with the most events, such as kiosks and crawlers."""
    return top_users_by_events(read_table(spark, data_dir, "session_events"))
