"""Daily HyperLogLog sketches of the clickstream, used to approximate distinct counts over any date range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import to_calendar_date
from tillhouse.sources.files import read_table
from tillhouse.sources.keyed_table import CopyOnWriteTable
from tillhouse.sources.warehouse import MARTS_NAMESPACE, Warehouse

HLL_LG_CONFIG_K = 14
"""A HyperLogLog sketch of 2**14 registers takes at most 16 KiB and has a standard error of 0.8%."""

_SCHEMA = "day date, event_count bigint, users binary, sessions binary"


def sketch_table(warehouse: Warehouse) -> CopyOnWriteTable:
    """Return the table of event counts and user and session sketches, keyed by day and partitioned by month."""
    return warehouse.keyed_table(
        MARTS_NAMESPACE,
        "daily_activity_sketches",
        _SCHEMA,
        ["day"],
        F.trunc("day", "month"),
    )


def _hll_sketch(column: str) -> Column:
    """Aggregate ``column`` into an HLL sketch. Values are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), HLL_LG_CONFIG_K
    )


def upsert_daily_sketches(warehouse: Warehouse, events_df: DataFrame) -> None:
    """Upsert one row per day in ``events_df``. Existing rows are replaced, so the input must cover complete days."""
    daily_df = (
        events_df.filter(F.col("event_time").isNotNull())
        .groupBy(to_calendar_date("event_time").alias("day"))
        .agg(
            F.count("*").alias("event_count"),
            _hll_sketch("user_id").alias("users"),
            _hll_sketch("session_id").alias("sessions"),
        )
    )
    sketch_table(warehouse).merge(daily_df)


def estimate_activity_by_period(sketches_df: DataFrame) -> DataFrame:
    """Roll up daily sketches into event counts and approximate distinct users and sessions per day, week and month."""
    period_starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches_df.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
            F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("approx_sessions"),
        )
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches for the full clickstream and use them to estimate users and sessions per period."""
    warehouse = Warehouse.sandbox(spark)
    upsert_daily_sketches(warehouse, read_table(spark, data_dir, "session_events"))
    return estimate_activity_by_period(sketch_table(warehouse).read())
