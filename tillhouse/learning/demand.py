"""Forecast daily orders per product category."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import defaults
from tillhouse.operators.calendar import explode_date_range, fill_missing_days
from tillhouse.plans.dimensions import dated_order_lines
from tillhouse.sources.files import read_tables
from tillhouse.sources.scratch import pin

FORECAST_DAYS = 14
PROFILE_WEEKS = 8
SHARE_HALF_LIFE_DAYS = 56


def aggregate_category_demand(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Count distinct orders per product category and day."""
    return (
        dated_order_lines(
            items.filter(F.col("product_category").isNotNull()),
            orders,
            "product_category",
        )
        .groupBy("product_category", F.col("sale_date").alias("day"))
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def _compute_weekday_medians(
    history: DataFrame, cutoff: date, num_weeks: int
) -> DataFrame:
    """Return the median total demand per weekday over the last ``num_weeks`` weeks. Days without orders count as 0."""
    end_date_row = history.sparkSession.range(1, numPartitions=1).select(
        F.lit(cutoff - timedelta(days=1)), F.lit(0)
    )
    daily_totals = (
        history.select("day", "orders")
        .union(end_date_row)
        .groupBy("day")
        .agg(F.sum("orders").alias("orders"))
    )
    return (
        fill_missing_days(daily_totals, "day")
        .filter(F.col("day") >= cutoff - timedelta(weeks=num_weeks))
        .groupBy(F.weekday("day").alias("weekday"))
        .agg(F.median("orders").alias("level"))
    )


def forecast_demand(
    items: DataFrame,
    orders: DataFrame,
    cutoff: date,
    horizon_days: int = FORECAST_DAYS,
    profile_weeks: int = PROFILE_WEEKS,
) -> DataFrame:
    """Return forecast and actual orders for ``horizon_days`` days from ``cutoff``, for each category with prior sales.

    Category-level series are too noisy to show weekly seasonality, so it is estimated across all categories using
    weekday medians over the last ``profile_weeks`` weeks, which are robust to promotional spikes. That forecast is then
    allocated to categories by their exponentially weighted share of past demand.
    """
    demand = pin(aggregate_category_demand(items, orders))
    history = demand.filter(F.col("day") < cutoff)
    weighted_orders = F.col("orders") * F.pow(
        0.5, F.datediff(F.lit(cutoff), "day") / SHARE_HALF_LIFE_DAYS
    )
    category_share = F.try_divide(
        "weight", history.agg(F.sum(weighted_orders)).scalar()
    )
    return (
        history.groupBy("product_category")
        .agg(F.sum(weighted_orders).alias("weight"))
        .withColumn(
            "day",
            explode_date_range(
                F.lit(cutoff), F.lit(cutoff + timedelta(days=horizon_days - 1))
            ),
        )
        .withColumn("weekday", F.weekday("day"))
        .join(
            _compute_weekday_medians(history, cutoff, profile_weeks), "weekday", "left"
        )
        .join(demand, ["product_category", "day"], "left")
        .select(
            "product_category",
            F.col("day").alias("forecast_date"),
            F.coalesce("orders", F.lit(0)).alias("actual_orders"),
            F.coalesce(F.col("level") * category_share, F.lit(0.0)).alias(
                "forecast_orders"
            ),
        )
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual orders per category for the first two weeks of the holdout period."""
    return forecast_demand(
        *read_tables(spark, data_dir, "order_items", "shop_orders"),
        defaults.HOLDOUT_START,
    )
