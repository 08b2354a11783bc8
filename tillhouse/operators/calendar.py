"""Helpers for date ranges and daily time series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return a ``date`` column with one row per day from ``start`` (inclusive) to ``end`` (exclusive)."""
    offsets = spark.range(max(0, (end - start).days), numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")
    )


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive, or no rows if ``start`` is after ``end``."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def fill_missing_days(daily_df: DataFrame, date_column: str) -> DataFrame:
    """Add a zero-filled row for each missing day between the first and last dates in ``daily_df``.

    ``daily_df`` has one row per day, so the unpartitioned window is bounded by the date range, not the data volume.
    """
    next_date = F.lead(date_column).over(Window.orderBy(date_column))
    date_ranges = daily_df.withColumn(
        "__until", F.coalesce(F.date_sub(next_date, 1), F.col(date_column))
    )
    exploded = date_ranges.withColumn(
        "__day", explode_date_range(F.col(date_column), F.col("__until"))
    )
    is_original_row = F.col("__day") == F.col(date_column)
    measures = [
        F.when(is_original_row, F.col(name)).otherwise(0).alias(name)
        for name in daily_df.columns
        if name != date_column
    ]
    return exploded.select(F.col("__day").alias(date_column), *measures)


def running_total(value: Column | str, date_column: str) -> Column:
    """Return the cumulative sum of ``value`` through the current day. Assumes one row per day."""
    return F.sum(value).over(
        Window.orderBy(date_column).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    )
