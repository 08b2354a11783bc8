"""Calendar, user and product dimensions, built from the staging models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import date_key, to_calendar_date
from tillhouse.operators.calendar import date_spine, explode_date_range
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.temporal import rows_between_days

CALENDAR_START = date(2025, 1, 1)
CALENDAR_END = date(2030, 12, 31)

_NAME_WIDTH = 9


def calendar_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the calendar dimension, with one row per day from ``start`` (inclusive) to ``end`` (exclusive).

    ``day_of_week`` ranges from 0 (Sunday) to 6 (Saturday). ``week_of_year`` is the ISO week, while ``year`` is the
    calendar year. Day and month names are right-padded with spaces to nine characters.
    """
    day_of_week = F.dayofweek("date") - 1
    return date_spine(spark, start, end).select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day_of_month"),
        day_of_week.alias("day_of_week"),
        F.dayofyear("date").alias("day_of_year"),
        F.weekofyear("date").alias("week_of_year"),
        F.rpad(F.date_format("date", "EEEE"), _NAME_WIDTH, " ").alias("day_name"),
        F.rpad(F.date_format("date", "MMMM"), _NAME_WIDTH, " ").alias("month_name"),
        day_of_week.isin(0, 6).alias("is_weekend"),
    )


def user_login_stats(stg_logins: DataFrame) -> DataFrame:
    """Aggregate dated logins by user: first and last date, login count and distinct days. Includes failed logins."""
    return stg_logins.groupBy("user_id").agg(
        F.min("event_date").alias("first_login_date"),
        F.max("event_date").alias("last_login_date"),
        F.count("event_date").alias("total_logins"),
        F.count_distinct("event_date").alias("login_days"),
    )


def user_purchase_stats(stg_orders: DataFrame) -> DataFrame:
    """Aggregate orders by user: first and last order date and order count. Includes cancelled orders."""
    return stg_orders.groupBy("user_id").agg(
        F.min("order_date").alias("first_purchase_date"),
        F.max("order_date").alias("last_purchase_date"),
        F.count("*").alias("total_orders"),
    )


def user_dimension(
    stg_signups: DataFrame, stg_logins: DataFrame, stg_orders: DataFrame, today: date
) -> DataFrame:
    """Build the user dimension: one row per signup, with login engagement and purchase recency.

    Users with multiple signups are not deduplicated, and users with none are omitted. Login counts are null, not 0, for
    users without logins. ``today`` is only used for the two recency columns; it does not filter any rows.
    """
    signups = stg_signups.select(
        "signup_id",
        "user_id",
        "signup_date",
        "signup_method",
        "country",
        "state",
        "city",
    )
    activity = user_login_stats(stg_logins).join(
        user_purchase_stats(stg_orders), "user_id", "full"
    )
    return lookup_join(signups, activity, "user_id").select(
        "user_id",
        "signup_date",
        "first_login_date",
        F.datediff("first_login_date", "signup_date").alias("days_to_first_login"),
        "last_login_date",
        F.datediff(F.lit(today), "last_login_date").alias("days_since_last_login"),
        "total_logins",
        "login_days",
        "signup_method",
        "country",
        "state",
        "city",
        F.col("total_orders").isNotNull().alias("has_purchased"),
        "first_purchase_date",
        F.datediff("first_purchase_date", "first_login_date").alias(
            "days_to_first_purchase"
        ),
        "last_purchase_date",
        F.datediff(F.lit(today), "last_purchase_date").alias(
            "days_since_last_purchase"
        ),
    )


def dated_order_lines(items: DataFrame, orders: DataFrame, *columns: str) -> DataFrame:
    """Return the lines of dated orders: line, order and product IDs, ``columns``, and the order date as ``sale_date``."""
    order_dates = orders.filter(F.col("order_date").isNotNull()).select(
        "order_id", to_calendar_date("order_date").alias("sale_date")
    )
    return lookup_join(
        items.select("order_item_id", "order_id", "product_id", *columns),
        order_dates,
        "order_id",
        "inner",
    )


def sold_prices(
    items: DataFrame, orders: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the distinct unit prices, including null, at which each product was ordered on each day of a date range."""
    lines = dated_order_lines(
        items,
        rows_between_days(orders, "order_date", first_day, last_day),
        "unit_price",
    )
    return lines.select(
        F.col("sale_date").alias("date_key"), "product_id", "unit_price"
    ).distinct()


def product_snapshots(
    products: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Build daily snapshots of every catalog product, using that day's sold prices or falling back to the catalog price.

    A product sold at several prices on one day has one row per price. Prices are not forward-filled, so any date range
    needs only one scan of the order lines. Accepts raw or staged tables.
    """
    product_days = products.withColumn(
        "date_key", explode_date_range(F.lit(first_day), F.lit(last_day))
    )
    prices = sold_prices(items, orders, first_day, last_day)
    return product_days.join(prices, ["product_id", "date_key"], "left").select(
        "product_id",
        "product_category",
        "product_brand",
        "product_name",
        F.coalesce("unit_price", "product_price").alias("product_price"),
        "date_key",
    )
