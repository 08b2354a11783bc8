"""Per-product reports: engagement, price history and returns."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import defaults
from tillhouse.functions.aggregates import safe_divide
from tillhouse.functions.money import money_or_zero
from tillhouse.functions.payloads import parse_json_array
from tillhouse.operators.calendar import explode_date_range
from tillhouse.operators.temporal import rows_between_days
from tillhouse.plans.clickstream import events_of_type, is_type, with_click_fields
from tillhouse.plans.dimensions import dated_order_lines
from tillhouse.sources.files import read_tables
from tillhouse.sources.schemas import RETURNED_LINE_FIELDS


def compute_engagement_metrics(
    products: DataFrame, events: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute views, cart activity, units sold and ratings (integers from 1 to 5) for every catalog product."""
    product_events = events_of_type(
        events, "product_view", "add_to_cart", "remove_from_cart", "review_submit"
    )
    is_view = is_type("product_view")
    rating = F.when(
        is_type("review_submit") & F.col("rating").between(1, 5), F.col("rating")
    )
    activity = (
        with_click_fields(product_events, "product_id", "rating")
        .groupBy("product_id")
        .agg(
            F.count_if(is_view).alias("views"),
            F.count_distinct(F.when(is_view, F.col("user_id"))).alias("viewers"),
            F.count_if(is_type("add_to_cart")).alias("cart_adds"),
            F.count_if(is_type("remove_from_cart")).alias("cart_removes"),
            F.count(rating).alias("reviews"),
            F.avg(rating).alias("average_rating"),
        )
    )
    sales = items.groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))
    count_cols = [
        "views",
        "viewers",
        "cart_adds",
        "cart_removes",
        "units_sold",
        "reviews",
    ]
    return (
        products.join(activity, "product_id", "left")
        .join(sales, "product_id", "left")
        .fillna(0, count_cols)
        .select(
            "product_id",
            "product_name",
            *count_cols,
            "average_rating",
            safe_divide("cart_adds", "views").alias("add_rate"),
        )
    )


def build_price_periods(
    products: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Build an SCD Type 2 price history with one row per product and run of consecutive days at the same price.

    The daily price is the highest price sold that day, falling back to the catalog price. Each window partition has
    one row per day in the range, regardless of the product's sales volume.
    """
    max_sold_prices = (
        dated_order_lines(
            items,
            rows_between_days(orders, "order_date", first_day, last_day),
            "unit_price",
        )
        .groupBy("product_id", F.col("sale_date").alias("day"))
        .agg(F.max("unit_price").alias("sold_price"))
    )
    daily_prices = (
        products.select(
            "product_id",
            "product_price",
            explode_date_range(F.lit(first_day), F.lit(last_day)).alias("day"),
        )
        .join(max_sold_prices, ["product_id", "day"], "left")
        .select(
            "product_id",
            "day",
            F.coalesce("sold_price", "product_price").alias("product_price"),
        )
    )
    product_window = Window.partitionBy("product_id").orderBy("day")
    next_change = F.lead("day").over(product_window)
    return (
        daily_prices.withColumn(
            "previous_price", F.lag("product_price").over(product_window)
        )
        .filter(
            (F.col("day") == first_day)
            | ~F.col("product_price").eqNullSafe(F.col("previous_price"))
        )
        .select(
            "product_id",
            F.col("day").alias("valid_from"),
            F.coalesce(F.date_sub(next_change, 1), F.lit(last_day)).alias("valid_to"),
            "product_price",
            "previous_price",
            next_change.isNull().alias("is_current"),
        )
    )


def returned_lines(payouts: DataFrame) -> DataFrame:
    """Explode each order's first return payout into lines with the payout's reason. Duplicate payouts are ignored."""
    return (
        payouts.filter(
            (F.col("event_type") == "return") & F.col("order_id").isNotNull()
        )
        .groupBy("order_id")
        .agg(F.min_by(F.struct("returned_items", "reason"), "event_id").alias("payout"))
        .select(
            "order_id",
            "payout.reason",
            F.inline(parse_json_array("payout.returned_items", RETURNED_LINE_FIELDS)),
        )
        .filter(F.col("product_id").isNotNull())
    )


def compute_return_rates(payouts: DataFrame, items: DataFrame) -> DataFrame:
    """Compute units returned over units sold and the most frequent reason for each product sold or returned."""
    reason_sort_key = F.when(
        F.col("reason").isNotNull(), F.struct(-F.col("lines"), "reason")
    )
    returns = (
        returned_lines(payouts)
        .groupBy("product_id", "reason")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("refund_amount").alias("amount"),
        )
        .groupBy("product_id")
        .agg(
            F.sum("lines").alias("returned_lines"),
            F.sum("units").alias("units_returned"),
            F.sum("amount").alias("refunded_amount"),
            F.min(reason_sort_key)["reason"].alias("top_reason"),
        )
    )
    sales = (
        items.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"))
    )
    count_cols = ["units_sold", "returned_lines", "units_returned"]
    return (
        sales.join(returns, "product_id", "full")
        .fillna(0, count_cols)
        .select(
            "product_id",
            *count_cols,
            money_or_zero("refunded_amount").alias("refunded_amount"),
            F.when(
                F.col("units_sold") > 0, safe_divide("units_returned", "units_sold")
            ).alias("return_rate"),
            "top_reason",
        )
    )


def product_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views, cart activity, sales and ratings for every catalog product."""
    return compute_engagement_metrics(
        *read_tables(spark, data_dir, "products", "session_events", "order_items")
    )


def product_price_history(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Report each product's price periods from ``HISTORY_START`` through ``as_of``."""
    tables = read_tables(spark, data_dir, "products", "order_items", "shop_orders")
    return build_price_periods(*tables, defaults.HISTORY_START, as_of.date())


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's return rate and most frequent return reason."""
    return compute_return_rates(
        *read_tables(spark, data_dir, "refund_return_events", "order_items")
    )
