"""Sales reports: revenue, top products and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import safe_divide
from tillhouse.functions.money import MONEY_TOTAL, money_or_zero, money_sum
from tillhouse.functions.times import date_key, to_calendar_date, week_start
from tillhouse.operators.calendar import fill_missing_days, running_total
from tillhouse.operators.cooccurrence import count_repeated_pairs
from tillhouse.plans.dimensions import calendar_dimension, dated_order_lines
from tillhouse.plans.payouts import filter_completed_payouts
from tillhouse.sources.files import read_table, read_tables
from tillhouse.sources.scratch import pin

TOP_PRODUCTS_LIMIT = 5


def compute_daily_revenue(orders: DataFrame, payouts: DataFrame) -> DataFrame:
    """Compute daily orders, revenue, completed refunds and running net revenue, including days with no activity."""
    sales = orders.select(
        to_calendar_date("order_date").alias("revenue_date"),
        "order_id",
        "user_id",
        "discount_amount",
        "total",
    )
    refunds = filter_completed_payouts(payouts).select(
        to_calendar_date("event_date").alias("revenue_date"), "refund_amount"
    )
    net_amount = F.coalesce("total", -F.col("refund_amount"))
    daily_totals = (
        sales.unionByName(refunds, allowMissingColumns=True)
        .filter(F.col("revenue_date").isNotNull())
        .groupBy("revenue_date")
        .agg(
            F.count("order_id").alias("order_count"),
            F.count_distinct("user_id").alias("buyers"),
            money_sum("discount_amount").alias("discounts"),
            money_sum("total").alias("revenue"),
            money_sum("refund_amount").alias("refunds"),
            money_sum(net_amount).alias("net_revenue"),
        )
    )
    running_net = running_total("net_revenue", "revenue_date").cast(MONEY_TOTAL)
    return fill_missing_days(daily_totals, "revenue_date").withColumn(
        "running_net", running_net
    )


def aggregate_sales_by_calendar_day(
    orders: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Join daily orders and revenue to the calendar dimension for slicing by weekday, week, month or quarter."""
    daily_totals = orders.groupBy(date_key("order_date").alias("date_key")).agg(
        F.count("*").alias("order_count"), F.sum("total").alias("revenue")
    )
    joined = calendar.join(daily_totals, "date_key", "left")
    return joined.fillna(0, "order_count").withColumn(
        "revenue", money_or_zero("revenue")
    )


def rank_top_products(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    top_n: int = TOP_PRODUCTS_LIMIT,
) -> DataFrame:
    """Return the top N catalog products by revenue per week and category, breaking ties by lowest product ID."""
    weekly_sales = (
        dated_order_lines(
            items.filter(F.col("line_total").isNotNull()), orders, "line_total"
        )
        .groupBy(week_start("sale_date").alias("week_start"), "product_id")
        .agg(
            money_sum("line_total").alias("revenue"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )
    # Spark also applies the rank filter before the shuffle, so each task only shuffles its local top N per group.
    rank_window = Window.partitionBy("week_start", "product_category").orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        weekly_sales.join(products, "product_id")
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= top_n)
        .select(
            "week_start",
            "product_category",
            "sales_rank",
            "product_id",
            "revenue",
            "order_count",
        )
    )


def compute_basket_affinities(items: DataFrame) -> DataFrame:
    """Compute confidence and lift of the association rule A -> B for product pairs that share at least two orders."""
    valid_items = items.filter(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    )
    basket_items = pin(
        valid_items.select(
            F.col("order_id").alias("basket"), F.col("product_id").alias("item")
        ).distinct()
    )
    support = basket_items.groupBy("item").count()
    total_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    confidence = safe_divide("baskets_both", "baskets_a")
    return (
        count_repeated_pairs(basket_items)
        .toDF("product_a", "product_b", "baskets_both")
        .join(support.toDF("product_a", "baskets_a"), "product_a")
        .join(support.toDF("product_b", "baskets_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "baskets_both",
            "baskets_a",
            "baskets_b",
            confidence.alias("confidence"),
            safe_divide(confidence * total_baskets, "baskets_b").alias("lift"),
        )
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue, refunds and running net revenue per day."""
    return compute_daily_revenue(
        *read_tables(spark, data_dir, "shop_orders", "refund_return_events")
    )


def calendar_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and revenue for every day in the calendar dimension."""
    return aggregate_sales_by_calendar_day(
        read_table(spark, data_dir, "shop_orders"), calendar_dimension(spark)
    )


def weekly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per week and category."""
    return rank_top_products(
        *read_tables(spark, data_dir, "order_items", "shop_orders", "products")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in orders."""
    return compute_basket_affinities(read_table(spark, data_dir, "order_items"))
