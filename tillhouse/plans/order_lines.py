"""Order line reports: the sales cube and the allocation of order-level amounts to lines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.money import MONEY, MONEY_TOTAL, money_sum
from tillhouse.functions.times import to_calendar_date
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import running_count, running_sum, scan_groups
from tillhouse.plans.facts import signup_countries
from tillhouse.sources.files import read_tables

ROLLUP_FLAGS = {"sales_month": 4, "product_category": 2, "country": 1}
"""The bit set in the ``rolled_up`` bitmask when each cube dimension is rolled up."""

_ALLOCATED_AMOUNTS = {
    "discount_share": "discount_amount",
    "tax_share": "tax",
    "shipping_share": "shipping",
}


def _add_rollup_rows(df: DataFrame, dimension: str) -> DataFrame:
    """Emit each row twice: once unchanged and once with ``dimension`` rolled up."""
    flagged = df.withColumn("flag", F.explode(F.lit([0, ROLLUP_FLAGS[dimension]])))
    flag = F.col("flag")
    return flagged.withColumns(
        {
            dimension: F.when(flag == 0, F.col(dimension)),
            "rolled_up": F.col("rolled_up") + flag,
        }
    )


def build_sales_cube(
    items: DataFrame, orders: DataFrame, products: DataFrame, signups: DataFrame
) -> DataFrame:
    """Aggregate lines, units, sales, orders and buyers for all grouping sets of month, catalog category and country.

    Spark's ``cube`` would shuffle each line 24 times to compute two distinct counts. Each order has one month and one
    buyer, and each buyer has one country, so rolling up categories per order, then months per buyer, then countries
    keeps the counts additive.
    """
    headers = orders.select(
        "order_id",
        "user_id",
        F.trunc(to_calendar_date("order_date"), "month").alias("sales_month"),
    )
    headers = lookup_join(
        headers, signup_countries(signups).toDF("user_id", "country"), "user_id"
    )
    lines = items.select(
        "order_item_id", "order_id", "product_id", "quantity", "line_total"
    )
    lines = lookup_join(
        lines, products.select("product_id", "product_category"), "product_id"
    )
    by_order = (
        _add_rollup_rows(lines.withColumn("rolled_up", F.lit(0)), "product_category")
        .groupBy("rolled_up", "order_id", "product_category")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum("line_total").alias("sales"),
        )
    )
    sums = [
        *[sum_or_zero(name).alias(name) for name in ("line_count", "units")],
        money_sum("sales").alias("sales"),
    ]
    by_buyer = (
        _add_rollup_rows(by_order.join(headers, "order_id"), "sales_month")
        .groupBy("rolled_up", *ROLLUP_FLAGS, "user_id")
        .agg(*sums, F.count("*").alias("order_count"))
    )
    return (
        _add_rollup_rows(by_buyer, "country")
        .groupBy("rolled_up", *ROLLUP_FLAGS)
        .agg(
            *sums,
            F.sum("order_count").alias("order_count"),
            F.count("user_id").alias("buyers"),
        )
    )


def _to_cents(amount_col: str) -> Column:
    return (F.zeroifnull(amount_col) * 100).cast("decimal(10,0)")


def allocate_line_charges(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Prorate each order's discount, tax and shipping across its lines and compute each line's charged amount.

    Lines with no matching order are dropped. Lines are weighted by their positive totals, or equally if no total in
    the order is positive. Each share is the difference between consecutive cumulative allocations, truncated to whole
    cents, so the shares sum exactly to the order amount and each has a rounding error below one cent.
    """
    lines = items.filter(F.isnotnull("order_id")).select(
        "order_item_id", "order_id", "product_id", "line_total"
    )
    weight = F.greatest(_to_cents("line_total"), F.lit(0))
    order_totals = lines.groupBy("order_id").agg(
        F.sum(weight).alias("all_weight"), F.count("*").alias("all_lines")
    )
    amounts = order_totals.join(
        orders.select("order_id", *_ALLOCATED_AMOUNTS.values()), "order_id"
    )
    running_aggs = {"weight_so_far": running_sum(weight), "place": running_count()}
    cumulative = scan_groups(lines, ["order_id"], ["order_item_id"], **running_aggs)

    def weighted_or_equal(weighted: Column, equal: Column) -> Column:
        return F.when(F.col("all_weight") > 0, weighted).otherwise(equal)

    total_weight = weighted_or_equal(F.col("all_weight"), F.col("all_lines"))
    cum_weight = weighted_or_equal(F.col("weight_so_far"), F.col("place"))
    prev_cum_weight = cum_weight - weighted_or_equal(weight, F.lit(1))

    def prorate(amount_col: str) -> Column:
        upper, lower = (
            F.call_function("div", _to_cents(amount_col) * w, total_weight)
            for w in (cum_weight, prev_cum_weight)
        )
        return ((upper - lower) * F.lit(Decimal("0.01"))).cast(MONEY)

    shares = [
        prorate(amount_col).alias(name)
        for name, amount_col in _ALLOCATED_AMOUNTS.items()
    ]
    charged = (
        F.zeroifnull("line_total")
        - F.col("discount_share")
        + F.col("tax_share")
        + F.col("shipping_share")
    )
    allocated = lookup_join(
        cumulative, amounts, "order_id", "inner", probe=lines
    ).select(*lines.columns, *shares)
    return allocated.withColumn("charged_amount", charged.cast(MONEY_TOTAL))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by month, product category and buyer country, with all subtotals and exact distinct counts."""
    return build_sales_cube(
        *read_tables(
            spark, data_dir, "order_items", "shop_orders", "products", "signup_events"
        )
    )


def allocate_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's discount, tax and shipping to its lines, preserving the totals to the cent."""
    return allocate_line_charges(
        *read_tables(spark, data_dir, "order_items", "shop_orders")
    )
