"""Fact tables: sales by order line, and activity by user and day."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.money import MONEY_TOTAL, money_sum
from tillhouse.functions.times import date_key, to_calendar_date
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import running_count, scan_groups
from tillhouse.plans.clickstream import is_type
from tillhouse.plans.logins import is_failure
from tillhouse.plans.order_state import NEW, latest_status
from tillhouse.plans.payouts import filter_completed_payouts


def signup_countries(signups: DataFrame) -> DataFrame:
    """Return each user's ``signup_country``, taken from the row with the lowest ``signup_id``."""
    return signups.groupBy("user_id").agg(
        F.min_by("country", "signup_id").alias("signup_country")
    )


def order_line_facts(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    signups: DataFrame,
    status_events: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return one row per line with a matching order, enriched with date key, buyer, brand and order status at ``as_of``.

    ``user_order_number`` distinguishes first from repeat purchases. ``signup_country`` is from the user's first signup row.
    """
    order_headers = orders.select("order_id", "user_id", "order_date")
    has_user_and_date = F.col("user_id").isNotNull() & F.col("order_date").isNotNull()
    numbered_orders = scan_groups(
        order_headers,
        ["user_id"],
        ["order_date", "order_id"],
        orders_so_far=running_count(has_user_and_date),
    )
    countries = signup_countries(signups)
    statuses = latest_status(status_events, as_of).select("order_id", "status")
    order_facts = lookup_join(
        numbered_orders, countries, "user_id", probe=order_headers
    ).join(statuses, "order_id", "left")

    lines = items.select(
        "order_item_id", "order_id", "product_id", "quantity", "line_total"
    )
    catalog = products.select(
        "product_id", "product_brand", F.col("product_price").alias("catalog_price")
    )
    return lookup_join(
        lookup_join(lines, catalog, "product_id"),
        order_facts,
        "order_id",
        "inner",
        probe=lines,
    ).select(
        *lines.columns,
        "user_id",
        date_key("order_date").alias("date_key"),
        F.when(has_user_and_date, F.col("orders_so_far")).alias("user_order_number"),
        "product_brand",
        "catalog_price",
        "signup_country",
        F.coalesce("status", F.lit(NEW)).alias("current_status"),
    )


def user_day_facts(
    logins: DataFrame, events: DataFrame, orders: DataFrame, payouts: DataFrame
) -> DataFrame:
    """Return one row per user and day with a login, click, order or completed payout (attributed to the order's user).

    Each table is pre-aggregated by user and day, so even a hot user's window partition holds only one row per day.
    """

    def aggregate_daily(df: DataFrame, time_col: str, **metrics: Column) -> DataFrame:
        grouped = df.dropna(subset=["user_id", time_col]).groupBy(
            "user_id", to_calendar_date(time_col).alias("activity_date")
        )
        return grouped.agg(*[metric.alias(name) for name, metric in metrics.items()])

    completed_payouts = filter_completed_payouts(payouts).select(
        "event_id", "order_id", "event_date", "refund_amount"
    )
    completed_payouts = lookup_join(
        completed_payouts, orders.select("order_id", "user_id"), "order_id", "inner"
    )
    click_aggs = {
        "product_views": F.count_if(is_type("product_view")),
        "cart_adds": F.count_if(is_type("add_to_cart")),
    }
    daily_dfs = [
        aggregate_daily(
            logins,
            "event_time",
            logins=F.count("*"),
            failed_logins=F.count_if(is_failure()),
        ),
        aggregate_daily(
            events, "event_time", sessions=F.count_distinct("session_id"), **click_aggs
        ),
        aggregate_daily(
            orders, "order_date", order_count=F.count("*"), revenue=F.sum("total")
        ),
        aggregate_daily(
            completed_payouts, "event_date", refunds=F.sum("refund_amount")
        ),
    ]
    count_aggs = [
        sum_or_zero(name).alias(name)
        for name in ("logins", "failed_logins", "sessions", *click_aggs, "order_count")
    ]
    user_window = Window.partitionBy("user_id").orderBy("activity_date")
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), daily_dfs)
        .groupBy("user_id", "activity_date")
        .agg(
            *count_aggs,
            *[money_sum(name).alias(name) for name in ("revenue", "refunds")],
        )
        .select(
            "*",
            F.sum(F.col("revenue") - F.col("refunds"))
            .over(user_window)
            .cast(MONEY_TOTAL)
            .alias("running_net"),
            F.datediff("activity_date", F.lag("activity_date").over(user_window)).alias(
                "days_since_active"
            ),
        )
    )
