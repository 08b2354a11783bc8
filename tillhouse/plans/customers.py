"""Customer analytics: cohort retention and recency, frequency and monetary value (RFM) scores."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import defaults
from tillhouse.functions.aggregates import safe_divide
from tillhouse.functions.money import MONEY_TOTAL, money_sum
from tillhouse.functions.times import to_calendar_date, week_start
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.plans.logins import successful_logins
from tillhouse.plans.payouts import filter_completed_payouts
from tillhouse.sources.files import read_tables
from tillhouse.sources.scratch import pin

SCORE_LEVELS = 5


def cohort_retention(
    signups: DataFrame, logins: DataFrame, orders: DataFrame, today: date
) -> DataFrame:
    """Count the users who logged in and who ordered in each complete week, with cohorts based on first signup week."""
    last_complete_week = F.lit(today - timedelta(days=today.weekday() + 7))
    user_cohorts = (
        signups.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(week_start(F.min("event_time")).alias("cohort_week"))
        .filter(F.col("cohort_week") <= last_complete_week)
    )

    def weeks_since_signup(week: Column) -> Column:
        return (F.datediff(week, "cohort_week") / 7).cast("int")

    def to_user_weeks(df: DataFrame, time_col: str, is_order: bool) -> DataFrame:
        return df.select(
            "user_id",
            week_start(time_col).alias("week"),
            F.lit(is_order).alias("is_order"),
        )

    user_weeks = to_user_weeks(successful_logins(logins), "event_time", False).union(
        to_user_weeks(orders, "order_date", True)
    )
    activity = (
        user_weeks.distinct()
        .join(user_cohorts, "user_id")
        .groupBy("cohort_week", weeks_since_signup(F.col("week")).alias("week_number"))
        .agg(
            F.count_if(~F.col("is_order")).alias("active_users"),
            F.count_if("is_order").alias("buyers"),
        )
    )
    cohort_weeks = (
        user_cohorts.groupBy("cohort_week")
        .agg(F.count("*").alias("cohort_users"))
        .withColumn(
            "week_number",
            F.explode(F.sequence(F.lit(0), weeks_since_signup(last_complete_week))),
        )
    )
    return (
        cohort_weeks.join(activity, ["cohort_week", "week_number"], "left")
        .fillna(0, ["active_users", "buyers"])
        .withColumn("retention", safe_divide("active_users", "cohort_users"))
    )


def buyer_stats(orders: DataFrame, payouts: DataFrame) -> DataFrame:
    """Aggregate dated orders by user: first and last purchase date, order count and spend net of completed refunds."""
    refunds = (
        filter_completed_payouts(payouts)
        .groupBy("order_id")
        .agg(F.sum("refund_amount").alias("refunded"))
    )
    return (
        orders.filter(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
        .join(refunds, "order_id", "left")
        .groupBy("user_id")
        .agg(
            to_calendar_date(F.min("order_date")).alias("first_purchase_date"),
            to_calendar_date(F.max("order_date")).alias("last_purchase_date"),
            F.count("*").alias("total_orders"),
            money_sum(
                F.coalesce("total", F.lit(0)) - F.coalesce("refunded", F.lit(0))
            ).alias("net_spend"),
        )
    )


def score_buyers(orders: DataFrame, payouts: DataFrame) -> DataFrame:
    """Return ``buyer_stats`` with recency, frequency and value scores from 1 to 5. Ties get the same score.

    A score is 1 plus the number of full quintiles of buyers who rank strictly lower. This equals the number of quintile
    boundaries below the buyer's value, so computing twelve boundaries avoids three global rankings.
    """
    buyers = pin(buyer_stats(orders, payouts))
    measures = {
        "recency_score": F.unix_date("last_purchase_date"),
        "frequency_score": F.col("total_orders"),
        "value_score": F.col("net_spend"),
    }
    measure_values = buyers.select(
        [measure.cast(MONEY_TOTAL).alias(name) for name, measure in measures.items()]
    )
    probabilities = {
        f"bound_{level}": Fraction(level, SCORE_LEVELS)
        for level in range(1, SCORE_LEVELS)
    }
    quantiles = exact_quantiles(
        measure_values.unpivot([], list(measures), "score", "value"),
        ["score"],
        "value",
        probabilities,
    )
    bounds_by_score = {name: bounds for name, *bounds in quantiles.collect()}
    return buyers.withColumns(
        {
            name: sum(
                (
                    (measure > bound).cast("int")
                    for bound in bounds_by_score.get(name, [])
                ),
                F.lit(1),
            )
            for name, measure in measures.items()
        }
    )


def signup_cohort_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Return weekly active user and buyer counts for each weekly signup cohort."""
    tables = read_tables(
        spark, data_dir, "signup_events", "login_events", "shop_orders"
    )
    return cohort_retention(*tables, as_of.date())


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase statistics and RFM scores for each buyer."""
    return score_buyers(
        *read_tables(spark, data_dir, "shop_orders", "refund_return_events")
    )
