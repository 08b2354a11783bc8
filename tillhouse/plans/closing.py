"""Daily closing report for operators: activity counts for one day and a worklist of open orders."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import defaults
from tillhouse.plans.logins import summarize_logins
from tillhouse.plans.order_state import orders_due
from tillhouse.sources.files import read_table, read_tables

_COUNTED_TABLES = {
    "signups": "signup_events",
    "clicks": "session_events",
    "order_count": "shop_orders",
    "status_changes": "order_status_events",
    "payouts": "refund_return_events",
}


@dataclass(frozen=True)
class ClosingReport:
    """The result of ``build_closing_report``."""

    summary: DataFrame
    """A single row of counts. Daily counts cover the full calendar date, including any hours after ``as_of``."""
    worklist: DataFrame
    """The open orders with their urgency."""


def build_closing_report(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> ClosingReport:
    """Build the report for a data directory or warehouse at ``as_of`` (default: now). Counts scan only that day where possible."""
    as_of = as_of or datetime.now()
    date_range = as_of.date(), as_of.date()
    worklist = orders_due(
        *read_tables(spark, data_dir, "shop_orders", "order_status_events"), as_of
    )
    urgency_aggs = [
        F.count_if(F.col("urgency") == urgency).alias(f"{urgency}_orders")
        for urgency in ("due", "overdue")
    ]
    login_summary = summarize_logins(
        read_table(spark, data_dir, "login_events", date_range)
    )
    count_dfs = [
        login_summary.select(F.col("total_events").alias("logins"), "unique_users"),
        *[
            read_table(spark, data_dir, table, date_range).agg(F.count("*").alias(name))
            for name, table in _COUNTED_TABLES.items()
        ],
        worklist.agg(F.count("*").alias("open_orders"), *urgency_aggs),
    ]
    all_counts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    summary = all_counts.selectExpr(
        f"TIMESTAMP_NTZ '{as_of}' AS as_of",
        *[f"max({name}) AS {name}" for name in all_counts.columns],
    )
    return ClosingReport(summary, worklist)


def daily_closing_report(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the closing report summary at ``as_of``, or at each of the three default report times if omitted."""
    report_times = [as_of] if as_of else defaults.REPORT_TIMES
    return reduce(
        DataFrame.union,
        [
            build_closing_report(spark, data_dir, report_time).summary
            for report_time in report_times
        ],
    )
