"""Login activity reports by user, day and device."""

from __future__ import annotations

from datetime import date, datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import safe_divide, sum_or_zero
from tillhouse.functions.payloads import with_payload
from tillhouse.functions.times import to_calendar_date
from tillhouse.operators.calendar import fill_missing_days, running_total
from tillhouse.operators.temporal import rows_on_day, sort_by_time
from tillhouse.sources.files import read_table, read_tables

FAILURE_REASONS = (
    "invalid_password",
    "account_locked",
    "invalid_username",
    "expired_credentials",
    "network_error",
)
POWER_USER_SHARE = Fraction(1, 5)
ACTIVITY_WINDOW_DAYS = (1, 7, 28)


def is_success() -> Column:
    """Return whether a login attempt succeeded."""
    return F.col("status") == "success"


def is_failure() -> Column:
    """Return whether a login attempt failed. A malformed status is neither a success nor a failure."""
    return F.col("status") == "failed"


def with_login_fields(logins: DataFrame, *keys: str) -> DataFrame:
    """Extract the given payload fields as string columns."""
    return with_payload(logins, dict.fromkeys(keys, "string"))


def successful_logins(logins: DataFrame, day: date | None = None) -> DataFrame:
    """Return successful logins (session starts), optionally for a single day. Supports streaming DataFrames."""
    session_starts = logins.filter(is_success()).select(
        "event_id", "session_id", "user_id", "event_time"
    )
    return rows_on_day(session_starts, "event_time", day) if day else session_starts


def active_days(logins: DataFrame) -> DataFrame:
    """Count successful ``logins`` per user and ``day``."""
    valid_logins = successful_logins(logins).filter(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )
    return valid_logins.groupBy(
        "user_id", to_calendar_date("event_time").alias("day")
    ).agg(F.count("*").alias("logins"))


def distinct_users(df: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values, including null."""
    return df.select("user_id").distinct()


def first_logins(logins: DataFrame) -> DataFrame:
    """Return the time of each user's earliest login attempt, successful or not."""
    return logins.groupBy("user_id").agg(F.min("event_time").alias("first_login"))


def unregistered_users(logins: DataFrame, signups: DataFrame) -> DataFrame:
    """Return users with a login attempt but no signup, with their first login time. Null user IDs form one row."""
    return first_logins(logins).join(distinct_users(signups), "user_id", "left_anti")


def known_and_new_users(logins: DataFrame, inbound: DataFrame) -> DataFrame:
    """Union the users from the login history (``known``) and the signup feed (``new``). A user can appear in both."""
    signup_records = with_payload(
        inbound.filter(F.col("feed") == "signup"), {"user_id": "string"}, "body"
    )
    known_users = distinct_users(logins).withColumn("origin", F.lit("known"))
    new_users = distinct_users(
        signup_records.filter(F.col("user_id").isNotNull())
    ).withColumn("origin", F.lit("new"))
    return known_users.unionByName(new_users)


def summarize_logins(logins: DataFrame, day: date | None = None) -> DataFrame:
    """Return one row with the attempt count, distinct user count and date range, optionally for a single day."""
    logins = rows_on_day(logins, "event_time", day) if day else logins
    return logins.agg(
        F.count("*").alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        to_calendar_date(F.min("event_time")).alias("first_date"),
        to_calendar_date(F.max("event_time")).alias("last_date"),
    )


def logins_by_day(logins: DataFrame) -> DataFrame:
    """Count attempts and distinct users per day from the first login to the last, including days with no logins."""
    daily_counts = (
        logins.filter(F.col("event_time").isNotNull())
        .groupBy(to_calendar_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("unique_users"),
        )
    )
    return fill_missing_days(daily_counts, "event_date")


def login_concentration(
    logins: DataFrame, share: Fraction = POWER_USER_SHARE
) -> DataFrame:
    """Return one row with the fraction of logins made by the most active ``share`` of users (user count rounded down).

    To avoid ranking individual users, the window runs over a histogram of login counts, which has fewer than sqrt(2n)
    rows for n logins.
    """
    histogram = (
        logins.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("*").alias("logins"))
        .groupBy("logins")
        .agg(F.count("*").alias("users"))
    )
    activity_window = Window.orderBy(F.desc("logins"))
    total_users = F.sum("users").over(
        activity_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    top_n = F.call_function(
        "div", total_users * share.numerator, F.lit(share.denominator)
    )
    remaining_slots = top_n - (F.sum("users").over(activity_window) - F.col("users"))
    return (
        histogram.withColumn(
            "taken", F.greatest(F.least("users", remaining_slots), F.lit(0))
        )
        .agg(
            sum_or_zero("users").alias("users"),
            sum_or_zero(F.col("users") * F.col("logins")).alias("total_logins"),
            sum_or_zero("taken").alias("power_users"),
            sum_or_zero(F.col("taken") * F.col("logins")).alias("power_logins"),
        )
        .withColumn("power_share", safe_divide("power_logins", "total_logins"))
    )


def failures_by_device(logins: DataFrame) -> DataFrame:
    """Aggregate attempts, failure rate and failure reasons by device type, operating system and login method."""
    failure_count = F.count_if(is_failure())
    reason = F.when(is_failure(), F.col("failure_reason"))
    return (
        with_login_fields(logins, "device_type", "os", "login_method", "failure_reason")
        .groupBy("device_type", F.col("os").alias("operating_system"), "login_method")
        .agg(
            F.count("*").alias("attempts"),
            failure_count.alias("failures"),
            safe_divide(failure_count, F.count("*")).alias("failure_rate"),
            *[F.count_if(reason == name).alias(name) for name in FAILURE_REASONS],
            (failure_count - F.count_if(reason.isin(*FAILURE_REASONS))).alias(
                "other_reason"
            ),
        )
    )


def active_users_by_day(logins: DataFrame) -> DataFrame:
    """Compute exact counts of users with a successful login in the trailing 1, 7 and 28 days, for each day.

    For each window size, an active day adds +1 on that date and -1 when it expires or the user is next active,
    whichever comes first. The running sum of these deltas is the distinct count, which avoids exploding each active
    day into 28 rows.
    """
    day = F.col("day")
    intervals = active_days(logins).withColumn(
        "next_day", F.lead(day).over(Window.partitionBy("user_id").orderBy(day))
    )
    entry_event = F.struct(
        day.alias("activity_date"), F.lit(None).cast("int").alias("leaves")
    )
    exit_events = [
        F.struct(
            F.least("next_day", F.date_add(day, size)).alias("activity_date"),
            F.lit(size).alias("leaves"),
        )
        for size in ACTIVITY_WINDOW_DAYS
    ]
    count_cols = {size: f"users_{size}d" for size in ACTIVITY_WINDOW_DAYS}
    entry_count = F.count_if(F.col("leaves").isNull())
    deltas = (
        intervals.select(F.inline(F.array(entry_event, *exit_events)))
        .groupBy("activity_date")
        .agg(
            *[
                (entry_count - F.count_if(F.col("leaves") == size)).alias(name)
                for size, name in count_cols.items()
            ]
        )
    )
    counts = fill_missing_days(deltas, "activity_date").select(
        "activity_date",
        *[
            running_total(name, "activity_date").alias(name)
            for name in count_cols.values()
        ],
    )
    last_active_day = F.max(F.when(F.col("users_1d") > 0, F.col("activity_date"))).over(
        Window.partitionBy()
    )
    return (
        counts.withColumn("last_active_day", last_active_day)
        .filter(F.col("activity_date") <= F.col("last_active_day"))
        .select(
            *counts.columns, safe_divide("users_1d", "users_28d").alias("stickiness")
        )
    )


def users_without_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users with a login attempt but no signup, ordered by first login."""
    users = unregistered_users(
        *read_tables(spark, data_dir, "login_events", "signup_events")
    )
    return sort_by_time(users, "first_login", "user_id")


def user_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the user IDs from the login history and the signup feed."""
    return known_and_new_users(
        *read_tables(spark, data_dir, "login_events", "inbound_records")
    )


def login_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Report the event count, distinct users and date range for all logins, or only for the date of ``as_of``."""
    day = as_of and as_of.date()
    return summarize_logins(
        read_table(spark, data_dir, "login_events", day and (day, day)), day
    )


def daily_login_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report login attempts and distinct users per day."""
    return logins_by_day(read_table(spark, data_dir, "login_events"))


def power_user_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of logins made by the most active 20% of users."""
    return login_concentration(read_table(spark, data_dir, "login_events"))


def login_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report login failures by device, operating system and method."""
    return failures_by_device(read_table(spark, data_dir, "login_events"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily, 7-day and 28-day active user counts."""
    return active_users_by_day(read_table(spark, data_dir, "login_events"))
