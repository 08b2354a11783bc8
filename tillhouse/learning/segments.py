"""Segment signed-up users by their login, browsing and order activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import to_calendar_date
from tillhouse.plans.clickstream import events_of_type
from tillhouse.plans.logins import distinct_users
from tillhouse.sources.files import read_tables
from tillhouse.sources.scratch import pin

NUM_SEGMENTS = 5

_FEATURE_COLUMNS = ("login_days", "product_views", "total_orders")


def aggregate_user_activity(
    signups: DataFrame, logins: DataFrame, events: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count the login days, product views and orders of each signed-up user."""
    count_dfs = (
        logins.groupBy("user_id").agg(
            F.count_distinct(to_calendar_date("event_time")).alias("login_days")
        ),
        events_of_type(events, "product_view")
        .groupBy("user_id")
        .agg(F.count("*").alias("product_views")),
        orders.groupBy("user_id").agg(F.count("*").alias("total_orders")),
    )
    users = distinct_users(signups.filter(F.col("user_id").isNotNull()))
    for count_df in count_dfs:
        users = users.join(count_df, "user_id", "left")
    return users.fillna(0)


def _standardize_features(users: DataFrame) -> list[Column]:
    """Log-transform the counts and scale them to zero mean and unit variance. Constant features become 0."""
    log_cols = [F.log1p(name) for name in _FEATURE_COLUMNS]
    stats = users.agg(
        *[
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        ]
    ).first()
    return [
        (col - mean) / stddev if varies else F.lit(0.0)
        for col, (mean, stddev, varies) in zip(log_cols, stats)
    ]


def segment_users(activity: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add each user's k-means ``segment``, numbered from 0 for the least active.

    Many users have identical counts, so the model is fitted on distinct feature vectors weighted by user count.
    """
    users = pin(activity)
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))
    features = _standardize_features(users)
    distinct_counts = pin(
        users.groupBy(*_FEATURE_COLUMNS).count().sortWithinPartitions(*_FEATURE_COLUMNS)
    )
    train_df = distinct_counts.select(
        array_to_vector(F.array(*features)).alias("features"), "count"
    )
    model = KMeans(k=num_segments, weightCol="count", maxIter=50, tol=1e-3, seed=0).fit(
        train_df
    )
    distances = F.array(
        *[
            sum(
                F.pow(feature - float(value), 2)
                for feature, value in zip(features, centroid)
            )
            for centroid in sorted(model.clusterCenters(), key=sum)
        ]
    )
    return users.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signed-up user's activity counts and assignment to one of five segments."""
    tables = read_tables(
        spark,
        data_dir,
        "signup_events",
        "login_events",
        "session_events",
        "shop_orders",
    )
    return segment_users(aggregate_user_activity(*tables))
