"""Score how anomalous each login is relative to the user's history.

For each login feature (device, location, network and time of day), a user's baseline is the number of distinct days on
which each value was seen. Counting days rather than attempts keeps retries and attack bursts from skewing the baseline.

A value's surprisal is -ln of the fraction of those days that belong to equally rare or rarer values. The user's most
frequent value scores 0, as does every value on an account with no established pattern, such as a new user or a kiosk.
A value seen on one day in a hundred scores ln 100. A login's anomaly score is the sum of its features' surprisals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.times import to_calendar_date
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.accounts import normalize_mac_address
from tillhouse.plans.logins import with_login_fields
from tillhouse.sources.files import read_table
from tillhouse.sources.scratch import pin

LOGIN_FEATURES = ("device", "place", "network", "hours")
HOURS_PER_BUCKET = 4

_LOGIN_COLUMNS = ("event_id", "user_id", "event_time", "status")


def _network_prefix(ip_address: Column) -> Column:
    """Return the provider-level network prefix: /16 for IPv4 and /48 for IPv6."""
    ipv6_prefix = F.substring_index(
        F.substring_index(F.lower(ip_address), "::", 1), ":", 3
    )
    return F.when(
        ip_address.contains("."), F.substring_index(ip_address, ".", 2)
    ).otherwise(ipv6_prefix)


def extract_login_features(logins: DataFrame) -> DataFrame:
    """Return each login with one string column per feature, null where the value is unknown."""
    return with_login_fields(logins, "mac_address", "country", "city").select(
        *_LOGIN_COLUMNS,
        normalize_mac_address(F.col("mac_address")).alias("device"),
        F.concat("country", F.lit("/"), "city").alias("place"),
        _network_prefix(F.col("ip_address")).alias("network"),
        F.floor(F.hour("event_time") / HOURS_PER_BUCKET).cast("string").alias("hours"),
    )


def compute_surprisal(observations: DataFrame) -> DataFrame:
    """Compute the surprisal (``surprise``) for each user, feature and value.

    The window runs over a user's distinct day counts, so its size is bounded by the number of calendar days, regardless
    of feature cardinality.
    """
    day_count = F.greatest(F.count_distinct(to_calendar_date("event_time")), F.lit(1))
    valid_observations = observations.filter(
        F.col("user_id").isNotNull() & F.col("value").isNotNull()
    )
    frequencies = pin(
        valid_observations.groupBy("user_id", "trait", "value").agg(
            day_count.alias("days")
        )
    )
    window = Window.partitionBy("user_id", "trait")
    surprisals = (
        frequencies.groupBy("user_id", "trait", "days")
        .agg(F.sum("days").alias("weight"))
        .withColumn(
            "surprise",
            F.log(
                F.sum("weight").over(window)
                / F.sum("weight").over(window.orderBy("days"))
            ),
        )
    )
    return lookup_join(frequencies, surprisals, ["user_id", "trait", "days"]).select(
        "user_id", "trait", "value", "surprise"
    )


def score_logins(logins: DataFrame) -> DataFrame:
    """Return each login with its per-feature surprisals, total anomaly score and top contributing feature, if any."""
    features = pin(extract_login_features(logins))
    observations = features.unpivot(
        list(_LOGIN_COLUMNS), list(LOGIN_FEATURES), "trait", "value"
    )
    rare_values = compute_surprisal(observations).filter(F.col("surprise") > 0)
    score_columns = [f"{feature}_surprise" for feature in LOGIN_FEATURES]
    score_exprs = [
        sum_or_zero(F.when(F.col("trait") == feature, F.col("surprise")))
        for feature in LOGIN_FEATURES
    ]
    scores = (
        lookup_join(observations, rare_values, ["user_id", "trait", "value"], "inner")
        .groupBy("event_id")
        .agg(*map(Column.alias, score_exprs, score_columns))
    )
    total = sum(map(F.col, score_columns))
    max_score = F.greatest(*score_columns)
    top_feature = F.coalesce(
        *[
            F.when(F.col(column) == max_score, feature)
            for feature, column in zip(LOGIN_FEATURES, score_columns)
        ]
    )
    return (
        features.join(scores, "event_id", "left")
        .fillna(0.0, score_columns)
        .select(
            *_LOGIN_COLUMNS,
            *score_columns,
            total.alias("anomaly_score"),
            F.when(total > 0, top_feature).alias("reason"),
        )
    )


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each login against the user's usual devices, locations, networks and times of day."""
    return score_logins(read_table(spark, data_dir, "login_events"))
