"""Predict user churn, defined as not logging in during the next four weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import defaults
from tillhouse.functions.aggregates import any_true
from tillhouse.learning.classifier import fit_logistic_regression
from tillhouse.plans.logins import active_days
from tillhouse.sources.files import read_table

HORIZON_DAYS = 28

_LOOKBACK_WINDOW_DAYS = (7, 14, 28)


def build_churn_features(daily_activity: DataFrame, cutoff: date) -> DataFrame:
    """Return pre-cutoff activity features and the churn label over the horizon for each user active before ``cutoff``."""
    age_days = F.datediff(F.lit(cutoff), "day")
    pre_cutoff_age = F.when(age_days > 0, age_days)
    return (
        daily_activity.groupBy("user_id")
        .agg(
            F.min(pre_cutoff_age).alias("days_absent"),
            F.max(pre_cutoff_age).alias("days_known"),
            F.count(pre_cutoff_age).alias("days_active"),
            *[
                F.count_if(pre_cutoff_age <= lookback).alias(f"active_in_{lookback}")
                for lookback in _LOOKBACK_WINDOW_DAYS
            ],
            (~any_true(age_days.between(1 - HORIZON_DAYS, 0))).alias("churned"),
        )
        .filter(F.col("days_active") > 0)
    )


def _feature_columns() -> list[Column]:
    """Return the log-scaled features. The most predictive is expected missed visits: visit rate times days inactive."""
    visit_rate = F.col("days_active") / (F.col("days_known") - F.col("days_absent") + 7)
    count_columns = [
        "days_absent",
        "days_known",
        "days_active",
        *[f"active_in_{lookback}" for lookback in _LOOKBACK_WINDOW_DAYS],
    ]
    return [F.log1p(visit_rate * F.col("days_absent")), *map(F.log1p, count_columns)]


def score_users(logins: DataFrame, cutoff: date) -> DataFrame:
    """Predict the churn probability over the four weeks from ``cutoff`` for each user who logged in before it.

    The model is trained on a cutoff one horizon earlier, so all training labels are known by ``cutoff``.
    """
    daily_activity = active_days(logins)
    train_df = build_churn_features(
        daily_activity, cutoff - timedelta(days=HORIZON_DAYS)
    )
    score = fit_logistic_regression(train_df, F.col("churned"), _feature_columns())
    return build_churn_features(daily_activity, cutoff).select(
        "user_id", "churned", score.alias("score")
    )


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's churn probability and actual outcome for the four-week holdout period."""
    return score_users(
        read_table(spark, data_dir, "login_events"), defaults.HOLDOUT_START
    )
