"""Predict whether an order will be returned, using features available when it is placed."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import defaults
from tillhouse.functions.times import to_calendar_date
from tillhouse.learning.classifier import fit_logistic_regression
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.files import read_tables
from tillhouse.sources.scratch import pin

LABEL_MATURITY_PERIOD = timedelta(weeks=3)
"""Minimum age of a training order, which allows time for a return to be recorded."""

PRIOR_ORDERS = 20
"""Weight, in orders, of the prior that smooths each category's return rate toward the global rate."""


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _compute_category_risks(train_df: DataFrame) -> DataFrame:
    """Return the log-odds difference between each category's smoothed return rate and the global rate."""
    agg_exprs = F.count("*").alias("orders"), F.count_if("returned").alias("back")
    counts = pin(train_df.groupBy("product_category").agg(*agg_exprs))
    base_rate = counts.agg((F.sum("back") + 1) / (F.sum("orders") + 2)).scalar()
    rate = (F.col("back") + PRIOR_ORDERS * base_rate) / (F.col("orders") + PRIOR_ORDERS)
    return counts.select(
        "product_category",
        (_log_odds(rate) - _log_odds(base_rate)).cast("decimal(9,3)").alias("risk"),
    )


def score_orders(
    orders: DataFrame, items: DataFrame, events: DataFrame, cutoff: date
) -> DataFrame:
    """Train on orders placed before ``cutoff`` and predict the return probability of later ones.

    Features come from the order's header and line items: its size, discount and shipping, and the historical return
    rates of its categories. The rates are joined as a table, so there is no limit on the number of categories.
    """
    is_train = to_calendar_date("order_date") < cutoff
    returned = (
        events.filter(F.col("status") == "returned")
        .select("order_id", F.lit(True).alias("returned"))
        .distinct()
    )
    headers = orders.select(
        "order_id", "order_date", "total", "discount_amount", "shipping"
    )
    headers = pin(headers.join(returned, "order_id", "left").fillna(False, "returned"))

    order_categories = pin(items.groupBy("order_id", "product_category").count())
    category_risks = _compute_category_risks(
        order_categories.join(headers.filter(is_train), "order_id")
    )
    item_features = (
        lookup_join(order_categories, category_risks, "product_category")
        .groupBy("order_id")
        .agg(
            F.sum("count").alias("lines"),
            F.max("risk").alias("worst_risk"),
            F.avg("risk").alias("mean_risk"),
        )
    )
    examples = headers.join(item_features, "order_id", "left")
    features = [
        F.log1p("lines"),
        F.log1p(F.greatest("total", F.lit(0))),
        F.col("discount_amount") > 0,
        F.col("shipping") > 0,
        F.col("worst_risk"),
        F.col("mean_risk"),
    ]
    score = fit_logistic_regression(
        examples.filter(is_train), F.col("returned"), features
    )
    return examples.filter(~is_train).select(
        "order_id", "returned", score.alias("score")
    )


def return_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each holdout order's return probability and report whether a return has been logged."""
    tables = read_tables(
        spark, data_dir, "shop_orders", "order_items", "order_status_events"
    )
    return score_orders(*tables, defaults.HOLDOUT_START - LABEL_MATURITY_PERIOD)
