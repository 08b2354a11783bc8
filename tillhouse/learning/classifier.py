"""Logistic regression shared by the risk and propensity models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.sources.scratch import pin

L2_PENALTY = 1.0
"""L2 regularization strength. It keeps rare features from dominating a score and weakens as the training set grows."""


def fit_logistic_regression(
    train_df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression and return the predicted probability of ``label`` as an expression over ``features``.

    Identical examples are first aggregated into one weighted row. Iteratively reweighted least squares converges in a
    few passes, where gradient methods need dozens. If either class is absent, return the Laplace-smoothed base rate.
    """
    feature_values = [
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features
    ]
    grouped_df = pin(
        train_df.groupBy(
            F.array(*feature_values).alias("features"),
            label.cast("double").alias("label"),
        ).count()
    )
    total, positives = grouped_df.agg(
        sum_or_zero("count"), sum_or_zero(F.col("count") * F.col("label"))
    ).first()
    if not 0 < positives < total:
        return F.lit((positives + 1) / (total + 2))
    # Spark initializes heavily weighted rows at a probability near 0 or 1, which can make the fit diverge. Normalizing
    # the weights to sum to 1 gives the same model with initial probabilities near 0.5.
    weighted_df = grouped_df.withColumns(
        {"features": array_to_vector("features"), "share": F.col("count") / total}
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="share", regParam=L2_PENALTY / total, tol=1e-4
    )
    model = regression.fit(weighted_df)
    log_odds = sum(
        (
            float(coef) * value
            for coef, value in zip(model.coefficients, feature_values)
        ),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-log_odds))
