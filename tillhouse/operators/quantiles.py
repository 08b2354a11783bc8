"""Exact quantiles, computed without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import running_sum, scan_groups
from tillhouse.sources.scratch import pin


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per group that has non-null values, with one column per entry in ``quantiles``.

    Quantile ``q`` is the smallest value whose cumulative frequency is at least ``q`` (nearest-rank method). It is
    computed from a running sum over the value histogram; Spark's ``percentile`` would hold that histogram in a single
    task's memory.
    """
    histogram = pin(
        df.filter(F.col(value_col).isNotNull())
        .groupBy(F.struct(*keys).alias("group"), value_col)
        .count()
    )
    group_sizes = histogram.groupBy("group").agg(F.sum("count").alias("size"))
    cumulative_counts = scan_groups(
        histogram, ["group"], [value_col], at_or_below=running_sum(F.col("count"))
    )
    quantile_exprs = [
        F.min(
            F.when(
                F.col("at_or_below") * q.denominator >= F.col("size") * q.numerator,
                F.col(value_col),
            )
        )
        for q in quantiles.values()
    ]
    return (
        lookup_join(cumulative_counts, group_sizes, "group", "inner", probe=histogram)
        .groupBy("group")
        .agg(*[expr.alias(name) for name, expr in zip(quantiles, quantile_exprs)])
        .select("group.*", *quantiles)
    )
