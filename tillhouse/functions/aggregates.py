"""Aggregates and ratios with the library's conventions for empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def any_true(condition: Column) -> Column:
    """Return whether ``condition`` is true for any row; never null."""
    return F.count_if(condition) > 0


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two counts as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator, denominator)
