"""Exact money arithmetic. Amounts are always decimals and use half-up rounding (ties away from zero)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
"""The data type of a stored amount."""

MONEY_TOTAL = "decimal(38,2)"
"""The data type of a sum over any number of amounts."""

TAX_RATE = Decimal("0.08")

NUMBER_PATTERN = (
    r"\A\s*+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE]([+-]?[0-9]++))?\s*+\z"
)
"""Matches a numeric string, capturing its mantissa and exponent."""

_MAX_DECIMAL_DIGITS = 38


def parse_decimal(text: Column, data_type: str = MONEY) -> Column:
    """Parse ``text`` as a decimal, returning null if it is non-numeric or overflows ``data_type``.

    Even ``try_cast`` fails, or takes hours, on an exponent in the millions. Values with an exponent too extreme for
    the mantissa to offset therefore skip the cast: they either overflow or evaluate to 0.
    """
    mantissa, exponent = (
        F.regexp_extract(text, NUMBER_PATTERN, group) for group in (1, 2)
    )
    is_exponent_in_range = (
        F.abs(exponent.try_cast("double")) <= F.length(text) + _MAX_DECIMAL_DIGITS
    )
    is_zero = exponent.startswith("-") | mantissa.rlike(r"\A[0.]+\z")
    sanitized_text = F.when(is_exponent_in_range, text).when(is_zero, "0")
    return (
        F.when(text.contains("e") | text.contains("E"), sanitized_text)
        .otherwise(text)
        .try_cast(data_type)
    )


def round_to_cents(amount: Column) -> Column:
    """Round ``amount`` to two decimal places."""
    return F.round(amount, 2)


def as_money(amount: Column) -> Column:
    """Cast ``amount`` to ``MONEY``, returning null on overflow. Use ``parse_decimal`` for unvalidated strings."""
    return amount.try_cast(MONEY)


def calculate_tax(amount: Column, rate: Decimal = TAX_RATE) -> Column:
    """Return the sales tax on ``amount``, rounded to cents."""
    return round_to_cents(amount * F.lit(rate))


def money_or_zero(amount: Column | str) -> Column:
    """Cast ``amount`` to ``MONEY_TOTAL``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def money_sum(amount: Column | str) -> Column:
    """Return the sum of the non-null amounts, or 0 if there are none."""
    return money_or_zero(F.sum(amount))
