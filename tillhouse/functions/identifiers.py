"""Format validation for the shop's identifiers."""

from pyspark.sql import Column

# Regex patterns for valid user, order and product IDs.
USER_ID_PATTERN = "[0-9]{12}"
ORDER_ID_PATTERN = "ORDER_[0-9A-F]{12}"
PRODUCT_ID_PATTERN = "PROD_[0-9]{4,}"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches ``pattern``. A trailing newline fails the match."""
    return text.rlike(rf"\A(?:{pattern})\z")
