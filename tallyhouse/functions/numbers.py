"""Sums and ratios with consistent types and null handling across all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(22,2)"


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of amounts, or null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_TOTAL_TYPE`, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of amounts, or 0 if there are no non-null values."""
    return money_or_zero(F.sum(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding; null if either operand is null or `denominator` is 0."""
    return F.try_divide(_to_double(numerator), _to_double(denominator))


def _to_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
