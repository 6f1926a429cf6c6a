"""Column expressions for ratios and sums.

Monetary values stay decimal in every sum and comparison, so results don't depend on row order.
They are cast to double only for ratios and report output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_LONG_DIVISION_BASE = 10**18


def as_column(value: Column | str) -> Column:
    """Convert a column or column name to a `Column`, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def or_zero(value: Column | str) -> Column:
    """Replace nulls in `value` with 0."""
    return F.coalesce(value, F.lit(0))


def sum_where(value: Column | str, condition: Column) -> Column:
    """Sum `value` over the rows matching `condition`; null if there are no non-null values."""
    return F.sum(F.when(condition, as_column(value)))


def sum_or_zero(value: Column | str, condition: Column | None = None) -> Column:
    """Sum `value`, optionally filtered by `condition`; 0 if there are no non-null values."""
    return or_zero(F.sum(value) if condition is None else sum_where(value, condition))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def ratio_if_positive(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio if the denominator is positive, otherwise null."""
    return F.when(as_column(denominator) > 0, safe_divide(numerator, denominator))


def growth_rate(previous: Column | str, current: Column | str) -> Column:
    """Return the relative change: null if `previous` is null or 0, otherwise -1 if `current` is null or 0."""
    return safe_divide(or_zero(current) - as_column(previous), previous)


def exact_mean(value: Column | str) -> Column:
    """Compute the mean from the exact sum. Spark's `avg` would limit a decimal mean to six decimal places."""
    return safe_divide(F.sum(value), F.count(value))


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity; exact for 64-bit values."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def cents(amount: Column | str) -> Column:
    """Convert a monetary amount to a whole number of cents."""
    return (as_column(amount) * 100).cast(_INTEGER_DECIMAL_TYPE)


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an exact sort key for the ratio of two amounts, avoiding ties caused by double rounding errors.

    The key is computed by long division and holds the integer part and 36 fractional digits.
    """
    remainder = cents(numerator)
    divisor = cents(denominator)
    digit_groups = []
    for _ in range(3):
        digit_groups.append(F.call_function("div", remainder, divisor))
        remainder = (remainder % divisor) * _LONG_DIVISION_BASE
    return F.when(divisor != 0, F.array(*digit_groups))
