"""Decimal arithmetic for values stored as doubles.

Floating-point sums depend on row order, so rankings and rounded totals could change with the
partitioning. Values are therefore summed as decimals, and the result is cast to the nearest
double. Spark's `round` then rounds that decimal value half up.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    try_divide,
    try_sum,
    when,
)

# This type preserves every digit of a double whose magnitude is within the bounds below.
_DECIMAL_TYPE = "decimal(33,18)"
_LEAST_HELD, _FIRST_TOO_LARGE = 0.01, 1e15


def _column(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")


def split_figure(value: Column | str) -> tuple[Column, Column]:
    """Split a value into a decimal and a double residual covering overflow or lost precision."""
    value = _column(value)
    decimal = value.try_cast(_DECIMAL_TYPE)
    magnitude = F.abs(value)
    overflow = when(magnitude >= _FIRST_TOO_LARGE, value)
    return decimal, overflow.when(
        magnitude < _LEAST_HELD, value - decimal.cast("double")
    ).otherwise(0.0)


def exact_sum(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum values of any magnitude over a group or `window`, returning null if there are none."""
    decimal, residual = split_figure(value)
    sums = [try_sum(decimal), F.sum(residual), F.sum(_column(value))]
    decimal, residual, double_sum = (
        sums if window is None else [agg.over(window) for agg in sums]
    )
    return coalesce(decimal.cast("double") + residual, double_sum)


def sum_or_zero(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Return `exact_sum`, or 0 if there are no non-null values."""
    return coalesce(exact_sum(value, window), lit(0.0))


def exact_total(*terms: Column | str) -> Column:
    """Sum up to six columns row-wise, returning null if any of them is null."""
    decimal, residual = (
        sum(parts[1:], parts[0]) for parts in zip(*map(split_figure, terms))
    )
    return coalesce(decimal.cast("double") + residual, sum(map(_column, terms)))


def round_to_double_precision(value: Column) -> Column:
    """Round a product or quotient to 15 significant digits to restore ties lost to float error."""
    return format_string("%.14e", value).try_cast("double")


def ratio(
    numerator: Column | str,
    denominator: Column | str,
    digits: int | None = None,
    times: int = 1,
) -> Column:
    """Return `times * numerator / denominator`, or null if the denominator is 0.

    If `digits` is given, the result is rounded half up to that many decimal places.
    """
    quotient = try_divide(_column(numerator) * times, _column(denominator))
    return (
        quotient
        if digits is None
        else F.round(round_to_double_precision(quotient), digits)
    )


def percent(
    numerator: Column | str, denominator: Column | str, digits: int | None = None
) -> Column:
    """Return `ratio` as a percentage."""
    return ratio(numerator, denominator, digits, times=100)
