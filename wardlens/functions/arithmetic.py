"""Arithmetic for measures. Ratios are rounded once from their exact value, with ties rounded away from zero.

Rounding a double, or a decimal quotient that Spark has already rounded to six places, can be off
by a cent. These functions use integer division instead and convert to double as the last step.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, floor, lit, log1p, sqrt, when

Operand = Column | str | int


def to_decimal(value: Operand) -> Column:
    """Cast a count to a decimal wide enough to be multiplied by another count without overflow."""
    return _to_column(value).cast("decimal(20,0)")


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Divide integers or decimals, truncating toward zero. Return null for a zero or null denominator."""
    return call_function("div", numerator, when(denominator != 0, denominator))


def ratio(
    numerator: Operand, denominator: Operand, places: int = 2, times: int = 1
) -> Column:
    """Return `times * numerator / denominator` rounded to `places` decimals, or null for a zero or null denominator."""
    scale = 10 ** (places + 1)
    scaled = _to_column(numerator) * lit(times * scale).cast("bigint")
    return _round_last_digit(integer_divide(scaled, _to_column(denominator)), scale)


def percent(part: Operand, total: Operand) -> Column:
    """Return `part` as a percentage of `total`, rounded to two decimal places."""
    return ratio(part, total, times=100)


def growth_percent(current: Operand, base: Operand) -> Column:
    """Return the percentage change from `base` to `current`, rounded to two decimal places."""
    return percent(_to_column(current) - _to_column(base), base)


def sqrt_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the square root of a ratio of non-negative integers, rounded to two decimal places."""
    scale = 1000
    return _round_last_digit(
        floor(sqrt(integer_divide(numerator * scale**2, denominator))), scale
    )


def log_count(col_name: str) -> Column:
    """Apply ln(1 + value) to a long-tailed count or amount, clipping negatives to zero and preserving nulls."""
    return log1p(when(col(col_name) < 0, 0).otherwise(col(col_name)))


def weighted_mean(value: Column, weight_col: str) -> Column:
    """Aggregate the non-null values into an unrounded mean, using `weight_col` as the frequency weight."""
    return F.sum(value * col(weight_col)) / F.sum(
        when(value.isNotNull(), col(weight_col))
    )


def _to_column(value: Operand) -> Column:
    return col(value) if isinstance(value, str) else lit(value)


def _round_last_digit(truncated: Column, scale: int) -> Column:
    # Half-up rounding depends only on the first dropped digit.
    return F.round(truncated, -1) / scale
