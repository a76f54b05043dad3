"""Exact arithmetic for means, so that results do not depend on row order or partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    rint,
    when,
)

MILLION = 1_000_000
TEN_THOUSAND = 10_000


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Divide and truncate toward zero; null if the denominator is 0."""
    return when(denominator != 0, call_function("div", numerator, denominator))


def ratio_to_ten_thousandths(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two integers in whole ten-thousandths, rounding half away from zero."""
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    return integer_divide(
        numerator.cast("decimal(30,0)") * (2 * TEN_THOUSAND) + rounding_offset,
        denominator * 2,
    )


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Round the exact ratio of two integers to four decimal places."""
    return ratio_to_ten_thousandths(numerator, denominator) / TEN_THOUSAND


def to_millionths(score: Column) -> Column:
    """Round a score to integer millionths, which can be summed without floating-point error."""
    return rint(score * MILLION).cast("bigint")


def rounded_mean_score(column: str) -> Column:
    """Aggregate a column of sentiment scores to its mean, rounded to four decimal places."""
    return rounded_ratio(F.sum(to_millionths(col(column))), count(column) * MILLION)


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a non-null value to the given bounds."""
    return greatest(least(value, lit(upper_bound)), lit(lower_bound))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))
