"""Numeric parsing, and arithmetic helpers for scores and trends."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, rint, try_divide, when

# An absolute percentage change above this threshold counts as a trend.
TREND_THRESHOLD_PCT = 10


def finite_decimal(text: Column) -> Column:
    """Parse a finite double with optional sign and exponent; null for 'NaN', '1e999', '5d', etc."""
    is_decimal = text.rlike(r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z")
    number = when(is_decimal, text.try_cast("double"))
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def whole_number(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer, or null if invalid."""
    return when(text.rlike(r"^[+-]?\d++\z"), text.try_cast("long"))


def round_one_decimal(value: Column) -> Column:
    """Round `value` to one decimal place using half-even rounding."""
    # Adding 0.0 normalises negative zero.
    return rint(value * 10) / 10 + 0.0


def percent_change(current: Column, prior: Column) -> Column:
    """Return the percentage change from `prior` to one decimal place, or null if `prior` is 0."""
    return round_one_decimal(try_divide(current - prior, prior) * 100)


def trend_label(change_pct: Column) -> Column:
    """Classify a percentage change as INCREASING, DECREASING or STABLE. Null maps to STABLE."""
    return (
        when(change_pct > TREND_THRESHOLD_PCT, "INCREASING")
        .when(change_pct < -TREND_THRESHOLD_PCT, "DECREASING")
        .otherwise("STABLE")
    )


def deterministic_sum(fraction: Column) -> Column:
    """Sum values between -1 and 1 as decimals so the result is independent of row order."""
    return F.sum(fraction.cast("decimal(26,24)"))
