"""Exact integer arithmetic and the handling of NaN and infinite readings."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, isnan, lit, nanvl, pmod, signum, when

MAX_DOUBLE = sys.float_info.max


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide an integer by a positive divisor without casting to double."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite, preserving nulls. Spark orders NaN above infinity."""
    return F.abs(value) <= MAX_DOUBLE


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that it never satisfies a comparison."""
    return when(~isnan(value), value)


def replace_non_finite(value: Column) -> Column:
    """Make a value JSON-safe by replacing NaN with 0 and +/-infinity with +/-``MAX_DOUBLE``."""
    return when(is_finite(value), value).otherwise(
        nanvl(signum(value), lit(0.0)) * MAX_DOUBLE
    )
