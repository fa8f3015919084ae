"""Safe numeric conversions that return null where a plain cast would fail the job or propagate NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridemeter.functions.text import is_full_match

DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Compare against thresholds at this many decimal places, so summation order cannot change the result.
COMPARISON_DECIMALS = 9
TOLERANCE = 10.0**-COMPARISON_DECIMALS


def is_finite(number: Column | str) -> Column:
    """Check whether ``number`` is finite. NaN fails the check because Spark orders it above every other number."""
    return F.abs(number) < math.inf


def finite(number: Column) -> Column:
    """Return ``number``, or null if it is NaN or infinite."""
    return F.when(is_finite(number), number)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is malformed and infinity on overflow."""
    return F.when(is_full_match(text, DECIMAL_PATTERN), text.cast("double"))


def truncate_to_int(number: Column) -> Column:
    """Truncate ``number`` toward zero, returning null if the result overflows a 32-bit integer."""
    return F.when((number > -(2.0**31) - 1) & (number < 2.0**31), number.cast("int"))


def is_integral(number: Column) -> Column:
    """Check whether ``number`` has no fractional part."""
    return F.rint(number) == number


def exceeds(number: Column | str, threshold: float) -> Column:
    """Check whether ``number`` exceeds ``threshold`` by more than rounding error. Return false for null."""
    return F.coalesce(F.round(number, COMPARISON_DECIMALS) > threshold, F.lit(False))


def clamp(number: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null ``number`` to the inclusive range ``[low, high]``."""
    return F.least(F.greatest(number, F.lit(low)), F.lit(high))


def sum_or_zero(number: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(number), F.lit(0))
