"""Numeric guards, deterministic random numbers and number formatting for report tables."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    cos,
    format_string,
    greatest,
    lit,
    log,
    rint,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from trialframe.functions import ColumnOrName, as_column


def is_finite(col: ColumnOrName) -> Column:
    """Return a predicate that excludes null, NaN and infinite values. Spark orders NaN above infinity."""
    col = as_column(col)
    return (col > -math.inf) & (col < math.inf)


def clamp(col: ColumnOrName, low: float, high: float) -> Column:
    """Clamp values to ``[low, high]``, preserving nulls."""
    col = as_column(col)
    return when(col < low, low).when(col > high, high).otherwise(col)


def snap_to_zero(col: ColumnOrName) -> Column:
    """Zero out values below 1e-9 in magnitude to remove floating-point error that varies with row order."""
    col = as_column(col)
    return when(F.abs(col) < 1e-9, 0.0).otherwise(col)


def uniform_draw(seed: int, *keys: ColumnOrName) -> Column:
    """Hash the seed and keys to a uniform sample in (0, 1) that is stable across retries and repartitioning."""
    return (shiftrightunsigned(xxhash64(lit(seed), *keys), 12) + 0.5) / float(2**52)


def normal_draw(seed: int, *keys: ColumnOrName) -> Column:
    """Return a standard normal sample that depends only on the seed and keys (Box-Muller transform)."""
    radius = sqrt(-2 * log(uniform_draw(seed, lit("radius"), *keys)))
    return radius * cos(math.tau * uniform_draw(seed, lit("angle"), *keys))


def format_percent(fraction: ColumnOrName) -> Column:
    """Format a fraction as an integer percentage, like ``12%``, rounding half to even."""
    return concat(rint(as_column(fraction) * 100).cast("long").cast("string"), lit("%"))


def format_count_with_percent(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Format a count and percentage, like ``12 (4.5%)``, using integer arithmetic for exact half-even rounding."""
    count = coalesce(as_column(count), lit(0)).cast("long")
    total = greatest(as_column(total), lit(1))
    quotient = integer_divide(count * 1000, total)
    twice_remainder = count * 1000 % total * 2
    tenths = quotient + (twice_remainder + quotient % 2 > total).cast("long")
    return format_string("%d (%d.%d%%)", count, integer_divide(tenths, 10), tenths % 10)


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the integer quotient of two non-negative integers, without losing precision on large values."""
    return call_function("div", as_column(dividend), lit(divisor))
