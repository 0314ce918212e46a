"""Predicates, sums and ratios for numeric columns that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, greatest, lit


def is_finite(value: Column) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, so the bounds also exclude NaN."""
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column) -> Column:
    """Check that a value is finite and positive, using comparisons that allow Parquet predicate pushdown."""
    return (value > 0) & (value < math.inf)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def rounded_percent(count: Column, total: Column) -> Column:
    """Return 100 * count / total for two counts, rounded half to even to one decimal, or 0 if ``total`` is 0.

    Integer arithmetic detects ties exactly: 7 of 2,000 is 0.35%, which a double cannot represent.
    """
    divisor = greatest(total, lit(1))
    tenths = call_function("div", count * 1000, divisor)
    twice_remainder = (count * 1000 - tenths * divisor) * 2
    round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (tenths % 2 == 1)
    )
    return (tenths + round_up.cast("long")) / 10.0
