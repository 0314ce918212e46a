"""Expressions over the standard columns of a typed tick."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from ticklake.functions.numbers import is_positive
from ticklake.functions.rules import passes_filter

QUOTE_DECIMALS = 4

# Sort key for a symbol's ticks. Event times often tie, so the id is the tiebreaker.
TICK_ORDER = ("event_ts", "tick_id")


def spread() -> Column:
    """Return ask minus bid, rounded half up. The spread is negative for a crossed quote."""
    return F.round(col("ask") - col("bid"), QUOTE_DECIMALS)


def midpoint() -> Column:
    """Return the unrounded mean of bid and ask."""
    return (col("bid") + col("ask")) / 2


def mid_price() -> Column:
    """Return the mean of bid and ask, rounded half up."""
    return F.round(midpoint(), QUOTE_DECIMALS)


def is_trade() -> Column:
    """Check that a tick passes the silver filter and has an event timestamp."""
    return passes_filter() & col("event_ts").isNotNull()


def has_quote() -> Column:
    """Check that both bid and ask are finite and positive."""
    return is_positive(col("bid")) & is_positive(col("ask"))


def is_quote() -> Column:
    """Check that a tick has a symbol, an event timestamp and a valid quote, regardless of its trade price."""
    return col("symbol").isNotNull() & col("event_ts").isNotNull() & has_quote()


def traded_volume() -> Column:
    """Return the volume if positive, otherwise 0, so that cancellations and missing values have zero weight."""
    return greatest("volume", lit(0))


def turnover() -> Column:
    """Return price multiplied by traded volume."""
    return col("price") * traded_volume()
