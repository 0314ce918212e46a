"""Sigma clipping: iteratively remove prices far from the daily mean until no outliers remain.

The retained prices for a symbol and day always form an interval, so each iteration only computes
tighter bounds. The ticks are labelled afterwards with a single join.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    max_by,
    percentile_approx,
    size,
    sqrt,
    struct,
)

from ticklake.functions.times import utc_date
from ticklake.sources.workspace import materialize

_SYMBOL_DAY_KEY = ["symbol", "trade_date"]


def clip_prices(
    trades: DataFrame, sigma_threshold: float = 3.5
) -> tuple[DataFrame, DataFrame]:
    """Return a summary of retained prices per symbol and day, and the outlier ticks with ``removed_in_round``."""
    trades = trades.withColumn("trade_date", utc_date("event_ts"))
    grouped_bounds = reduce(
        DataFrame.unionByName,
        _iter_clip_bounds(_build_price_histogram(trades), sigma_threshold),
    ).groupBy(*_SYMBOL_DAY_KEY)
    summary = grouped_bounds.agg(
        F.max("ticks").alias("ticks"),
        (F.max("ticks") - F.min("ticks")).alias("removed"),
        F.max("rounds").alias("rounds"),
        max_by("mean_price", "rounds").alias("mean_price"),
        F.max("low_price").alias("low_price"),
        F.min("high_price").alias("high_price"),
        collect_list(struct("low_price", "high_price")).alias("intervals"),
    )
    summary = materialize(summary)
    price = col("price")
    containing_intervals = F.filter(
        "intervals",
        lambda interval: price.between(interval.low_price, interval.high_price),
    )
    outliers = trades.join(summary, _SYMBOL_DAY_KEY).filter(
        ~price.between(col("low_price"), col("high_price"))
    )
    return summary.drop("intervals"), outliers.select(
        *trades.columns, size(containing_intervals).alias("removed_in_round")
    )


def _build_price_histogram(trades: DataFrame) -> DataFrame:
    """Count ticks per symbol, day and price, adding a near-median ``pivot`` for numerically stable sums of squares."""
    pivots = trades.groupBy(*_SYMBOL_DAY_KEY).agg(
        percentile_approx("price", 0.5, 100).alias("pivot")
    )
    return materialize(
        trades.groupBy(*_SYMBOL_DAY_KEY, "price")
        .agg(F.count("*").alias("weight"))
        .join(materialize(pivots), _SYMBOL_DAY_KEY)
    )


def _iter_clip_bounds(
    histogram: DataFrame, sigma_threshold: float
) -> Iterator[DataFrame]:
    """Yield the initial price bounds, then the bounds after each iteration for groups that still had outliers."""
    price, mean, low, high = map(
        col, ["price", "mean_price", "low_price", "high_price"]
    )
    first_moment, second_moment = (
        F.sum(F.pow(price - col("pivot"), n) * col("weight")) / F.sum("weight")
        for n in (1, 2)
    )
    remaining = histogram
    for iteration in count():
        bounds = remaining.groupBy(*_SYMBOL_DAY_KEY).agg(
            lit(iteration).alias("rounds"),
            F.sum("weight").alias("ticks"),
            (F.min("pivot") + first_moment).alias("mean_price"),
            F.min(price).alias("low_price"),
            F.max(price).alias("high_price"),
            (
                sqrt(F.abs(second_moment - first_moment * first_moment))
                * sigma_threshold
            ).alias("reach"),
        )
        bounds = materialize(bounds)
        yield bounds.drop("reach")
        unconverged = bounds.filter(
            (low < high) & (greatest(high - mean, mean - low) > col("reach"))
        )
        if unconverged.isEmpty():
            return
        is_inlier = price.between(low, high) & (F.abs(price - mean) <= col("reach"))
        remaining = (
            histogram.join(unconverged, _SYMBOL_DAY_KEY)
            .filter(is_inlier)
            .select(*histogram.columns)
        )
