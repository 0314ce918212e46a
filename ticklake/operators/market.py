"""Gold tables for order flow, execution quality and the market index. Input ticks must satisfy ``is_trade``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    nullif,
    product,
    signum,
    struct,
    try_divide,
    unix_micros,
    when,
)

from ticklake.functions import ticks
from ticklake.functions.numbers import is_positive, sum_or_zero
from ticklake.functions.ticks import TICK_ORDER
from ticklake.functions.times import MICROS_PER_SECOND, MINUTE, utc_date
from ticklake.operators.ordered import latest, lag_struct, scan
from ticklake.operators.ratings import with_rating_as_of
from ticklake.sources.workspace import materialize

INDEX_BASE = 100.0
BASIS_POINTS = 10_000

# Relative tolerance for treating a price as equal to the quote midpoint, to absorb floating-point error.
_MIDPOINT_TOLERANCE = 1e-12


def _side_by_quote() -> Column:
    """Return 1 for a trade above the quote midpoint, -1 for one below it, and null otherwise."""
    mid_diff = col("price") - ticks.midpoint()
    return when(
        ticks.has_quote() & (F.abs(mid_diff) > col("price") * _MIDPOINT_TOLERANCE),
        signum(mid_diff),
    )


def compute_order_flow(trades: DataFrame) -> DataFrame:
    """Compute daily buyer- and seller-initiated volume per symbol (Lee and Ready, 1991).

    Trades above the quote midpoint are buys and those below are sells. The rest take the sign of the day's last price
    change (tick test), or are unsigned if there is none yet. ``imbalance`` ranges from -1 (all sells) to 1 (all buys).
    """
    group_cols = ["symbol", "trade_date"]
    price = col("price")
    classified = trades.select(
        "symbol",
        utc_date("event_ts").alias("trade_date"),
        *TICK_ORDER,
        price,
        ticks.traded_volume().alias("volume"),
        _side_by_quote().alias("by_quote"),
    )
    lagged = materialize(
        scan(classified, group_cols, TICK_ORDER, before=lag_struct(price))
    )
    tick_direction = nullif(signum(price - col("before.price")), lit(0.0))
    side = coalesce("by_quote", "last_move", lit(0.0))
    volume = col("volume")
    buy_volume = sum_or_zero(when(side > 0, volume))
    sell_volume = sum_or_zero(when(side < 0, volume))
    signed = scan(lagged, group_cols, TICK_ORDER, last_move=latest(tick_direction))
    return signed.groupBy(*group_cols).agg(
        buy_volume.alias("buy_volume"),
        sell_volume.alias("sell_volume"),
        sum_or_zero(when(side == 0, volume)).alias("unsigned_volume"),
        try_divide(buy_volume - sell_volume, buy_volume + sell_volume).alias(
            "imbalance"
        ),
    )


def compute_execution_quality(
    trades: DataFrame, horizon_seconds: int = MINUTE
) -> DataFrame:
    """Compute daily trading costs per exchange as volume-weighted spreads in basis points of the mid price.

    The effective spread is twice the distance between the trade price and the mid price. The realised spread uses
    the symbol's latest mid price as of the horizon instead. Price impact is the difference between the two.
    """
    event_micros = unix_micros("event_ts")
    mid = col("mid")
    side = col("side")
    volume = col("volume")
    quoted = trades.filter(ticks.has_quote()).withColumn("mid", ticks.midpoint())
    mid_prices = quoted.select(
        "symbol",
        event_micros.alias("at"),
        lit(False).alias("asks"),
        "tick_id",
        mid.alias("later_mid"),
    )
    horizon_lookups = quoted.filter(
        col("exchange").isNotNull() & (volume > 0)
    ).withColumns(
        {
            "at": event_micros + horizon_seconds * MICROS_PER_SECOND,
            "asks": lit(True),
            "side": _side_by_quote(),
        }
    )
    timeline = mid_prices.unionByName(
        horizon_lookups.filter(side.isNotNull()), allowMissingColumns=True
    )
    forward_filled = scan(
        timeline,
        ["symbol"],
        ["at", "asks", "tick_id"],
        later_mid=latest(col("later_mid")),
    )

    def weighted_spread_bps(price_col: str, reference_col: str) -> Column:
        return (
            2
            * BASIS_POINTS
            * F.sum(volume * side * (col(price_col) - col(reference_col)) / mid)
            / F.sum(volume)
        )

    by_exchange_day = forward_filled.filter("asks").groupBy(
        "exchange", utc_date("event_ts").alias("trade_date")
    )
    return by_exchange_day.agg(
        count("*").alias("trades"),
        weighted_spread_bps("price", "mid").alias("effective_bps"),
        weighted_spread_bps("price", "later_mid").alias("realised_bps"),
        weighted_spread_bps("later_mid", "mid").alias("impact_bps"),
    )


def compute_market_index(trades: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute a daily market-cap-weighted index of all symbols, chain-linked from ``INDEX_BASE``.

    Returns are close-to-close and weighted by the market cap as of the previous close to avoid look-ahead bias.
    A symbol without a valid market cap is excluded for that day.
    """
    closes = trades.groupBy("symbol", utc_date("event_ts").alias("trade_date")).agg(
        max_by("price", struct(*TICK_ORDER)).alias("close"),
        F.max("event_ts").alias("closed_at"),
    )
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    daily_returns = closes.withColumns(
        {
            "growth": col("close") / lag("close").over(symbol_window),
            "since": lag("closed_at").over(symbol_window),
        }
    )
    weight = col("market_cap_billions")
    constituents = with_rating_as_of(daily_returns, ratings, col("since")).filter(
        is_positive(weight)
    )
    daily_index = constituents.groupBy("trade_date").agg(
        count("*").alias("members"),
        F.sum(weight).alias("market_cap_billions"),
        (F.sum(weight * col("growth")) / F.sum(weight)).alias("growth"),
    )
    return daily_index.withColumn(
        "level", INDEX_BASE * product("growth").over(Window.orderBy("trade_date"))
    )
