"""Gold tables that aggregate ticks by minute, window and day.

All take ``trades``, ticks that pass ``is_trade``. Tick-level running aggregates use ``scan``. All other
window functions run after aggregation, so partition size is bounded by the number of periods, not ticks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    explode,
    grouping_id,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    sequence,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from ticklake.functions import ticks
from ticklake.functions.numbers import sum_or_zero
from ticklake.functions.ticks import TICK_ORDER
from ticklake.functions.times import MINUTE, period_number, period_start, utc_date
from ticklake.operators.ordered import highest, scan, total
from ticklake.operators.ranking import top_n_per_group


def _closing_price() -> Column:
    return max_by("price", struct(*TICK_ORDER))


def _with_trade_date(trades: DataFrame) -> DataFrame:
    return trades.withColumn("trade_date", utc_date("event_ts"))


def _bar_aggregates() -> list[Column]:
    return [
        min_by("price", struct(*TICK_ORDER)).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        _closing_price().alias("close_price"),
        count("*").alias("ticks"),
        F.sum(ticks.traded_volume()).alias("volume"),
        try_divide(F.sum(ticks.turnover()), F.sum(ticks.traded_volume())).alias("vwap"),
    ]


def minute_bars(trades: DataFrame) -> DataFrame:
    """Build one-minute OHLCV bars with VWAP for each symbol."""
    return trades.groupBy(
        "symbol", period_start("event_ts", MINUTE).alias("minute_start")
    ).agg(*_bar_aggregates())


def build_volume_bars(trades: DataFrame, shares_per_bar: int = 100_000) -> DataFrame:
    """Build bars of about ``shares_per_bar`` shares per symbol and day, so high-volume periods get more bars.

    A trade is assigned entirely to the bar in which it starts, so a very large trade leaves a gap in ``bar_no``.
    """
    group_keys = ["symbol", "trade_date"]
    running_totals = scan(
        _with_trade_date(trades),
        group_keys,
        TICK_ORDER,
        so_far=total(ticks.traded_volume()),
    )
    bar_no = (
        call_function("div", col("so_far") - ticks.traded_volume(), lit(shares_per_bar))
        + 1
    )
    time_bounds = [
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("ended_at"),
    ]
    return running_totals.groupBy(*group_keys, bar_no.alias("bar_no")).agg(
        *time_bounds, *_bar_aggregates()
    )


def forward_fill_prices(trades: DataFrame, step_seconds: int = 5 * MINUTE) -> DataFrame:
    """Resample prices to fixed intervals between each day's first and last tick, forward-filling gaps."""
    grouped = _with_trade_date(trades).groupBy(
        "symbol", "trade_date", period_number("event_ts", step_seconds).alias("step")
    )
    closes = grouped.agg(
        count("*").alias("ticks"),
        _closing_price().alias("price"),
        F.max("event_ts").alias("price_at"),
    )
    next_step = lead("step").over(
        Window.partitionBy("symbol", "trade_date").orderBy("step")
    )
    fill_ranges = closes.withColumn("last_step", coalesce(next_step - 1, "step"))
    is_forward_filled = col("filled") > col("step")
    return fill_ranges.withColumn(
        "filled", explode(sequence("step", "last_step"))
    ).select(
        "symbol",
        timestamp_seconds(col("filled") * step_seconds).alias("window_start"),
        when(is_forward_filled, 0).otherwise(col("ticks")).alias("ticks"),
        "price",
        "price_at",
        is_forward_filled.alias("carried"),
    )


def compute_volume_rollup(trades: DataFrame) -> DataFrame:
    """Roll up volume by exchange, day and symbol, with a grand total and each row's share of its parent."""
    levels = ["exchange", "trade_date", "symbol"]
    leaf_groups = _with_trade_date(trades.filter(col("exchange").isNotNull())).groupBy(
        *levels
    )
    leaf_groups = leaf_groups.agg(
        count("*").alias("ticks"), F.sum("volume").alias("volume")
    )
    rollup = leaf_groups.rollup(*levels).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        F.sum("ticks").alias("ticks"),
        sum_or_zero("volume").alias("volume"),
    )
    parent_keys = [
        when(col("depth") > depth, col(name))
        for depth, name in enumerate(levels[:-1], start=1)
    ]
    parent_volume = F.sum("volume").over(Window.partitionBy("depth", *parent_keys))
    share = when(col("depth") > 0, try_divide("volume", parent_volume))
    return rollup.filter(col("ticks") > 0).select(
        "depth", *levels, "ticks", "volume", share.alias("share")
    )


def compute_daily_risk(trades: DataFrame) -> DataFrame:
    """Compute realised volatility of minute closes and maximum drawdown per symbol and day."""
    group_keys = ["symbol", "trade_date"]
    with_peak = scan(
        _with_trade_date(trades.select("symbol", *TICK_ORDER, "price")),
        group_keys,
        TICK_ORDER,
        peak=highest(col("price")),
    )
    minute_stats = with_peak.groupBy(
        *group_keys, period_number("event_ts", MINUTE).alias("minute")
    ).agg(
        _closing_price().alias("close"),
        F.max(1 - col("price") / col("peak")).alias("drawdown"),
    )
    log_return = log(
        col("close")
        / lag("close").over(Window.partitionBy(*group_keys).orderBy("minute"))
    )
    returns = minute_stats.withColumn("log_return", log_return)
    return returns.groupBy(*group_keys).agg(
        count("*").alias("closes"),
        sqrt(F.sum(F.pow("log_return", 2))).alias("volatility"),
        F.max("drawdown").alias("max_drawdown"),
    )


def find_top_movers(trades: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's top gainers and losers relative to their previous close."""
    closes = (
        _with_trade_date(trades)
        .groupBy("symbol", "trade_date")
        .agg(_closing_price().alias("close_price"))
    )
    previous_close = lag("close_price").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    ratio = col("price_ratio")
    moves = (
        closes.withColumn("previous_close", previous_close)
        .withColumn("price_ratio", col("close_price") / col("previous_close"))
        .filter(ratio != 1)
        .withColumn("side", when(ratio > 1, "gainer").otherwise("loser"))
    )
    sort_key = when(ratio > 1, -ratio).otherwise(ratio)
    ranked = top_n_per_group(
        moves, ["trade_date", "side"], [sort_key, "symbol"], top_n, rank="place"
    )
    return ranked.select(
        "trade_date", "side", "place", "symbol", "close_price", "previous_close", ratio
    )
