"""Gold layer jobs. A *trade* is a tick with a symbol, an event time and a finite, positive price."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.functions.ticks import is_trade
from ticklake.functions.times import utc_date
from ticklake.operators import (
    averages,
    bars,
    comovement,
    market,
    outliers,
    quotes,
    ratings,
)
from ticklake.sources.datasets import read_dataset
from ticklake.sources.table import store
from ticklake.sources.workspace import resolve_output_folder
from ticklake.streaming.daily_vwap import DailyVwap


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "tick_history").filter(is_trade())


def gold_minute_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one-minute price bars with volume and VWAP, partitioned by date."""
    bars_df = bars.minute_bars(_read_trades(spark, data_dir)).withColumn(
        "trade_date", utc_date("minute_start")
    )
    return store(
        bars_df, resolve_output_folder(spark, output_dir, "minute-bars"), ["trade_date"]
    ).drop("trade_date")


def gold_volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price bars of about 100,000 shares each, bucketed by traded volume rather than time."""
    return bars.build_volume_bars(_read_trades(spark, data_dir))


def gold_daily_vwap_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each day's incoming trades into a daily VWAP table, so that late-arriving ticks update earlier days."""
    daily_vwap = DailyVwap(
        spark, resolve_output_folder(spark, output_dir, "daily-vwap")
    )
    daily_vwap.merge(_read_trades(spark, data_dir))
    return daily_vwap.table.read()


def gold_running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its symbol's cumulative intraday VWAP."""
    return averages.running_vwap(_read_trades(spark, data_dir))


def gold_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its symbol's 20-trade and five-minute moving average prices."""
    averages_df = averages.compute_moving_averages(
        _read_trades(spark, data_dir), last_ticks=20, seconds=300
    )
    return averages_df.withColumnsRenamed(
        {"tick_mean": "avg_20_ticks", "time_ticks": "ticks_5m", "time_mean": "avg_5m"}
    )


def gold_exponential_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its symbol's exponential moving average over a span of 20 trades."""
    return averages.compute_ema(_read_trades(spark, data_dir), span=20)


def gold_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a five-minute price series for charts, forward-filling gaps within each day."""
    return bars.forward_fill_prices(_read_trades(spark, data_dir))


def gold_time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily spread per symbol and exchange, weighted by quote duration."""
    return quotes.compute_time_weighted_spread(
        read_dataset(spark, data_dir, "tick_history")
    )


def gold_best_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best bid and ask across exchanges at every quote. Quotes are valid for up to a minute."""
    return quotes.compute_best_quotes(read_dataset(spark, data_dir, "tick_history"))


def gold_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traded volume by exchange, day and symbol, including a grand total."""
    return bars.compute_volume_rollup(_read_trades(spark, data_dir))


def gold_daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realised volatility and maximum drawdown."""
    return bars.compute_daily_risk(_read_trades(spark, data_dir))


def gold_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's top five gainers and losers by closing price."""
    return bars.find_top_movers(_read_trades(spark, data_dir))


def gold_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily buy volume, sell volume and order flow imbalance."""
    return market.compute_order_flow(_read_trades(spark, data_dir))


def gold_execution_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exchange's daily effective spread and its one-minute price impact component."""
    return market.compute_execution_quality(_read_trades(spark, data_dir))


def gold_market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily index of all symbols, weighted by point-in-time market cap."""
    return market.compute_market_index(
        _read_trades(spark, data_dir), read_dataset(spark, data_dir, "symbol_ratings")
    )


def gold_rating_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each symbol's analyst rating history as validity intervals (SCD Type 2)."""
    periods_df = ratings.build_rating_periods(
        read_dataset(spark, data_dir, "bronze_ticks")
    )
    return store(periods_df, resolve_output_folder(spark, output_dir, "rating-history"))


def gold_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate 30-minute mid-price returns for symbol pairs that share at least five windows."""
    return comovement.compute_return_correlations(
        comovement.compute_window_returns(read_dataset(spark, data_dir, "tick_history"))
    )


def comoving_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components linked by correlated price moves."""
    return comovement.find_comoving_groups(
        comovement.compute_window_returns(read_dataset(spark, data_dir, "tick_history"))
    )


def clip_bad_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine price outliers that pass the silver filter, and summarise the remaining trades per day."""
    summary_df, outliers_df = outliers.clip_prices(_read_trades(spark, data_dir))
    store(outliers_df, resolve_output_folder(spark, output_dir, "bad-prices"))
    return summary_df
