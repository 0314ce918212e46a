"""Gold tables for bid-ask spreads and best quotes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from ticklake.functions import ticks
from ticklake.functions.numbers import sum_or_zero
from ticklake.functions.ticks import TICK_ORDER
from ticklake.functions.times import MINUTE, micros_between, seconds_between, utc_date
from ticklake.operators.ordered import latest, lag_struct, scan
from ticklake.sources.workspace import materialize

# Maximum number of exchanges tracked in one ordered pass, with one column per exchange.
MAX_EXCHANGE_SLOTS = 16


def _select_exchange_quotes(history: DataFrame) -> DataFrame:
    quotes = history.filter(ticks.is_quote() & col("exchange").isNotNull())
    return quotes.select("symbol", "exchange", *TICK_ORDER, "bid", "ask")


def compute_time_weighted_spread(history: DataFrame) -> DataFrame:
    """Compute the simple and time-weighted mean spread per symbol, exchange and day."""
    group_cols = ["symbol", "exchange", "trade_date"]
    quotes = _select_exchange_quotes(history).filter(col("bid") <= col("ask"))
    quotes = quotes.withColumns(
        {"trade_date": utc_date("event_ts"), "spread": ticks.spread()}
    )
    lagged = scan(
        quotes, group_cols, TICK_ORDER, replaced=lag_struct("event_ts", "spread")
    )
    duration_micros = micros_between("replaced.event_ts", "event_ts")
    return lagged.groupBy(*group_cols).agg(
        count("*").alias("quotes"),
        avg("spread").alias("mean_spread"),
        sum_or_zero(duration_micros).alias("quoted_us"),
        try_divide(
            F.sum(duration_micros * col("replaced.spread")), F.sum(duration_micros)
        ).alias("weighted_spread"),
    )


def compute_best_quotes(
    history: DataFrame,
    max_age_seconds: int = MINUTE,
    max_lanes: int = MAX_EXCHANGE_SLOTS,
) -> DataFrame:
    """Compute the symbol's best active bid and ask across all exchanges as of each quote.

    Each exchange's latest quote is forward-filled in its own slot column. If a symbol has more than
    ``max_lanes`` exchanges, they are split into buckets (the ``panel`` column) and the results are merged.
    """
    quotes = _select_exchange_quotes(history)
    symbol_window = Window.partitionBy("symbol")
    venue_cols = {
        "venue": row_number().over(symbol_window.orderBy("exchange")) - 1,
        "venues": count("*").over(symbol_window),
    }
    venues = materialize(
        quotes.select("symbol", "exchange").distinct().withColumns(venue_cols)
    )
    max_venue_count = venues.agg(F.max("venues")).first()[0] or 1
    slots = [f"lane_{i}" for i in range(min(max_venue_count, max_lanes))]

    bucket_offsets = sequence(lit(0), col("venues") - 1, lit(len(slots)))
    bucketed = quotes.join(venues, ["symbol", "exchange"]).withColumn(
        "panel", explode(bucket_offsets)
    )
    quote = struct("event_ts", "bid", "ask", "exchange")
    aggregates = {
        slot: latest(when(col("venue") == col("panel") + i, quote))
        for i, slot in enumerate(slots)
    }
    forward_filled = scan(bucketed, ["symbol", "panel"], TICK_ORDER, **aggregates)

    key_cols = ["tick_id", "symbol", "event_ts"]
    best_quotes = forward_filled.select(
        *key_cols, *_best_quote_columns([col(slot) for slot in slots], max_age_seconds)
    )
    if max_venue_count > len(slots):
        best_quotes = best_quotes.groupBy(*key_cols).agg(
            F.sum("standing").alias("standing"),
            F.min("buy").alias("buy"),
            F.min("sell").alias("sell"),
        )
    return best_quotes.select(
        *key_cols,
        col("standing").cast("int").alias("exchanges"),
        (-col("buy.rank")).alias("best_bid"),
        col("buy.exchange").alias("bid_exchange"),
        col("sell.rank").alias("best_ask"),
        col("sell.exchange").alias("ask_exchange"),
        (-col("buy.rank") > col("sell.rank")).alias("crossed"),
    )


def _best_quote_columns(slots: list[Column], max_age_seconds: int) -> list[Column]:
    """Build columns for the active quote count and best bid and ask. Bids are negated so the minimum is the best."""
    active_flags = [
        seconds_between(slot["event_ts"], "event_ts") <= max_age_seconds
        for slot in slots
    ]

    def select_best_quote(side: str, sign: int) -> Column:
        candidates = [
            struct(
                (slot[side] * sign).alias("rank"), slot["exchange"].alias("exchange")
            )
            for slot in slots
        ]
        return array_min(array(*map(when, active_flags, candidates)))

    active_count = sum(when(is_active, 1).otherwise(0) for is_active in active_flags)
    return [
        active_count.alias("standing"),
        select_best_quote("bid", -1).alias("buy"),
        select_best_quote("ask", 1).alias("sell"),
    ]
