"""Forecast each symbol's tick count for every half-hour slot of a day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    try_divide,
    when,
    zeroifnull,
)

from ticklake.functions.numbers import sum_or_zero
from ticklake.functions.times import DAY, MINUTE, period_number
from ticklake.sources.workspace import materialize

SLOT_SECONDS = 30 * MINUTE
SLOTS = DAY // SLOT_SECONDS


def forecast_last_day(history: DataFrame) -> DataFrame:
    """Forecast the last day from the preceding days, alongside the ``actual`` count and a naive ``baseline``.

    The baseline, a symbol's mean count in that slot, is noisy because ticks arrive in bursts. The forecast shrinks
    it towards the symbol's mean daily total times the market-wide intraday profile. As in the James-Stein estimator,
    a symbol retains the fraction of its deviation from that profile that day-to-day noise does not explain.
    """
    slot = pmod(period_number("event_ts", SLOT_SECONDS), lit(SLOTS)).alias("slot")
    valid_df = history.dropna(subset=["symbol", "event_ts"])
    counts_df = materialize(
        valid_df.groupBy(
            "symbol", period_number("event_ts", DAY).alias("day"), slot
        ).count()
    )
    test_day, train_days = counts_df.agg(
        zeroifnull(F.max("day")), count_distinct("day") - 1
    ).first()

    train_count = when(col("day") < test_day, col("count"))
    symbols_df = counts_df.filter(train_count.isNotNull()).select("symbol").distinct()
    grid_df = symbols_df.withColumn("slot", explode(sequence(lit(0), lit(SLOTS - 1))))
    symbol_slots = grid_df.join(counts_df, ["symbol", "slot"], "left").groupBy(
        "symbol", "slot"
    )
    symbol_slots = symbol_slots.agg(
        sum_or_zero(when(col("day") == test_day, col("count"))).alias("actual"),
        try_divide(sum_or_zero(train_count), lit(train_days)).alias("baseline"),
        try_divide(sum_or_zero(F.pow(train_count, 2)), lit(train_days)).alias(
            "mean_square"
        ),
    )

    slot_totals_df = counts_df.groupBy("slot").agg(F.sum(train_count).alias("market"))
    symbol_window = Window.partitionBy("symbol")
    baseline = col("baseline")
    market_count = zeroifnull("market")
    expected = (
        F.sum(baseline).over(symbol_window)
        * market_count
        / F.sum(market_count).over(symbol_window)
    )
    expected_df = symbol_slots.join(
        broadcast(slot_totals_df), "slot", "left"
    ).withColumn("expected", expected)

    deviation = baseline - col("expected")
    noise_variance = try_divide(
        F.sum(col("mean_square") - baseline * baseline).over(symbol_window),
        lit(train_days - 1),
    )
    noise_ratio = try_divide(
        noise_variance, F.sum(deviation * deviation).over(symbol_window)
    )
    shrinkage = least(greatest(noise_ratio, lit(0.0)), lit(1.0))
    return expected_df.select(
        "symbol",
        timestamp_seconds(
            col("slot").cast("long") * SLOT_SECONDS + test_day * DAY
        ).alias("slot_start"),
        "actual",
        baseline,
        (baseline * (1 - shrinkage) + col("expected") * shrinkage).alias("forecast"),
    )
