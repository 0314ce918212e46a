"""Running and moving averages per symbol. Skewed symbols are split into slices and processed in parallel."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    row_number,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.types import DoubleType

from ticklake.functions import ticks
from ticklake.functions.ticks import TICK_ORDER
from ticklake.functions.times import MICROS_PER_SECOND, MINUTE, period_number, utc_date
from ticklake.operators.ordered import (
    reverse_direction,
    scan,
    total,
    with_trailing_mean,
)
from ticklake.operators.slices import SLICE_COLUMN, RangeSlicer
from ticklake.schemas import record

_TRADE_COLUMNS = ("tick_id", "symbol", "event_ts", "price")

# Each tick emits three time-window events: entry, query and exit. At equal timestamps they sort in this order.
_ENTERS, _ASKS, _LEAVES = range(3)


def running_vwap(trades: DataFrame) -> DataFrame:
    """Compute the running VWAP per symbol and day, and the ratio of each price to it."""
    running_totals = scan(
        trades.select(
            *_TRADE_COLUMNS, "volume", utc_date("event_ts").alias("trade_date")
        ),
        ["symbol", "trade_date"],
        TICK_ORDER,
        running_volume=total(ticks.traded_volume()),
        turnover=total(ticks.turnover()),
    )
    vwap = running_totals.select(
        *_TRADE_COLUMNS,
        "running_volume",
        try_divide("turnover", "running_volume").alias("running_vwap"),
    )
    return vwap.withColumn("price_ratio", try_divide("price", "running_vwap"))


def compute_moving_averages(
    trades: DataFrame, last_ticks: int = 20, seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute ``tick_mean`` over ``last_ticks`` rows, and ``time_mean`` and ``time_ticks`` over the last ``seconds``.

    The time window includes both bounds and all ties. A sliding frame would recompute the sum for every tick,
    and subtracting running sums would lose precision. Instead, time is bucketed into blocks of the window's
    length. Each window is then a prefix of its own block plus a suffix of the previous block, so it needs
    only two running sums and no subtraction.
    """
    trades = trades.select(*_TRADE_COLUMNS)
    block = period_number("event_ts", seconds)
    block_offset = pmod(unix_micros("event_ts"), lit(seconds * MICROS_PER_SECOND))
    event_type = col("part")
    queries = with_trailing_mean(
        trades, ["symbol"], TICK_ORDER, "price", last_ticks, "tick_mean"
    )
    boundary_events = trades.withColumn("part", explode(lit([_ENTERS, _LEAVES])))
    events = queries.withColumn("part", lit(_ASKS)).unionByName(
        boundary_events, allowMissingColumns=True
    )
    running_totals = scan(
        events.withColumns(
            {
                "block": block + (event_type == _LEAVES).cast("long"),
                "phase": block_offset,
            }
        ),
        ["symbol", "block"],
        ["phase", "part", "tick_id"],
        own_sum=total(when(event_type == _ENTERS, col("price"))),
        own_ticks=total((event_type == _ENTERS).cast("long")),
        rest_sum=reverse_direction(
            total(when(event_type == _LEAVES, col("price")).otherwise(0.0))
        ),
        rest_ticks=reverse_direction(total((event_type == _LEAVES).cast("long"))),
    )
    count = col("own_ticks") + col("rest_ticks")
    mean = (col("own_sum") + col("rest_sum")) / count
    return running_totals.where(event_type == _ASKS).select(
        *_TRADE_COLUMNS, "tick_mean", count.alias("time_ticks"), mean.alias("time_mean")
    )


def compute_ema(trades: DataFrame, span: int = 20) -> DataFrame:
    """Compute each symbol's exponential moving average, ``ema``, with alpha = 2 / (span + 1).

    The EMA is seeded with the first price. Its recurrence is linear, so a slice maps its initial value to
    ``decay * before + inflow``. Composing these gives every slice's exact initial value, so slices run in parallel.
    """
    alpha = 2 / (span + 1)
    slice_keys = ["symbol", SLICE_COLUMN]
    trades_micros = trades.select(*_TRADE_COLUMNS).withColumn(
        "event_ts", unix_micros("event_ts")
    )
    sliced = RangeSlicer(trades_micros, ["symbol"], TICK_ORDER).distribute(
        trades_micros
    )
    age = (
        row_number().over(
            Window.partitionBy(*slice_keys).orderBy(*map(desc, TICK_ORDER))
        )
        - 1
    )
    with_age = sliced.withColumn("age", age)
    slice_coefficients = with_age.groupBy(*slice_keys).agg(
        max_by("price", "age").alias("first_price"),
        F.pow(1 - alpha, F.count("*")).alias("decay"),
        F.sum(alpha * F.pow(1 - alpha, "age") * col("price")).alias("inflow"),
    )

    def compute_slice_seeds(slices: pa.Table) -> pa.Table:
        slices = slices.sort_by(SLICE_COLUMN)
        averages = [slices["first_price"][0].as_py()]
        for decay, weighted_sum in zip(
            slices["decay"].to_pylist(), slices["inflow"].to_pylist()
        ):
            averages.append(decay * averages[-1] + weighted_sum)
        return slices.select(slice_keys).append_column(
            "before", pa.array(averages[:-1])
        )

    def compute_slice_ema(rows: pa.Table, seed: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "ascending") for name in TICK_ORDER])
        prices = pd.Series(
            np.concatenate([seed["before"].to_numpy(), rows["price"].to_numpy()])
        )
        return rows.append_column(
            "ema", pa.array(prices.ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:])
        )

    seeds = slice_coefficients.groupBy("symbol").applyInArrow(
        compute_slice_seeds, f"symbol string, {SLICE_COLUMN} int, before double"
    )
    slices_with_seeds = sliced.groupBy(*slice_keys).cogroup(seeds.groupBy(*slice_keys))
    smoothed = slices_with_seeds.applyInArrow(
        compute_slice_ema, record(sliced.schema, ema=DoubleType())
    )
    return smoothed.withColumn("event_ts", timestamp_micros("event_ts")).drop(
        SLICE_COLUMN
    )
