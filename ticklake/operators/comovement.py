"""Compute pairwise return correlations and group correlated symbols."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    max_by,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ticklake.functions import ticks
from ticklake.functions.times import MINUTE, period_number
from ticklake.operators.components import connected_components
from ticklake.sources.workspace import materialize

SYMBOLS_PER_BLOCK = 256
WINDOWS_PER_TILE = 4_096

# Statistics over a pair's shared windows: means (a, b) and centred sums of squares and products (aa, bb, ab).
_MOMENTS_SCHEMA = "symbol_a string, symbol_b string, windows bigint, a double, b double, aa double, bb double, ab double"


def compute_window_returns(
    history: DataFrame, window_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Compute the log return of the closing mid price per symbol and window; null in a symbol's first window."""
    windows = history.where(ticks.is_quote()).groupBy(
        "symbol", period_number("event_ts", window_seconds).alias("window")
    )
    closes = windows.agg(
        max_by(ticks.midpoint(), struct(*ticks.TICK_ORDER)).alias("close")
    )
    previous_close = lag("close").over(Window.partitionBy("symbol").orderBy("window"))
    return materialize(
        closes.select(
            "symbol", "window", log(col("close") / previous_close).alias("log_return")
        )
    )


def compute_return_correlations(
    returns: DataFrame,
    min_windows: int = 5,
    min_correlation: float | None = None,
    symbols_per_block: int = SYMBOLS_PER_BLOCK,
    windows_per_tile: int = WINDOWS_PER_TILE,
) -> DataFrame:
    """Compute the Pearson correlation of symbol pairs with returns in at least ``min_windows`` shared windows.

    A self-join on the window would produce a row per pair *and* window. Instead, symbols are hashed into blocks and
    time is bucketed into periods. Each tile (two blocks, one period) yields partial moments that Spark merges.
    """
    returns = returns.dropna().withColumn(
        "period", floor(col("window") / windows_per_tile)
    )
    num_symbols, num_periods = returns.agg(
        count_distinct("symbol"), count_distinct("period")
    ).first()
    num_blocks = max(1, math.ceil(num_symbols / symbols_per_block))
    replicated = returns.withColumns(
        {
            "block": pmod(xxhash64("symbol"), lit(num_blocks)),
            "partner": explode(sequence(lit(0), lit(num_blocks - 1))),
        }
    )
    tiles = replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    # Tiles are small but compute-heavy, so set the partition count explicitly instead of deriving it from data size.
    num_partitions = min(
        num_blocks * num_blocks * max(num_periods, 1),
        returns.sparkSession.sparkContext.defaultParallelism * 4,
    )
    tile_keys = ["low", "high", "period"]
    moments = (
        tiles.repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .applyInPandas(_compute_tile_moments, _MOMENTS_SCHEMA)
    )

    denominator = sqrt(_merge_comoments("a", "a") * _merge_comoments("b", "b"))
    correlation = when(
        denominator > 0,
        greatest(lit(-1.0), least(_merge_comoments("a", "b") / denominator, lit(1.0))),
    )
    pairs = moments.groupBy("symbol_a", "symbol_b")
    pairs = pairs.agg(
        F.sum("windows").alias("windows"), correlation.alias("correlation")
    )
    meets_threshold = (
        lit(True) if min_correlation is None else col("correlation") >= min_correlation
    )
    return pairs.where((col("windows") >= min_windows) & meets_threshold)


def _merge_comoments(x: str, y: str) -> Column:
    """Merge co-moments across periods by adding the within-period and between-period terms."""
    window_count = col("windows")
    sum_x, sum_y, sum_xy = (
        F.sum(window_count * value) for value in (col(x), col(y), col(x) * col(y))
    )
    means_differ = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.sum(x + y) + when(
        means_differ, sum_xy - sum_x * sum_y / F.sum(window_count)
    ).otherwise(0.0)


def _compute_tile_moments(tile: pd.DataFrame) -> pd.DataFrame:
    pivoted = tile.pivot(
        index="symbol", columns="window", values="log_return"
    ).sort_index()
    symbol_blocks = (
        tile.drop_duplicates("symbol").set_index("symbol").loc[pivoted.index]
    )
    symbols = pivoted.index.to_numpy()
    values = pivoted.to_numpy()
    blocks = symbol_blocks["block"].to_numpy()
    partner_blocks = symbol_blocks["partner"].to_numpy()
    results = []
    for row in range(len(symbols)):
        valid_mask = ~np.isnan(values[row])
        partner_rows = (
            row + 1 + np.flatnonzero(blocks[row + 1 :] == partner_blocks[row])
        )
        partner_rows = partner_rows[
            ~np.isnan(values[partner_rows][:, valid_mask]).all(axis=1)
        ]
        moments = _compute_moments(
            values[row, valid_mask], values[partner_rows][:, valid_mask]
        )
        results.append(
            (symbols[np.full(len(partner_rows), row)], symbols[partner_rows], *moments)
        )
    return pd.DataFrame(dict(enumerate(map(np.concatenate, zip(*results)))))


def _compute_moments(
    base_series: np.ndarray, other_series: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the ``_MOMENTS_SCHEMA`` statistics between a complete series and several that may contain NaNs."""
    shared_mask = ~np.isnan(other_series)
    window_counts = shared_mask.sum(axis=1)
    first_shared_index = shared_mask.argmax(axis=1, keepdims=True)

    def demean(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Shift by the value in the first shared window so that a constant series becomes exactly zero.
        offset = np.take_along_axis(series, first_shared_index, axis=1)
        shifted = np.where(shared_mask, series - offset, 0.0)
        mean = shifted.sum(axis=1, keepdims=True) / window_counts[:, None]
        return (offset + mean)[:, 0], (shifted - mean) * shared_mask

    (mean_a, a), (mean_b, b) = demean(
        np.broadcast_to(base_series, other_series.shape)
    ), demean(other_series)
    return (
        window_counts,
        mean_a,
        mean_b,
        np.vecdot(a, a),
        np.vecdot(b, b),
        np.vecdot(a, b),
    )


def find_comoving_groups(
    returns: DataFrame, min_windows: int = 10, min_correlation: float = 0.7
) -> DataFrame:
    """Group highly correlated symbols into connected components, each identified by its minimum symbol."""
    edges = materialize(
        compute_return_correlations(returns, min_windows, min_correlation).select(
            "symbol_a", "symbol_b"
        )
    )
    endpoints = edges.select(explode(array("symbol_a", "symbol_b")).alias("symbol"))
    symbols = (
        returns.select("symbol")
        .distinct()
        .join(endpoints.groupBy("symbol").count(), "symbol", "left")
        .join(connected_components(edges).toDF("symbol", "root"), "symbol", "left")
        .select(
            "symbol",
            zeroifnull("count").alias("links"),
            coalesce("root", "symbol").alias("group_id"),
        )
    )
    group_sizes = symbols.groupBy("group_id").agg(count("*").alias("group_size"))
    return symbols.join(group_sizes, "group_id").select(
        "symbol", "links", "group_id", "group_size"
    )
