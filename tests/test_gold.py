"""Tests for gold operators with no SQL equivalent, and for code paths normally reached only by large inputs."""

import random
from collections import defaultdict
from statistics import fmean, pstdev

from pyspark.sql.functions import col, when

from tests.builders import make_dataframe, make_tick
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    to_records,
    run_sql,
    to_sorted_tuples,
)
from ticklake.functions.ticks import is_trade
from ticklake.operators import averages, comovement, market, outliers, quotes
from ticklake.operators.components import connected_components
from ticklake.plans.equivalent_sql import with_shared_views
from ticklake.plans.gold import jobs
from ticklake.session import temporary_settings
from ticklake.sources.datasets import read_dataset


def load_sorted_trades(data_dir):
    trades = to_records(run_sql(with_shared_views("SELECT * FROM trades"), data_dir))
    return sorted(trades, key=lambda trade: (trade["event_ts"], trade["tick_id"]))


def test_exponential_average_matches_recursive_formula(spark, data_dir):
    ema_by_symbol, expected = {}, []
    for trade in load_sorted_trades(data_dir):
        symbol, price = trade["symbol"], trade["price"]
        ema_by_symbol[symbol] = 2 / 21 * price + 19 / 21 * ema_by_symbol.get(
            symbol, price
        )
        expected.append(
            (trade["tick_id"], symbol, trade["event_ts"], price, ema_by_symbol[symbol])
        )
    assert_rows_equal(jobs.gold_exponential_average(spark, data_dir), expected)


def test_moving_averages_keep_precision_after_extreme_price(spark, tiny_slices):
    ticks = [make_tick(0, 0, price=1e17)] + [
        make_tick(n, 290 + 10 * n, price=0.01) for n in range(1, 9)
    ]
    averages_df = averages.compute_moving_averages(
        make_dataframe(spark, "tick_history", ticks), last_ticks=2, seconds=300
    )
    after_outlier_df = averages_df.filter("tick_id >= 2").select(
        "tick_id", "tick_mean", "time_ticks", "time_mean"
    )
    assert_rows_equal(after_outlier_df, [(n, 0.01, n, 0.01) for n in range(2, 9)])


def reference_clipping(data_dir):
    prices_by_symbol_day = defaultdict(dict)
    summaries = []
    removed = []
    for trade in load_sorted_trades(data_dir):
        prices_by_symbol_day[trade["symbol"], trade["trade_date"]][trade["tick_id"]] = (
            trade["price"]
        )
    for key, prices in prices_by_symbol_day.items():
        tick_count, passes = len(prices), 0
        while True:
            mean, stddev = fmean(prices.values()), pstdev(prices.values())
            outlier_ids = [
                tick_id
                for tick_id, price in prices.items()
                if abs(price - mean) > 3.5 * stddev > 0
            ]
            if not outlier_ids:
                break
            passes += 1
            removed += [
                (tick_id, prices.pop(tick_id), passes) for tick_id in outlier_ids
            ]
        summaries.append(
            (
                *key,
                tick_count,
                tick_count - len(prices),
                passes,
                mean,
                min(prices.values()),
                max(prices.values()),
            )
        )
    return summaries, removed


def test_sigma_clipping_matches_python_reference(spark, data_dir, tmp_path):
    summaries, removed = reference_clipping(data_dir)
    assert_rows_equal(jobs.clip_bad_prices(spark, data_dir, str(tmp_path)), summaries)
    quarantine_df = spark.read.schema(
        "tick_id bigint, price double, removed_in_round int"
    ).parquet(str(tmp_path))
    assert_rows_equal(
        quarantine_df.select("tick_id", "price", "removed_in_round"), removed
    )


def test_sigma_clipping_keeps_precision_after_removing_extreme_prices(spark):
    prices = [10.0, 10.01] * 100 + [10.1, 1e17, 1e17, 3e17]
    trades_df = make_dataframe(
        spark,
        "tick_history",
        [make_tick(n, price=price) for n, price in enumerate(prices)],
    )
    summary_df, removed_df = outliers.clip_prices(trades_df)
    assert_rows_equal(
        summary_df.drop("symbol", "trade_date"), [(204, 4, 2, 10.005, 10.0, 10.01)]
    )
    assert to_sorted_tuples(removed_df, "tick_id", "removed_in_round") == [
        (200, 2),
        (201, 1),
        (202, 1),
        (203, 1),
    ]


def test_best_quotes_when_exchange_count_exceeds_max_lanes(spark, odd_dir):
    best_quotes_df = quotes.compute_best_quotes(
        read_dataset(spark, odd_dir, "tick_history"), max_lanes=2
    )
    assert_matches_sql(best_quotes_df, jobs.gold_best_quote, odd_dir)


def test_correlations_when_symbols_and_windows_span_multiple_tiles(spark, sample_dir):
    returns_df = comovement.compute_window_returns(
        read_dataset(spark, sample_dir, "tick_history")
    )
    correlations_df = comovement.compute_return_correlations(
        returns_df, symbols_per_block=64, windows_per_tile=100
    )
    assert_matches_sql(correlations_df, jobs.gold_return_correlation, sample_dir)


def test_correlation_is_null_for_constant_returns(spark):
    rows = [
        (symbol, n, value)
        for n in range(7)
        for symbol, value in [("A", 0.1), ("B", n / 9), ("C", -n / 3)]
    ]
    returns_df = spark.createDataFrame(
        rows, "symbol string, window bigint, log_return double"
    )
    expected = [("A", "B", 7, None), ("A", "C", 7, None), ("B", "C", 7, -1.0)]
    assert_rows_equal(comovement.compute_return_correlations(returns_df), expected)
    assert_rows_equal(
        comovement.compute_return_correlations(returns_df, windows_per_tile=3), expected
    )


def test_connected_components_merges_long_chains_across_partitions(spark):
    nodes = random.Random(5).sample(range(150), 150)
    chains = [nodes[:120], nodes[120:148], nodes[148:]]
    edges_df = spark.createDataFrame(
        [edge for chain in chains for edge in zip(chain, chain[1:])],
        "a bigint, b bigint",
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        components_df = connected_components(edges_df)
    assert_rows_equal(
        components_df,
        [
            (node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )


def test_trades_are_signed_by_quote_rule_with_tick_rule_fallback(spark, tiny_slices):
    at_mid = make_tick(1, volume=1)
    above_mid = make_tick(2, price=42.52, volume=10)
    downtick_without_quote = make_tick(3, bid=None, volume=100)
    zero_tick = make_tick(4, volume=1_000)
    order_flow_df = market.compute_order_flow(
        make_dataframe(
            spark,
            "tick_history",
            [at_mid, above_mid, downtick_without_quote, zero_tick],
        )
    )
    assert to_sorted_tuples(
        order_flow_df, "unsigned_volume", "buy_volume", "sell_volume"
    ) == [(1, 10, 1_100)]


def test_market_index_is_invariant_to_scaling_one_symbol(spark, odd_dir):
    trades_df = read_dataset(spark, odd_dir, "tick_history").filter(is_trade())
    scaled_df = trades_df.withColumn(
        "price", col("price") * when(col("symbol") == "HOT", 8).otherwise(1)
    )
    index_df = market.compute_market_index(
        scaled_df, read_dataset(spark, odd_dir, "symbol_ratings")
    )
    assert_matches_sql(index_df, jobs.gold_market_index, odd_dir)
