"""Tests that models meet simple baselines on held-out data without data leakage."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.builders import at, make_event, make_dataframe, make_message, make_tick
from tests.compare import assert_rows_equal, to_records, run_sql, to_sorted_tuples
from ticklake.functions.ticks import is_trade
from ticklake.functions.times import utc_date
from ticklake.models import anomalies, kmeans, liquidity, load_forecast, price_direction
from ticklake.plans.equivalent_sql import load_equivalent_sql, with_shared_views
from ticklake.plans.learning import jobs
from ticklake.sources.datasets import read_dataset


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def any_scale(request, data_root):
    return str(data_root / request.param)


@pytest.fixture
def history(spark, sample_dir):
    return read_dataset(spark, sample_dir, "tick_history")


def squared_error(rows, prediction_col, label_col):
    return sum((row[prediction_col] - row[label_col]) ** 2 for row in rows)


def squared_distances_to_centroids(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_kmeans_cost_is_close_to_best_of_ten_random_restarts(spark, any_scale):
    clusters_pdf = jobs.learn_symbol_clusters(spark, any_scale).toPandas()
    features = clusters_pdf[list(liquidity.FEATURES)].to_numpy()
    labels = clusters_pdf["cluster_id"].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    costs = []
    for seed in range(10):
        trial_labels = np.random.default_rng(seed).permutation(len(points)) % 4
        for _ in range(50):
            trial_labels = squared_distances_to_centroids(points, trial_labels).argmin(
                axis=1
            )
        costs.append(
            squared_distances_to_centroids(points, trial_labels).min(axis=1).sum()
        )
    distances = squared_distances_to_centroids(points, labels)
    assert (
        set(labels) == {0, 1, 2, 3}
        and (distances.argmin(axis=1) == labels).mean() >= 0.95
    )
    assert distances[np.arange(len(points)), labels].sum() <= 1.1 * min(costs)


def test_kmeans_orders_cluster_ids_by_centroid_and_ignores_constant_feature(spark):
    points_df = spark.range(600).select(
        "id", (col("id") % 3 * 10 + col("id") / 600).alias("x"), lit(1.0).alias("y")
    )
    clustered_df = kmeans.assign_clusters(points_df, ["x", "y"], k=3)
    assert to_sorted_tuples(
        clustered_df.select(col("id") % 3, "cluster_id").distinct()
    ) == [(0, 0), (1, 1), (2, 2)]


def test_spread_model_matches_numpy_least_squares(spark, data_dir):
    query = """
        SELECT exchange, trade_date = max(trade_date) OVER () AS tested,
               [1, ln(price), ln(volume), ln((ask - bid) / price)] AS terms
        FROM history
        WHERE exchange IS NOT NULL AND event_ts IS NOT NULL AND has_price AND has_quote AND volume > 0 AND ask > bid
    """
    splits_by_exchange = defaultdict(lambda: ([], []))
    expected = []
    for row in to_records(run_sql(with_shared_views(query), data_dir)):
        splits_by_exchange[row["exchange"]][row["tested"]].append(row["terms"])
    for exchange, splits in splits_by_exchange.items():
        train, test = map(np.array, splits)
        if len(train) >= 30:
            coefficients = np.linalg.lstsq(train[:, :3], train[:, 3])[0]
            rmse = (
                np.sqrt(np.mean((test[:, :3] @ coefficients - test[:, 3]) ** 2)).item()
                if len(test)
                else None
            )
            expected.append(
                (exchange, len(train), len(test), *coefficients.tolist(), rmse)
            )
    assert_rows_equal(jobs.learn_spread_model(spark, data_dir), expected)


def test_rank_deficient_regression_returns_null_coefficients(spark):
    constant_price_ticks = [
        make_tick(n, exchange="FLAT", volume=n) for n in range(1, 31)
    ]
    collinear_ticks = [
        make_tick(100 + n, exchange="TIED", price=3.0 * n, volume=n)
        for n in range(1, 31)
    ]
    ticks_df = make_dataframe(
        spark,
        "tick_history",
        [
            *constant_price_ticks,
            *collinear_ticks,
            make_tick(999, 86_400, exchange="TIED"),
        ],
    )
    assert_rows_equal(
        liquidity.fit_spread_regression(ticks_df),
        [("FLAT", 30, 0, *[None] * 4), ("TIED", 30, 1, *[None] * 4)],
    )


def test_forecast_error_is_within_tolerance_of_mean_baseline(spark, any_scale):
    rows = to_records(jobs.learn_load_forecast(spark, any_scale))
    assert all(0 <= row["forecast"] < np.inf for row in rows)
    assert squared_error(rows, "forecast", "actual") <= 1.05 * squared_error(
        rows, "baseline", "actual"
    )


def test_forecast_excludes_holdout_day_from_training(history):
    last_day_df = history.where(
        utc_date("event_ts") == history.agg(utc_date(F.max("event_ts"))).first()[0]
    )
    original_df, doubled_df = map(
        load_forecast.forecast_last_day, (history, history.union(last_day_df))
    )
    assert_rows_equal(
        doubled_df.drop("actual"), to_sorted_tuples(original_df.drop("actual"))
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_direction_model_error_is_within_tolerance_of_quote_side_baseline(
    spark, data_root, scale
):
    job = jobs.learn_price_direction
    data_dir = str(data_root / scale)
    predictions = to_records(job(spark, data_dir))
    baseline = to_records(run_sql(load_equivalent_sql(job), data_dir))
    assert all(0 <= row["probability"] <= 1 for row in predictions)
    assert squared_error(predictions, "probability", "rose") <= 1.02 * squared_error(
        baseline, "side_rate", "rose"
    )


def test_direction_model_has_no_lookahead_bias(history):
    trades_df = history.where(is_trade())
    is_after_cutoff = col("event_ts") > to_sorted_tuples(
        trades_df.agg(F.max("event_ts"))
    )[0][0] - timedelta(hours=4)
    perturbed_df = trades_df.withColumn(
        "price", when(is_after_cutoff, col("price") * 3).otherwise(col("price"))
    )
    earlier_ids_df = trades_df.where(~is_after_cutoff).select("tick_id")
    expected_df, actual_df = (
        price_direction.predict_last_day(df).join(earlier_ids_df, "tick_id")
        for df in (trades_df, perturbed_df)
    )
    assert not expected_df.isEmpty()
    assert_rows_equal(
        actual_df.drop("rose"), to_sorted_tuples(expected_df.drop("rose"))
    )


def test_flags_exactly_the_injected_anomalies(spark):
    incidents = {
        7: "flood",
        15: "silence",
        23: "rejects",
        27: "stubs",
        31: "delay",
        45: "new field",
    }
    rng, rows = random.Random(2), []
    for minute in range(60):
        for producer_index, (producer, rate) in enumerate(
            [("quiet", 3), ("steady", 8), ("troubled", 40)]
        ):
            incident = incidents.get(minute) if producer == "troubled" else None
            for _ in range(
                {"flood": 400, "silence": 0}.get(incident, rate + rng.randrange(-3, 4))
            ):
                second = minute * 60 + rng.random() * 59
                is_late = incident == "delay" or rng.random() < 0.02
                event = make_event(
                    producer_index * 1_000_000 + len(rows),
                    producer_id=producer,
                    price=(
                        -1.0
                        if rng.random() < (0.8 if incident == "rejects" else 0.05)
                        else 42.5
                    ),
                    event_timestamp=at(
                        second - (300 if is_late else rng.random())
                    ).isoformat(),
                )
                overrides = {
                    "new field": {"debug": True},
                    "stubs": {"producer_id": None, "symbol": None},
                }
                rows.append(
                    make_message(event | overrides.get(incident, {}), len(rows), second)
                )
    scored_df = anomalies.score_minutes(make_dataframe(spark, "raw_events", rows))
    expected = zip(incidents, ["rate", "rate", "reject", "reject", "delay", "shape"])
    flagged_df = scored_df.where("anomalous").select(
        "producer_id", "minute_start", "reasons"
    )
    assert_rows_equal(
        flagged_df,
        [("troubled", at(minute * 60), reason) for minute, reason in expected],
    )


def test_anomaly_scores_cover_every_message(spark, data_dir):
    scored_pdf = jobs.learn_feed_anomalies(spark, data_dir).toPandas()
    assert (
        scored_pdf["messages"].sum()
        == read_dataset(spark, data_dir, "raw_events").count()
    )
    assert np.isfinite(
        scored_pdf[[f"{signal}_score" for signal in anomalies.SIGNALS]].to_numpy(float)
    ).all()
