"""Tests that sliced operators match a sequential Python implementation over each full group."""

import random
from itertools import accumulate, groupby
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from tests.compare import assert_rows_equal
from ticklake.operators import as_of, ordered, slices
from ticklake.session import temporary_settings


@pytest.fixture(scope="module")
def groups():
    """Return (position, value) pairs for a hot key, a null key and a single-row key."""
    rng = random.Random(3)
    sizes = {"hot": 70, None: 9, "single": 1}
    return {
        key: [(3 * n - 20, rng.randrange(3)) for n in range(size)]
        for key, size in sizes.items()
    }


@pytest.fixture(params=[3, 25, 1_000], ids="{} rows per slice".format)
def rows(request, spark, groups):
    records = [(key, *entry) for key, entries in groups.items() for entry in entries]
    with temporary_settings(spark, {slices.SLICE_ROWS_SETTING: str(request.param)}):
        yield spark.createDataFrame(
            random.Random(0).sample(records, len(records)),
            "key string, place bigint, value bigint",
        )


def test_scan_computes_running_aggregates_lag_and_lead(rows, groups):
    value = col("value")
    scanned_df = ordered.scan(
        rows,
        ["key"],
        ["place"],
        so_far=ordered.total(value),
        remaining=ordered.reverse_direction(ordered.total(value)),
        last_two=ordered.latest(when(value == 2, col("place"))),
        before=ordered.lag_struct("value"),
        after=ordered.lead_struct("value"),
    )
    expected = []
    for key, entries in groups.items():
        positions, values = zip(*entries)
        suffix_sums = reversed(list(accumulate(reversed(values))))
        last_match_positions = [
            max((p for p, v in entries if v == 2 and p <= position), default=None)
            for position in positions
        ]
        columns = (
            positions,
            accumulate(values),
            suffix_sums,
            last_match_positions,
            (None, *values),
            (*values[1:], None),
        )
        expected += [(key, *row) for row in zip(*columns)]
    lag_col = col("before.value").alias("before")
    lead_col = col("after.value").alias("after")
    assert_rows_equal(
        scanned_df.select(
            "key", "place", "so_far", "remaining", "last_two", lag_col, lead_col
        ),
        expected,
    )


def test_trailing_mean_spans_multiple_slices(rows, groups):
    expected = [
        (key, position, value, fmean(v for _, v in entries[max(0, n - 11) : n + 1]))
        for key, entries in groups.items()
        for n, (position, value) in enumerate(entries)
    ]
    assert_rows_equal(
        ordered.with_trailing_mean(rows, ["key"], ["place"], "value", 12, "mean"),
        expected,
    )


def test_runs_are_merged_across_slices(rows, groups):
    aggregates = {
        "start": ordered.lowest(col("place")),
        "length": ordered.total(lit(1)),
    }
    is_new_run = col("value") != col(ordered.PREVIOUS_VALUE_COLUMN)
    expected = []
    for key, entries in groups.items():
        runs = [list(run) for _, run in groupby(entries, key=lambda entry: entry[1])]
        expected += [
            (key, run_number, run[0][0], len(run))
            for run_number, run in enumerate(runs, start=1)
        ]
    assert_rows_equal(
        ordered.collapse_runs(
            rows, ["key"], ["place"], "value", is_new_run, **aggregates
        ),
        expected,
    )


def test_as_of_join_matches_effective_version(spark, tiny_slices):
    versions = [
        ("a", 10, "first"),
        ("a", 20, None),
        ("a", 30, "third"),
        ("a", None, "never"),
        (None, 0, "never"),
    ]
    expected = [
        ("a", 9, None),
        ("a", 10, "first"),
        ("a", 10, "first"),
        ("a", 25, None),
        ("a", 99, "third"),
    ]
    expected += [("a", None, None), ("b", 15, None), (None, 15, None)]
    left_df = spark.createDataFrame(
        [row[:2] for row in expected], "key string, place bigint"
    )
    history_df = spark.createDataFrame(
        versions, "key string, place bigint, label string"
    )
    assert_rows_equal(as_of.as_of_join(left_df, history_df, ["key"], "place"), expected)


def test_hot_key_is_split_when_timestamps_are_equal(spark):
    key = when(col("id") % 2 == 0, -1).otherwise(col("id") % 501)
    skewed_df = spark.range(40_000).select(
        key.alias("key"), timestamp_seconds(lit(0)).alias("time"), "id"
    )
    with temporary_settings(spark, {slices.SLICE_ROWS_SETTING: "500"}):
        sliced_df = slices.RangeSlicer(skewed_df, ["key"], ["time", "id"]).apply(
            skewed_df
        )
    assert (
        sliced_df.groupBy("key", slices.SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2_000
    )


def test_slice_count_is_bounded_for_large_inputs(spark, tiny_slices, monkeypatch):
    monkeypatch.setattr(slices, "MAX_SLICES", 50)
    assert 30 < len(slices.RangeSlicer(spark.range(200_000), [], ["id"]).cuts) < 70


def test_slicer_rejects_string_order_column(spark):
    with pytest.raises(TypeError, match="cannot slice"):
        slices.RangeSlicer(spark.createDataFrame([], "name string"), [], ["name"])
