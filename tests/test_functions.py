"""Tests for the timestamp, percentage, quote and name list column functions."""

import math
from datetime import UTC, date, datetime
from fractions import Fraction

from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from ticklake.functions import ticks
from ticklake.functions.names import join_names, parse_names
from ticklake.functions.numbers import rounded_percent
from ticklake.functions.times import (
    HOUR,
    format_iso_timestamp,
    parse_iso_timestamp,
    period_start,
    utc_date,
)


def make_single_column_df(spark, data_type, values):
    return spark.createDataFrame([(value,) for value in values], f"value {data_type}")


def test_parse_iso_timestamp_defaults_to_utc_without_offset(spark):
    cases = {
        "2024-02-29": datetime(2024, 2, 29, tzinfo=UTC),
        "2025-03-03 10:00:00": datetime(2025, 3, 3, 10, tzinfo=UTC),
        "2025-03-03T10:00:00.5Z": datetime(2025, 3, 3, 10, 0, 0, 500_000, tzinfo=UTC),
        "2025-03-03T10:00:00.1234569+09:30": datetime(
            2025, 3, 3, 0, 30, 0, 123_456, tzinfo=UTC
        ),
        "2025-03-03T10:00:00-23:59": datetime(2025, 3, 4, 9, 59, tzinfo=UTC),
    }
    invalid = [
        None,
        "",
        "2025",
        "2025-03",
        "10:00:00",
        "2025-02-29",
        "2025-03-03T10:00",
        "2025-03-03T24:00:00",
    ]
    invalid += [
        " 2025-03-03",
        "2025-03-03\n",
        "2025-03-03T10:00:00 UTC",
        "2025-03-03T10:00:60",
        "now",
        "1741000000",
    ]
    cases |= dict.fromkeys(invalid)
    assert_rows_equal(
        make_single_column_df(spark, "string", cases).select(
            "value", parse_iso_timestamp(col("value"))
        ),
        cases.items(),
    )


def test_format_iso_timestamp_matches_python_isoformat(spark):
    timestamps = [
        datetime(2025, 3, 3, 9, 5, 7, micros, tzinfo=UTC) for micros in (0, 1, 500_000)
    ]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC))
    formatted_df = make_single_column_df(
        spark, "timestamp", [*timestamps, None]
    ).select(format_iso_timestamp(col("value")))
    assert_rows_equal(
        formatted_df, [(None,), *[(ts.isoformat(),) for ts in timestamps]]
    )


def test_periods_round_down_before_unix_epoch(spark):
    df = make_single_column_df(
        spark, "timestamp", [datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)]
    )
    expected = (date(1969, 12, 31), datetime(1969, 12, 31, 23, tzinfo=UTC))
    assert_rows_equal(
        df.select(utc_date("value"), period_start("value", HOUR)), [expected]
    )


def test_percentages_round_half_to_even(spark):
    counts = [
        (part, total)
        for total in (0, 1, 3, 16, 2_000)
        for part in range(min(total, 40) + 1)
    ]
    df = spark.createDataFrame(counts, "part bigint, whole bigint")
    expected = [
        (part, total, float(round(Fraction(100 * part, total or 1), 1)))
        for part, total in counts
    ]
    assert_rows_equal(
        df.select("*", rounded_percent(col("part"), col("whole"))), expected
    )


def test_spread_and_mid_price(spark):
    cases = [
        (42.48, 42.52, 0.04, 42.5),
        (2.0, 1.0, -1.0, 1.5),
        (0.0, 0.00025, 0.0003, 0.0001),
        (1.0, math.inf, math.inf, math.inf),
        (None, 1.0, None, None),
    ]
    quotes_df = spark.createDataFrame(
        [case[:2] for case in cases], "bid double, ask double"
    )
    assert_rows_equal(quotes_df.select("*", ticks.spread(), ticks.mid_price()), cases)


def test_name_lists_require_string_arrays_and_sort_by_code_point(spark):
    cases = {'["b", "😀", "Ａ", "B", "b"]': "B,b,Ａ,😀", "[]": ""}
    cases |= dict.fromkeys(
        ['["a", 1]', '["a", null]', '[["a"]]', '"a"', '{"a": "b"}', '["a"] x', ""]
    )
    names_df = make_single_column_df(spark, "string", cases).select(
        "value", join_names(parse_names(col("value")))
    )
    assert_rows_equal(names_df, cases.items())
