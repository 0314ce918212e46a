"""Tests for the monitoring dashboard panels."""

import os

from tests.builders import at, list_data_files, make_dataframe
from tests.compare import assert_rows_equal, to_sorted_tuples
from ticklake import dashboard
from ticklake.operators import monitor, refine
from ticklake.plans.monitor.jobs import monitor_refresh
from ticklake.sources.datasets import read_dataset
from ticklake.sources.lake import Lake
from ticklake.sources.table import Table


def test_missing_layers_are_treated_as_empty(spark, tmp_path):
    panels = dashboard.build_dashboard(
        Lake(spark, str(tmp_path / "nowhere")),
        make_dataframe(spark, "schema_evolution_log", []),
    )
    expected_metrics = [
        ("rows", layer, 0.0) for layer in ("bronze", "silver", "dlq")
    ] + [("error_rate", "percent", 0.0)]
    assert_rows_equal(panels.pop("figures"), expected_metrics)
    assert all(preview_df.isEmpty() for preview_df in panels.values())


def test_monitor_refresh_writes_all_three_previews(spark, odd_dir, tmp_path):
    monitor_refresh(spark, odd_dir, str(tmp_path))
    expected_counts = {"recent_events": 20, "recent_rejects": 10, "recent_changes": 20}
    assert {
        name: spark.read.parquet(str(tmp_path / name)).count()
        for name in expected_counts
    } == expected_counts


def test_recent_events_omits_columns_missing_from_pre_v2_table(spark):
    silver_df = refine.silver_from_bronze(
        make_dataframe(spark, "bronze_ticks", [])
    ).drop("analyst_rating")
    expected = [
        "row_no",
        "symbol",
        "price",
        "volume",
        "spread",
        "mid_price",
        "exchange",
        "processed_at",
    ]
    assert monitor.recent_events(silver_df).columns == expected


def test_duplicate_bronze_rows_do_not_change_recent_events(spark, odd_dir):
    bronze_df = read_dataset(spark, odd_dir, "bronze_ticks")
    expected_df, actual_df = (
        monitor.recent_events(refine.silver_from_bronze(df))
        for df in (bronze_df, bronze_df.union(bronze_df))
    )
    assert_rows_equal(actual_df, to_sorted_tuples(expected_df))


def test_preview_reads_only_most_recently_modified_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint, symbol string", ["symbol"])
    assert dashboard.preview(table, ["id"]).isEmpty()
    table.append(
        spark.createDataFrame(
            [(1, "A B"), (2, "C/D"), (3, "C/D"), (4, "OLD")], table.schema
        )
    )
    for path in list_data_files(tmp_path):
        is_old = path.parent.name == "symbol=OLD"
        if is_old:
            path.write_bytes(b"made unreadable for the test")
        os.utime(path, (at(0 if is_old else 60).timestamp(),) * 2)
    preview_df = dashboard.preview(table, ["id"], files=2, limit=2)
    assert_rows_equal(preview_df, [(1, 3, "C/D", at(60), 3), (2, 2, "C/D", at(60), 3)])
