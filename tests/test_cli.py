"""Tests for the CLI commands, from publishing to monitoring."""

from pathlib import Path

import pytest

from tests.builders import append_data_file, make_event, make_message
from ticklake import cli
from ticklake.plans.catalog import discover_jobs
from ticklake.registry import SchemaRegistry
from ticklake.sources.lake import Lake
from ticklake.sources.topics import KafkaTopic


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_jobs_command_lists_every_job_with_description(run):
    lines = [line.split(maxsplit=1) for line in run("jobs").splitlines()]
    assert [name for name, _ in lines] == list(discover_jobs())


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in guide] == []


def test_run_command_prints_or_saves_result(spark, run, odd_dir, tmp_path):
    assert "null or invalid symbol/price" in run("run", "recent_rejects", odd_dir)
    run("run", "recent_rejects", odd_dir, "--save", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10
    with pytest.raises(SystemExit, match="keeps no tables"):
        run("run", "recent_rejects", odd_dir, "--output-dir", tmp_path)


def test_ingest_monitor_and_maintenance_handle_schema_evolution_to_v2(
    spark, run, odd_dir, tmp_path
):
    topic_dir = tmp_path / "topic"
    lake_dir = tmp_path / "lake"
    for version in ("v1", "v2"):
        assert "sent 900" in run(
            "publish",
            odd_dir,
            topic_dir,
            "--schema-version",
            version,
            "--malformed-every",
            20,
        )
        run("ingest", topic_dir, lake_dir, "--trigger", "available-now")
    assert "dead" in run("reprocess", lake_dir)
    run("compact", lake_dir)
    assert Lake(spark, str(lake_dir)).bronze.read().count() == 1_800
    monitor_output = run("monitor", lake_dir)
    assert "1800.0" in monitor_output and "REMOVED_FIELD" in monitor_output
    assert (
        "market_cap_billions"
        in SchemaRegistry(spark, str(lake_dir / "registry")).current_fields()
    )
    preview_output = run("monitor", lake_dir, "--preview")
    assert (
        "null or invalid symbol/price" in preview_output
        and "figures" not in preview_output
    )


def test_new_field_is_detected_promoted_and_preserved_through_rebuild_convert_and_export(
    spark, run, tmp_path
):
    append_data_file(
        tmp_path, "raw_events", [make_message(make_event(route="R1", price="12.5"), 0)]
    )
    lake_dir = tmp_path / "lake"
    run(
        "ingest",
        tmp_path / "raw_events.parquet",
        lake_dir,
        "--trigger",
        "available-now",
        "--format",
        "orc",
    )
    assert "NEW_FIELD" in run("monitor", lake_dir)
    run("promote", lake_dir, "route string")
    run("rebuild", lake_dir, "--gate", "contract")
    run("convert", lake_dir, "parquet")
    run("export", lake_dir, tmp_path / "copy")
    assert spark.read.parquet(str(tmp_path / "copy" / "silver")).select(
        "route", "price"
    ).collect() == [("R1", 12.5)]


def test_layers_can_be_exported_in_another_format(spark, run, tmp_path):
    append_data_file(
        tmp_path,
        "raw_events",
        [make_message(make_event(1), 0), make_message(make_event(2, price=None), 1)],
    )
    run(
        "ingest",
        tmp_path / "raw_events.parquet",
        tmp_path / "lake",
        "--trigger",
        "available-now",
    )
    run("export", tmp_path / "lake", tmp_path / "copy", "--format", "orc")
    expected_counts = {
        "bronze/exchange=EAST/schema_version=v1": 2,
        "silver/symbol=ACME": 1,
        "dead_letters": 1,
    }
    assert {
        folder: spark.read.orc(str(tmp_path / "copy" / folder)).count()
        for folder in expected_counts
    } == expected_counts


def test_open_topic_parses_servers_topic_and_options_from_kafka_url(spark):
    topic = cli.open_topic(
        spark, "kafka://a.example:9092,b.example:9092/ticks?minPartitions=64"
    )
    assert topic == KafkaTopic(
        spark, "a.example:9092,b.example:9092", "ticks", options={"minPartitions": "64"}
    )
