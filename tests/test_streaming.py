"""Tests that streaming output is independent of micro-batch boundaries, batch order, restarts and retries."""

import json

import pytest

from tests.builders import (
    at,
    list_data_files,
    append_data_file,
    make_event,
    delete_last_commit,
    make_dataframe,
    make_message,
    messages,
    shuffle_into_batches,
    make_tick,
)
from tests.compare import assert_matches_sql, assert_rows_equal, to_sorted_tuples
from tests.odd_data import odd_datasets
from ticklake.operators.ordered import scan
from ticklake.plans.live import jobs
from ticklake.registry import SchemaRegistry
from ticklake.schemas import BASELINE_FIELDS
from ticklake.sources.datasets import stream_dataset
from ticklake.sources.topics import FileTopic
from ticklake.streaming.alerts import PriceJumpAlerts
from ticklake.streaming.daily_vwap import DailyVwap
from ticklake.streaming.dedup import RetryFilter
from ticklake.streaming.feed_health import ThroughputMonitor
from ticklake.streaming.market import SlidingAverages, VwapWindows
from ticklake.streaming.relay import ValidatedRelay
from ticklake.streaming.schema_drift import SchemaDriftTracker

DAY = 86_400
INPUT_DATASETS = {
    jobs.stream_schema_drift: "raw_events",
    jobs.stream_validated_relay: "raw_events",
    jobs.stream_dedup_across_batches: "raw_events",
    jobs.stream_retry_filter: "raw_events",
    jobs.stream_throughput: "raw_events",
    jobs.stream_error_rate: "raw_events",
    jobs.stream_producer_sessions: "raw_events",
    jobs.stream_latest_quote_upsert: "tick_history",
    jobs.stream_vwap_windows: "tick_history",
    jobs.stream_sliding_average: "tick_history",
    jobs.stream_price_jump_alerts: "tick_history",
}


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that runs a job on the given rows as its next micro-batch."""

    def run_micro_batch(job, dataset, rows):
        append_data_file(tmp_path, dataset, rows)
        job.catch_up(
            stream_dataset(spark, str(tmp_path), dataset), str(tmp_path / "checkpoint")
        )
        return job

    return run_micro_batch


@pytest.mark.parametrize("job", INPUT_DATASETS)
def test_stream_matches_batch_with_out_of_order_input_restarts_and_retry(
    spark, tmp_path, odd_dir, job
):
    dataset = INPUT_DATASETS[job]
    output_dir = tmp_path / "output"
    for batch_index, rows in enumerate(
        shuffle_into_batches(odd_datasets()[dataset], 3)
    ):
        if batch_index == 2:
            delete_last_commit(output_dir / "checkpoint")
        append_data_file(tmp_path, dataset, rows)
        result_df = job(spark, str(tmp_path), str(output_dir))
    assert_matches_sql(result_df, job, odd_dir)


def test_relay_routes_each_message_to_exactly_one_sink(spark, tmp_path, feed):
    valid = make_message(make_event(price=-1, unknown="é"), 0)
    invalid = make_message(make_event(symbol=None, volume="many"), 1)
    job = ValidatedRelay(
        FileTopic(spark, str(tmp_path / "validated")), str(tmp_path / "quarantine")
    )
    feed(job, "raw_events", [valid, invalid])
    assert_rows_equal(job.validated.read(), [tuple(valid.values())])
    expected_errors = [
        "Missing required field: 'symbol'",
        "Field 'volume' must be integer",
    ]
    assert_rows_equal(
        job.quarantine.read().select("msg_value", "errors"),
        [(invalid["msg_value"], expected_errors)],
    )


def test_tick_is_late_only_after_grace_period(spark, tmp_path, feed):
    ticks = [
        make_tick(1, received_at=at(900)),
        make_tick(2, price=99.0, received_at=at(900.000001)),
    ]
    job = feed(VwapWindows(spark, str(tmp_path / "gold")), "tick_history", ticks)
    assert to_sorted_tuples(job.late_ticks.read(), "tick_id", "volume") == [(2, 300)]
    assert to_sorted_tuples(
        job.windows.read(), "ticks", "late_ticks", "volume", "vwap"
    ) == [(1, 1, 300, 42.5)]


def test_late_message_merges_sessions_across_midnight(spark, tmp_path):
    midnight = 14 * 3_600
    for seconds in [(-60, 60, 120.5), (0,)]:
        append_data_file(
            tmp_path,
            "raw_events",
            [
                make_message(make_event(), int(second) + 60, midnight + second)
                for second in seconds
            ],
        )
        sessions_df = jobs.stream_producer_sessions(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    expected = [
        (at(midnight - 60), at(midnight + 60), 3),
        (at(midnight + 120.5), at(midnight + 120.5), 1),
    ]
    assert_rows_equal(
        sessions_df.select("started_at", "ended_at", "messages"), expected
    )


def test_late_tick_updates_adjacent_alerts_without_reading_other_day_partitions(
    spark, tmp_path, feed
):
    def ingest_and_get_alerts(*ticks):
        job = feed(
            PriceJumpAlerts(spark, str(tmp_path / "output")), "tick_history", ticks
        )
        return to_sorted_tuples(job.alerts.read(), "tick_id", "previous_tick_id")

    assert (
        ingest_and_get_alerts(make_tick(1, price=100.0), make_tick(2, DAY, price=104.0))
        == []
    )
    assert ingest_and_get_alerts(
        make_tick(4, 3 * DAY, price=110.0), make_tick(5, 4 * DAY, price=50.0)
    ) == [(4, 2), (5, 4)]
    for path in list_data_files(tmp_path / "output" / "prices"):
        if path.parent.name != f"day_no={int(at(DAY).timestamp()) // DAY}":
            path.write_bytes(b"made unreadable for the test")
    assert ingest_and_get_alerts(
        make_tick(3, DAY + 1, price=107.0), make_tick(9, DAY - 1, price=90.0)
    ) == [(2, 9), (5, 4), (9, 1)]


def test_out_of_order_files_spanning_a_month_cause_no_data_loss(spark, tmp_path):
    input_rows = [
        make_message(make_event(day), day, second=day * DAY) for day in range(30)
    ]
    for rows in [
        input_rows[20:],
        input_rows[:10],
        [make_message(make_event(0), 99, second=29 * DAY)],
        input_rows[10:20],
    ]:
        append_data_file(tmp_path, "raw_events", rows)
    topic = FileTopic(
        spark, str(tmp_path / "raw_events.parquet"), max_files_per_trigger=1
    )
    monitor = ThroughputMonitor(spark, str(tmp_path / "minutes"))
    deduplicated_topic = FileTopic(spark, str(tmp_path / "filtered"))
    monitor.catch_up(topic.stream(), str(tmp_path / "counting"))
    RetryFilter(deduplicated_topic).catch_up(
        topic.stream(), str(tmp_path / "filtering")
    )
    assert sum(row.messages for row in monitor.minutes.read().collect()) == 31
    assert_rows_equal(
        deduplicated_topic.read(), [tuple(row.values()) for row in input_rows]
    )


def test_field_counts_keep_updating_in_batches_without_new_fields(
    spark, tmp_path, feed
):
    job = SchemaDriftTracker(spark, str(tmp_path / "registry"))
    for offset, payload in enumerate(
        [make_event(), make_event(a=1), make_event(), make_event(a=1)]
    ):
        feed(job, "raw_events", [make_message(payload, offset, second=60 * offset)])
    counts_df = (
        job.report()
        .filter("field_name IN ('a', 'bid')")
        .select("field_name", "version_id", "present", "removals")
    )
    assert_rows_equal(counts_df, [("a", 2, 2, 1), ("bid", 1, 4, 0)])


@pytest.mark.parametrize("per_second", [2, 1_000])
def test_drift_tracker_preaggregates_messages_before_ordered_scan(
    spark, tmp_path, feed, monkeypatch, per_second
):
    scan_row_counts = []

    def counting_scan(df, *args, **kwargs):
        scan_row_counts.append(df.count())
        return scan(df, *args, **kwargs)

    monkeypatch.setattr("ticklake.streaming.schema_drift.scan", counting_scan)
    overrides = {
        245: {"a": None, "event_id": None},
        250: {"a": 1},
        255: {"b": 1},
        265: {"c": 1},
    }
    rows = [
        make_message(
            make_event(n, **overrides.get(n, {})),
            n,
            second=n / per_second,
            partition=n % 2,
        )
        for n in range(400)
    ]
    job = SchemaDriftTracker(spark, str(tmp_path / "registry"))
    feed(job, "raw_events", rows[:245] + rows[246:300])
    feed(
        job,
        "raw_events",
        [
            rows[245],
            rows[245],
            rows[254],
            *rows[300:],
            make_message(None, 400, second=200),
        ],
    )
    counts_df = (
        job.report()
        .filter("version_id > 1")
        .select("field_name", "kafka_offset", "present", "removals")
    )
    assert_rows_equal(
        counts_df, [("a", 245, 3, 154), ("b", 255, 1, 144), ("c", 265, 1, 134)]
    )
    assert len(scan_row_counts) == 2 and max(scan_row_counts) <= len(rows) / 10


def test_each_new_field_is_registered_and_logged_once(spark, tmp_path, feed):
    path = str(tmp_path / "registry")
    feed(
        SchemaDriftTracker(spark, path),
        "raw_events",
        [
            make_message(make_event(1, a=1, b=None), 0),
            make_message(make_event(2, a=1), 1),
        ],
    )
    job = feed(
        SchemaDriftTracker(spark, path),
        "raw_events",
        [make_message(make_event(3), 2), make_message(make_event(4, a=1, c=1), 3)],
    )
    added_fields = {"v1": [], "v2": ["a", "b"], "v3": ["a", "b", "c"]}
    fields_by_version = {
        row.version: json.loads(row.fields)
        for row in job.registry.versions.read().collect()
    }
    assert fields_by_version == {
        version: sorted([*BASELINE_FIELDS, *fields])
        for version, fields in added_fields.items()
    }
    expected_changes = [
        ("a", "EVT-00000001"),
        ("b", "EVT-00000001"),
        ("c", "EVT-00000004"),
    ]
    assert (
        to_sorted_tuples(job.registry.changes.read(), "field_name", "event_id")
        == expected_changes
    )


def test_drift_tracker_requires_dedicated_registry(spark, tmp_path):
    SchemaRegistry.open(spark, str(tmp_path)).track_changes(
        messages(spark, [make_event(a=1)])
    )
    with pytest.raises(ValueError, match="registry of its own"):
        SchemaDriftTracker(spark, str(tmp_path))


def test_window_duration_must_be_multiple_of_slide_duration(spark, tmp_path):
    with pytest.raises(ValueError, match="whole number"):
        SlidingAverages(spark, str(tmp_path), window_seconds=100, slide_seconds=30)


def test_daily_merge_applies_late_data_and_is_idempotent(spark, tmp_path):
    ticks = [
        make_tick(1, price=10.0),
        make_tick(2, DAY),
        make_tick(3, price=20.0, received_at=at(2 * DAY)),
    ]
    for batch in (ticks[:2], ticks, ticks):
        daily_vwap = DailyVwap(spark, str(tmp_path))
        daily_vwap.merge(make_dataframe(spark, "tick_history", batch))
    expected = [(at(0).date(), 2, 15.0, 2), (at(DAY).date(), 1, 42.5, 1)]
    assert_rows_equal(
        daily_vwap.table.read().select("trade_date", "ticks", "vwap", "loads"), expected
    )
    assert daily_vwap.table.days()["2025-03-04"] == at(DAY).toordinal()
    with pytest.raises(ValueError, match="has grown"):
        daily_vwap.merge(
            make_dataframe(spark, "tick_history", [*ticks, make_tick(4, DAY)])
        )
