"""Tests for schema registry versioning and the schema change log."""

import json
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import ABSENT, make_event, make_dataframe, messages
from tests.compare import assert_rows_equal, to_records, run_sql, to_sorted_tuples
from ticklake.operators.versioning import advance, apply_rules, summarise_transitions
from ticklake.plans.equivalent_sql import with_shared_views
from ticklake.plans.registry.jobs import registry_track_changes
from ticklake.registry import SchemaRegistry
from ticklake.schemas import BASELINE_FIELDS


@pytest.fixture
def registry(spark, tmp_path):
    return SchemaRegistry.open(spark, str(tmp_path))


def test_new_registry_registers_baseline_once(spark, tmp_path, registry):
    SchemaRegistry.open(spark, str(tmp_path))
    assert to_sorted_tuples(registry.history(), "id", "version", "names") == [
        (1, "v1", sorted(BASELINE_FIELDS))
    ]
    assert registry.recent_changes().isEmpty()
    assert "change_type" in spark.read.parquet(registry.changes.location().path).columns


def test_missing_baseline_is_appended_after_existing_versions(spark, tmp_path):
    existing_version = {
        "id": 10,
        "version": "V1",
        "fields": "unreadable",
        "registered_at": "long ago",
    }
    registry = SchemaRegistry(spark, str(tmp_path))
    registry.versions.append(
        make_dataframe(spark, "schema_versions", [existing_version])
    )
    assert registry.current_fields() == list(BASELINE_FIELDS)
    SchemaRegistry.open(spark, str(tmp_path))
    assert to_sorted_tuples(registry.current(), "id", "version") == [(11, "v1")]
    assert existing_version in to_records(registry.versions.read())


def test_drift_is_logged_per_message_and_field(spark, registry):
    payloads = [
        make_event(1),
        make_event(2, rating=None),
        make_event(3, bid=ABSENT),
        make_event(event_id=ABSENT),
        "[1]",
    ]
    registry.log_drift(messages(spark, payloads))
    log_entries = registry.recent_changes().orderBy("row_no").collect()
    assert [(row.event_id, json.loads(row.details)) for row in log_entries] == [
        ("EVT-00000003", {"type": "REMOVED_FIELD", "field": "bid"}),
        ("EVT-00000002", {"type": "NEW_FIELD", "field": "rating"}),
    ]
    assert registry.versions.read().count() == 1


def test_registers_version_for_each_schema_change_across_runs(
    spark, registry, tiny_slices
):
    v1 = make_event()
    v2 = make_event(analyst_rating="BUY", market_cap_billions=12.5)
    partial_event = make_event(
        **dict.fromkeys(["volume", "bid", "ask", "exchange", "producer_id"], ABSENT)
    )
    registry.track_changes(messages(spark, [v1, v2]))
    registry.track_changes(messages(spark, [v2, partial_event, v2, v1]))
    field_counts = [
        (row.version, len(row.names))
        for row in registry.history().orderBy("id").collect()
    ]
    assert field_counts == [("v1", 10), ("v2", 12), ("v3", 10), ("v4", 12), ("v5", 10)]
    assert to_sorted_tuples(registry.changes.read().groupBy("change_type").count()) == [
        ("NEW_FIELD", 4),
        ("REMOVED_FIELD", 9),
    ]


def test_change_tracking_matches_sequential_processing(spark, data_dir, tmp_path):
    query = "SELECT * FROM messages WHERE payload IS NOT NULL"
    known_fields, expected, log_entry_count = set(BASELINE_FIELDS), [], 0
    for row in sorted(
        to_records(run_sql(with_shared_views(query), data_dir)),
        key=lambda row: row["arrival"],
    ):
        message_fields = set(row["names"] or [])
        added, removed = (
            message_fields - known_fields,
            known_fields - message_fields - {"event_id"},
        )
        if added or removed:
            known_fields, version_id = {*BASELINE_FIELDS, *added}, len(expected) + 2
            field_lists = [
                ",".join(sorted(fields)) for fields in (added, removed, known_fields)
            ]
            source_metadata = (
                row["kafka_partition"],
                row["kafka_offset"],
                row["event_id"],
            )
            expected.append(
                (version_id, f"v{version_id}", *source_metadata, *field_lists)
            )
            log_entry_count += len(added) + len(removed)
    assert_rows_equal(registry_track_changes(spark, data_dir, str(tmp_path)), expected)
    registry = SchemaRegistry(spark, str(tmp_path))
    assert (registry.versions.read().count(), registry.changes.read().count()) == (
        len(expected) + 1,
        log_entry_count,
    )


FIELD_NAME_SETS = st.frozensets(st.sampled_from("abcd"))


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(
    known=FIELD_NAME_SETS,
    shapes=st.lists(st.tuples(FIELD_NAME_SETS, st.booleans()), min_size=1, max_size=12),
)
def test_transition_summary_matches_sequential_updates_for_any_initial_state(
    known, shapes
):
    assert apply_rules(known, summarise_transitions(shapes)) == reduce(
        advance, shapes, known
    )


def test_transition_summary_is_bounded_when_state_does_not_converge():
    assert len(summarise_transitions([(frozenset("abc"), True)] * 10_000)) <= 4
