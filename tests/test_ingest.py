"""Tests for exactly-once ingestion across triggers, restarts and failures."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.builders import (
    ABSENT,
    START,
    at,
    list_data_files,
    append_data_file,
    make_event,
    delete_last_commit,
    make_dataframe,
    make_message,
)
from tests.compare import assert_rows_equal, to_sorted_tuples
from ticklake import maintenance
from ticklake.functions import tokens
from ticklake.functions.rules import FILTER_REJECT_REASON
from ticklake.operators.recovery import reconcile
from ticklake.operators.refine import (
    FIELD_NAMES_COLUMN,
    QUALITY_GATES,
    decode_and_validate,
)
from ticklake.registry import SchemaRegistry
from ticklake.schemas import as_schema
from ticklake.sources import delta
from ticklake.sources.lake import Lake
from ticklake.sources.topics import raw_topic
from ticklake.streaming.ingest import (
    Ingest,
    build_batch_report,
    count_ingested_messages,
    start_ingest,
)
from ticklake.streaming.job import AVAILABLE_NOW

MIXED_MESSAGES = [
    make_message(make_event(1, note="kept in the payload"), 0),
    make_message(make_event(1, price=43.0), 1, second=9),
    make_message(make_event(1, price=44.0, symbol="BOLT"), 2, second=10),
    make_message(make_event(2, symbol=None, exchange=ABSENT), 3, second=11),
]


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def ingest(spark, tmp_path, lake):
    """Return a function that appends input files and ingests the backlog in a new query, one file per micro-batch."""

    def run_ingest(*files, target_lake=lake, checkpoint="checkpoint", **options):
        for rows in files:
            append_data_file(tmp_path, "raw_events", rows)
        topic = raw_topic(spark, str(tmp_path))
        topic.max_files_per_trigger = 1
        start_ingest(
            topic, target_lake, str(tmp_path / checkpoint), AVAILABLE_NOW, **options
        ).awaitTermination()

    return run_ingest


def test_routes_rows_to_each_layer_with_lineage(spark, tmp_path, lake):
    append_data_file(tmp_path, "raw_events", MIXED_MESSAGES)
    job = Ingest(lake, job_tag="nightly", clock=lambda: at(60))
    job.catch_up(raw_topic(spark, str(tmp_path)).stream(), str(tmp_path / "checkpoint"))
    assert_rows_equal(
        lake.bronze.read().select("msg_value", "job_tag", "ingested_at"),
        [(row["msg_value"], "nightly", at(60)) for row in MIXED_MESSAGES],
    )
    assert_rows_equal(
        lake.silver.read().select(
            "kafka_offset", "price", "spread", "mid_price", "event_ts", "processed_at"
        ),
        [(0, 42.5, 0.04, 42.5, START, at(60)), (2, 44.0, 0.04, 42.5, START, at(60))],
    )
    assert_rows_equal(
        lake.dead_letters.read().select("msg_value", "reason", "errors", "rejected_at"),
        [
            (
                MIXED_MESSAGES[3]["msg_value"],
                FILTER_REJECT_REASON,
                ["Field 'symbol' must not be null"],
                at(60),
            )
        ],
    )


def test_field_tracking_does_not_reparse_payloads(spark, ingest, tmp_path, monkeypatch):
    original_parse, schemas = tokens.parse, []
    monkeypatch.setattr(
        tokens,
        "parse",
        lambda document, schema: schemas.append(schema)
        or original_parse(document, schema),
    )
    ingest(MIXED_MESSAGES, registry_path=str(tmp_path / "registry"))
    assert [schema for schema in schemas if schema != tokens.ARRAY_SCHEMA] == [
        tokens.ALL_FIELDS_SCHEMA
    ]
    change_log_df = SchemaRegistry(spark, str(tmp_path / "registry")).change_log()
    assert_rows_equal(
        change_log_df.select("change_type", "field_name"),
        [("NEW_FIELD", "note"), ("REMOVED_FIELD", "exchange")],
    )


@pytest.mark.parametrize("gate", QUALITY_GATES)
def test_with_names_preserves_values_and_validation_results(spark, odd_dir, gate):
    raw_df = raw_topic(spark, odd_dir).read()
    with_names_df = decode_and_validate(raw_df, QUALITY_GATES[gate], with_names=True)
    assert_rows_equal(
        with_names_df.drop(FIELD_NAMES_COLUMN),
        to_sorted_tuples(decode_and_validate(raw_df, QUALITY_GATES[gate])),
    )


def test_layers_are_partitioned_and_support_custom_paths(spark, ingest, tmp_path):
    ingest(
        MIXED_MESSAGES,
        target_lake=Lake(
            spark, str(tmp_path / "lake"), silver=str(tmp_path / "elsewhere")
        ),
    )

    def list_partitions(table_dir):
        return {
            "/".join(path.relative_to(tmp_path / table_dir).parts[2:-1])
            for path in list_data_files(tmp_path / table_dir)
        }

    null_partition = "__HIVE_DEFAULT_PARTITION__"
    assert list_partitions("lake/bronze") == {
        "exchange=EAST/schema_version=v1",
        f"exchange={null_partition}/schema_version=v1",
    }
    assert list_partitions("elsewhere") == {"symbol=ACME", "symbol=BOLT"}
    assert list_partitions("lake/dead_letters") == {""}


def test_empty_output_writes_no_files(ingest, tmp_path):
    ingest([])
    assert not list_data_files(tmp_path / "lake")
    ingest(MIXED_MESSAGES[:1])
    files = list_data_files(tmp_path / "lake")
    assert files and not list_data_files(tmp_path / "lake" / "dead_letters")
    ingest()
    assert list_data_files(tmp_path / "lake") == files


@pytest.mark.parametrize(
    ("table", "write"),
    [
        ("bronze", "append"),
        ("batch_counts", "append"),
        ("silver", "append"),
        ("silver", "retract"),
    ],
)
def test_crash_between_writes_causes_no_data_loss_or_duplicates(
    spark, ingest, lake, tmp_path, table, write
):
    def fail_write(*_):
        raise OSError("disk gone")

    failing_lake = Lake(spark, str(tmp_path / "lake"))
    setattr(getattr(failing_lake, table), write, fail_write)
    ingest(MIXED_MESSAGES[1:2])
    with pytest.raises(StreamingQueryException, match="disk gone"):
        ingest([MIXED_MESSAGES[0], *MIXED_MESSAGES[2:]], target_lake=failing_lake)
    assert_rows_equal(build_batch_report(lake).drop("batch_id"), [(1, 1, 0, 0)])
    ingest()
    layers = lake.bronze.read(), lake.silver.read(), lake.dead_letters.read()
    reconciled_df = reconcile(raw_topic(spark, str(tmp_path)).read(), *layers).drop(
        "kafka_partition"
    )
    assert_rows_equal(
        reconciled_df, [(0, 1, 1, 0), (1, 1, 0, 0), (2, 1, 1, 0), (3, 1, 0, 1)]
    )
    assert_rows_equal(
        build_batch_report(lake).drop("batch_id"), [(2, 1, 0, 1), (2, 1, 1, 0)]
    )


def test_batch_counts_do_not_rescan_silver(ingest, lake, tmp_path):
    ingest(MIXED_MESSAGES[1:2])
    original_append = lake.batch_counts.append

    def corrupt_silver_and_append(df, load):
        for path in list_data_files(tmp_path / "lake" / "silver"):
            path.write_bytes(b"made unreadable for the test")
        original_append(df, load)

    lake.batch_counts.append = corrupt_silver_and_append
    ingest([MIXED_MESSAGES[0], *MIXED_MESSAGES[2:]])
    assert_rows_equal(
        build_batch_report(lake).drop("batch_id"), [(2, 1, 0, 1), (2, 1, 1, 0)]
    )


def test_counts_null_ids_duplicates_and_malformed_payloads_across_loads(
    ingest, lake, tmp_path
):
    without_id = [
        make_message(make_event(event_id=None), offset, second=offset)
        for offset in range(4)
    ]
    # Synthetic payloads that are not JSON objects, isolated in their own load and batch.
    malformed = [
        make_message(payload, 10 + n, second=10)
        for n, payload in enumerate([None, "", "{broken"])
    ]
    loads = (
        [without_id[2], without_id[2], MIXED_MESSAGES[1]],
        malformed,
        [without_id[0], without_id[3], MIXED_MESSAGES[1]],
    )
    ingest(*loads, registry_path=str(tmp_path / "registry"))
    assert to_sorted_tuples(lake.silver.read(), "kafka_offset") == [(0,), (1,)]
    assert_rows_equal(
        build_batch_report(lake).drop("batch_id"), [(6, 2, 0, 4), (3, 0, 3, 0)]
    )


def test_count_ingested_messages_does_not_scan_layers(ingest, lake):
    assert count_ingested_messages(lake) is None
    ingest([*MIXED_MESSAGES, MIXED_MESSAGES[0], make_message(None, 4)])
    for table in lake.layers.values():
        for path in list_data_files(table.folder.path):
            path.write_bytes(b"made unreadable for the test")
    assert count_ingested_messages(lake) == 6


def test_restart_skips_silver_files_from_other_batches(spark, ingest, lake, tmp_path):
    ingest(MIXED_MESSAGES[:1], MIXED_MESSAGES[2:3])
    for path in list_data_files(tmp_path / "lake" / "silver"):
        path.write_bytes(b"made unreadable for the test")
    ingest(
        [make_message(make_event(1), 9, second=20)],
        target_lake=Lake(spark, str(tmp_path / "lake")),
    )
    assert to_sorted_tuples(build_batch_report(lake), "silver_rows") == [(1,)] * 3


def test_restart_skips_files_from_a_thousand_previous_loads(spark, lake, tmp_path):
    ranges = lake.silver.ranges("batch_id")
    for load in range(1_000):
        ranges.note(load, low=load, high=load)
        partition_dir = (
            tmp_path / "lake" / "silver" / "version=0" / f"load={load}" / "symbol=ACME"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "part-0.parquet").write_bytes(b"made unreadable for the test")
    append_data_file(tmp_path, "raw_events", MIXED_MESSAGES)
    restarted_job = Ingest(Lake(spark, str(tmp_path / "lake")))
    restarted_job.process(
        restarted_job.prepare(raw_topic(spark, str(tmp_path)).read()), load=1_000
    )
    assert to_sorted_tuples(lake.silver.read(["1000"]), "kafka_offset") == [(0,), (2,)]


def test_promoted_fields_persist_in_every_layer(spark, ingest, lake, tmp_path):
    ingest(
        [
            make_message(make_event(1, route="R1"), 0),
            make_message(make_event(2, route="R2", price=None), 1),
            make_message(make_event(3), 2),
        ]
    )
    maintenance.backfill_fields(lake, as_schema("route string"))
    reopened_lake = Lake(spark, str(tmp_path / "lake"))
    ingest(
        [
            make_message(make_event(4, route="R3"), 3),
            make_message(make_event(5, route="R4", symbol=None), 4),
        ],
        target_lake=reopened_lake,
    )
    routes = {
        name: {row.route for row in table.read().collect()}
        for name, table in reopened_lake.layers.items()
    }
    assert routes["silver"] == {"R1", None, "R3"} and routes["dead_letters"] == {
        "R2",
        "R4",
    }
    assert routes["bronze"] == routes["silver"] | routes["dead_letters"]


def test_ingest_resumes_in_new_format_after_retried_conversion(
    spark, ingest, lake, tmp_path
):
    ingest(MIXED_MESSAGES[1:])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Lake, "remember", lambda _: 1 / 0)
        maintenance.convert(lake, "orc")
    assert Lake(spark, str(tmp_path / "lake")).table_format == "parquet"
    with pytest.raises(ValueError, match="convert them"):
        Lake(spark, str(tmp_path / "lake"), table_format="orc")

    maintenance.convert(lake, "orc")
    reopened_lake = Lake(spark, str(tmp_path / "lake"))
    for old_table, new_table in zip(lake.tables, reopened_lake.tables):
        assert_rows_equal(new_table.read(), to_sorted_tuples(old_table.read()))
    delete_last_commit(tmp_path / "checkpoint")
    ingest(MIXED_MESSAGES[:1], target_lake=reopened_lake)
    assert spark.read.orc(reopened_lake.bronze.location().path).count() == 4
    assert to_sorted_tuples(reopened_lake.silver.read(), "kafka_offset") == [(0,), (2,)]


REWRITE_OPERATIONS = {
    "convert": lambda lake: maintenance.convert(lake, "orc"),
    "backfill": lambda lake: maintenance.backfill_fields(
        lake, as_schema("note string")
    ),
}


@pytest.mark.parametrize("rewrite", REWRITE_OPERATIONS)
def test_restart_after_rewrite_skips_silver_files_from_other_batches(
    ingest, lake, rewrite
):
    ingest(MIXED_MESSAGES)
    rewritten_lake = REWRITE_OPERATIONS[rewrite](lake)
    files = list(Path(rewritten_lake.silver.location().path).rglob("part-*"))
    for path in files:
        path.write_bytes(b"made unreadable for the test")
    ingest([make_message(make_event(1), 9, second=20)], target_lake=rewritten_lake)
    assert (
        files
        and to_sorted_tuples(build_batch_report(rewritten_lake), "silver_rows")
        == [(1,)] * 3
    )


def test_deduplicates_late_and_replayed_messages_after_conversion(spark, ingest, lake):
    without_id = [
        make_message(make_event(event_id=None), offset, second=offset)
        for offset in range(2)
    ]
    ingest([without_id[1]])
    # This load bypasses the ingest job, so its batch ID range is not recorded.
    lake.silver.append(
        decode_and_validate(
            make_dataframe(
                spark, "raw_events", [make_message(make_event(5), 5, second=50)]
            )
        )
    )
    converted_lake = maintenance.convert(lake, "orc")
    ingest(
        [*without_id, make_message(make_event(5), 6, second=51)],
        target_lake=converted_lake,
    )
    assert to_sorted_tuples(converted_lake.silver.read(), "kafka_offset") == [
        (0,),
        (5,),
    ]


def test_converting_empty_lake_records_no_batch_range(lake):
    assert maintenance.convert(lake, "orc").silver.ranges("batch_id").span() is None


def test_delta_writes_each_load_as_a_transaction(spark, ingest, tmp_path, monkeypatch):
    """Use plain Parquet directories as a stub, since the Delta connector is not installed."""
    original_save = DataFrameWriter.save
    transactions = []

    def record_and_save(writer, path, *args, **options):
        transactions.append((options.get("txnAppId"), options.get("txnVersion")))
        original_save(writer, path, *args, **options)

    monkeypatch.setattr(delta, "CONNECTOR", "parquet")
    monkeypatch.setattr(DataFrameWriter, "save", record_and_save)
    Lake(spark, str(tmp_path / "lake"), table_format="delta")
    reopened_lake = Lake(spark, str(tmp_path / "lake"))
    ingest(MIXED_MESSAGES[1:], MIXED_MESSAGES[:1], target_lake=reopened_lake)
    for table in reopened_lake.tables:
        assert [
            version
            for app_id, version in transactions
            if app_id == f"ticklake:{table.folder.path}"
        ] == ["0", "1"]
    assert to_sorted_tuples(reopened_lake.silver.read(), "kafka_offset") == [(0,), (2,)]
    assert_rows_equal(
        build_batch_report(reopened_lake).drop("batch_id"), [(2, 1, 0, 1), (2, 1, 1, 0)]
    )


@pytest.mark.parametrize("whole", [False, True])
def test_ingest_resumes_after_compaction(ingest, lake, whole):
    ingest(MIXED_MESSAGES[1:3])
    maintenance.compact(lake.silver, whole=whole)
    ingest(MIXED_MESSAGES[:1])
    assert to_sorted_tuples(lake.silver.read(), "kafka_offset") == [(0,), (2,)]


def test_running_query_picks_up_new_messages(spark, tmp_path, lake):
    append_data_file(tmp_path, "raw_events", MIXED_MESSAGES[:1])
    topic = raw_topic(spark, str(tmp_path))
    checkpoint = str(tmp_path / "checkpoint")
    query = start_ingest(topic, lake, checkpoint, "100 milliseconds", ["bronze"])
    try:
        query.processAllAvailable()
        topic.forward(topic.read(), load=0)
        query.processAllAvailable()
    finally:
        query.stop()
    assert lake.bronze.read().count() == 2


def test_ingest_logs_new_and_removed_fields(spark, ingest, tmp_path):
    ingest(MIXED_MESSAGES, registry_path=str(tmp_path / "registry"))
    registry = SchemaRegistry(spark, str(tmp_path / "registry"))
    expected = [
        ("NEW_FIELD", "note", "EVT-00000001"),
        ("REMOVED_FIELD", "exchange", "EVT-00000002"),
    ]
    assert (
        to_sorted_tuples(
            registry.recent_changes(), "change_type", "field_name", "event_id"
        )
        == expected
    )
    assert "note" in registry.current_fields()


def test_tracks_fields_with_no_layers_enabled(spark, ingest, tmp_path):
    ingest(MIXED_MESSAGES[1:], layers=[], registry_path=str(tmp_path / "registry"))
    change_log_df = SchemaRegistry(spark, str(tmp_path / "registry")).change_log()
    assert_rows_equal(
        change_log_df.select("change_type", "field_name"),
        [("REMOVED_FIELD", "exchange")],
    )


def test_rejects_new_checkpoint_for_populated_lake(ingest):
    ingest(MIXED_MESSAGES, layers=["bronze"])
    with pytest.raises(ValueError, match="another checkpoint"):
        ingest(checkpoint="new")


def test_rejects_unknown_layers(lake):
    with pytest.raises(ValueError, match="gold"):
        Ingest(lake, ["gold"])
