"""Tests that maintenance jobs preserve rows when rewriting layers and are idempotent."""

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    make_bronze_row,
    list_data_files,
    append_data_file,
    make_event,
    make_dataframe,
    make_message,
    messages,
)
from tests.compare import assert_rows_equal, to_sorted_tuples
from ticklake import maintenance
from ticklake.functions.rules import passes_filter
from ticklake.operators.evolution import propose_columns
from ticklake.operators.refine import QUALITY_GATES
from ticklake.plans.maintenance.jobs import migrate_v1_to_v2
from ticklake.schemas import BRONZE_SCHEMA, as_schema
from ticklake.sources.datasets import read_dataset
from ticklake.sources.lake import Lake
from ticklake.sources.table import Table
from ticklake.sources.topics import raw_topic
from ticklake.streaming.ingest import Ingest

PAYLOADS = [
    make_event(1, price="41.0"),
    make_event(1, route="R1"),
    make_event(2, price=" 4.3e1 ", route=7),
    make_event(2, price="44"),
    make_event(3, price="-1"),
    make_event(4, price="45", symbol=None),
]


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def filled_lake(spark, tmp_path, lake):
    append_data_file(
        tmp_path,
        "raw_events",
        [make_message(payload, offset) for offset, payload in enumerate(PAYLOADS)],
    )
    Ingest(lake).catch_up(
        raw_topic(spark, str(tmp_path)).stream(), str(tmp_path / "checkpoint")
    )
    return lake


def test_rebuild_overwrites_silver_and_dead_letters(spark, filled_lake, odd_dir):
    bronze_df = read_dataset(spark, odd_dir, "bronze_ticks")
    maintenance.rebuild_from_bronze(bronze_df, filled_lake)
    first_run_rows = to_sorted_tuples(filled_lake.silver.read())
    maintenance.rebuild_from_bronze(
        bronze_df.union(bronze_df.filter(passes_filter())), filled_lake
    )
    assert_rows_equal(filled_lake.silver.read(), first_run_rows)
    assert (
        filled_lake.dead_letters.read().count()
        == bronze_df.filter(~passes_filter()).count()
    )


@pytest.mark.parametrize("gate", QUALITY_GATES)
def test_rebuild_from_bronze_reproduces_ingested_layers(spark, tmp_path, lake, gate):
    payloads = [*PAYLOADS, make_event(5, volume="many"), make_event(6, price=True)]
    append_data_file(
        tmp_path,
        "raw_events",
        [make_message(payload, offset) for offset, payload in enumerate(payloads)],
    )
    Ingest(lake, gate=QUALITY_GATES[gate]).catch_up(
        raw_topic(spark, str(tmp_path)).stream(), str(tmp_path / "checkpoint")
    )
    expected_prices = {
        "filter": [42.5, 42.5],
        "contract": [41.0, 43.0, -1.0, 1.0],
        "both": [42.5],
    }
    assert [
        price
        for _, price in to_sorted_tuples(lake.silver.read(), "kafka_offset", "price")
    ] == expected_prices[gate]

    silver_rows = to_sorted_tuples(lake.silver.read())
    dead_letter_rows = to_sorted_tuples(lake.dead_letters.read())
    maintenance.rebuild_from_bronze(lake.bronze.read(), lake, QUALITY_GATES[gate])
    assert_rows_equal(lake.silver.read(), silver_rows)
    assert_rows_equal(lake.dead_letters.read(), dead_letter_rows)


def test_repair_replays_is_idempotent(spark, lake, odd_dir):
    first_run_df = maintenance.repair_replays(
        read_dataset(spark, odd_dir, "bronze_ticks"), lake.bronze
    )
    second_run_df = maintenance.repair_replays(lake.bronze.read(), lake.bronze)
    assert_rows_equal(
        second_run_df,
        [
            (batch_id, count, count, 0, 0)
            for batch_id, count in to_sorted_tuples(
                first_run_df, "batch_id", "rows_after"
            )
        ],
    )


def test_compaction_preserves_rows_and_undeclared_columns(spark, lake):
    extended_table = lake.bronze.with_columns(as_schema("route string"))
    for load in range(3):
        df = make_dataframe(
            spark,
            "bronze_ticks",
            [make_bronze_row(1), make_bronze_row(1), make_bronze_row(2, exchange=None)],
        )
        extended_table.append(df.withColumn("route", lit("R1")), load)
    rows_before = to_sorted_tuples(extended_table.read())
    assert to_sorted_tuples(
        maintenance.compact(lake.bronze, whole=True), "rows", "files"
    ) == [(3, 3), (6, 3)]
    assert_rows_equal(extended_table.read(), rows_before)
    assert len(list_data_files(lake.bronze.location().path)) == 2


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_incremental_compaction_rewrites_only_new_loads(spark, tmp_path, file_format):
    table = Table(
        spark, str(tmp_path), "id bigint, symbol string", ["symbol"], file_format
    )
    single_row_df = spark.range(1).withColumn("symbol", lit("A"))
    for loads in [(0, 1, None), (None, 2), (), (3,)]:
        for load in loads:
            table.append(single_row_df, load)
        assert to_sorted_tuples(maintenance.compact(table), "rows", "files") == [
            (len(loads), len(loads))
        ] * bool(loads)
    table.append(single_row_df, 3)
    table.append(single_row_df, 4)
    assert (table.read().count(), table.files().count(), table.last_load()) == (7, 4, 4)


def test_compaction_splits_large_partition_of_identical_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), "value int")
    table.append(spark.range(0, 4_000, numPartitions=20).select(lit(1).alias("value")))
    maintenance.compact(table, rows_per_file=1_000)
    row_counts = [
        count
        for _, count in to_sorted_tuples(
            table.read(extra=["_metadata.file_path"]).groupBy("file_path").count()
        )
    ]
    assert sum(row_counts) == 4_000 and len(row_counts) == 4 and max(row_counts) < 1_200


def assert_reprocessed(lake):
    assert to_sorted_tuples(lake.silver.read(), "kafka_offset", "price", "spread") == [
        (1, 42.5, 0.04),
        (2, 43.0, 0.04),
    ]
    assert to_sorted_tuples(lake.dead_letters.read(), "kafka_offset") == [(4,), (5,)]


def test_reprocessing_recovers_string_prices_once(filled_lake, tmp_path):
    reprocessed_df = maintenance.reprocess_dead_letters(filled_lake)
    statuses = [
        status
        for _, status in to_sorted_tuples(reprocessed_df, "kafka_offset", "status")
    ]
    assert statuses == ["duplicate", "recovered", "duplicate", "dead", "dead"]
    assert_reprocessed(filled_lake)
    files = list_data_files(tmp_path)
    maintenance.reprocess_dead_letters(filled_lake)
    assert list_data_files(tmp_path) == files


def test_reprocessing_keeps_contract_violations_in_dead_letters(spark, tmp_path, lake):
    payloads = [make_event(1, price="41"), make_event(2, price="42", volume="many")]
    append_data_file(
        tmp_path,
        "raw_events",
        [make_message(payload, offset) for offset, payload in enumerate(payloads)],
    )
    Ingest(lake, gate=QUALITY_GATES["both"]).catch_up(
        raw_topic(spark, str(tmp_path)).stream(), str(tmp_path / "checkpoint")
    )
    reprocessed_df = maintenance.reprocess_dead_letters(lake)
    assert to_sorted_tuples(reprocessed_df, "kafka_offset", "status") == [
        (0, "recovered"),
        (1, "dead"),
    ]


def test_interrupted_reprocessing_completes_on_retry(filled_lake, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(filled_lake.dead_letters, "replace", lambda _: 1 / 0)
        maintenance.reprocess_dead_letters(filled_lake)
    maintenance.reprocess_dead_letters(filled_lake)
    assert_reprocessed(filled_lake)


def test_backfill_adds_columns_and_preserves_existing_data(filled_lake):
    rows_before = to_sorted_tuples(filled_lake.bronze.read())
    for ddl in ("route string", "route string", "depth double"):
        filled_lake = maintenance.backfill_fields(filled_lake, as_schema(ddl))
    bronze_df = filled_lake.bronze.read()
    assert_rows_equal(bronze_df.select(*BRONZE_SCHEMA.names), rows_before)
    assert to_sorted_tuples(
        bronze_df.dropna(subset="route"), "kafka_offset", "route", "depth"
    ) == [(1, "R1", None), (2, "7", None)]


def test_backfill_accepts_proposed_columns_unless_names_conflict(spark, filled_lake):
    payloads = [
        make_event(
            Price=1.5,
            lot=n,
            halted=False,
            tags=["a"],
            route=7 if n else "R1",
            void=None,
        )
        for n in range(20)
    ]
    proposed_df = propose_columns(
        messages(spark, [*payloads, make_event(lot=0.5, route="R2")])
    )
    expected = [
        ("Price", 20, "double", 0, True),
        ("lot", 21, "bigint", 1, False),
        ("halted", 20, "boolean", 0, False),
        ("tags", 20, "array<string>", 0, False),
        ("route", 21, "string", 0, False),
    ]
    assert_rows_equal(proposed_df, expected)
    column_defs = [f"{name} {data_type}" for name, _, data_type, _, _ in expected]
    with pytest.raises(ValueError, match="Price"):
        maintenance.backfill_fields(filled_lake, as_schema(", ".join(column_defs)))
    assert (
        "tags"
        in maintenance.backfill_fields(
            filled_lake, as_schema(", ".join(column_defs[1:]))
        )
        .bronze.read()
        .columns
    )


def test_migration_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = to_sorted_tuples(migrate_v1_to_v2(spark, odd_dir, str(tmp_path)))
    assert_rows_equal(migrate_v1_to_v2(spark, odd_dir, str(tmp_path)), first_run_rows)
