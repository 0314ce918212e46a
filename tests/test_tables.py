"""Table writes are atomic and idempotent, and never delete files written by an earlier run."""

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, date_from_unix_date, expr, raise_error, when

from tests.builders import list_data_files
from tests.compare import assert_rows_equal, to_sorted_tuples
from tests.odd_data import EDGE_CASE_NAMES
from ticklake.schemas import as_schema
from ticklake.sources.table import RetractableTable, LoadRanges, Table
from ticklake.sources.upserts import DailyTable, sum_aggregates

TABLE_SCHEMA = "id bigint, symbol string"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), TABLE_SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), TABLE_SCHEMA, ["symbol"])


def test_missing_table_reads_as_empty(table):
    assert table.read().isEmpty() and table.files().isEmpty()
    assert table.read().dtypes == [("id", "bigint"), ("symbol", "string")]


def test_append_is_idempotent_per_load(table, rows):
    table.append(rows((1, "A")), load=0)
    table.append(rows((2, "B")), load=1)
    table.append(rows((3, "C")))
    table.append(rows((2, "B")), load=1)
    assert_rows_equal(table.read(), [(1, "A"), (2, "B"), (3, "C")])


@pytest.mark.parametrize("partition_by", [[], ["symbol"]])
def test_empty_append_writes_no_files(spark, tmp_path, rows, partition_by):
    Table(spark, str(tmp_path), TABLE_SCHEMA, partition_by).append(rows(), load=0)
    assert not list(tmp_path.iterdir())


def test_table_is_readable_by_external_parquet_reader(table, rows):
    table.append(rows((1, "A")), load=0)
    table.append(rows((2, "B")), load=1)
    relation = duckdb.read_parquet(
        f"{table.location().path}/**/*.parquet", hive_partitioning=True
    )
    assert sorted(relation.select("id, symbol").fetchall()) == [(1, "A"), (2, "B")]


def test_partition_values_support_special_characters(table, rows):
    values = list(enumerate([*EDGE_CASE_NAMES, "nul\0byte"]))
    table.append(rows(*values))
    assert_rows_equal(
        table.read(), [(row_id, symbol or None) for row_id, symbol in values]
    )


def test_filter_prunes_partitions(table, rows, tmp_path):
    table.append(rows((1, "A"), (2, "B")))
    (pruned_file,) = [
        path for path in list_data_files(tmp_path) if path.parent.name == "symbol=B"
    ]
    pruned_file.write_bytes(b"made unreadable for the test")
    assert_rows_equal(table.read().filter(col("symbol") == "A"), [(1, "A")])


def test_append_matches_columns_by_name_and_supports_schema_evolution(spark, table):
    table.append(
        spark.createDataFrame(
            [("ignored", "A", 1)], "extra string, symbol string, id int"
        )
    )
    table.with_columns(as_schema("note string")).append(
        spark.createDataFrame([(2, "new")], "id bigint, note string")
    )
    assert_rows_equal(
        table.with_stored_columns().read(), [(1, "A", None), (2, None, "new")]
    )


def test_replace_preserves_old_files_and_load_id(table, rows, tmp_path):
    table.append(rows((1, "A"), (2, "B")), load=4)
    snapshot_df = table.read()
    files_before = list_data_files(tmp_path)
    table.replace(table.read().filter("id = 2"))
    assert_rows_equal(table.read(), [(2, "B")])
    assert snapshot_df.count() == 2 and files_before < list_data_files(tmp_path)
    table.replace(rows())
    assert table.read().isEmpty() and table.has_load(4) and not table.has_load(5)


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows, write):
    table = Table(spark, str(tmp_path), TABLE_SCHEMA)
    table.append(rows((1, "A")))
    failing_df = spark.range(100).withColumn(
        "symbol", when(col("id") == 99, raise_error("lost")).otherwise("B")
    )
    with pytest.raises(PySparkException):
        write(table, failing_df)
    assert_rows_equal(table.read(), [(1, "A")])


def test_job_expires_only_its_own_versions(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr("ticklake.sources.table.KEPT_WRITES", 1)
    Table(spark, str(tmp_path), TABLE_SCHEMA).replace(rows((0, "earlier run")))
    table = Table(spark, str(tmp_path), TABLE_SCHEMA)
    for load_id in range(3):
        table.replace(rows((load_id, "A")), load_id)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "version=1",
        "version=4",
    ]


def test_retractions_apply_until_table_is_replaced(spark, tmp_path, rows):
    table = RetractableTable(spark, str(tmp_path), TABLE_SCHEMA, key=["id"])
    table.append(rows((1, "A"), (2, "B")), load=0)
    table.retract(rows((1, "A")), load=1)
    assert_rows_equal(table.read(), [(2, "B")])
    table.replace(rows((1, "rebuilt")))
    assert_rows_equal(table.read(), [(1, "rebuilt")])


def test_load_ranges_returns_only_overlapping_loads(table, rows):
    for load_id, ids in enumerate([(1, 5), (5, 9), (20, 30)]):
        table.append(rows(*[(row_id, "A") for row_id in ids]), load_id)
    ranges = LoadRanges(table, "id")
    assert ranges.overlapping(5, 19, except_load=3) == ["0", "1"]
    assert ranges.overlapping(9, 25, except_load=2) == ["1"]


class TestDailyTable:
    @staticmethod
    def open(spark, path):
        return DailyTable(
            spark,
            str(path),
            "hour int, ticks bigint",
            date_from_unix_date(expr("int(hour / 24)")),
        )

    @staticmethod
    def add(table, load, *counts):
        table.upsert(
            table.spark.createDataFrame(list(counts), table.schema),
            ["hour"],
            sum_aggregates("ticks"),
            load,
        )

    def test_upsert_is_idempotent_and_rewrites_only_affected_days(
        self, spark, tmp_path
    ):
        table = self.open(spark, tmp_path)
        self.add(table, 0, (1, 10), (25, 20), (26, 5))
        self.add(table, 1, (25, 1), (49, 2))
        self.add(self.open(spark, tmp_path), 1, (25, 1), (49, 2))
        self.add(table, 2)
        assert_rows_equal(
            self.open(spark, tmp_path).read(), [(1, 10), (25, 21), (26, 5), (49, 2)]
        )
        assert table.days() == {"1970-01-01": 0, "1970-01-02": 1, "1970-01-03": 1}

    def test_rewrite_with_no_rows_clears_day(self, spark, tmp_path):
        table = self.open(spark, tmp_path)
        self.add(table, 0, (1, 10), (25, 20))
        table.rewrite(table.read().limit(0), 1, days=["1970-01-01"])
        assert to_sorted_tuples(table.read()) == [(25, 20)]

    def test_job_expires_only_its_own_superseded_loads(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr("ticklake.sources.upserts.KEPT_WRITES", 0)
        self.add(self.open(spark, tmp_path), 0, (1, 1))
        table = self.open(spark, tmp_path)
        for load_id, hour in enumerate([25, 1, 1], start=1):
            self.add(table, load_id, (hour, 1))
        assert sorted(path.name for path in tmp_path.iterdir()) == [
            "load=0",
            "load=1",
            "load=3",
        ]
        assert_rows_equal(table.read(), [(1, 3), (25, 1)])
