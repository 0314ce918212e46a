"""Parquet or ORC tables with one directory per write::

    <table>/version=<v>/load=<n>/<partition columns>/part-*.parquet

A *load* is a micro-batch or a daily batch. Spark writes it to a hidden staging directory, which is committed
with a single rename. Existing loads are skipped, so retries are idempotent. Overwriting a table creates a new
*version* and leaves the old files in place. The latest version is a standard partitioned dataset.
Compacted copies of its loads are stored alongside it in ``merged_from_<v>`` and are read instead of the originals.

A table supports one writer at a time and requires a file system with atomic directory renames.
"""

import math
from collections import deque
from collections.abc import Collection, Sequence
from copy import copy
from functools import reduce
from itertools import groupby
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StringType, StructType, TimestampType

from ticklake.schemas import as_schema, record
from ticklake.sources.files import Folder, ScratchFolder

LOAD_COLUMN = "load"

# A running job retains its own superseded output for this many writes, since readers may still be using it.
KEPT_WRITES = 60

_SCAN_METADATA_SCHEMA = record(
    load=StringType(),
    _metadata=record(file_path=StringType(), file_modification_time=TimestampType()),
)

# Partition values come from payloads. A value that is not a valid directory name would fail the write, so
# those rows go to a fallback partition and keep their original value in a backup column.
_SAFE_PARTITION_PATTERN = r"\A(?!_)[\w ./:^=+-]{1,64}(?<!_)\z"
_FALLBACK_PARTITION_VALUE = "__other__"


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Align ``rows`` to a schema by column name, dropping extra columns and filling missing ones with null."""
    existing_columns = set(rows.columns)
    return rows.select(
        *[
            name if name in existing_columns else lit(None).alias(name)
            for name in schema.names
        ]
    ).to(schema)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(0).select().limit(0), schema)


class Table:
    """A table with an explicit schema, stored at ``path``. A table that does not exist yet reads as empty.

    Empty strings in partition columns are stored as null, which is standard Spark behavior.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = as_schema(schema)
        self.partition_by = tuple(partition_by)
        self.file_format = file_format
        self._spare_columns = {
            name: f"_real_{name}"
            for name in partition_by
            if self.schema[name].dataType == StringType()
        }
        self._own_versions: deque[ScratchFolder] = deque()
        self._appended_up_to: int | None = None

    def version(self) -> int:
        """Return the current version number, which increases with each overwrite."""
        return max(map(int, self.folder.names("version=")), default=0)

    def location(self) -> Folder:
        """Return the directory of the current version."""
        return self.folder / f"version={self.version()}"

    def loads(self) -> list[str]:
        """Return all load names: numeric IDs, or generated labels for compacted and unnumbered loads."""
        return self._merged_loads() + self.unmerged_loads()

    def unmerged_loads(self) -> list[str]:
        """Return the names of the loads written since the last compaction (``merge``)."""
        max_merged_id, max_merged_seq = self._reach(self._merged_loads(), -math.inf)

        def is_unmerged(name: str) -> bool:
            load_id, append_seq = self._reach([name])
            return load_id > max_merged_id or append_seq > max_merged_seq

        return list(filter(is_unmerged, self.location().names(f"{LOAD_COLUMN}=")))

    def last_load(self) -> int:
        """Return the highest committed load ID, or -1 if there is none. Loads are written in ascending order."""
        return self._reach(self.loads())[0]

    def has_load(self, load: int) -> bool:
        """Return whether this load or a later one has been committed."""
        return load <= self.last_load()

    def read(
        self, loads: Collection[str] | None = None, extra: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Read a snapshot of the given loads (all by default). Later writes do not affect the result.

        ``extra`` selects columns that are only available at scan time: ``LOAD_COLUMN`` and ``_metadata`` fields.
        """
        return self.read_paths(self._load_paths(loads), extra)

    def read_paths(
        self, paths: Sequence[str], extra: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Read specific files or directories of the table, including partition columns."""
        columns = [*self.schema.names, *extra]
        if not paths:
            return empty_dataframe(
                self.spark, record(self.schema, _SCAN_METADATA_SCHEMA)
            ).select(*columns)
        storage_schema = record(
            self.schema,
            **dict.fromkeys([*self._spare_columns.values(), LOAD_COLUMN], StringType()),
        )
        scans = [
            self.spark.read.load(
                list(group_paths), self.file_format, storage_schema, basePath=base_path
            )
            for base_path, group_paths in groupby(
                sorted(paths), lambda path: path.rpartition(f"/{LOAD_COLUMN}=")[0]
            )
        ]
        # Hidden metadata columns are lost in a union, so select the extra columns from each scan first.
        scans = [scan.select(*self._spare_columns.values(), *columns) for scan in scans]
        stored_df = reduce(DataFrame.union, scans)
        if not self._spare_columns:
            return stored_df
        # Union two branches instead of using a single coalesce, to preserve partition pruning.
        is_fallback = reduce(
            or_,
            [
                col(name).eqNullSafe(_FALLBACK_PARTITION_VALUE)
                for name in self._spare_columns
            ],
        )
        original_values = {
            name: coalesce(backup, name) for name, backup in self._spare_columns.items()
        }
        restored_df = stored_df.filter(is_fallback).withColumns(original_values)
        return (
            stored_df.filter(~is_fallback)
            .union(restored_df)
            .drop(*self._spare_columns.values())
        )

    def files(self, loads: Collection[str] | None = None) -> DataFrame:
        """List the ``path``, ``modificationTime`` and ``length`` of each data file without reading its contents."""
        paths = self._load_paths(loads)
        if not paths:
            return empty_dataframe(
                self.spark,
                as_schema("path string, modificationTime timestamp, length bigint"),
            )
        pattern = f"*.{self.file_format}"
        files_df = self.spark.read.load(
            paths, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
        )
        return files_df.drop("content")

    def with_columns(self, columns: StructType) -> Self:
        """Return a copy of this table with additional columns, which are null for rows written without them."""
        existing_names = {*self.schema.names, *self._spare_columns.values()}
        extended = copy(self)
        extended.schema = record(
            self.schema,
            as_schema(StructType([f for f in columns if f.name not in existing_names])),
        )
        return extended

    def with_stored_columns(self, loads: Collection[str] | None = None) -> Self:
        """Return this table with the merged schema of ``loads`` (all by default), so rewrites keep every column."""
        if self.files(loads).isEmpty():
            return self
        reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        return self.with_columns(
            reader.load(self._load_paths(loads), self.file_format).schema
        )

    def create(self) -> None:
        """Write an empty data file if the table has no loads yet, so other tools can infer its schema."""
        if not self.loads():
            staging_dir = self.folder.scratch("_staged")
            staging_dir.write(
                empty_dataframe(self.spark, self.schema),
                self.file_format,
                self.partition_by,
            )
            staging_dir.publish_as(self.location() / f"{LOAD_COLUMN}=base")

    def append(self, rows: DataFrame, load: int | None = None) -> str:
        """Append ``rows`` and return the load name. Commits nothing if ``load`` exists or the input is empty."""
        load_name = (
            f"added{self._reach(self.loads())[1] + 1}" if load is None else str(load)
        )
        if load is None or not self._is_appended(load):
            staging_dir = self._write(rows, load_name)
            if staging_dir.names(f"{LOAD_COLUMN}="):
                staging_dir.publish_part(f"{LOAD_COLUMN}={load_name}", self.location())
            staging_dir.discard()
        return load_name

    def replace(
        self, rows: DataFrame, load: int | None = None, arrange: bool = True
    ) -> None:
        """Overwrite the table unless ``load`` is already committed. ``rows`` may be derived from this table.

        If ``arrange`` is false, rebalancing is skipped and the partitioning of ``rows`` determines the output files.
        """
        last_load = self.last_load()
        if load is None or load > last_load:
            self.start_version(rows, last_load if load is None else load, arrange)

    def start_version(
        self, rows: DataFrame, last_load: int, arrange: bool = True
    ) -> None:
        """Write ``rows`` as a new table version that covers all loads up to ``last_load``."""
        load_name = str(last_load) if last_load >= 0 else "base"
        staging_dir = self._write(rows, load_name, arrange)
        (staging_dir / f"{LOAD_COLUMN}={load_name}").create()
        staging_dir.publish_as(self.folder / f"version={self.version() + 1}")
        self._appended_up_to = last_load
        self._own_versions.append(staging_dir)
        if len(self._own_versions) > KEPT_WRITES:
            self._own_versions.popleft().discard()

    def merge(self, rows: DataFrame) -> None:
        """Write ``rows`` as a compacted load that supersedes ``unmerged_loads``, keeping the input partitioning."""
        load_name = "upto{}_added{}".format(*self._reach(self.loads()))
        staging_dir = self._write(rows, load_name, arrange=False)
        staging_dir.publish_part(f"{LOAD_COLUMN}={load_name}", self._merged_folder())
        staging_dir.discard()

    def ranges(self, column: str) -> "LoadRanges":
        """Return a min/max index on an integer column, for range reads that avoid a full table scan."""
        return LoadRanges(self, column)

    def _is_appended(self, load: int) -> bool:
        """Check for a load like ``has_load``, but list the loads only once instead of on every append."""
        if self._appended_up_to is None:
            self._appended_up_to = self.last_load()
        return (
            load <= self._appended_up_to
            or (self.location() / f"{LOAD_COLUMN}={load}").exists()
        )

    @staticmethod
    def _reach(names: Collection[str], default: float = -1) -> tuple[int, int]:
        """Return the highest load ID and the highest ``added<n>`` sequence number covered by these loads."""
        parts = [
            name.removeprefix("upto").replace("_", "").partition("added")
            for name in names
            if name != "base"
        ]
        return tuple(
            max((int(part[index]) for part in parts if part[index]), default=default)
            for index in (0, 2)
        )

    def _merged_folder(self) -> Folder:
        return self.folder / f"merged_from_{self.version()}"

    def _merged_loads(self) -> list[str]:
        return self._merged_folder().names(f"{LOAD_COLUMN}=")

    def _load_paths(self, loads: Collection[str] | None = None) -> list[str]:
        merged_dir = self._merged_folder()
        version_dir = self.location()
        names = self.loads() if loads is None else loads
        folders = [
            (merged_dir if name.startswith("upto") else version_dir)
            / f"{LOAD_COLUMN}={name}"
            for name in names
        ]
        return [folder.path for folder in folders if loads is None or folder.exists()]

    def _write(
        self, rows: DataFrame, load_name: str, arrange: bool = True
    ) -> ScratchFolder:
        """Write a load to a new staging directory and return it. Empty input produces no load subdirectory."""
        rows = conform_to_schema(rows, self.schema)
        if arrange and self.partition_by:
            # Colocate each partition's rows while splitting skewed partitions across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        storage_columns = {LOAD_COLUMN: lit(load_name)}
        for name, backup in self._spare_columns.items():
            is_unsafe = (col(name) != "") & ~col(name).rlike(_SAFE_PARTITION_PATTERN)
            storage_columns |= {
                name: when(is_unsafe, _FALLBACK_PARTITION_VALUE).otherwise(col(name)),
                backup: when(is_unsafe, col(name)),
            }
        staging_dir = self.folder.scratch("_staged")
        staging_dir.write(
            rows.withColumns(storage_columns),
            self.file_format,
            [LOAD_COLUMN, *self.partition_by],
        )
        return staging_dir


class RetractableTable(Table):
    """A table that supports merge-on-read deletes by ``key``, which must be unique and non-null.

    Out-of-order data can invalidate a row that a stream has already written. Recording a tombstone is much
    cheaper than rewriting the load. Reads filter out retracted rows, and the next overwrite removes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        super().__init__(spark, path, schema, partition_by, file_format)
        self.key = list(key)

    def retract(self, keys_df: DataFrame, load: int) -> None:
        """Permanently retract the rows with these keys by writing tombstones."""
        self._retractions().append(keys_df, load)

    def read_paths(
        self, paths: Sequence[str], extra: Sequence[Column | str] = ()
    ) -> DataFrame:
        df = super().read_paths(paths, extra)
        retractions = self._retractions()
        if not retractions.loads():
            return df
        return df.join(retractions.read(), self.key, "left_anti").select(*df.columns)

    def _retractions(self) -> Table:
        key_schema = StructType([self.schema[name] for name in self.key])
        return Table(
            self.spark,
            f"{self.folder.path}/retracted_from_{self.version()}",
            key_schema,
        )


class LoadRanges:
    """Per-load min/max statistics on an integer column, used for data skipping in range queries.

    A job records each load's range before writing it. Ranges are encoded in the names of empty marker directories,
    so one listing recovers them after a restart. Only loads without a marker, such as compacted ones, are scanned.
    """

    def __init__(self, table: Table, column: str):
        self.table = table
        self.column = column
        self._notes: Folder | None = None
        self._ranges: dict[str, tuple[int, int]] = {}

    def note(self, load: int | str, low: int, high: int) -> None:
        """Record ``[low, high]`` as the value range of a load, unless it already has one."""
        self._follow_version()
        if str(load) not in self._ranges:
            (self._notes / f"{load},{low},{high}").create()
            self._ranges[str(load)] = low, high

    def span(self) -> tuple[int, int] | None:
        """Return the lower and upper bounds across all loads, or None if there are no values."""
        ranges = [self._ranges[name] for name in self.overlapping(-math.inf, math.inf)]
        return (
            (min(low for low, _ in ranges), max(high for _, high in ranges))
            if ranges
            else None
        )

    def note_span(self, low: int, high: int) -> None:
        """Record the range for every load of a newly rewritten table, avoiding a scan to compute it."""
        for load in self.table.loads():
            (
                self.table.folder
                / f"{self.column}_ranges_of_{self.table.version()}"
                / f"{load},{low},{high}"
            ).create()

    def overlapping(
        self, low: float, high: float, except_load: int | None = None
    ) -> list[str]:
        """Return the loads whose range overlaps ``[low, high]``, excluding the in-progress ``except_load``."""
        self._follow_version()
        names = [
            name
            for name, (load_min, load_max) in self._ranges.items()
            if load_min <= high and low <= load_max
        ]
        return sorted(name for name in names if name != str(except_load))

    def read(self, low: int, high: int, except_load: int | None = None) -> DataFrame:
        """Read all rows with a value in ``[low, high]``, including retracted rows."""
        table = self.table
        base_table = Table(
            table.spark,
            table.folder.path,
            table.schema,
            table.partition_by,
            table.file_format,
        )
        return base_table.read(self.overlapping(low, high, except_load)).filter(
            col(self.column).between(low, high)
        )

    def _follow_version(self) -> None:
        stats_dir = (
            self.table.folder / f"{self.column}_ranges_of_{self.table.version()}"
        )
        if self._notes and self._notes.path == stats_dir.path:
            return
        loads = set(self.table.loads())
        stats = {
            name: (int(low), int(high))
            for name, low, high in (marker.split(",") for marker in stats_dir.names())
        }
        self._notes, self._ranges = stats_dir, {
            name: stats[name] for name in loads & stats.keys()
        }
        if unindexed_loads := loads - stats.keys():
            by_load = (
                self.table.read(unindexed_loads, [LOAD_COLUMN])
                .dropna(subset=self.column)
                .groupBy(LOAD_COLUMN)
            )
            for name, low, high in by_load.agg(
                F.min(self.column), F.max(self.column)
            ).collect():
                self.note(name, low, high)


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema, partition_by)
    table.replace(rows)
    return table.read()
