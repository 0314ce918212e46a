"""Delta tables for storage without atomic renames. Requires the Delta Lake connector on the session's classpath."""

from collections.abc import Collection, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import LongType, StructType

from ticklake.schemas import as_schema, record
from ticklake.sources.files import Folder
from ticklake.sources.table import LOAD_COLUMN, conform_to_schema, empty_dataframe

CONNECTOR = "delta"


class DeltaTable:
    """The subset of the ``Table`` interface used by the consumer and full-layer rewrites. Compact with Delta's tools.

    Each load is an idempotent transaction: Delta skips it if already committed. Each row also stores its load number.
    If ``key`` is set, rows can be retracted as in a ``RetractableTable``.
    """

    file_format = CONNECTOR

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = as_schema(schema)
        self.partition_by = tuple(partition_by)
        self.key = list(key)

    def write_options(self, load: int | None) -> dict[str, str]:
        """Return the Delta write options, including those for idempotent writes if ``load`` is given."""
        txn_options = (
            {}
            if load is None
            else {"txnAppId": f"ticklake:{self.folder.path}", "txnVersion": str(load)}
        )
        return {"mergeSchema": "true", **txn_options}

    def last_load(self) -> int:
        """Return the highest load number of any row, or -1 if there is none."""
        return self.written().agg(coalesce(F.max(LOAD_COLUMN), lit(-1))).first()[0]

    def has_load(self, load: int) -> bool:
        """Return whether this load, or a later one, has been written."""
        return load <= self.last_load()

    def written(self) -> DataFrame:
        """Return all rows with their ``LOAD_COLUMN``, including retracted rows."""
        schema = record(self.schema, **{LOAD_COLUMN: LongType()})
        if not self.folder.names():
            return empty_dataframe(self.spark, schema)
        return conform_to_schema(
            self.spark.read.load(self.folder.path, CONNECTOR), schema
        )

    def read(self, loads: Collection[str] | None = None) -> DataFrame:
        """Read the given loads (all by default), excluding retracted rows."""
        df = (
            self.written()
            if loads is None
            else self.written().filter(col(LOAD_COLUMN).isin(*map(int, loads)))
        )
        if self.key:
            df = df.join(self._retractions().read(), self.key, "left_anti")
        return df.select(*self.schema.names)

    def with_columns(self, columns: StructType) -> Self:
        """Return this table with additional columns, which are null in rows written without them."""
        schema = record(
            self.schema,
            StructType(
                [field for field in columns if field.name not in self.schema.names]
            ),
        )
        return type(self)(
            self.spark, self.folder.path, schema, self.partition_by, self.key
        )

    def with_stored_columns(self) -> Self:
        """Return this table extended with all data columns in the stored Delta schema."""
        if not self.folder.names():
            return self
        return self.with_columns(
            self.spark.read.load(self.folder.path, CONNECTOR).drop(LOAD_COLUMN).schema
        )

    def append(self, rows: DataFrame, load: int | None = None) -> None:
        """Append rows, unless ``load`` has already been committed."""
        self._write(rows, lit(load), "append", self.write_options(load))

    def replace(self, rows: DataFrame, arrange: bool = True) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.start_version(rows, self.last_load(), arrange)

    def start_version(
        self, rows: DataFrame, last_load: int, arrange: bool = True
    ) -> None:
        """Overwrite the table with ``rows``, treating them as the result of all loads up to ``last_load``."""
        self._write(
            rows, lit(last_load), "overwrite", self.write_options(None), arrange
        )
        if last_load >= 0:
            # Commit an empty transaction so that Delta skips any retry of that load.
            self.append(rows.limit(0), last_load)
        if self.key:
            self._retractions().start_version(rows.limit(0), last_load)

    def retract(self, keys: DataFrame, load: int) -> None:
        """Permanently retract the rows with the given keys."""
        self._retractions().append(keys, load)

    def ranges(self, column: str) -> "SkippingRanges":
        """Return a range reader for an integer column that avoids a full table scan."""
        return SkippingRanges(self, column)

    def _retractions(self) -> "DeltaTable":
        schema = StructType([self.schema[name] for name in self.key])
        return DeltaTable(self.spark, f"{self.folder.path}.retracted", schema)

    def _write(
        self,
        rows: DataFrame,
        load: Column,
        mode: str,
        options: dict[str, str],
        arrange: bool = True,
    ) -> None:
        rows = conform_to_schema(rows, self.schema).withColumn(
            LOAD_COLUMN, load.cast("long")
        )
        if arrange and self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.save(
            self.folder.path, CONNECTOR, mode, list(self.partition_by), **options
        )


class SkippingRanges:
    """The ``LoadRanges`` interface for a Delta table, using Delta's file statistics for data skipping."""

    def __init__(self, table: DeltaTable, column: str):
        self.table, self.column = table, column

    def note(self, load: int, low: int, high: int) -> None:
        """No-op: Delta collects min/max statistics automatically."""

    def span(self) -> None:
        """Return None, as Delta does not expose its min/max statistics."""

    def note_span(self, low: int, high: int) -> None:
        """No-op: Delta collects min/max statistics automatically."""

    def read(self, low: int, high: int, except_load: int | None = None) -> DataFrame:
        """Read all written rows with a value in the range, including retracted rows."""
        df = self.table.written().filter(col(self.column).between(low, high))
        return (
            df
            if except_load is None
            else df.filter(~col(LOAD_COLUMN).eqNullSafe(except_load))
        ).drop(LOAD_COLUMN)
