"""Lake tables populated by the ingestion pipeline."""

from collections.abc import Sequence
from copy import copy
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ticklake.schemas import (
    BATCH_COUNTS_SCHEMA,
    BRONZE_SCHEMA,
    DEAD_LETTER_SCHEMA,
    MESSAGE_KEY,
    SILVER_SCHEMA,
    TICK_SCHEMA,
    record,
)
from ticklake.sources.delta import DeltaTable
from ticklake.sources.table import RetractableTable, Table

LAYERS = ("bronze", "silver", "dead_letters")
FORMATS = ("parquet", "orc", "delta")

# Partition columns per layer. The dead-letter table is unpartitioned.
BRONZE_PARTITION_COLUMNS = ("exchange", "schema_version")
SILVER_PARTITION_COLUMNS = ("symbol",)


class Lake:
    """The lake layers for one feed. Each is stored under ``root`` unless its path is overridden.

    * ``bronze`` contains every message as received, with typed columns and the raw payload.
    * ``silver`` contains the valid ticks, deduplicated and enriched.
    * ``dead_letters`` contains the rejected messages with their payload and rejection reason.
    * ``batch_counts`` records each batch's row counts by destination.

    The ``table_format`` and the payload fields promoted to columns are persisted, so neither has to be
    specified again. For formats other than Parquet, table paths are suffixed with the format name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        bronze: str | None = None,
        silver: str | None = None,
        dead_letters: str | None = None,
        table_format: str | None = None,
    ):
        self.spark = spark
        path_overrides = dict(zip(LAYERS, [bronze, silver, dead_letters]))
        self._paths = {
            name: path_overrides.get(name) or f"{root}/{name}"
            for name in (*LAYERS, "batch_counts")
        }
        self._settings = Table(
            spark, f"{root}/settings", "table_format string, promoted_fields string"
        )
        stored_format, promoted_ddl = (
            self._settings.read().first() if self._settings.loads() else ("parquet", "")
        )
        self._lay_out(
            stored_format,
            StructType.fromDDL(promoted_ddl) if promoted_ddl else record(),
        )
        if table_format not in (None, stored_format):
            if any(table.folder.exists() for table in self.layers.values()):
                raise ValueError(
                    f"{root} holds {stored_format} tables; convert them to use {table_format}"
                )
            self._lay_out(table_format, self.promoted_fields)
            self.remember()

    @property
    def layers(self) -> dict[str, Table | DeltaTable]:
        """The bronze, silver and dead-letter tables, keyed by layer name."""
        return dict(zip(LAYERS, [self.bronze, self.silver, self.dead_letters]))

    @property
    def tables(self) -> list[Table | DeltaTable]:
        """All layer tables plus the batch counts table."""
        return [*self.layers.values(), self.batch_counts]

    @property
    def tick_schema(self) -> StructType:
        """The tick schema, including payload fields promoted to columns."""
        return record(TICK_SCHEMA, self.promoted_fields)

    def changed(
        self, table_format: str | None = None, more_fields: StructType = record()
    ) -> Self:
        """Return a copy with a different format or additional fields. Nothing is persisted until ``remember``."""
        retained_fields = StructType(
            [
                field
                for field in self.promoted_fields
                if field.name not in more_fields.names
            ]
        )
        lake = copy(self)
        lake._lay_out(
            table_format or self.table_format, record(retained_fields, more_fields)
        )
        return lake

    def remember(self) -> None:
        """Persist the table format and promoted fields so that they apply whenever the lake is reopened."""
        settings = {
            "table_format": lit(self.table_format),
            "promoted_fields": lit(self.promoted_fields.toDDL()),
        }
        self._settings.replace(
            self.spark.range(1, numPartitions=1).withColumns(settings)
        )

    def _lay_out(self, table_format: str, promoted_fields: StructType) -> None:
        if table_format not in FORMATS:
            raise ValueError(
                f"unknown table format {table_format}; choose from {FORMATS}"
            )
        self.table_format, self.promoted_fields = table_format, promoted_fields
        self.bronze = self._table(
            "bronze", record(BRONZE_SCHEMA, promoted_fields), BRONZE_PARTITION_COLUMNS
        )
        self.silver = self._table(
            "silver",
            record(SILVER_SCHEMA, promoted_fields),
            SILVER_PARTITION_COLUMNS,
            MESSAGE_KEY,
        )
        self.dead_letters = self._table(
            "dead_letters", record(DEAD_LETTER_SCHEMA, promoted_fields)
        )
        self.batch_counts = self._table("batch_counts", BATCH_COUNTS_SCHEMA)

    def _table(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        key: Sequence[str] = (),
    ) -> Table | DeltaTable:
        path = (
            self._paths[name]
            if self.table_format == "parquet"
            else f"{self._paths[name]}.{self.table_format}"
        )
        if self.table_format == "delta":
            return DeltaTable(self.spark, path, schema, partition_by, key)
        if key:
            return RetractableTable(
                self.spark, path, schema, key, partition_by, self.table_format
            )
        return Table(self.spark, path, schema, partition_by, self.table_format)
