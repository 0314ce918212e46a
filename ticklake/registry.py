"""Schema registry backed by a version table and a field change log."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    current_timestamp,
    lit,
    max_by,
    zeroifnull,
)

from ticklake.functions.names import name_array, parse_names
from ticklake.operators import drift
from ticklake.operators.decode import extract_payload_shapes
from ticklake.operators.ranking import newest
from ticklake.operators.versioning import find_schema_changes
from ticklake.schemas import (
    ARRIVAL_ORDER,
    BASELINE_FIELDS,
    CHANGE_LOG_SCHEMA,
    VERSION_TABLE_SCHEMA,
)
from ticklake.session import run_concurrently
from ticklake.sources.table import Table
from ticklake.sources.workspace import materialize

BASELINE_VERSION = "v1"

# Sort order of the change log, oldest first.
LOG_ORDER = ("detected_at", *ARRIVAL_ORDER, "change_type", "field_name")


class _RegistryState(NamedTuple):
    versions: int = 0
    last_id: int = 0
    has_baseline: bool = False
    names: Sequence[str] = BASELINE_FIELDS


class SchemaRegistry:
    """Tracks a feed's top-level field *names*. The version with the highest id is current.

    The constructor only references the tables, which is enough for reads; use ``open`` to initialise them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = Table(spark, f"{path}/versions", VERSION_TABLE_SCHEMA)
        self.changes = Table(spark, f"{path}/changes", CHANGE_LOG_SCHEMA)
        # Part of the change log, stored separately because a stream only appends here but may rewrite ``changes``.
        self.removals = Table(spark, f"{path}/removals", CHANGE_LOG_SCHEMA)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "SchemaRegistry":
        """Create the tables if missing, and register the baseline unless a v1 row already exists."""
        registry = cls(spark, path)
        registry.changes.create()
        state = registry._state()
        if not state.has_baseline:
            field_names = name_array(BASELINE_FIELDS)
            now = current_timestamp()
            version_columns = drift.build_version_entry(
                lit(state.last_id + 1), lit(1), field_names, now
            )
            registry.versions.append(
                spark.range(1, numPartitions=1).select(*version_columns)
            )
        return registry

    def current(self) -> DataFrame:
        """Return the current version's row, if any, with its parsed field ``names`` (null if unparseable)."""
        return newest(self.versions.read(), ["id"], 1).withColumn(
            "names", parse_names(col("fields"))
        )

    def current_fields(self) -> list[str]:
        """Return the current version's field names, falling back to the baseline if missing or unparseable."""
        return list(self._state().names)

    def history(self) -> DataFrame:
        """Return all versions, numbered from the oldest, with their field changes."""
        return drift.build_version_history(self.versions.read())

    def change_log(self) -> DataFrame:
        """Return all change log entries."""
        return self.changes.read().union(self.removals.read())

    def recent_changes(self, limit: int = 50) -> DataFrame:
        """Return the most recent change log entries."""
        return newest(self.change_log(), LOG_ORDER, limit)

    def log_drift(self, messages_df: DataFrame) -> DataFrame:
        """Log and return each message's schema drift from the current version, without registering a new one."""
        diff_df = drift.compare_field_names(
            extract_payload_shapes(messages_df), name_array(self.current_fields())
        )
        return self.changes.read([self._log(diff_df)])

    def track_changes(self, messages_df: DataFrame) -> DataFrame:
        """Log schema changes in arrival order and register a version for each message that introduces one.

        Each version contains only the baseline fields plus that message's new fields, so every schema
        transition is recorded. ``SchemaDriftTracker`` maintains an additive-only schema instead. Returns the
        messages that triggered a registration, with their field changes and version columns.
        """
        state = self._state()
        changes_df = materialize(
            find_schema_changes(extract_payload_shapes(messages_df), state.names)
        )
        field_names = concat(name_array(BASELINE_FIELDS), "new_fields")
        change_no = col("change_no")
        version_columns = drift.build_version_entry(
            change_no + state.last_id,
            change_no + state.versions,
            field_names,
            current_timestamp(),
        )
        registered_df = changes_df.select(
            "*", field_names.alias("names"), *version_columns
        )
        run_concurrently(
            self.spark,
            [
                partial(self._log, changes_df),
                partial(self.versions.append, registered_df),
            ],
        )
        return registered_df

    def _log(self, diff_df: DataFrame) -> str:
        return self.changes.append(
            drift.build_log_entries(drift.explode_changes(diff_df), current_timestamp())
        )

    def _state(self) -> _RegistryState:
        if not self.versions.loads():
            return _RegistryState()
        summary_df = self.versions.read().agg(
            count("*").alias("versions"),
            zeroifnull(F.max("id")).alias("last_id"),
            (count_if(col("version") == BASELINE_VERSION) > 0).alias("has_baseline"),
            max_by("fields", "id").alias("names"),
        )
        field_names = coalesce(parse_names(col("names")), name_array(BASELINE_FIELDS))
        return _RegistryState(*summary_df.withColumn("names", field_names).first())
