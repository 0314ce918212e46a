"""Data contract validation and schema registry jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from ticklake.functions.names import join_names
from ticklake.operators.decode import extract_payload_shapes
from ticklake.operators.drift import build_version_history, summarise_version_usage
from ticklake.operators.validation import validate
from ticklake.registry import SchemaRegistry
from ticklake.schemas import MESSAGE_KEY
from ticklake.sources.datasets import read_dataset
from ticklake.sources.topics import raw_topic
from ticklake.sources.workspace import resolve_output_folder


def registry_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message against the tick contract and list all of its errors."""
    return validate(raw_topic(spark, data_dir).read()).select(
        *MESSAGE_KEY,
        "is_valid",
        size("errors").alias("error_count"),
        array_join("errors", "; ").alias("errors"),
        "got",
    )


def registry_track_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track schema changes in the feed and return the version registered for each change."""
    registry = SchemaRegistry.open(
        spark, resolve_output_folder(spark, output_dir, "registry")
    )
    return registry.track_changes(raw_topic(spark, data_dir).read()).select(
        col("id").alias("version_id"),
        "version",
        *MESSAGE_KEY,
        "event_id",
        join_names("new_fields").alias("new_fields"),
        join_names("removed_fields").alias("removed_fields"),
        join_names("names").alias("fields"),
    )


def registry_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registered versions, numbered from the oldest, with the fields each added and removed."""
    return build_version_history(
        read_dataset(spark, data_dir, "schema_versions")
    ).select(
        "id",
        "row_no",
        "version",
        "registered_at",
        join_names("names").alias("fields"),
        size("names").alias("field_count"),
        join_names("added").alias("added"),
        join_names("removed").alias("removed"),
    )


def registry_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per field set and look up each set's version, which is null if unregistered."""
    shapes_df = extract_payload_shapes(raw_topic(spark, data_dir).read())
    usage_df = summarise_version_usage(
        shapes_df, read_dataset(spark, data_dir, "schema_versions")
    )
    return usage_df.select(
        join_names("names").alias("fields"),
        "version",
        "messages",
        "first_at",
        "last_at",
    )


def drift_against_current_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log each message's extra and missing fields relative to the latest registered version."""
    registry = SchemaRegistry(
        spark, resolve_output_folder(spark, output_dir, "registry")
    )
    if not registry.versions.loads():
        registry.versions.append(read_dataset(spark, data_dir, "schema_versions"))
    return registry.log_drift(raw_topic(spark, data_dir).read()).drop("kafka_timestamp")
