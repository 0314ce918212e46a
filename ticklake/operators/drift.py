"""Detect schema drift by comparing the field names of messages and schema versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from ticklake.functions.names import name_array, parse_names
from ticklake.functions.times import format_iso_timestamp
from ticklake.operators.ordered import lag_struct, scan, total

# Change types recorded in the change log.
NEW_FIELD = "NEW_FIELD"
REMOVED_FIELD = "REMOVED_FIELD"

# A missing ID indicates an invalid message, not a schema change.
REMOVAL_EXEMPT_FIELD = "event_id"


def compare_field_names(payload_shapes: DataFrame, known_fields: Column) -> DataFrame:
    """Add ``new_fields`` and ``removed_fields`` by comparing each message's ``names`` with ``known_fields``."""
    return payload_shapes.withColumns(
        {
            "new_fields": array_except("names", known_fields),
            "removed_fields": array_except(
                array_remove(known_fields, REMOVAL_EXEMPT_FIELD), "names"
            ),
        }
    )


def explode_changes(field_diffs: DataFrame) -> DataFrame:
    """Return a row with ``field_name`` and ``change_type`` for each difference found by ``compare_field_names``."""
    changes = field_diffs.select(
        "*", posexplode(concat("new_fields", "removed_fields")).alias("n", "field_name")
    )
    change_type = when(col("n") < size("new_fields"), NEW_FIELD).otherwise(
        REMOVED_FIELD
    )
    return changes.withColumn("change_type", change_type).drop("n")


def build_log_entries(changes: DataFrame, detected_at: Column) -> DataFrame:
    """Build change log rows by adding ``details`` and ``detected_at`` to each change."""
    details = to_json(
        struct(col("change_type").alias("type"), col("field_name").alias("field"))
    )
    return changes.withColumns({"details": details, "detected_at": detected_at})


def build_version_entry(
    row_id: Column, version_number: Column, field_names: Column, registered_at: Column
) -> list[Column]:
    """Build the column expressions for a row of the schema version table."""
    return [
        row_id.cast("long").alias("id"),
        concat(lit("v"), version_number.cast("string")).alias("version"),
        to_json(sort_array(field_names)).alias("fields"),
        format_iso_timestamp(registered_at).alias("registered_at"),
    ]


def build_version_history(versions: DataFrame) -> DataFrame:
    """Add each version's ``row_no``, its field ``names``, and the fields it ``added`` and ``removed``.

    Versions are ordered by ID because labels sort v10 before v2 and timestamps may not be monotonic.
    """
    empty_names = name_array([])
    parsed_versions = versions.withColumn(
        "names", coalesce(parse_names(col("fields")), empty_names)
    )
    with_previous = scan(
        parsed_versions, [], ["id"], row_no=total(lit(1)), before=lag_struct("names")
    )
    previous_names = coalesce("before.names", empty_names)
    diff_columns = {
        "added": array_except("names", previous_names),
        "removed": array_except(previous_names, "names"),
    }
    return with_previous.withColumns(diff_columns).drop("before")


def summarise_version_usage(
    payload_shapes: DataFrame, versions: DataFrame
) -> DataFrame:
    """Summarise messages by set of field ``names``, with the latest version that matches exactly, if any."""
    usage = payload_shapes.groupBy(sort_array("names").alias("names")).agg(
        count("*").alias("messages"),
        F.min("kafka_timestamp").alias("first_at"),
        F.max("kafka_timestamp").alias("last_at"),
    )
    parsed_versions = versions.withColumn(
        "names", sort_array(parse_names(col("fields")))
    )
    return usage.join(
        parsed_versions.groupBy("names").agg(max_by("version", "id").alias("version")),
        "names",
        "left",
    )
