"""Decode JSON message payloads into typed columns."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import DataType, StructType

from ticklake.functions import tokens
from ticklake.functions.times import period_number
from ticklake.schemas import ARRIVAL_ORDER, TICK_SCHEMA

# The column of tokens that ``parse_payloads`` adds; null if the payload is not a JSON object.
PAYLOAD_FIELDS_COLUMN = "payload_fields"

# Messages are assigned to batches by Kafka timestamp, so results do not depend on trigger timing.
BATCH_SECONDS = 10


def parse_payloads(
    messages: DataFrame,
    field_names: Sequence[str] | None = None,
    payload: Column | None = None,
) -> DataFrame:
    """Add ``PAYLOAD_FIELDS_COLUMN`` with the given top-level payload fields, or all of them by default.

    ``payload`` defaults to ``msg_value``. Parsing is wrapped in a single-element ``explode``. With a plain
    projection, Spark would inline it into every downstream filter and parse each payload several times.
    """
    schema = (
        tokens.ALL_FIELDS_SCHEMA
        if field_names is None
        else tokens.schema_for_fields(field_names)
    )
    parsed = (
        messages.withColumn(
            "_document", col("msg_value") if payload is None else payload
        )
        .withColumn("_document", _document())
        .withColumn(
            PAYLOAD_FIELDS_COLUMN,
            explode(array(tokens.parse(col("_document"), schema))),
        )
        .withColumn(
            PAYLOAD_FIELDS_COLUMN, tokens.extract_tokens(col(PAYLOAD_FIELDS_COLUMN))
        )
        .drop("_document")
    )
    return (
        parsed.withColumn(PAYLOAD_FIELDS_COLUMN, _deduplicate_fields())
        if field_names is None
        else parsed
    )


def with_typed_fields(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Add a column for each field of ``schema``; missing fields and type mismatches become null."""
    return parsed.withColumns(
        {
            field.name: _typed_field(field.name, field.dataType)
            for field in schema.fields
        }
    )


def select_tick_schema(*field_names: str) -> StructType:
    """Return a subset of the tick schema, for jobs that only need to convert some fields."""
    return StructType([TICK_SCHEMA[name] for name in field_names])


def decode(
    messages: DataFrame,
    schema: StructType = TICK_SCHEMA,
    also_parse: Sequence[str] | None = (),
) -> DataFrame:
    """Add the typed fields, their tokens and ``batch_id`` to every message, even if its payload is malformed.

    One schema covers a mixed-version feed. ``also_parse`` lists extra fields to parse as tokens only; None means all.
    """
    parsed = parse_payloads(
        messages, None if also_parse is None else [*schema.names, *also_parse]
    )
    batch_id = period_number("kafka_timestamp", BATCH_SECONDS)
    return with_typed_fields(parsed, schema).withColumn("batch_id", batch_id)


def extract_payload_shapes(messages: DataFrame) -> DataFrame:
    """Return the arrival-order columns, ``event_id`` and top-level field ``names`` of each JSON object message."""
    json_objects = parse_payloads(messages).filter(
        col(PAYLOAD_FIELDS_COLUMN).isNotNull()
    )
    return with_typed_fields(json_objects, select_tick_schema("event_id")).select(
        *ARRIVAL_ORDER,
        "event_id",
        tokens.field_names(col(PAYLOAD_FIELDS_COLUMN)).alias("names")
    )


# Cache these expressions because each takes hundreds of JVM calls to build.
@cache
def _document() -> Column:
    return tokens.document(col("_document"))


@cache
def _deduplicate_fields() -> Column:
    return tokens.deduplicate_fields(col(PAYLOAD_FIELDS_COLUMN))


@cache
def _typed_field(name: str, kind: DataType) -> Column:
    return tokens.as_type(tokens.field(col(PAYLOAD_FIELDS_COLUMN), name), kind)
