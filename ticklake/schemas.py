"""Schemas for messages, ticks, the lake layers and the schema registry."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def record(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by ``columns`` as nullable fields."""
    base_fields = [field for part in parts for field in part.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def as_schema(schema: StructType | str) -> StructType:
    """Convert a schema or DDL string to a ``StructType`` with nullable columns, as in a Parquet file."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )


# Tick payload fields: ten in version 1, plus two in version 2.
TICK_V1_SCHEMA = record(
    event_id=StringType(),
    schema_version=StringType(),
    symbol=StringType(),
    price=DoubleType(),
    volume=LongType(),
    bid=DoubleType(),
    ask=DoubleType(),
    exchange=StringType(),
    event_timestamp=StringType(),
    producer_id=StringType(),
)
TICK_SCHEMA = record(
    TICK_V1_SCHEMA, analyst_rating=StringType(), market_cap_billions=DoubleType()
)

BASELINE_FIELDS = tuple(TICK_V1_SCHEMA.names)
TICK_FIELDS = tuple(TICK_SCHEMA.names)
V2_FIELDS = TICK_FIELDS[len(BASELINE_FIELDS) :]

KAFKA_METADATA_SCHEMA = record(
    kafka_partition=LongType(), kafka_offset=LongType(), kafka_timestamp=TimestampType()
)
MESSAGE_SCHEMA = record(
    KAFKA_METADATA_SCHEMA, msg_key=BinaryType(), msg_value=BinaryType()
)

# A message's unique key, and the sort order that defines "first" and "latest" arrival. A batch written
# twice leaves duplicate rows for a message, distinguishable only by their ingestion time.
MESSAGE_KEY = ("kafka_partition", "kafka_offset")
ARRIVAL_ORDER = ("kafka_timestamp", *MESSAGE_KEY)
STORED_ARRIVAL_ORDER = (*ARRIVAL_ORDER, "ingested_at")

DECODED_SCHEMA = record(KAFKA_METADATA_SCHEMA, record(batch_id=LongType()), TICK_SCHEMA)
BRONZE_SCHEMA = record(
    DECODED_SCHEMA,
    msg_value=BinaryType(),
    job_tag=StringType(),
    ingested_at=TimestampType(),
)
SILVER_SCHEMA = record(
    DECODED_SCHEMA,
    spread=DoubleType(),
    mid_price=DoubleType(),
    event_ts=TimestampType(),
    processed_at=TimestampType(),
)
DEAD_LETTER_SCHEMA = record(
    DECODED_SCHEMA,
    msg_value=BinaryType(),
    reason=StringType(),
    errors=ArrayType(StringType()),
    rejected_at=TimestampType(),
)
ROW_COUNT_COLUMNS = ("bronze_rows", "silver_rows", "dlq_rows", "duplicate_rows")
BATCH_COUNTS_SCHEMA = record(
    batch_id=LongType(), **dict.fromkeys(ROW_COUNT_COLUMNS, LongType())
)

# Schema registry tables. ``fields`` is a JSON array of field names and ``registered_at`` is an ISO timestamp string.
VERSION_TABLE_SCHEMA = record(
    id=LongType(), version=StringType(), fields=StringType(), registered_at=StringType()
)
CHANGE_LOG_SCHEMA = record(
    KAFKA_METADATA_SCHEMA,
    field_name=StringType(),
    change_type=StringType(),
    event_id=StringType(),
    details=StringType(),
    detected_at=TimestampType(),
)
