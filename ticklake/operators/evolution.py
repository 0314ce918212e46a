"""Schema evolution helpers for querying and migrating tables across schema versions."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

from ticklake.functions import tokens
from ticklake.functions.names import name_array
from ticklake.functions.times import parse_iso_timestamp
from ticklake.functions.wire import version_labels
from ticklake.operators.decode import (
    PAYLOAD_FIELDS_COLUMN,
    parse_payloads,
    with_typed_fields,
)
from ticklake.operators.ratings import with_rating_as_of
from ticklake.schemas import TICK_FIELDS

# Candidate types for a payload field, narrowest first. String is the fallback, as it accepts any value.
_CANDIDATE_TYPES = (
    BooleanType(),
    LongType(),
    DoubleType(),
    tokens.ARRAY_SCHEMA,
    StringType(),
)


def select_existing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that do not exist."""
    return df.select(*[name for name in columns if name in df.columns])


def union_evolved(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables by column name, recording each row's source table in ``origin``."""
    tagged = [df.withColumn("origin", lit(name)) for name, df in tables.items()]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def migrate_to_v2(ticks_v1: DataFrame, ratings: DataFrame) -> DataFrame:
    """Relabel v1 ticks as v2 and backfill the v2 fields from the rating as of each tick's event time."""
    with_ratings = with_rating_as_of(
        ticks_v1, ratings, parse_iso_timestamp(col("event_timestamp"))
    )
    return with_ratings.withColumns(version_labels("v2")).select(*TICK_FIELDS)


def propose_columns(
    messages: DataFrame,
    known_fields: Sequence[str] = TICK_FIELDS,
    min_percent: int = 95,
) -> DataFrame:
    """For each unknown field with non-null values, infer the narrowest type that fits ``min_percent`` of them.

    ``lost_values`` counts values that would become null. ``clashes`` flags names differing from a known one only in case.
    """
    field_name = col("field_name")
    token = col("token")
    entries = parse_payloads(messages).select(
        explode(PAYLOAD_FIELDS_COLUMN).alias("name", "token")
    )
    unknown_entries = (
        entries.withColumn("field_name", tokens.unmark(col("name")))
        .filter(~field_name.isin(*known_fields))
        .dropna()
    )
    value_count, candidates = count("*"), []
    for data_type in _CANDIDATE_TYPES:
        valid_count = count(tokens.as_type(token, data_type))
        candidate = struct(
            lit(data_type.simpleString()).alias("column_type"),
            (value_count - valid_count).alias("lost_values"),
        )
        candidates.append(
            when(valid_count * 100 >= value_count * min_percent, candidate)
        )
    fields = unknown_entries.groupBy(field_name).agg(
        value_count.alias("field_values"), coalesce(*candidates).alias("choice")
    )
    has_name_collision = lower(field_name).isin(
        [column.lower() for column in known_fields]
    )
    return fields.select(
        field_name, "field_values", "choice.*", has_name_collision.alias("clashes")
    )


def promote_fields(df: DataFrame, fields: StructType) -> DataFrame:
    """Backfill a column for each of ``fields`` from the stored raw payload.

    New fields are rare in old messages, so only payloads containing a field name or an escape sequence are parsed.
    """
    payload = col("msg_value").cast("string")
    candidate_payload = when(
        reduce(
            or_, [payload.contains(substring) for substring in (*fields.names, "\\")]
        ),
        payload,
    )
    return with_typed_fields(
        parse_payloads(df, fields.names, candidate_payload), fields
    ).drop(PAYLOAD_FIELDS_COLUMN)


def with_unknown_fields(df: DataFrame, known_fields: Sequence[str]) -> DataFrame:
    """Add ``other_fields``, the payload field names not in ``known_fields``; null for a non-object payload."""
    unknown_fields = array_except(
        tokens.field_names(col(PAYLOAD_FIELDS_COLUMN)), name_array(known_fields)
    )
    return (
        parse_payloads(df)
        .withColumn("other_fields", unknown_fields)
        .drop(PAYLOAD_FIELDS_COLUMN)
    )
