"""Transform decoded messages into bronze, silver and dead-letter rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, lit, nullif, size, when
from pyspark.sql.types import StructType

from ticklake.functions import ticks, tokens
from ticklake.functions.rules import (
    CONTRACT_REJECT_REASON,
    FILTER_REJECT_REASON,
    NOT_NUMERIC_ERROR,
    DataContract,
    filter_errors,
    passes_filter,
)
from ticklake.functions.times import parse_iso_timestamp
from ticklake.operators.decode import PAYLOAD_FIELDS_COLUMN, decode, parse_payloads
from ticklake.operators.ranking import top_n_per_group
from ticklake.schemas import ARRIVAL_ORDER, STORED_ARRIVAL_ORDER, TICK_SCHEMA

# Default lineage tag for bronze rows.
JOB_TAG = "spark-streaming-v1"

# Producers reset their event IDs, so deduplication is scoped to a single batch.
SILVER_KEY = ("batch_id", "event_id")

# Column holding the payload's top-level field names; null if the payload is not a JSON object.
FIELD_NAMES_COLUMN = "_field_names"


@dataclass(frozen=True)
class QualityGate:
    """Validation a message must pass to reach silver: the silver filter, a data contract, or both.

    ``allow_non_finite`` makes the filter accept NaN and infinite prices. With only a contract, prices are coerced
    to numbers (for example, "12.5" to 12.5), and messages without a convertible price are rejected.
    """

    silver_filter: bool = True
    contract: DataContract | None = None
    allow_non_finite: bool = False

    @property
    def names(self) -> list[str]:
        """Names of the payload fields that must be parsed for ``judge``."""
        return [*self.contract.names, "price"] if self.contract else []

    def judge(self, decoded: DataFrame) -> DataFrame:
        """Validate each row, adding ``errors``, ``reason`` (null for valid rows) and ``silver_price``."""
        errors = (
            self.contract.errors(col(PAYLOAD_FIELDS_COLUMN))
            if self.contract
            else array().cast("array<string>")
        )
        price = col("price")
        if self.contract and not self.silver_filter:
            token = tokens.field(col(PAYLOAD_FIELDS_COLUMN), "price")
            price = coalesce(
                price,
                tokens.decimal_value(token),
                tokens.as_boolean(token).cast("double"),
            )
            price_errors = lit([NOT_NUMERIC_ERROR.format("price")])
            errors = when(price.isNull() & (size(errors) == 0), price_errors).otherwise(
                errors
            )
        fails_filter = ~_passes_filter(self)
        all_errors = concat(filter_errors(self.allow_non_finite), "errors")
        return decoded.withColumn("errors", errors).withColumns(
            {
                "reason": when(fails_filter, FILTER_REJECT_REASON).when(
                    size("errors") > 0, CONTRACT_REJECT_REASON
                ),
                "errors": when(fails_filter, all_errors).otherwise(col("errors")),
                "silver_price": price,
            }
        )


QUALITY_GATES = {
    "filter": QualityGate(),
    "contract": QualityGate(silver_filter=False, contract=DataContract()),
    "both": QualityGate(contract=DataContract()),
}


def decode_and_validate(
    messages: DataFrame,
    gate: QualityGate = QUALITY_GATES["filter"],
    schema: StructType = TICK_SCHEMA,
    with_names: bool = False,
) -> DataFrame:
    """Return every message with its typed tick fields, raw payload and validation result, parsing it only once.

    ``with_names`` adds ``FIELD_NAMES_COLUMN`` from the same parse.
    """
    validated = gate.judge(decode(messages, schema, None if with_names else gate.names))
    if with_names:
        validated = validated.withColumn(
            FIELD_NAMES_COLUMN, tokens.field_names(col(PAYLOAD_FIELDS_COLUMN))
        )
    return validated.drop(PAYLOAD_FIELDS_COLUMN, "msg_key")


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed the quality gate."""
    valid_rows = validated.filter(col("reason").isNull()).withColumn(
        "price", col("silver_price")
    )
    return valid_rows.drop(
        "reason", "errors", "silver_price", "msg_value", FIELD_NAMES_COLUMN
    )


def bronze_rows(
    decoded: DataFrame, ingested_at: Column, job_tag: str = JOB_TAG
) -> DataFrame:
    """Add the job tag and ingestion timestamp to every row."""
    return decoded.withColumns({"job_tag": lit(job_tag), "ingested_at": ingested_at})


def build_dead_letters(validated: DataFrame, rejected_at: Column) -> DataFrame:
    """Return all rows that failed the quality gate, with a rejection timestamp."""
    return validated.filter(col("reason").isNotNull()).withColumn(
        "rejected_at", rejected_at
    )


def deduplicate(
    valid_rows: DataFrame, arrival_order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Keep the first arrival of each event ID in each batch. Null IDs are treated as equal."""
    return top_n_per_group(valid_rows, SILVER_KEY, arrival_order)


def enrich(valid_rows: DataFrame, processed_at: Column) -> DataFrame:
    """Add the derived silver columns. Ticks with an unparseable timestamp are kept with a null ``event_ts``.

    Empty symbols become null, matching the behaviour of a table partitioned by symbol.
    """
    return valid_rows.withColumns(
        {
            "symbol": nullif("symbol", lit("")),
            "spread": ticks.spread(),
            "mid_price": ticks.mid_price(),
            "event_ts": parse_iso_timestamp(col("event_timestamp")),
            "processed_at": processed_at,
        }
    )


def silver_from_bronze(
    bronze: DataFrame, gate: QualityGate = QUALITY_GATES["filter"]
) -> DataFrame:
    """Rebuild silver from stored bronze rows, using ``ingested_at`` as the processing time."""
    valid_rows = filter_valid_rows(
        _validate_bronze(bronze.filter(_passes_filter(gate)), gate)
    )
    return enrich(deduplicate(valid_rows, STORED_ARRIVAL_ORDER), col("ingested_at"))


def dead_letters_from_bronze(
    bronze: DataFrame, gate: QualityGate = QUALITY_GATES["filter"]
) -> DataFrame:
    """Rebuild dead letters from stored bronze rows, including the raw payloads if bronze has them."""
    reject_candidates = (
        bronze if gate.contract else bronze.filter(~_passes_filter(gate))
    )
    return build_dead_letters(
        _validate_bronze(reject_candidates, gate), col("ingested_at")
    ).drop("silver_price")


def _passes_filter(gate: QualityGate) -> Column:
    """Return the gate's filter as a simple predicate on stored columns, allowing predicate pushdown."""
    return passes_filter(gate.allow_non_finite) if gate.silver_filter else lit(True)


def _validate_bronze(bronze: DataFrame, gate: QualityGate) -> DataFrame:
    if gate.contract and "msg_value" not in bronze.columns:
        raise ValueError(
            "a contract needs the payloads, which this bronze table has not kept"
        )
    return gate.judge(
        parse_payloads(bronze, gate.names) if gate.contract else bronze
    ).drop(PAYLOAD_FIELDS_COLUMN)
