"""Validate payloads against a data contract."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from ticklake.functions.rules import DataContract
from ticklake.operators.decode import PAYLOAD_FIELDS_COLUMN, parse_payloads


def validate(
    messages_df: DataFrame, contract: DataContract = DataContract()
) -> DataFrame:
    """Add ``errors`` (all violations), ``got`` (values of the wrong type) and ``is_valid`` to every message.

    A payload that is not a JSON object has no fields, so every required field is reported as missing.
    """
    fields = col(PAYLOAD_FIELDS_COLUMN)
    return (
        parse_payloads(messages_df, contract.names)
        .withColumns(
            {
                "errors": contract.errors(fields),
                "got": contract.offending_values(fields),
            }
        )
        .withColumn("is_valid", size("errors") == 0)
        .drop(PAYLOAD_FIELDS_COLUMN)
    )
