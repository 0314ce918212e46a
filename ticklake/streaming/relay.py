"""Forward messages that satisfy a data contract and quarantine the rest."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.types import ArrayType, StringType, TimestampType

from ticklake.functions.rules import DataContract
from ticklake.operators.validation import validate
from ticklake.schemas import MESSAGE_SCHEMA, record
from ticklake.sources.table import Table
from ticklake.sources.topics import FileTopic, Topic
from ticklake.sources.workspace import cached
from ticklake.streaming.job import (
    SMALL_PARTITION_SETTINGS,
    StreamJob,
    rebalance_messages,
)

_QUARANTINE_SCHEMA = record(
    MESSAGE_SCHEMA,
    errors=ArrayType(StringType()),
    got=StringType(),
    rejected_at=TimestampType(),
)


class ValidatedRelay(StreamJob):
    """Forwards the keys and payloads of valid messages byte for byte, preserving fields outside the contract."""

    settings = SMALL_PARTITION_SETTINGS

    def __init__(
        self,
        output_topic: Topic,
        quarantine_path: str,
        contract: DataContract = DataContract(),
    ):
        self.validated = output_topic
        self.quarantine = Table(output_topic.spark, quarantine_path, _QUARANTINE_SCHEMA)
        self.contract = contract

    @property
    def tables(self) -> list[Table]:
        return [self.quarantine] + (
            [self.validated.table] if isinstance(self.validated, FileTopic) else []
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # A shuffle would break per-key ordering in Kafka. File topics are ordered by offset, so rebalancing is safe.
        return validate(
            (
                rebalance_messages(stream)
                if isinstance(self.validated, FileTopic)
                else stream
            ),
            self.contract,
        )

    def process(self, batch: DataFrame, load: int) -> None:
        with cached(batch):
            self.validated.forward(batch.filter("is_valid"), load)
            rejected = batch.filter(~col("is_valid")).withColumn(
                "rejected_at", current_timestamp()
            )
            self.quarantine.append(rejected.hint("rebalance"), load)
