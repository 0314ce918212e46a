"""Message topics backed by Kafka or a directory of Parquet files. Both return rows in ``MESSAGE_SCHEMA``."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    current_timestamp,
    lit,
    pmod,
    when,
    xxhash64,
)

from ticklake.operators.ordered import scan, total
from ticklake.schemas import MESSAGE_SCHEMA
from ticklake.sources.datasets import dataset_path, stream_parquet
from ticklake.sources.table import Table

# Default partition count for a file-backed topic.
DEFAULT_PARTITIONS = 3

# Consumers start from the latest offsets and skip offsets that are no longer available on the broker.
KAFKA_READ_OPTIONS = {"startingOffsets": "latest", "failOnDataLoss": "false"}
# Allow only one in-flight request to preserve per-partition ordering across retries.
KAFKA_WRITE_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.max.in.flight.requests.per.connection": "1",
}
_KAFKA_EARLIEST = -2


class FileTopic:
    """A topic archived as Parquet. Message order is defined by offsets, not by file order."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        num_partitions: int = DEFAULT_PARTITIONS,
        max_files_per_trigger: int | None = None,
    ):
        self.spark = spark
        self.table = Table(spark, path, MESSAGE_SCHEMA)
        self.partitions = num_partitions
        self.max_files_per_trigger = max_files_per_trigger

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        if not self.table.folder.exists():
            return self.table.read()
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.table.folder.path, recursiveFileLookup=True
        )

    def partition_numbers(self) -> DataFrame:
        """Return the ``kafka_partition`` ID of each non-empty partition."""
        return self.read().select("kafka_partition").distinct()

    def stream(self, start_offsets: Mapping[int, int] | None = None) -> DataFrame:
        """Read the topic as a stream. Partitions without a start offset are read from the beginning."""
        messages_df = stream_parquet(
            self.spark,
            self.table.folder.path,
            MESSAGE_SCHEMA,
            self.max_files_per_trigger,
        )
        if start_offsets:
            partition = col("kafka_partition")
            offset = col("kafka_offset")
            filters = [
                (partition == partition_id) & (offset >= start)
                for partition_id, start in start_offsets.items()
            ]
            messages_df = messages_df.filter(
                _any_of(filters) | ~partition.isin(list(start_offsets))
            )
        return messages_df

    def send(self, df: DataFrame, key: Column, value: Column, order: str) -> int:
        """Append one message per row, assigning offsets by the ``order`` column, and return the message count.

        Messages are hash-partitioned by key, and those with a null key are distributed across all partitions.
        The value is computed after the shuffle because it is much larger than its source row.
        """
        routing_hash = when(col("msg_key").isNull(), xxhash64(order)).otherwise(
            xxhash64("msg_key")
        )
        partitioned_df = df.withColumn("msg_key", key).withColumn(
            "kafka_partition", pmod(routing_hash, lit(self.partitions))
        )
        numbered_df = scan(
            partitioned_df, ["kafka_partition"], [order], _number=total(lit(1))
        )
        max_offsets_df = (
            self.read()
            .groupBy("kafka_partition")
            .agg(F.max("kafka_offset").alias("_last"))
        )
        messages_df = numbered_df.join(
            broadcast(max_offsets_df), "kafka_partition", "left"
        ).withColumns(
            {
                "kafka_offset": coalesce("_last", lit(-1)) + col("_number"),
                "kafka_timestamp": current_timestamp(),
                "msg_value": value,
            }
        )
        return self.table.read([self.table.append(messages_df)]).count()

    def forward(self, messages_df: DataFrame, load: int) -> None:
        """Append another topic's messages exactly once per load, preserving their partitions and offsets."""
        self.table.append(messages_df, load)


def _any_of(conditions: Sequence[Column]) -> Column:
    """Build a balanced OR tree that stays shallow for thousands of partitions and allows predicate pushdown."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the Spark Kafka connector on the session's classpath.

    ``options`` are passed to the connector, e.g. ``minPartitions``, ``maxOffsetsPerTrigger`` or ``kafka.*``.
    Explicit start offsets require the ``partitions`` count, because the connector needs an offset for each one.
    """

    spark: SparkSession
    servers: str
    name: str
    partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(
        self, start_offsets: Mapping[int, int] | None = None
    ) -> dict[str, str]:
        """Build the Kafka source options."""
        options = {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}
        options |= {**KAFKA_READ_OPTIONS, **self.options}
        if start_offsets is not None:
            partition_offsets = {
                **dict.fromkeys(range(self._partition_count()), _KAFKA_EARLIEST),
                **start_offsets,
            }
            options["startingOffsets"] = json.dumps({self.name: partition_offsets})
        return options

    def write_options(self) -> dict[str, str]:
        """Build the Kafka sink options."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        return options | {**KAFKA_WRITE_OPTIONS, **self.options}

    def partition_numbers(self) -> DataFrame:
        """Return the ``kafka_partition`` ID of each partition."""
        return self.spark.range(self._partition_count()).toDF("kafka_partition")

    def stream(self, start_offsets: Mapping[int, int] | None = None) -> DataFrame:
        """Read the topic as a stream from ``start_offsets``, defaulting to the latest offsets."""
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(start_offsets)
        )
        return from_kafka_records(reader.load())

    def send(self, df: DataFrame, key: Column, value: Column, order: str) -> int:
        """Publish one message per row, sorted by ``order`` within each key, and return the message count."""
        self._write(to_kafka_records(df, key, value, [order]))
        return df.count()

    def forward(self, messages_df: DataFrame, load: int) -> None:
        """Publish another topic's messages unsorted. Delivery is at-least-once: Kafka cannot detect a retried load."""
        self._write(
            messages_df.select(
                col("msg_key").alias("key"), col("msg_value").alias("value")
            )
        )

    def _partition_count(self) -> int:
        if self.partitions is None:
            raise ValueError(f"say how many partitions the topic {self.name} has")
        return self.partitions

    def _write(self, records_df: DataFrame) -> None:
        records_df.write.format("kafka").options(**self.write_options()).save()


Topic = FileTopic | KafkaTopic


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map the Kafka source columns to ``MESSAGE_SCHEMA``."""
    return records_df.select(
        col("partition").cast("long").alias("kafka_partition"),
        col("offset").alias("kafka_offset"),
        col("timestamp").alias("kafka_timestamp"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def to_kafka_records(
    df: DataFrame, key: Column, value: Column, order: Sequence[str]
) -> DataFrame:
    """Convert rows to sorted Kafka records. Kafka only preserves order if each key is sent by a single task."""
    null_key_salt = when(key.isNull(), xxhash64(*order))
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    sorted_df = df.repartition(num_partitions, key, null_key_salt).sortWithinPartitions(
        *order
    )
    return sorted_df.select(key.alias("key"), value.alias("value"))


def raw_topic(spark: SparkSession, data_dir: str) -> FileTopic:
    """Return the archived tick topic from the input datasets."""
    return FileTopic(spark, dataset_path(data_dir, "raw_events"))
