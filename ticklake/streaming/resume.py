"""A consumer that resumes from an offsets table and publishes its own offsets for other readers."""

from functools import partial, reduce
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    now,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, BooleanType

from ticklake.functions.names import name_array
from ticklake.functions.rules import passes_filter
from ticklake.operators.decode import decode
from ticklake.schemas import DECODED_SCHEMA, record
from ticklake.session import run_concurrently
from ticklake.sources.datasets import SCHEMAS
from ticklake.sources.table import Table
from ticklake.sources.topics import Topic
from ticklake.streaming.job import AVAILABLE_NOW, DEFAULT_TRIGGER, StreamJob

_CONSUMED_SCHEMA = record(
    DECODED_SCHEMA, msg_value=BinaryType(), is_valid=BooleanType()
)


def get_resume_offsets(offsets: DataFrame) -> DataFrame:
    """Return the ``start_offset`` per consumer and partition: the end offset of its last *committed* batch."""
    return (
        offsets.filter(col("committed_at").isNotNull())
        .groupBy("consumer", "kafka_partition")
        .agg(
            max_by("next_offset", "batch_id").alias("start_offset"),
            F.max("batch_id").alias("last_batch"),
        )
    )


class OffsetConsumer(StreamJob):
    """Resumes from a previous consumer's ``stored_offsets`` and commits new offsets to its own table.

    The stored offsets only set the starting position. A checkpoint under ``path`` tracks progress after that,
    since a topic's files may arrive out of offset order. Committed offsets never decrease.
    """

    def __init__(self, name: str, stored_offsets: DataFrame, path: str):
        self.name = name
        self.inherited = stored_offsets.filter(col("consumer") == name)
        self.output = Table(
            stored_offsets.sparkSession, f"{path}/messages", _CONSUMED_SCHEMA
        )
        self.offsets = Table(
            stored_offsets.sparkSession,
            f"{path}/offsets",
            SCHEMAS["checkpoint_offsets"],
        )
        self.checkpoint = f"{path}/checkpoint"
        self._first_batch = 0
        self._reached: dict[int, int] = {}

    @property
    def tables(self) -> list[Table]:
        return [self.output, self.offsets]

    def positions(self) -> DataFrame:
        """Return the consumer's latest committed offset for each partition."""
        return get_resume_offsets(self.inherited.unionByName(self.offsets.read()))

    def resume(self, topic: Topic, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
        """Consume messages not yet read by this or the previous consumer, skipping offsets no longer in the topic."""
        partition_offsets = get_resume_offsets(self.inherited).collect()
        self._first_batch = (
            max((row.last_batch for row in partition_offsets), default=-1) + 1
        )
        self._reached = dict(
            self.offsets.read()
            .groupBy("kafka_partition")
            .agg(F.max("next_offset"))
            .collect()
        )
        stream = topic.stream(
            {row.kafka_partition: row.start_offset for row in partition_offsets}
        )
        return self.start(stream, self.checkpoint, trigger)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            decode(stream)
            .withColumn("is_valid", passes_filter())
            .select(*_CONSUMED_SCHEMA.names)
        )

    def process(self, batch: DataFrame, load: int) -> None:
        written = self.output.read([self.output.append(batch, load)])
        end_offsets = (
            written.groupBy("kafka_partition").agg(F.max("kafka_offset") + 1).collect()
        )
        if next_offsets := {
            partition: max(offset, self._reached.get(partition, offset))
            for partition, offset in end_offsets
        }:
            positions = pa.table(
                {
                    "kafka_partition": list(next_offsets),
                    "next_offset": list(next_offsets.values()),
                }
            )
            batch_id = lit(self._first_batch + load)
            metadata = {
                "consumer": lit(self.name),
                "batch_id": batch_id,
                "committed_at": now(),
            }
            self.offsets.append(
                written.sparkSession.createDataFrame(positions)
                .withColumns(metadata)
                .coalesce(1),
                load,
            )
            self._reached |= next_offsets


def resume_consumers(topic: Topic, offsets: DataFrame, root: str) -> DataFrame:
    """Run each consumer in ``offsets`` as a separate query until it catches up, writing its tables under ``root``.

    Returns one row per consumer and topic partition with the start offset, the counts of messages consumed
    since then, and the next offset.
    """
    spark = topic.spark
    consumer_names = sorted(
        name for (name,) in offsets.select("consumer").distinct().collect()
    )

    def run_consumer(name: str) -> DataFrame:
        consumer = OffsetConsumer(
            name, offsets, f"{root}/consumer-{quote(name, safe='')}"
        )
        consumer.resume(topic, AVAILABLE_NOW).awaitTermination()
        return consumer.output.read().select(
            lit(name), "kafka_partition", "kafka_offset", "is_valid"
        )

    outputs = run_concurrently(
        spark, [partial(run_consumer, name) for name in consumer_names]
    )
    empty_df = offsets.select(
        "consumer", "kafka_partition", "next_offset", lit(True)
    ).limit(0)
    keys = ["consumer", "kafka_partition"]
    consumed = reduce(DataFrame.union, outputs, empty_df).toDF(
        *keys, "kafka_offset", "is_valid"
    )
    progress = consumed.groupBy(*keys).agg(
        count("*").alias("messages"),
        count_if("is_valid").alias("valid_messages"),
        count_if(~col("is_valid")).alias("rejected_messages"),
        (F.max("kafka_offset") + 1).alias("next_offset"),
    )
    return (
        topic.partition_numbers()
        .withColumn("consumer", explode(name_array(consumer_names)))
        .join(get_resume_offsets(offsets).drop("last_batch"), keys, "left")
        .join(progress, keys, "left")
        .fillna(0, ["messages", "valid_messages", "rejected_messages"])
        .withColumn("next_offset", coalesce("next_offset", "start_offset"))
    )
