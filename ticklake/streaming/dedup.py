"""Streaming deduplication of producer retries, by tick key or by raw payload, with no limit on lateness."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct, when, xxhash64
from pyspark.sql.types import LongType

from ticklake.functions.rules import passes_filter
from ticklake.functions.wire import payload_digest
from ticklake.operators.decode import decode, select_tick_schema
from ticklake.schemas import ARRIVAL_ORDER, KAFKA_METADATA_SCHEMA, MESSAGE_KEY, record
from ticklake.sources.table import RetractableTable, LoadRanges, Table
from ticklake.sources.topics import FileTopic
from ticklake.sources.workspace import cached
from ticklake.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob

# Event IDs are reused after a producer restart, so the key also needs the producer ID and event timestamp.
_DEDUP_KEY = ("producer_id", "event_id", "event_timestamp")
_VALUE_COLUMNS = ("symbol", "price", "volume")
_SALT_BUCKETS = 65_536


class TickDeduplicator(StreamJob):
    """Keeps the earliest arrival of each valid tick. Messages without an event ID are treated as distinct ticks.

    ``dropDuplicates`` would keep whichever duplicate it processes first, so this uses a streaming ``min``
    over the arrival order instead. There is no watermark, so the state grows without bound.
    """

    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, path: str):
        schema = record(
            KAFKA_METADATA_SCHEMA,
            select_tick_schema(*_DEDUP_KEY, *_VALUE_COLUMNS),
            batch_id=LongType(),
        )
        self.ticks = RetractableTable(spark, path, schema, MESSAGE_KEY)
        self._stored_batches = LoadRanges(self.ticks, "batch_id")

    @property
    def tables(self) -> list[Table]:
        return [self.ticks]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # In a streaming query this is the micro-batch timestamp, which stays the same when the batch is retried.
        trigger_time = current_timestamp()
        valid_df = decode(
            stream_df, select_tick_schema(*_DEDUP_KEY, *_VALUE_COLUMNS)
        ).filter(passes_filter())
        fallback_key = [
            when(col("event_id").isNull(), col(name)).alias(f"own_{name}")
            for name in MESSAGE_KEY
        ]
        grouped = valid_df.withColumn("seen_at", trigger_time).groupBy(
            *_DEDUP_KEY, *fallback_key
        )
        earliest_df = grouped.agg(
            F.min(struct(*ARRIVAL_ORDER, *_VALUE_COLUMNS, "batch_id", "seen_at")).alias(
                "first"
            ),
            (F.min("seen_at") != F.max("seen_at")).alias("seen_before"),
        )
        return earliest_df.filter(col("first.seen_at") == trigger_time).select(
            *_DEDUP_KEY, "first.*", "seen_before"
        )

    def process(self, batch_df: DataFrame, load: int) -> None:
        with cached(batch_df):
            # A previously seen tick with a new earliest arrival was delivered out of order.
            # The aggregation also evaluates every partition, which a retried batch must do to commit its state.
            corrected_batch_id = when(col("seen_before"), col("batch_id"))
            min_batch_id, max_batch_id, min_corrected_id = batch_df.agg(
                F.min("batch_id"), F.max("batch_id"), F.min(corrected_batch_id)
            ).first()
            if min_batch_id is not None:
                self._stored_batches.note(load, min_batch_id, max_batch_id)
                self.ticks.append(batch_df, load)
            if min_corrected_id is not None:
                self._retract_overtaken(
                    batch_df.filter("seen_before"), min_corrected_id, load
                )

    def _retract_overtaken(
        self, corrections_df: DataFrame, min_batch_id: int, load: int
    ) -> None:
        """Retract the stored duplicates superseded by these ticks. Only loads with later arrivals can contain them."""
        join_key = struct(*_DEDUP_KEY).alias("identity")
        candidates_df = self.ticks.read(
            self._stored_batches.overlapping(min_batch_id, math.inf, except_load=load)
        )
        superseded_df = candidates_df.select(join_key, *MESSAGE_KEY).join(
            corrections_df.select(join_key), "identity", "left_semi"
        )
        self.ticks.retract(superseded_df, load)


class RetryFilter(StreamJob):
    """Deduplicates messages by key and payload and forwards them without parsing.

    The state is one digest per message, stored on disk. No watermark is used, as it would also drop late originals.
    """

    settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, destination: FileTopic):
        self.destination = destination

    @property
    def tables(self) -> list[Table]:
        return [self.destination.table]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hashed_df = stream_df.withColumn("digest", payload_digest())
        # Streaming deduplication has no map-side combine, so a salted first pass reduces skew from heavy duplication.
        dedup_columns = ["msg_key", "digest"]
        salted_df = hashed_df.withColumn("salt", xxhash64(*MESSAGE_KEY) % _SALT_BUCKETS)
        return salted_df.dropDuplicates([*dedup_columns, "salt"]).dropDuplicates(
            dedup_columns
        )

    def process(self, batch_df: DataFrame, load: int) -> None:
        if self.destination.table.has_load(load):
            # A retried batch has nothing to write, but must evaluate every partition to commit its state.
            batch_df.count()
        else:
            self.destination.forward(batch_df, load)
