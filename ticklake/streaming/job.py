"""Base class and shared lifecycle for streaming jobs."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor
from pyspark.sql.streaming import StreamingQuery

from ticklake.session import temporary_settings
from ticklake.sources.files import Folder
from ticklake.sources.table import Table
from ticklake.sources.upserts import DailyTable

DEFAULT_TRIGGER = "10 seconds"
# Alternative to a trigger interval: process all available data, then stop.
AVAILABLE_NOW = "available-now"

# For jobs whose state far exceeds the heap. An executor's state stores share one native memory budget.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# For jobs that cache the output of ``rebalance_messages``. Parsed messages are about five times their shuffle size.
SMALL_PARTITION_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
_MESSAGES_PER_RUN = 64
# Spark cannot split a single shuffle block. This many partitions keep a file split's blocks to a few MB each.
_MIN_PARTITIONS = 64
# This many ticks take about 15 MB in a shuffle and 40 MB when cached.
ROWS_PER_TASK = 200_000
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Rows are cached for only one micro-batch, so compressing them or keeping empty partitions is not worth the cost.
_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# A query copies the session settings at startup, so jobs that override them must start one at a time.
_QUERY_START_LOCK = Lock()


def rebalance_messages(messages: DataFrame) -> DataFrame:
    """Rebalance messages to the advisory partition size, regardless of source file or partition sizes.

    Short runs of consecutive offsets stay together so that the rows still compress and aggregate well.
    """
    bucketed = messages.withColumn(
        "_run", floor(col("kafka_offset") / _MESSAGES_PER_RUN)
    )
    num_partitions = max(
        int(messages.sparkSession.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
        _MIN_PARTITIONS,
    )
    return bucketed.hint("rebalance", num_partitions, "kafka_partition", "_run").drop(
        "_run"
    )


def scale_shuffle_partitions(
    batch: DataFrame, row_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that gives the micro-batch's session enough shuffle partitions for ``row_count`` rows.

    Spark coalesces small partitions for windows and aggregations, but never splits large ones.
    """
    spark = batch.sparkSession
    num_partitions = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
        math.ceil(row_count / ROWS_PER_TASK),
    )
    return temporary_settings(spark, {_SHUFFLE_PARTITIONS_SETTING: str(num_partitions)})


class StreamJob(ABC):
    """Base class for streaming queries that write micro-batches to tables.

    Spark retries a failed micro-batch with the same rows and ID. Each table skips loads it has already
    committed, so to be idempotent a job only needs to write the table it reads its state from *last*.
    """

    output_mode = "append"
    settings: Mapping[str, str] = {}

    @property
    @abstractmethod
    def tables(self) -> Sequence[Table | DailyTable]:
        """The tables whose load IDs come from this job's checkpoint."""

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``process``."""

    @abstractmethod
    def process(self, batch: DataFrame, load: int) -> None:
        """Write one micro-batch. Must be idempotent under partial or full retries."""

    def start(
        self, stream: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start the query or resume it from ``checkpoint``."""
        spark = stream.sparkSession
        if not Folder(spark, checkpoint).names() and any(
            table.has_load(0) for table in self.tables
        ):
            raise ValueError(
                f"the output was written under another checkpoint than {checkpoint}; "
                "its new batches would be taken for retries and skipped"
            )
        trigger_options = (
            {"availableNow": True}
            if trigger == AVAILABLE_NOW
            else {"processingTime": trigger}
        )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
        with _QUERY_START_LOCK, temporary_settings(
            spark, {**_CACHE_SETTINGS, **self.settings}
        ):
            return (
                writer.trigger(**trigger_options)
                .option("checkpointLocation", str(checkpoint))
                .start()
            )

    def catch_up(self, stream: DataFrame, checkpoint: str) -> None:
        """Process the current backlog, blocking until done."""
        self.start(stream, checkpoint, AVAILABLE_NOW).awaitTermination()
