"""Ingest a message stream into the bronze, silver and dead-letter layers."""

import logging
from collections.abc import Callable, Collection
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from ticklake.operators import refine
from ticklake.operators.evolution import union_evolved
from ticklake.operators.refine import (
    FIELD_NAMES_COLUMN,
    QUALITY_GATES,
    SILVER_KEY,
    QualityGate,
)
from ticklake.schemas import ARRIVAL_ORDER, ROW_COUNT_COLUMNS
from ticklake.session import run_concurrently
from ticklake.sources.lake import LAYERS, Lake
from ticklake.sources.table import Table
from ticklake.sources.topics import Topic
from ticklake.sources.upserts import sum_aggregates
from ticklake.sources.workspace import cached
from ticklake.streaming.job import (
    DEFAULT_TRIGGER,
    SMALL_PARTITION_SETTINGS,
    StreamJob,
    scale_shuffle_partitions,
    rebalance_messages,
)
from ticklake.streaming.schema_drift import SchemaDriftTracker, count_and_batch_range

log = logging.getLogger(__name__)


def _utc_now() -> datetime:
    return datetime.now(UTC)


class Ingest(StreamJob):
    """Parses each message once and writes it to the selected ``layers`` of a lake.

    Silver is deduplicated to the earliest arrival per 10-second batch and event ID, even if a batch spans
    several triggers or messages are delivered out of order. If all layers are selected, row counts are written
    last and mark the load as complete. ``drift`` reuses the parsed messages to log new and removed
    payload fields.
    """

    settings = SMALL_PARTITION_SETTINGS

    def __init__(
        self,
        lake: Lake,
        layers: Collection[str] = LAYERS,
        gate: QualityGate = QUALITY_GATES["filter"],
        drift: SchemaDriftTracker | None = None,
        job_tag: str = refine.JOB_TAG,
        clock: Callable[[], datetime] = _utc_now,
    ):
        if unknown_layers := set(layers) - set(LAYERS):
            raise ValueError(
                f"unknown layers {sorted(unknown_layers)}; choose from {LAYERS}"
            )
        self.lake = lake
        self.layers = layers
        self.gate = gate
        self.drift = drift
        self.job_tag = job_tag
        self.clock = clock
        self.silver_batches = lake.silver.ranges("batch_id")

    @property
    def tables(self) -> list[Table]:
        return [self.lake.layers[layer] for layer in self.layers] + (
            self.drift.tables if self.drift else []
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        messages = stream if self._reads_once else rebalance_messages(stream)
        validated = refine.decode_and_validate(
            messages, self.gate, self.lake.tick_schema, with_names=bool(self.drift)
        )
        if "bronze" in self.layers:
            return validated
        # Only rejected messages need their payloads, so avoid caching the rest.
        return validated.withColumn(
            "msg_value", when(col("reason").isNotNull(), col("msg_value"))
        )

    def process(self, batch: DataFrame, load: int) -> None:
        now = lit(self.clock())
        writers = {
            "bronze": self._write_bronze,
            "dead_letters": self._write_dead_letters,
        }
        writes = [
            partial(write, batch, load, now)
            for layer, write in writers.items()
            if layer in self.layers
        ]
        if self._reads_once:
            if self.drift:
                self.drift.process(_select_payload_shapes(batch), load)
            else:
                writes[0]()
            return
        with cached(batch):
            is_tracked = (
                col(FIELD_NAMES_COLUMN).isNotNull() if self.drift else lit(False)
            )
            (message_count, min_batch, max_batch), drift_stats = batch.agg(
                count_and_batch_range(), count_and_batch_range(is_tracked)
            ).first()
            if not message_count:
                return
            if self.drift:
                writes.append(
                    partial(
                        self.drift.record,
                        _select_payload_shapes(batch),
                        load,
                        *drift_stats,
                    )
                )
            if "silver" in self.layers:
                with scale_shuffle_partitions(batch, message_count):
                    self._write_with_silver(
                        writes, batch, load, now, min_batch, max_batch
                    )
            else:
                run_concurrently(batch.sparkSession, writes)
        log.info(
            "load %d: stored %d messages of batches %d to %d",
            load,
            message_count,
            min_batch,
            max_batch,
        )

    @property
    def _reads_once(self) -> bool:
        """Whether each micro-batch is read only once and therefore needs no caching."""
        return (
            len(set(self.layers)) + bool(self.drift) == 1
            and "silver" not in self.layers
        )

    def _write_bronze(self, batch: DataFrame, load: int, now: Column) -> None:
        self.lake.bronze.append(refine.bronze_rows(batch, now, self.job_tag), load)

    def _write_dead_letters(self, batch: DataFrame, load: int, now: Column) -> None:
        self.lake.dead_letters.append(
            refine.build_dead_letters(batch, now).hint("rebalance"), load
        )

    def _write_with_silver(
        self,
        writes: list[Callable[[], None]],
        batch: DataFrame,
        load: int,
        now: Column,
        min_batch: int,
        max_batch: int,
    ) -> None:
        """Deduplicate the batch range against earlier loads, write silver alongside ``writes``, then record counts."""
        silver = self.lake.silver
        valid_rows = refine.filter_valid_rows(batch)
        self.silver_batches.note(load, min_batch, max_batch)
        # Include retracted rows so that a retry sees the same data as the first attempt.
        existing_rows = self.silver_batches.read(min_batch, max_batch, except_load=load)
        first_arrivals = existing_rows.groupBy(_silver_key()).agg(
            F.min(struct(*ARRIVAL_ORDER)).alias("_holder")
        )
        candidates = (
            refine.deduplicate(valid_rows)
            .select("*", _silver_key())
            .join(first_arrivals, "_key", "left")
        )
        is_first_arrival = col("_holder").isNull() | (
            struct(*ARRIVAL_ORDER) < col("_holder")
        )
        with cached(candidates.filter(is_first_arrival)) as inserts:
            run_concurrently(
                batch.sparkSession,
                [partial(silver.append, refine.enrich(inserts, now), load), *writes],
            )
            silver.retract(
                inserts.filter(col("_holder").isNotNull()).select("_holder.*"), load
            )
            if set(self.layers) == set(LAYERS):
                self.lake.batch_counts.append(
                    _compute_batch_counts(batch, inserts), load
                )


def _select_payload_shapes(batch: DataFrame) -> DataFrame:
    field_names = col(FIELD_NAMES_COLUMN)
    return batch.filter(field_names.isNotNull()).select(
        *ARRIVAL_ORDER, "event_id", field_names.alias("names"), "batch_id"
    )


def _silver_key() -> Column:
    return struct(*SILVER_KEY).alias("_key")


def _compute_batch_counts(batch: DataFrame, inserts: DataFrame) -> DataFrame:
    """Count the rows a load adds per batch. Valid messages that are dropped or replace a row count as duplicates."""
    increments = {
        "messages": batch.selectExpr(
            "batch_id", "1 AS bronze_rows", "int(reason IS NOT NULL) AS dlq_rows"
        ),
        "stored": inserts.selectExpr("batch_id", "int(_holder IS NULL) AS silver_rows"),
    }
    counts = (
        union_evolved(increments)
        .groupBy("batch_id")
        .agg(*sum_aggregates("bronze_rows", "silver_rows", "dlq_rows"))
        .fillna(0)
    )
    return counts.withColumn(
        "duplicate_rows", col("bronze_rows") - col("dlq_rows") - col("silver_rows")
    )


def start_ingest(
    source: Topic,
    lake: Lake,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    layers: Collection[str] = LAYERS,
    gate: QualityGate = QUALITY_GATES["filter"],
    registry_path: str | None = None,
) -> StreamingQuery:
    """Start the ingest query or resume it from ``checkpoint``. Track schema drift if ``registry_path`` is set."""
    drift_tracker = (
        SchemaDriftTracker(source.spark, registry_path) if registry_path else None
    )
    return Ingest(lake, layers, gate, drift_tracker).start(
        source.stream(), checkpoint, trigger
    )


def build_batch_report(lake: Lake) -> DataFrame:
    """Return per-batch counts of the rows written to each layer and the duplicates dropped."""
    return (
        lake.batch_counts.read()
        .groupBy("batch_id")
        .agg(*sum_aggregates(*ROW_COUNT_COLUMNS))
    )


def count_ingested_messages(lake: Lake) -> int | None:
    """Sum the recorded message counts of completed loads, or return None if no counts exist."""
    return lake.batch_counts.read().agg(F.sum("bronze_rows")).first()[0]
