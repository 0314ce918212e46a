"""Ingest jobs. Each streams all available messages from the archived topic, then returns its output."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode

from ticklake.operators.refine import QUALITY_GATES
from ticklake.schemas import KAFKA_METADATA_SCHEMA, TICK_FIELDS
from ticklake.sources.datasets import read_dataset
from ticklake.sources.lake import LAYERS, Lake
from ticklake.sources.topics import raw_topic
from ticklake.sources.workspace import resolve_output_folder
from ticklake.streaming.ingest import build_batch_report, start_ingest
from ticklake.streaming.job import AVAILABLE_NOW
from ticklake.streaming.minute_averages import IngestThroughGold
from ticklake.streaming.resume import resume_consumers


def _run_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    layers: Collection[str],
    gate: str = "filter",
) -> Lake:
    root = resolve_output_folder(spark, output_dir, "ingest")
    topic = raw_topic(spark, data_dir)
    lake = Lake(spark, root)
    start_ingest(
        topic, lake, f"{root}/checkpoint", AVAILABLE_NOW, layers, QUALITY_GATES[gate]
    ).awaitTermination()
    return lake


def ingest_all_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the bronze, silver and dead-letter tables, and report row counts per layer for each 10-second batch."""
    return build_batch_report(_run_ingest(spark, data_dir, output_dir, LAYERS))


def ingest_bronze(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every message to bronze with typed fields and lineage. The table also retains the raw payload."""
    bronze_df = _run_ingest(spark, data_dir, output_dir, ["bronze"]).bronze.read()
    return bronze_df.select(
        *KAFKA_METADATA_SCHEMA.names, *TICK_FIELDS, "job_tag", "batch_id", "ingested_at"
    )


def ingest_silver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid ticks to silver, deduplicated per batch and enriched. Rejects go to the dead-letter table."""
    return _run_ingest(
        spark, data_dir, output_dir, ["silver", "dead_letters"]
    ).silver.read()


def ingest_dead_letters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine messages that lack a symbol or a valid price. The table also retains the raw payload."""
    dead_letters_df = _run_ingest(
        spark, data_dir, output_dir, ["dead_letters"]
    ).dead_letters.read()
    return dead_letters_df.select(
        *KAFKA_METADATA_SCHEMA.names, *TICK_FIELDS, "reason", "rejected_at"
    )


def ingest_under_contract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enforce both the silver filter and the data contract, and count dead letters by reason and error."""
    lake = _run_ingest(
        spark, data_dir, output_dir, ["silver", "dead_letters"], gate="both"
    )
    errors_df = lake.dead_letters.read().select(
        "reason", explode("errors").alias("error")
    )
    return errors_df.groupBy("reason", "error").agg(count("*").alias("messages"))


def ingest_through_gold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all three layers, and maintain VWAP and a five-minute average per symbol and minute from silver."""
    root = resolve_output_folder(spark, output_dir, "ingest")
    job = IngestThroughGold(Lake(spark, root), f"{root}/gold")
    job.catch_up(raw_topic(spark, data_dir).stream(), f"{root}/checkpoint")
    return job.minutes.read()


def ingest_from_stored_offsets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume each consumer after its last committed batch, and report what it read from each partition."""
    root = resolve_output_folder(spark, output_dir, "consumers")
    topic = raw_topic(spark, data_dir)
    offsets_df = read_dataset(spark, data_dir, "checkpoint_offsets")
    return resume_consumers(topic, offsets_df, root)
