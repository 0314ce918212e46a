"""Audit jobs that check the health and correctness of the feed and the ingest pipeline."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators import (
    feed_audit,
    payload_audit,
    recovery,
    refine,
    sketches,
    topic_audit,
)
from ticklake.schemas import MESSAGE_KEY
from ticklake.sources.datasets import read_dataset
from ticklake.sources.table import store
from ticklake.sources.topics import raw_topic
from ticklake.sources.workspace import resolve_output_folder


def dead_letter_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages by day, producer and root cause, which the single stored reason does not capture."""
    return payload_audit.count_reject_causes(raw_topic(spark, data_dir).read())


def sample_dead_letters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic sample of 20 rejected messages per day and cause, with payloads, for inspection."""
    sample_df = payload_audit.sample_rejects(raw_topic(spark, data_dir).read())
    stored_df = store(
        sample_df, resolve_output_folder(spark, output_dir, "reject-sample")
    )
    return stored_df.select(*MESSAGE_KEY, "arrival_date", "cause", "population")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the layers with the topic's retained messages to find missing, duplicated or misrouted records."""
    dataset_names = (
        "retained_events",
        "stored_bronze",
        "stored_silver",
        "stored_dead_letters",
    )
    return recovery.find_layer_discrepancies(
        *[read_dataset(spark, data_dir, name) for name in dataset_names]
    )


def gate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of the silver filter and the data contract. Review before changing the quality gate."""
    return payload_audit.compare_quality_gates(raw_topic(spark, data_dir).read())


def contract_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per producer that would start failing if an optional field became required."""
    return payload_audit.compute_required_field_impact(
        raw_topic(spark, data_dir).read()
    )


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit per-batch deduplication for missed retries and distinct ticks dropped as duplicates."""
    return payload_audit.audit_deduplication(raw_topic(spark, data_dir).read())


def retry_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay between messages and their exact duplicates, to help size the deduplication window."""
    return topic_audit.compute_retry_delays(read_dataset(spark, data_dir, "raw_events"))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed JSON types of each payload field to detect type drift."""
    return payload_audit.profile_fields(raw_topic(spark, data_dir).read())


def schema_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each producer's daily progress from schema v1 to v2, including messages with the wrong version label."""
    return payload_audit.summarise_version_adoption(raw_topic(spark, data_dir).read())


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that are missing from the topic, which consumers silently skip."""
    return topic_audit.offset_gaps(read_dataset(spark, data_dir, "raw_events"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag per consumer and partition at every commit, in offsets and in seconds."""
    offsets_df = read_dataset(spark, data_dir, "checkpoint_offsets")
    return topic_audit.consumer_lag(
        offsets_df, read_dataset(spark, data_dir, "raw_events")
    )


def partition_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the partition skew caused by keying on symbol, and identify the hot keys."""
    return topic_audit.compute_key_skew(read_dataset(spark, data_dir, "raw_events"))


def silver_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality issues that reach silver, per day and exchange."""
    return feed_audit.profile_quality(
        refine.silver_from_bronze(read_dataset(spark, data_dir, "bronze_ticks"))
    )


def producer_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each producer's runs between restarts, with the number of missing event ids."""
    return feed_audit.producer_runs(read_dataset(spark, data_dir, "bronze_ticks"))


def producer_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how far tick timestamps are in the future, per producer and day."""
    return feed_audit.detect_clock_skew(read_dataset(spark, data_dir, "bronze_ticks"))


def ingest_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the catch-up batches that ingested messages delayed by more than a minute."""
    return feed_audit.find_stalled_batches(
        read_dataset(spark, data_dir, "bronze_ticks")
    )


def out_of_order_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly tick lateness, to help choose the allowed lateness."""
    return feed_audit.compute_hourly_lateness(
        read_dataset(spark, data_dir, "tick_history")
    )


def error_rate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with a rejection rate above 10%, twice the normal rate."""
    return feed_audit.find_error_incidents(
        read_dataset(spark, data_dir, "bronze_ticks")
    )


def symbol_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify symbols as live, stale for over an hour, silent, or missing from the listings."""
    listings_df = read_dataset(spark, data_dir, "listings")
    return feed_audit.classify_symbol_freshness(
        read_dataset(spark, data_dir, "bronze_ticks"), listings_df
    )


def evolution_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the schema change log per field, to distinguish real changes from intermittent fields."""
    return feed_audit.summarise_change_log(
        read_dataset(spark, data_dir, "schema_evolution_log")
    )


def approx_distinct_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an event id sketch per day and exchange, and estimate distinct ids from the stored sketches."""
    sketches_df = sketches.build_event_id_sketches(
        read_dataset(spark, data_dir, "bronze_ticks")
    )
    return sketches.distinct_ids(
        store(sketches_df, resolve_output_folder(spark, output_dir, "id-sketches"))
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly median and tail latency, from producer to topic and from topic to bronze."""
    return sketches.compute_latency_quantiles(
        read_dataset(spark, data_dir, "bronze_ticks")
    )
