"""Streaming jobs. Each processes all available data, then returns its output table.

A later call with the same ``output_dir`` resumes from the checkpoint and reads only new files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, make_valid_utf8, octet_length

from ticklake.functions.numbers import sum_or_zero
from ticklake.sources.datasets import stream_dataset
from ticklake.sources.topics import FileTopic, raw_topic
from ticklake.sources.workspace import resolve_output_folder
from ticklake.streaming.alerts import PriceJumpAlerts
from ticklake.streaming.dedup import RetryFilter, TickDeduplicator
from ticklake.streaming.feed_health import (
    ErrorRateMonitor,
    ProducerSessions,
    ThroughputMonitor,
)
from ticklake.streaming.market import LatestQuotes, SlidingAverages, VwapWindows
from ticklake.streaming.relay import ValidatedRelay
from ticklake.streaming.schema_drift import SchemaDriftTracker


def _as_text(col_name: str) -> Column:
    return make_valid_utf8(col(col_name).cast("string")).alias(col_name)


def stream_schema_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register each payload field when first seen, and count how often it is missing from later messages."""
    root = resolve_output_folder(spark, output_dir, "schema-drift")
    job = SchemaDriftTracker(spark, f"{root}/registry")
    job.catch_up(raw_topic(spark, data_dir).stream(), f"{root}/checkpoint")
    return job.report()


def stream_validated_relay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forward messages that satisfy the data contract to a second topic, unchanged, and quarantine the rest."""
    root = resolve_output_folder(spark, output_dir, "relay")
    validated_topic = FileTopic(spark, f"{root}/validated")
    job = ValidatedRelay(validated_topic, f"{root}/quarantine")
    job.catch_up(raw_topic(spark, data_dir).stream(), f"{root}/checkpoint")
    return validated_topic.read().withColumns(
        {col_name: _as_text(col_name) for col_name in ("msg_key", "msg_value")}
    )


def stream_dedup_across_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate valid ticks across batches, preserving those whose ids are reused after a producer restart."""
    root = resolve_output_folder(spark, output_dir, "dedup")
    job = TickDeduplicator(spark, f"{root}/ticks")
    job.catch_up(raw_topic(spark, data_dir).stream(), f"{root}/checkpoint")
    return job.ticks.read().drop("batch_id")


def stream_retry_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forward the topic with exact duplicates removed, and report the remaining messages and bytes per key."""
    root = resolve_output_folder(spark, output_dir, "retry-filter")
    filtered_topic = FileTopic(spark, f"{root}/filtered")
    RetryFilter(filtered_topic).catch_up(
        stream_dataset(spark, data_dir, "raw_events"), f"{root}/checkpoint"
    )
    by_key = filtered_topic.read().groupBy(_as_text("msg_key"))
    return by_key.agg(
        count("*").alias("messages"),
        sum_or_zero(octet_length("msg_value")).alias("payload_bytes"),
    )


def stream_throughput(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track message and byte throughput per partition and minute."""
    root = resolve_output_folder(spark, output_dir, "throughput")
    job = ThroughputMonitor(spark, f"{root}/minutes")
    job.catch_up(stream_dataset(spark, data_dir, "raw_events"), f"{root}/checkpoint")
    return job.minutes.read()


def stream_error_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the message count and dead-letter rate, per minute and in total."""
    root = resolve_output_folder(spark, output_dir, "error-rate")
    job = ErrorRateMonitor(spark, f"{root}/minutes")
    job.catch_up(raw_topic(spark, data_dir).stream(), f"{root}/checkpoint")
    return job.report()


def stream_producer_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each producer's activity sessions, so that outages longer than a minute appear as gaps."""
    root = resolve_output_folder(spark, output_dir, "sessions")
    job = ProducerSessions(spark, f"{root}/sessions")
    job.catch_up(raw_topic(spark, data_dir).stream(), f"{root}/checkpoint")
    return job.sessions.read()


def stream_latest_quote_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest price and quote per symbol and exchange."""
    root = resolve_output_folder(spark, output_dir, "latest-quotes")
    job = LatestQuotes(spark, f"{root}/quotes")
    job.catch_up(stream_dataset(spark, data_dir, "tick_history"), f"{root}/checkpoint")
    return job.quotes.read()


def stream_vwap_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain five-minute VWAP windows. Ticks arriving over ten minutes after their window go to a late-data table."""
    root = resolve_output_folder(spark, output_dir, "vwap-windows")
    job = VwapWindows(spark, root)
    job.catch_up(stream_dataset(spark, data_dir, "tick_history"), f"{root}/checkpoint")
    return job.windows.read().drop("turnover")


def stream_sliding_average(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each symbol's average price over a 15-minute window that slides every five minutes."""
    root = resolve_output_folder(spark, output_dir, "sliding-averages")
    job = SlidingAverages(spark, f"{root}/windows")
    job.catch_up(stream_dataset(spark, data_dir, "tick_history"), f"{root}/checkpoint")
    return job.windows.read().drop("price_sum")


def stream_price_jump_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a symbol's price differs by more than 5% from its previous price in arrival order."""
    root = resolve_output_folder(spark, output_dir, "price-alerts")
    job = PriceJumpAlerts(spark, root)
    job.catch_up(stream_dataset(spark, data_dir, "tick_history"), f"{root}/checkpoint")
    return job.alerts.read()
