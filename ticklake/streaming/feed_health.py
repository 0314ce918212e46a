"""Streaming feed health metrics: throughput, error rate and producer sessions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    octet_length,
    timestamp_seconds,
    unix_seconds,
)

from ticklake.functions.numbers import rounded_percent, sum_or_zero
from ticklake.functions.rules import passes_filter
from ticklake.functions.times import (
    MINUTE,
    period_number,
    period_start,
    seconds_between,
    utc_date,
)
from ticklake.operators.decode import decode, select_tick_schema
from ticklake.operators.ordered import scan, total
from ticklake.sources.upserts import DailyTable, sum_aggregates
from ticklake.sources.workspace import cached
from ticklake.streaming.job import StreamJob


def _flag_rejects(messages: DataFrame, *fields: str) -> DataFrame:
    decoded = decode(messages, select_tick_schema("symbol", "price", *fields))
    return decoded.select(
        "kafka_timestamp", *fields, (~passes_filter()).alias("rejected")
    )


class ThroughputMonitor(StreamJob):
    """Counts messages and payload bytes per partition and minute, without parsing payloads.

    Each micro-batch is upserted into the affected date partitions, so late messages are always counted.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "minute_start timestamp, kafka_partition bigint, messages bigint, payload_bytes bigint"
        self.minutes = DailyTable(spark, path, schema, utc_date("minute_start"))

    @property
    def tables(self) -> list[DailyTable]:
        return [self.minutes]

    def prepare(self, stream: DataFrame) -> DataFrame:
        minute_start = period_start("kafka_timestamp", MINUTE).alias("minute_start")
        return stream.select(
            minute_start, "kafka_partition", octet_length("msg_value").alias("bytes")
        )

    def process(self, batch: DataFrame, load: int) -> None:
        keys = ["minute_start", "kafka_partition"]
        counts = batch.groupBy(*keys).agg(
            count("*").alias("messages"), sum_or_zero("bytes").alias("payload_bytes")
        )
        self.minutes.upsert(
            counts, keys, sum_aggregates("messages", "payload_bytes"), load
        )


class ErrorRateMonitor(StreamJob):
    """Counts total and rejected messages per minute, so monitoring does not have to scan the lake layers."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "minute_start timestamp, messages bigint, rejected bigint"
        self.minutes = DailyTable(spark, path, schema, utc_date("minute_start"))

    @property
    def tables(self) -> list[DailyTable]:
        return [self.minutes]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _flag_rejects(stream)

    def process(self, batch: DataFrame, load: int) -> None:
        counts = batch.groupBy(
            period_start("kafka_timestamp", MINUTE).alias("minute_start")
        ).agg(count("*").alias("messages"), count_if("rejected").alias("rejected"))
        self.minutes.upsert(
            counts, ["minute_start"], sum_aggregates("messages", "rejected"), load
        )

    def report(self) -> DataFrame:
        """Return per-minute counts with running totals, computed on read because late data changes all later totals."""
        running_totals = scan(
            self.minutes.read(),
            [],
            ["minute_start"],
            total_messages=total(col("messages")),
            total_rejected=total(col("rejected")),
        )
        return running_totals.withColumn(
            "error_rate", rounded_percent(col("total_rejected"), col("total_messages"))
        )


class ProducerSessions(StreamJob):
    """Tracks each producer's open and closed sessions. An inactivity gap over ``gap_seconds`` ends a session.

    The output table also serves as the state. Unlike a watermarked session window, it exposes open sessions,
    and a late message can still extend a session or merge two.
    """

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = MINUTE):
        schema = "producer_id string, started_at timestamp, ended_at timestamp, messages bigint, rejected bigint"
        self.sessions = DailyTable(spark, path, schema, utc_date("ended_at"))
        self.gap_seconds = gap_seconds

    @property
    def tables(self) -> list[DailyTable]:
        return [self.sessions]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _flag_rejects(stream, "producer_id").filter(
            col("producer_id").isNotNull()
        )

    def process(self, batch: DataFrame, load: int) -> None:
        # A bucket of gap_seconds cannot contain a session gap, so pre-aggregate it to one interval before the shuffle.
        intervals = batch.groupBy(
            "producer_id", period_number("kafka_timestamp", self.gap_seconds)
        ).agg(
            F.min("kafka_timestamp").alias("started_at"),
            F.max("kafka_timestamp").alias("ended_at"),
            count("*").alias("messages"),
            count_if("rejected").alias("rejected"),
        )
        with cached(intervals.select(*self.sessions.schema.names)) as intervals:
            affected_days = self._days_in_reach(intervals)
            merged = self._merge(
                self.sessions.read(affected_days).unionByName(intervals)
            )
            self.sessions.rewrite(merged, load, affected_days)

    def _days_in_reach(self, intervals: DataFrame) -> list[str]:
        """Return the existing date partitions whose sessions could merge with any of the intervals."""
        cutoff = timestamp_seconds(unix_seconds(F.min("started_at")) - self.gap_seconds)
        (first_day,) = intervals.agg(utc_date(cutoff)).first()
        return [
            day
            for day in self.sessions.days()
            if first_day and date.fromisoformat(day) >= first_day
        ]

    def _merge(self, intervals: DataFrame) -> DataFrame:
        """Merge overlapping or nearby intervals. A producer has at most two per time bucket, regardless of volume."""
        window = Window.partitionBy("producer_id").orderBy("started_at", "ended_at")
        max_previous_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = (
            seconds_between(max_previous_end, "started_at") > self.gap_seconds
        )
        return (
            intervals.withColumn("after_gap", is_new_session)
            .withColumn("session", count_if("after_gap").over(window))
            .groupBy("producer_id", "session")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                *sum_aggregates("messages", "rejected"),
            )
        )
