"""Audit reports on the Kafka topic and its consumers. None of them parses payloads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    struct,
    when,
)

from ticklake.functions.numbers import sum_or_zero
from ticklake.functions.times import HOUR, MINUTE, seconds_between, utc_date
from ticklake.functions.wire import payload_digest
from ticklake.operators.as_of import aggregate_as_of
from ticklake.operators.ordered import (
    reverse_direction,
    highest,
    latest,
    lag_struct,
    scan,
)
from ticklake.schemas import ARRIVAL_ORDER

RETRY_DELAY_LIMITS = {"over_10s": 10, "over_1m": MINUTE, "over_1h": HOUR}


def offset_gaps(messages_df: DataFrame) -> DataFrame:
    """Return the missing offset ranges in each partition, with the timestamps of the adjacent messages."""
    prev_message = lag_struct("kafka_offset", "kafka_timestamp")
    lagged_df = scan(
        messages_df.select(*ARRIVAL_ORDER),
        ["kafka_partition"],
        ["kafka_offset"],
        before=prev_message,
    )
    gaps_df = lagged_df.select(
        "kafka_partition",
        (col("before.kafka_offset") + 1).alias("first_missing"),
        (col("kafka_offset") - 1).alias("last_missing"),
        (col("kafka_offset") - col("before.kafka_offset") - 1).alias("missing_offsets"),
        col("before.kafka_timestamp").alias("before_at"),
        col("kafka_timestamp").alias("after_at"),
    )
    return gaps_df.filter(col("missing_offsets") > 0)


def consumer_lag(offsets_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Compute consumer lag at each commit, in offsets and as the age of the next unread message."""
    commits_df = offsets_df.filter(col("committed_at").isNotNull()).distinct()
    join_keys = ["kafka_partition"]
    by_time_df = messages_df.withColumn("committed_at", col("kafka_timestamp"))
    end_offset = highest(col("kafka_offset") + 1)
    log_end_df = aggregate_as_of(
        commits_df,
        by_time_df,
        join_keys,
        "committed_at",
        "kafka_offset",
        end_offset=end_offset,
    )
    by_offset_df = messages_df.withColumn("next_offset", col("kafka_offset"))
    next_unread_at = reverse_direction(latest(col("kafka_timestamp")))
    unread_df = aggregate_as_of(
        commits_df,
        by_offset_df,
        join_keys,
        "next_offset",
        None,
        waiting_since=next_unread_at,
    )
    joined_df = commits_df.join(log_end_df, [*join_keys, "committed_at"]).join(
        unread_df, [*join_keys, "next_offset"]
    )
    return joined_df.select(
        *offsets_df.columns,
        "end_offset",
        greatest(col("end_offset") - col("next_offset"), lit(0)).alias("offset_lag"),
        greatest(seconds_between("waiting_since", "committed_at"), lit(0.0)).alias(
            "lag_seconds"
        ),
    )


def compute_retry_delays(messages_df: DataFrame) -> DataFrame:
    """Report duplicated keyed payloads per day, with the delay from first to last occurrence.

    The delay determines how long a retry filter must retain deduplication state.
    """
    keyed_df = messages_df.dropna(subset=["msg_key", "msg_value"])
    payload_stats_df = keyed_df.groupBy(payload_digest()).agg(
        (count("*") - 1).alias("retries"),
        utc_date(F.min("kafka_timestamp")).alias("arrival_date"),
        seconds_between(F.min("kafka_timestamp"), F.max("kafka_timestamp")).alias(
            "delay"
        ),
    )
    retries_by_day = payload_stats_df.filter(col("retries") > 0).groupBy("arrival_date")
    return retries_by_day.agg(
        count("*").alias("repeated_payloads"),
        F.sum("retries").alias("retries"),
        *[
            count_if(col("delay") > threshold).alias(name)
            for name, threshold in RETRY_DELAY_LIMITS.items()
        ],
        F.max("delay").alias("max_delay_seconds"),
    )


def compute_key_skew(messages_df: DataFrame) -> DataFrame:
    """Report each partition's daily load relative to that day's mean, along with its most frequent key."""
    key_stats_df = messages_df.groupBy(
        utc_date("kafka_timestamp").alias("arrival_date"), "kafka_partition", "msg_key"
    ).agg(count("*").alias("uses"), F.sum(octet_length("msg_value")).alias("bytes"))
    has_key = col("msg_key").isNotNull()
    message_count = col("uses")
    top_key = min_by("msg_key", when(has_key, struct(-message_count, "msg_key")))
    partition_stats_df = key_stats_df.groupBy("arrival_date", "kafka_partition").agg(
        F.sum(message_count).alias("messages"),
        sum_or_zero("bytes").alias("payload_bytes"),
        sum_or_zero(when(~has_key, message_count)).alias("null_keys"),
        count("msg_key").alias("distinct_keys"),
        make_valid_utf8(top_key.cast("string")).alias("top_key"),
        F.max(when(has_key, message_count).otherwise(0)).alias("top_key_messages"),
    )
    daily_mean = avg("messages").over(Window.partitionBy("arrival_date"))
    return partition_stats_df.withColumn("load_ratio", col("messages") / daily_mean)
