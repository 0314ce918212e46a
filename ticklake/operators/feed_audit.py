"""Data quality reports on ticks that have already been decoded and stored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_seconds,
    when,
)

from ticklake.functions import ticks
from ticklake.functions.numbers import is_positive
from ticklake.functions.rules import passes_filter
from ticklake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    parse_iso_timestamp,
    period_number,
    period_start,
    seconds_between,
    utc_date,
)
from ticklake.functions.wire import event_number
from ticklake.operators.drift import NEW_FIELD, REMOVED_FIELD
from ticklake.operators.ordered import (
    PREVIOUS_VALUE_COLUMN,
    collapse_runs,
    highest,
    lowest,
    lag_struct,
    scan,
    total,
)
from ticklake.operators.ranking import top_n_per_group
from ticklake.schemas import STORED_ARRIVAL_ORDER
from ticklake.sources.workspace import materialize

LATENESS_LIMITS = {
    "out_of_order": 0,
    "over_10s": 10,
    "over_1m": MINUTE,
    "over_10m": 10 * MINUTE,
    "over_1h": HOUR,
}


def profile_quality(silver: DataFrame) -> DataFrame:
    """Count the data quality issues that the silver filter does not check, per day and exchange."""
    price = col("price")
    bid = col("bid")
    ask = col("ask")
    has_quote = coalesce(ticks.has_quote(), lit(False))
    return silver.groupBy(
        utc_date("kafka_timestamp").alias("arrival_date"), "exchange"
    ).agg(
        count("*").alias("ticks"),
        count_if(col("event_id").isNull()).alias("missing_id"),
        count_if(col("event_ts").isNull()).alias("bad_time"),
        count_if(ticks.traded_volume() == 0).alias("bad_volume"),
        count_if(~has_quote).alias("bad_quote"),
        count_if(has_quote & (bid > ask)).alias("crossed"),
        count_if(has_quote & (bid == ask)).alias("locked"),
        count_if(has_quote & ~price.between(least(bid, ask), greatest(bid, ask))).alias(
            "outside_quote"
        ),
    )


def producer_runs(bronze: DataFrame) -> DataFrame:
    """Split each producer's ticks into runs where its sequence number decreases, and count missing IDs per run."""
    events = bronze.select(
        "producer_id",
        parse_iso_timestamp(col("event_timestamp")).alias("instant"),
        event_number().alias("number"),
    )
    event_time = col("instant")
    sequence_number = col("number")
    runs = collapse_runs(
        materialize(events.distinct()).dropna(),
        ["producer_id"],
        ["instant", "number"],
        watch="number",
        breaks=sequence_number < col(PREVIOUS_VALUE_COLUMN),
        started_at=lowest(event_time),
        ended_at=highest(event_time),
        first_number=lowest(sequence_number),
        last_number=highest(sequence_number),
        ticks=total(lit(1)),
        numbers=total(
            (~sequence_number.eqNullSafe(col(PREVIOUS_VALUE_COLUMN))).cast("long")
        ),
    )
    missing_count = col("last_number") - col("first_number") + 1 - col("numbers")
    return runs.withColumn("missing_ids", missing_count).drop("numbers")


def compute_hourly_lateness(history: DataFrame) -> DataFrame:
    """Summarise hourly lateness against the running maximum event time, to show what a watermark would drop."""
    events = history.filter(col("event_ts").isNotNull()).select(
        "received_at", "tick_id", "event_ts"
    )
    with_max_event_time = scan(
        events, [], ["received_at", "tick_id"], newest=highest(col("event_ts"))
    )
    lateness = micros_between("event_ts", "newest")
    return with_max_event_time.groupBy(
        period_start("received_at", HOUR).alias("received_hour")
    ).agg(
        count("*").alias("ticks"),
        *[
            count_if(lateness > limit * MICROS_PER_SECOND).alias(name)
            for name, limit in LATENESS_LIMITS.items()
        ],
        F.max(lateness).alias("max_lateness_us"),
    )


def find_error_incidents(
    bronze: DataFrame, threshold_percent: int = 10, min_rejected: int = 2
) -> DataFrame:
    """Find consecutive minutes, each with at least ``min_rejected`` rejects at a rate above ``threshold_percent``."""
    minute = col("minute")
    row_count = col("row_count")
    rejected_count = col("rejected")
    minute_counts = bronze.groupBy(
        period_number("kafka_timestamp", MINUTE).alias("minute")
    ).agg(count("*").alias("row_count"), count_if(~passes_filter()).alias("rejected"))
    incidents = collapse_runs(
        materialize(
            minute_counts.filter(
                (rejected_count >= min_rejected)
                & (rejected_count * 100 > row_count * threshold_percent)
            )
        ),
        [],
        ["minute"],
        watch="minute",
        breaks=minute > col(PREVIOUS_VALUE_COLUMN) + 1,
        started_at=lowest(timestamp_seconds(minute * MINUTE)),
        ended_at=highest(timestamp_seconds((minute + 1) * MINUTE)),
        row_count=total(row_count),
        rejected=total(rejected_count),
        peak_rate=highest(rejected_count * 100 / row_count),
    )
    error_rate = (rejected_count * 100 / row_count).alias("error_rate")
    return incidents.select(
        "started_at", "ended_at", row_count, rejected_count, error_rate, "peak_rate"
    )


def detect_clock_skew(bronze: DataFrame) -> DataFrame:
    """Per day and producer, report ticks with an event time after their Kafka timestamp, implying a fast clock."""
    skew_seconds = seconds_between(
        "kafka_timestamp", parse_iso_timestamp(col("event_timestamp"))
    )
    with_skew = bronze.select(
        utc_date("kafka_timestamp").alias("arrival_date"),
        "producer_id",
        skew_seconds.alias("lead"),
    )
    positive_skew = when(col("lead") > 0, col("lead"))
    return with_skew.groupBy("arrival_date", "producer_id").agg(
        count("lead").alias("timed_ticks"),
        count(positive_skew).alias("ahead_ticks"),
        avg(positive_skew).alias("mean_lead_seconds"),
        F.max(positive_skew).alias("max_lead_seconds"),
    )


def find_stalled_batches(
    bronze: DataFrame, max_wait_seconds: int = MINUTE
) -> DataFrame:
    """Return batches whose oldest message was over ``max_wait_seconds`` old at first write, with their backlog."""
    writes = bronze.groupBy("batch_id", "ingested_at").agg(
        count("*").alias("backlog_rows"),
        F.min("kafka_timestamp").alias("waiting_since"),
    )
    wait_seconds = seconds_between("waiting_since", "ingested_at")
    first_writes = top_n_per_group(writes, ["batch_id"], ["ingested_at"])
    return first_writes.filter(wait_seconds > max_wait_seconds).withColumn(
        "waited_seconds", wait_seconds
    )


def classify_symbol_freshness(
    bronze: DataFrame, listings: DataFrame, stale_seconds: int = HOUR
) -> DataFrame:
    """Classify each symbol as live, stale, silent or unlisted, as of the feed's latest valid tick."""
    valid_ticks = bronze.filter(passes_filter())
    latest_ticks = valid_ticks.groupBy("symbol").agg(
        F.max("kafka_timestamp").alias("last_at"),
        max_by("price", struct(*STORED_ARRIVAL_ORDER)).alias("last_price"),
    )
    as_of_time = valid_ticks.agg(F.max("kafka_timestamp")).scalar()
    with_age = latest_ticks.withColumn(
        "age_seconds", seconds_between("last_at", as_of_time)
    )
    status = (
        when(col("listed").isNull(), "unlisted")
        .when(col("last_at").isNull(), "silent")
        .when(col("age_seconds") > stale_seconds, "stale")
        .otherwise("live")
    )
    ratio = when(is_positive(col("base_price")), col("last_price") / col("base_price"))
    return with_age.join(
        listings.withColumn("listed", lit(True)), "symbol", "full"
    ).select(
        "symbol",
        status.alias("status"),
        "last_at",
        "last_price",
        "age_seconds",
        ratio.alias("price_ratio"),
    )


def summarise_change_log(change_log: DataFrame) -> DataFrame:
    """Summarise logged changes per field; high ``flips`` means the field is repeatedly added and removed."""
    change_type = col("change_type")
    entries = change_log.select(
        "field_name", "id", "detected_at", "event_id", change_type
    )
    with_previous = scan(
        entries, ["field_name"], ["id"], before=lag_struct(change_type)
    )
    return with_previous.groupBy("field_name").agg(
        count_if(change_type == NEW_FIELD).alias("added"),
        count_if(change_type == REMOVED_FIELD).alias("removed"),
        count_distinct("event_id").alias("event_ids"),
        count_if(change_type != col("before.change_type")).alias("flips"),
        min_by("detected_at", "id").alias("first_detected_at"),
        max_by("detected_at", "id").alias("last_detected_at"),
        max_by(change_type, "id").alias("last_change"),
    )
