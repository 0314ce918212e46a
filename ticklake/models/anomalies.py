"""Estimate a baseline for each producer and flag the minutes that deviate from it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lead,
    lit,
    log,
    log10,
    map_keys,
    percentile,
    pmod,
    sequence,
    signum,
    sort_array,
    sqrt,
    timestamp_seconds,
    try_divide,
    when,
    xxhash64,
)

from ticklake.functions.numbers import sum_or_zero
from ticklake.functions.rules import passes_filter
from ticklake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    parse_iso_timestamp,
    period_number,
    seconds_between,
)
from ticklake.functions.wire import event_number
from ticklake.operators.decode import (
    PAYLOAD_FIELDS_COLUMN,
    parse_payloads,
    select_tick_schema,
    with_typed_fields,
)
from ticklake.sources.workspace import materialize

SIGNALS = ("rate", "reject", "delay", "shape")

# A set of field names or a delay magnitude is unusual if its mean share of messages per minute is below this.
UNUSUAL_SHARE = 0.05
# Producers assign event IDs sequentially, so a block of this many consecutive IDs normally has a single producer.
IDS_PER_BLOCK = 64

# The numerator column for each of the three proportion-based signals.
_SIGNAL_COUNT_COLUMNS = {
    "reject": "rejected",
    "delay": "unusual_delays",
    "shape": "unusual_shapes",
}
# The distance between the 10% and the 90% quantile of a normal distribution, in standard deviations.
_DECILE_RANGE = 2.563


def score_minutes(messages_df: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return one row per producer and minute, with a score for each of ``SIGNALS`` and an ``anomalous`` flag.

    Scores are z-scores against the producer's baseline, and ``reasons`` lists the signals whose absolute score
    exceeds ``threshold``. Baselines use quantiles and means that weight each minute equally, making them robust
    to the incidents themselves. Minutes without messages within a producer's active day are also scored.
    """
    minutes_df = _fill_missing_minutes(
        _build_minute_profiles(_impute_producers(_aggregate_messages(messages_df)))
    )
    hour_of_day_keys = ["producer_id", pmod(_period_index(HOUR), lit(DAY // HOUR))]
    # Stabilize the variance: 2 * sqrt(count) has a standard deviation of about 1 for Poisson arrivals.
    scored_df = _add_robust_z_scores(
        minutes_df, hour_of_day_keys, {"rate_score": 2 * sqrt("messages")}
    )
    residuals = {
        f"{signal}_score": _deviance_residual(count_col, f"usual_{count_col}")
        for signal, count_col in _SIGNAL_COUNT_COLUMNS.items()
    }
    baseline_rates = {
        f"usual_{count_col}": _baseline_rate(count_col)
        for count_col in _SIGNAL_COUNT_COLUMNS.values()
    }
    scored_df = _add_robust_z_scores(
        scored_df.withColumns(baseline_rates), ["producer_id"], residuals
    )
    reasons = concat_ws(
        ",", *[when(F.abs(f"{signal}_score") > threshold, signal) for signal in SIGNALS]
    )
    return scored_df.select(
        "producer_id",
        timestamp_seconds(col("minute") * MINUTE).alias("minute_start"),
        "messages",
        *_SIGNAL_COUNT_COLUMNS.values(),
        *[f"{signal}_score" for signal in SIGNALS],
        (reasons != "").alias("anomalous"),
        reasons.alias("reasons"),
    )


def _period_index(period_seconds: int) -> Column:
    """Return the index of the hour or day that contains ``minute``."""
    return floor(col("minute") / (period_seconds // MINUTE))


def _aggregate_messages(messages_df: DataFrame) -> DataFrame:
    """Count messages by every dimension the model uses. This is the only scan of the raw messages."""
    schema = select_tick_schema(
        "producer_id", "event_id", "symbol", "price", "event_timestamp"
    )
    delay = seconds_between(
        parse_iso_timestamp(col("event_timestamp")), "kafka_timestamp"
    )
    parsed_df = with_typed_fields(parse_payloads(messages_df), schema).withColumn(
        "seconds", delay
    )
    grouped = parsed_df.groupBy(
        "producer_id",
        floor(event_number() / IDS_PER_BLOCK).alias("block"),
        period_number("kafka_timestamp", MINUTE).alias("minute"),
        xxhash64(sort_array(map_keys(PAYLOAD_FIELDS_COLUMN))).alias("shape"),
        (signum("seconds") * log10(F.abs("seconds") + 1)).cast("int").alias("delay"),
    )
    return materialize(
        grouped.agg(
            count("*").alias("messages"), count_if(~passes_filter()).alias("rejected")
        )
    )


def _impute_producers(counts_df: DataFrame) -> DataFrame:
    """Fill a missing ``producer_id`` with the only producer that used the same ID block in that hour.

    Malformed messages often lack one. Those matching zero or multiple producers are grouped under a null producer.
    """
    with_hour_df = counts_df.withColumn("hour", _period_index(HOUR))
    producer = col("producer_id")
    unique_producer = when(F.min(producer) == F.max(producer), F.min(producer))
    lookup_df = with_hour_df.groupBy("hour", "block").agg(
        unique_producer.alias("producer_id")
    )
    imputed_df = (
        with_hour_df.filter(producer.isNull())
        .drop("producer_id")
        .join(lookup_df, ["hour", "block"], "left")
    )
    grouped = (
        with_hour_df.filter(producer.isNotNull())
        .unionByName(imputed_df)
        .groupBy(producer, "minute", "shape", "delay")
    )
    return grouped.agg(
        F.sum("messages").alias("messages"), F.sum("rejected").alias("rejected")
    )


def _build_minute_profiles(counts_df: DataFrame) -> DataFrame:
    """Count total, rejected and unusual messages per producer and minute."""
    message_count = col("messages")

    def sum_per_producer(value: Column | str, *extra_keys: str) -> Column:
        return F.sum(value).over(Window.partitionBy("producer_id", *extra_keys))

    weighted_df = counts_df.withColumn(
        "votes", message_count / sum_per_producer(message_count, "minute")
    )
    unusual_counts = {
        _SIGNAL_COUNT_COLUMNS[signal]: when(
            sum_per_producer("votes", signal)
            < sum_per_producer("votes") * UNUSUAL_SHARE,
            message_count,
        )
        for signal in ("delay", "shape")
    }
    aggregates = [
        sum_or_zero(name).alias(name)
        for name in ("messages", *_SIGNAL_COUNT_COLUMNS.values())
    ]
    return (
        weighted_df.withColumns(unusual_counts)
        .groupBy("producer_id", "minute")
        .agg(*aggregates)
    )


def _fill_missing_minutes(minutes_df: DataFrame) -> DataFrame:
    """Add a zero-count row for each missing minute between a producer's first and last message of the day."""
    day_window = Window.partitionBy("producer_id", _period_index(DAY)).orderBy("minute")
    spans_df = minutes_df.withColumn(
        "until", coalesce(lead("minute").over(day_window) - 1, "minute")
    )
    is_observed = col("filled") == col("minute")
    return spans_df.withColumn("filled", explode(sequence("minute", "until"))).select(
        "producer_id",
        col("filled").alias("minute"),
        *[
            when(is_observed, col(name)).otherwise(0).alias(name)
            for name in ("messages", *_SIGNAL_COUNT_COLUMNS.values())
        ],
    )


def _add_robust_z_scores(
    df: DataFrame, partition_keys: list[Column | str], metrics: dict[str, Column]
) -> DataFrame:
    """Add each metric's z-score around its group median, using an interdecile stddev estimate floored at 1."""
    quantiles, scores = {}, {}
    for name in metrics:
        quantiles[f"{name}_quantiles"] = percentile(name, [0.1, 0.5, 0.9]).over(
            Window.partitionBy(*partition_keys)
        )
        p10, median, p90 = (col(f"{name}_quantiles")[i] for i in range(3))
        stddev = greatest((p90 - p10) / _DECILE_RANGE, lit(1.0))
        scores[name] = coalesce((col(name) - median) / stddev, lit(0.0))
    return (
        df.withColumns(metrics)
        .withColumns(quantiles)
        .withColumns(scores)
        .drop(*quantiles)
    )


def _baseline_rate(count_col: str) -> Column:
    """Return the producer's mean per-minute ratio of ``count_col`` to messages, smoothed to avoid 0 and 1."""
    rate = try_divide(count_col, "messages")
    producer_window = Window.partitionBy("producer_id")
    return (F.sum(rate).over(producer_window) + 0.5) / (
        count(rate).over(producer_window) + 1
    )


def _deviance_residual(count_col: str, baseline_col: str) -> Column:
    """Return the signed square root of the binomial deviance of ``count_col`` against the baseline rate.

    Unlike a plain z-score, this does not raise an alert for one occurrence in a minute with only one message.
    """
    rate = try_divide(count_col, "messages")
    baseline = col(baseline_col)

    def deviance_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    deviance = (
        2
        * col("messages")
        * (deviance_term(rate, baseline) + deviance_term(1 - rate, 1 - baseline))
    )
    return signum(rate - baseline) * sqrt(greatest(deviance, lit(0.0)))
