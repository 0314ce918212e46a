"""Approximate aggregations using fixed-size sketches, built before the shuffle and merged after it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from ticklake.functions.times import (
    HOUR,
    parse_iso_timestamp,
    period_start,
    seconds_between,
    utc_date,
)

# 2**15 registers give a standard error of about 0.6% in 32 KB.
HLL_PRECISION = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Indexed by the grouping id of a cube over day and exchange.
_SCOPES = ["day_exchange", "day", "exchange", "all"]


def build_event_id_sketches(bronze_df: DataFrame) -> DataFrame:
    """Compute a row count and a HyperLogLog sketch of event ids per day and exchange."""
    with_id_df = bronze_df.filter(col("event_id").isNotNull())
    # Hash the ids first, because the sketch would ignore empty strings.
    return with_id_df.groupBy(
        utc_date("kafka_timestamp").alias("arrival_date"), "exchange"
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("event_id"), HLL_PRECISION).alias("ids"),
    )


def distinct_ids(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct ids per day and exchange, per day, per exchange and overall."""
    cube_df = sketches_df.cube("arrival_date", "exchange").agg(
        get(lit(_SCOPES), grouping_id().cast("int")).alias("scope"),
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("ids")).alias("distinct_ids"),
    )
    return cube_df.filter("row_count > 0").select(
        "scope", "arrival_date", "exchange", "row_count", "distinct_ids"
    )


def compute_latency_quantiles(bronze_df: DataFrame) -> DataFrame:
    """Estimate hourly latency quantiles, in seconds, for each pipeline stage.

    The stages are ``delivery`` (producer to topic) and ``ingest`` (topic to bronze).
    """
    latency_by_stage = create_map(
        lit("delivery"),
        seconds_between(parse_iso_timestamp(col("event_timestamp")), "kafka_timestamp"),
        lit("ingest"),
        seconds_between("kafka_timestamp", "ingested_at"),
    )
    arrival_hour = period_start("kafka_timestamp", HOUR).alias("arrival_hour")
    latencies_df = bronze_df.select(
        arrival_hour, explode(latency_by_stage).alias("stage", "seconds")
    ).dropna()
    stats_df = latencies_df.groupBy("stage", "arrival_hour").agg(
        count("*").alias("row_count"),
        F.max("seconds").alias("max_seconds"),
        percentile_approx("seconds", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_cols = {
        name: col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return stats_df.withColumns(quantile_cols).drop("quantiles")
