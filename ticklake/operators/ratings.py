"""Enrich ticks with the v2 fields (analyst rating and market cap) and build their history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from ticklake.functions.times import parse_iso_timestamp
from ticklake.operators.as_of import as_of_join
from ticklake.operators.ordered import (
    PREVIOUS_VALUE_COLUMN,
    collapse_runs,
    latest,
    lowest,
    total,
)
from ticklake.operators.ranking import top_n_per_group
from ticklake.schemas import MESSAGE_KEY, V2_FIELDS
from ticklake.sources.workspace import materialize

# Valid analyst ratings.
RATINGS = ("BUY", "HOLD", "SELL")


def with_current_rating(ticks: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the v2 fields from each symbol's latest rating.

    The lookup is materialized first so Spark can broadcast it if it is small, or split skewed partitions otherwise.
    """
    valid_ratings = ratings.dropna(subset=["symbol", "effective_at"])
    latest_ratings = top_n_per_group(
        valid_ratings, ["symbol"], [desc("effective_at"), desc("rating_id")]
    )
    return ticks.join(
        materialize(latest_ratings.select("symbol", *V2_FIELDS)), "symbol", "left"
    )


def with_rating_as_of(
    ticks: DataFrame, ratings: DataFrame, as_of_time: Column
) -> DataFrame:
    """Add the v2 fields in effect at ``as_of_time``. Ties on ``effective_at`` use the highest ``rating_id``."""
    deduped = top_n_per_group(ratings, ["symbol", "effective_at"], [desc("rating_id")])
    versions = deduped.select("symbol", "effective_at", *V2_FIELDS)
    return as_of_join(
        ticks.withColumn("effective_at", as_of_time),
        versions,
        ["symbol"],
        "effective_at",
    ).drop("effective_at")


def build_rating_periods(bronze: DataFrame) -> DataFrame:
    """Build each symbol's SCD Type 2 rating history in event time. The current period has a null ``valid_to``."""
    rating = col("analyst_rating")
    order = ["instant", *MESSAGE_KEY, "ingested_at"]
    rated = bronze.filter(col("symbol").isNotNull() & rating.isin(*RATINGS))
    rated = rated.withColumn(
        "instant", parse_iso_timestamp(col("event_timestamp"))
    ).dropna(subset="instant")
    # Exact duplicates share a sort key and cannot be split across slices, so collapse them into counts first.
    deduped = rated.groupBy(
        "symbol", *order, "analyst_rating", "market_cap_billions"
    ).count()
    periods = collapse_runs(
        materialize(deduped),
        ["symbol"],
        order,
        watch="analyst_rating",
        breaks=rating != col(PREVIOUS_VALUE_COLUMN),
        analyst_rating=latest(rating),
        valid_from=lowest(col("instant")),
        ticks=total(col("count")),
        market_cap_billions=latest(col("market_cap_billions")),
    )
    periods = materialize(periods.withColumnRenamed("run_no", "period_no"))
    period_ends = periods.select(
        "symbol",
        (col("period_no") - 1).alias("period_no"),
        col("valid_from").alias("valid_to"),
    )
    return periods.join(period_ends, ["symbol", "period_no"], "left").select(
        "symbol",
        "period_no",
        "analyst_rating",
        "valid_from",
        "valid_to",
        "ticks",
        "market_cap_billions",
    )
