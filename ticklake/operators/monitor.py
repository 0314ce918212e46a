"""Metrics and previews for the feed monitor. Each is computed over its full input, which may be empty."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from ticklake.functions.numbers import rounded_percent, sum_or_zero
from ticklake.operators.evolution import select_existing_columns, union_evolved
from ticklake.operators.ranking import newest
from ticklake.schemas import ARRIVAL_ORDER, MESSAGE_KEY

# Columns shown in each preview.
SILVER_PREVIEW_COLUMNS = (
    "symbol",
    "price",
    "volume",
    "spread",
    "mid_price",
    "exchange",
    "analyst_rating",
    "processed_at",
)
REJECT_PREVIEW_COLUMNS = (*MESSAGE_KEY, "symbol", "price", "reason", "rejected_at")
CHANGE_PREVIEW_COLUMNS = ("id", "detected_at", "event_id", "change_type", "field_name")

_SILVER_ARRIVAL_ORDER = (*ARRIVAL_ORDER, "processed_at")


def count_layer_rows(
    bronze: DataFrame, silver: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Return one row with each layer's row count and ``error_rate`` (dead letters as a percentage of bronze)."""
    layers = {
        "bronze": bronze.select(),
        "silver": silver.select(),
        "dlq": dead_letters.select(),
    }
    counts = union_evolved(layers).agg(
        *[count_if(col("origin") == name).alias(name) for name in layers]
    )
    return counts.withColumn("error_rate", rounded_percent(col("dlq"), col("bronze")))


def get_latest_by_symbol(
    silver: DataFrame, columns: Sequence[str], arrival_order: Sequence[str]
) -> DataFrame:
    """Return each non-empty symbol's tick count and the given columns of its latest row with a non-null price."""
    latest = max_by(
        struct(*columns), when(col("price").isNotNull(), struct(*arrival_order))
    ).alias("latest")
    symbol_summary = (
        silver.filter(col("symbol") != "")
        .groupBy("symbol")
        .agg(latest, count("*").alias("ticks"))
    )
    return symbol_summary.select("symbol", "latest.*", "ticks")


def sum_volume_by_exchange(silver: DataFrame) -> DataFrame:
    """Sum volume per exchange, ignoring rows with a null exchange."""
    with_exchange = silver.filter(col("exchange").isNotNull())
    return with_exchange.groupBy("exchange").agg(sum_or_zero("volume").alias("volume"))


def figures(bronze: DataFrame, silver: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Return all metrics for one monitor refresh in long format: ``panel``, ``item`` and ``figure``."""

    def build_metric(panel: str, item: Column, value_col: str) -> Column:
        value = col(value_col).cast("double")
        return struct(
            lit(panel).alias("panel"), item.alias("item"), value.alias("figure")
        )

    layer_metrics = [
        build_metric("rows", lit(layer), layer) for layer in ("bronze", "silver", "dlq")
    ]
    layer_metrics.append(build_metric("error_rate", lit("percent"), "error_rate"))
    panels = [
        (count_layer_rows(bronze, silver, dead_letters), layer_metrics),
        (
            get_latest_by_symbol(silver, ["price"], _SILVER_ARRIVAL_ORDER),
            [build_metric("last_price", col("symbol"), "price")],
        ),
        (
            sum_volume_by_exchange(silver),
            [build_metric("volume", col("exchange"), "volume")],
        ),
    ]
    return reduce(
        DataFrame.union, [df.select(inline(array(*metrics))) for df, metrics in panels]
    )


def recent_events(silver: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest silver rows by arrival order. Columns missing from a pre-v2 table are omitted."""
    return select_existing_columns(
        newest(silver, _SILVER_ARRIVAL_ORDER, limit),
        ["row_no", *SILVER_PREVIEW_COLUMNS],
    )


def recent_rejects(dead_letters: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest dead letters with their rejection reason."""
    return select_existing_columns(
        newest(dead_letters, [*ARRIVAL_ORDER, "rejected_at"], limit),
        ["row_no", *REJECT_PREVIEW_COLUMNS],
    )


def recent_changes(
    change_log: DataFrame, order: Sequence[str] = ("id",), limit: int = 20
) -> DataFrame:
    """Return the latest entries in a schema change log."""
    return select_existing_columns(
        newest(change_log, order, limit), ["row_no", *CHANGE_PREVIEW_COLUMNS]
    )
