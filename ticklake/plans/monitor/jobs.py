"""Jobs that compute monitoring metrics and table previews."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from ticklake import dashboard, maintenance
from ticklake.functions.rules import passes_filter
from ticklake.operators import evolution, monitor, refine
from ticklake.operators.decode import decode, select_tick_schema
from ticklake.schemas import ARRIVAL_ORDER
from ticklake.session import run_concurrently
from ticklake.sources.datasets import read_dataset
from ticklake.sources.lake import Lake
from ticklake.sources.table import store
from ticklake.sources.topics import raw_topic
from ticklake.sources.workspace import resolve_output_folder

_WANTED_COLUMNS = (
    "origin",
    "event_id",
    "schema_version",
    "symbol",
    "price",
    "volume",
    "bid",
    "ask",
    "spread",
    "mid_price",
    "exchange",
    "event_timestamp",
    "analyst_rating",
    "market_cap_billions",
    "ingested_at",
)


def monitor_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return row counts, error rate, latest price per symbol and volume per exchange.

    All three layers are first built from the bronze archive. Previews of recent rows are saved as tables alongside them.
    """
    root = resolve_output_folder(spark, output_dir, "monitor")
    lake = Lake(spark, root)
    bronze_df = read_dataset(spark, data_dir, "bronze_ticks")
    write_actions = [
        partial(lake.bronze.replace, bronze_df),
        partial(maintenance.rebuild_from_bronze, bronze_df, lake),
    ]
    run_concurrently(spark, write_actions)
    panels = dashboard.build_dashboard(
        lake, read_dataset(spark, data_dir, "schema_evolution_log")
    )
    metrics_df = panels.pop("figures")
    run_concurrently(
        spark,
        [
            partial(store, preview_df, f"{root}/{name}")
            for name, preview_df in panels.items()
        ],
    )
    return metrics_df


def latest_price_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid price and quote per symbol, computed directly from the raw messages."""
    quote_columns = ["price", "bid", "ask", "event_timestamp"]
    decoded_df = decode(
        raw_topic(spark, data_dir).read(),
        select_tick_schema("event_id", "symbol", *quote_columns),
    )
    deduplicated_df = refine.deduplicate(decoded_df.filter(passes_filter()))
    latest_df = monitor.get_latest_by_symbol(
        deduplicated_df, [*quote_columns, "kafka_timestamp"], ARRIVAL_ORDER
    )
    enriched_df = refine.enrich(latest_df, current_timestamp())
    return enriched_df.select(
        "symbol", "price", "spread", "mid_price", "event_ts", "kafka_timestamp", "ticks"
    )


def recent_silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent silver rows."""
    return monitor.recent_events(
        refine.silver_from_bronze(read_dataset(spark, data_dir, "bronze_ticks"))
    )


def recent_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most recent dead letters with their rejection reasons."""
    return monitor.recent_rejects(
        refine.dead_letters_from_bronze(read_dataset(spark, data_dir, "bronze_ticks"))
    )


def recent_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent schema change log entries."""
    return monitor.recent_changes(
        read_dataset(spark, data_dir, "schema_evolution_log"), limit=50
    )


def union_evolved_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ticks from before and after v2, selecting the ``_WANTED_COLUMNS`` present in either table."""
    tables = {
        name: read_dataset(spark, data_dir, name)
        for name in ("legacy_ticks", "bronze_ticks")
    }
    return evolution.select_existing_columns(
        evolution.union_evolved(tables), _WANTED_COLUMNS
    )
