"""Table rewrite jobs. Input datasets are never modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col
from pyspark.sql.types import ArrayType, StringType

from ticklake import maintenance
from ticklake.functions.names import join_names
from ticklake.operators import evolution
from ticklake.schemas import KAFKA_METADATA_SCHEMA, MESSAGE_KEY, TICK_FIELDS, record
from ticklake.sources.datasets import read_dataset
from ticklake.sources.lake import Lake
from ticklake.sources.table import store
from ticklake.sources.topics import raw_topic
from ticklake.sources.workspace import resolve_output_folder
from ticklake.streaming.ingest import Ingest

PROMOTED_FIELDS = record(route_code=StringType(), conditions=ArrayType(StringType()))


def _ingest_into_lake(
    spark: SparkSession, data_dir: str, root: str, layers: list[str]
) -> Lake:
    lake = Lake(spark, root)
    Ingest(lake, layers).catch_up(
        raw_topic(spark, data_dir).stream(), f"{root}/checkpoint"
    )
    return lake


def migrate_v1_to_v2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the legacy ticks as a v2 table, adding the rating in effect as of each tick's timestamp."""
    legacy_df, ratings_df = (
        read_dataset(spark, data_dir, name)
        for name in ("legacy_ticks", "symbol_ratings")
    )
    return store(
        evolution.migrate_to_v2(legacy_df, ratings_df),
        resolve_output_folder(spark, output_dir, "ticks-v2"),
    )


def silver_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the silver and dead-letter tables from bronze, for when the topic no longer retains the messages."""
    lake = Lake(spark, resolve_output_folder(spark, output_dir, "rebuild"))
    maintenance.rebuild_from_bronze(read_dataset(spark, data_dir, "bronze_ticks"), lake)
    return lake.silver.read().select(
        "batch_id",
        *TICK_FIELDS,
        *KAFKA_METADATA_SCHEMA.names,
        "spread",
        "mid_price",
        "event_ts",
    )


def bronze_repair_replays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite bronze without the duplicates caused by batch retries, and report them per batch."""
    lake = Lake(spark, resolve_output_folder(spark, output_dir, "repair"))
    return maintenance.repair_replays(
        read_dataset(spark, data_dir, "bronze_ticks"), lake.bronze
    )


def dead_letter_reprocess(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the topic, then move dead letters whose only error is a quoted price into silver."""
    root = resolve_output_folder(spark, output_dir, "reprocess")
    reprocessed_df = maintenance.reprocess_dead_letters(
        _ingest_into_lake(spark, data_dir, root, ["silver", "dead_letters"])
    )
    price = col("quoted_price").alias("price")
    return reprocessed_df.select(
        *MESSAGE_KEY, "batch_id", "event_id", "symbol", "status", price
    )


def propose_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a column type for each payload field missing from the tick schema, to plan a backfill."""
    return evolution.propose_columns(raw_topic(spark, data_dir).read())


def backfill_new_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the topic, promote two payload fields to bronze columns and list the remaining unknown fields."""
    lake = _ingest_into_lake(
        spark,
        data_dir,
        resolve_output_folder(spark, output_dir, "backfill"),
        ["bronze"],
    )
    bronze_df = maintenance.backfill_fields(lake, PROMOTED_FIELDS).bronze.read()
    return evolution.with_unknown_fields(
        bronze_df, [*TICK_FIELDS, *PROMOTED_FIELDS.names]
    ).select(
        *MESSAGE_KEY,
        "route_code",
        array_join("conditions", ",").alias("conditions"),
        join_names("other_fields").alias("other_fields"),
    )
