"""Input datasets, each stored at ``<data_dir>/<name>.parquet`` as a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampType

from ticklake.schemas import (
    KAFKA_METADATA_SCHEMA,
    DECODED_SCHEMA,
    MESSAGE_SCHEMA,
    VERSION_TABLE_SCHEMA,
    TICK_SCHEMA,
    TICK_V1_SCHEMA,
    record,
)
from ticklake.sources.files import Folder

TRIGGER_BYTES_PER_CORE = 256 * 1024 * 1024

SCHEMAS: dict[str, StructType | str] = {
    "raw_events": MESSAGE_SCHEMA,
    "bronze_ticks": record(DECODED_SCHEMA, ingested_at=TimestampType()),
    "legacy_ticks": TICK_V1_SCHEMA,
    "tick_history": (
        "tick_id bigint, symbol string, price double, volume bigint, bid double, ask double, "
        "exchange string, event_ts timestamp, received_at timestamp"
    ),
    "checkpoint_offsets": (
        "consumer string, batch_id bigint, kafka_partition bigint, next_offset bigint, committed_at timestamp"
    ),
    "schema_evolution_log": (
        "id bigint, detected_at string, event_id string, change_type string, field_name string, "
        "details string"
    ),
    "schema_versions": VERSION_TABLE_SCHEMA,
    "symbol_ratings": (
        "rating_id bigint, symbol string, effective_at timestamp, analyst_rating string, "
        "market_cap_billions double"
    ),
    "listings": "symbol string, base_price double",
    "retained_events": MESSAGE_SCHEMA,
    "stored_bronze": record(
        KAFKA_METADATA_SCHEMA, TICK_SCHEMA, ingested_at=TimestampType()
    ),
    "stored_silver": record(
        KAFKA_METADATA_SCHEMA, TICK_SCHEMA, processed_at=TimestampType()
    ),
    "stored_dead_letters": record(
        KAFKA_METADATA_SCHEMA, TICK_SCHEMA, rejected_at=TimestampType()
    ),
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path to a dataset."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a stream, which also picks up files that are added later."""
    return stream_parquet(spark, dataset_path(data_dir, name), SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or all Parquet files under a folder.

    A backlog is processed in micro-batches sized to the cluster, unless ``max_files_per_trigger`` is set.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * TRIGGER_BYTES_PER_CORE)
    if Folder(spark, path).file_size() is not None:
        # The file source requires a folder or a glob, so express a single file as a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
