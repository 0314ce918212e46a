"""Jobs that publish the tick history to a file topic and return the messages as a consumer reads them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from ticklake.functions import tokens
from ticklake.functions.rules import passes_filter
from ticklake.functions.wire import MALFORMED_PRICE
from ticklake.operators.decode import (
    PAYLOAD_FIELDS_COLUMN,
    parse_payloads,
    with_typed_fields,
)
from ticklake.producer import publish
from ticklake.schemas import BASELINE_FIELDS, TICK_SCHEMA, TICK_FIELDS
from ticklake.sources.datasets import read_dataset
from ticklake.sources.lake import Lake
from ticklake.sources.topics import FileTopic
from ticklake.sources.workspace import resolve_output_folder
from ticklake.streaming.ingest import Ingest

log = logging.getLogger(__name__)

# Corrupt one in every 20 messages (5%).
MALFORMED_EVERY = 20


def _replay_ticks(
    spark: SparkSession, data_dir: str, root: str, **options
) -> FileTopic:
    topic = FileTopic(spark, f"{root}/topic")
    sent_count = publish(
        read_dataset(spark, data_dir, "tick_history"), topic, **options
    )
    log.info("sent %d messages to %s", sent_count, topic.table.folder.path)
    return topic


def _read_published_ticks(topic: FileTopic) -> DataFrame:
    typed_df = with_typed_fields(parse_payloads(topic.read()), TICK_SCHEMA)
    return typed_df.withColumns(
        {
            "msg_key": col("msg_key").cast("string"),
            "field_count": size(PAYLOAD_FIELDS_COLUMN),
        }
    )


def publish_ticks_v1(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay every tick as a ten-field v1 message, keyed by symbol."""
    topic = _replay_ticks(
        spark,
        data_dir,
        resolve_output_folder(spark, output_dir, "publish"),
        version="v1",
    )
    return _read_published_ticks(topic).select(
        *BASELINE_FIELDS, "msg_key", "field_count"
    )


def publish_ticks_v2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay every tick as a v2 message, which adds the symbol's current rating and market cap."""
    ratings_df = read_dataset(spark, data_dir, "symbol_ratings")
    topic = _replay_ticks(
        spark,
        data_dir,
        resolve_output_folder(spark, output_dir, "publish"),
        version="v2",
        ratings=ratings_df,
    )
    return _read_published_ticks(topic).select(*TICK_FIELDS, "msg_key", "field_count")


def publish_fault_drill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay with 5% malformed messages injected and run the consumer to check that it rejects them all."""
    root = resolve_output_folder(spark, output_dir, "publish")
    topic = _replay_ticks(
        spark, data_dir, root, malformed_every=MALFORMED_EVERY, rounded=False
    )
    Ingest(Lake(spark, root), ["dead_letters"]).catch_up(
        topic.stream(), f"{root}/checkpoint"
    )
    is_injected = tokens.as_text(
        tokens.field(col(PAYLOAD_FIELDS_COLUMN), "price")
    ).eqNullSafe(MALFORMED_PRICE)
    return _read_published_ticks(topic).select(
        "event_id",
        "msg_key",
        "field_count",
        is_injected.alias("injected"),
        (~passes_filter()).alias("rejected"),
    )
