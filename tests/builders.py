"""Test data builders. All ticks and payloads, including the corrupted ones, are synthetic."""

import json
import os
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ticklake.schemas import as_schema
from ticklake.sources.datasets import SCHEMAS

START = datetime(2025, 3, 3, 10, 0, tzinfo=UTC)
# Sentinel value that omits a field from the event.
ABSENT = object()


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_event(event_number: int = 1, **changes) -> dict:
    """Build a valid v1 tick event and apply the given field overrides."""
    defaults = {
        "event_id": f"EVT-{event_number:08d}",
        "schema_version": "v1",
        "symbol": "ACME",
        "price": 42.5,
        "volume": 300,
        "bid": 42.48,
        "ask": 42.52,
        "exchange": "EAST",
        "event_timestamp": START.isoformat(),
        "producer_id": "feed-1",
    }
    return {
        name: value
        for name, value in (defaults | changes).items()
        if value is not ABSENT
    }


def make_message(
    payload: dict | str | bytes | None,
    offset: int,
    second: float = 0,
    partition: int = 0,
) -> dict:
    """Build a Kafka message row. String and bytes payloads bypass JSON serialization."""
    symbol = payload.get("symbol") if isinstance(payload, dict) else None
    serialized = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "kafka_partition": partition,
        "kafka_offset": offset,
        "kafka_timestamp": at(second),
        "msg_key": symbol.encode() if symbol and isinstance(symbol, str) else None,
        "msg_value": serialized.encode() if isinstance(serialized, str) else serialized,
    }


def make_large_messages(count: int) -> list[dict]:
    """Build valid messages, ten per second, each with 50 kB of random padding to resist compression."""
    rng = random.Random(count)
    overrides = [
        {
            "event_timestamp": at(n / 10).isoformat(),
            "padding": rng.randbytes(25_000).hex(),
        }
        for n in range(count)
    ]
    return [
        make_message(make_event(n, **fields), n, second=n / 10)
        for n, fields in enumerate(overrides)
    ]


def make_tick(tick_id: int, second: float = 0, **changes) -> dict:
    """Build a tick history row."""
    defaults = {
        "symbol": "ACME",
        "price": 42.5,
        "volume": 300,
        "bid": 42.48,
        "ask": 42.52,
        "exchange": "EAST",
    }
    return {
        "tick_id": tick_id,
        **defaults,
        "event_ts": at(second),
        "received_at": at(second),
    } | changes


def make_bronze_row(offset: int, second: float = 0, **changes) -> dict:
    """Build a row of the archived bronze layer."""
    kafka_metadata = {
        "kafka_partition": 0,
        "kafka_offset": offset,
        "kafka_timestamp": at(second),
    }
    return (
        make_event(offset)
        | kafka_metadata
        | {"batch_id": int(second // 10), "ingested_at": at(second + 10)}
        | changes
    )


def make_arrow_table(dataset: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(as_schema(SCHEMAS[dataset]))
    )


def make_dataframe(
    spark: SparkSession, dataset: str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame from the rows, using the dataset's schema."""
    return spark.createDataFrame(make_arrow_table(dataset, rows))


def messages(spark: SparkSession, payloads: Iterable) -> DataFrame:
    """Build a DataFrame with one message per payload, one second apart and with offsets starting at 0."""
    return make_dataframe(
        spark,
        "raw_events",
        [make_message(payload, n, second=n) for n, payload in enumerate(payloads)],
    )


def append_data_file(data_dir: Path, dataset: str, rows: Iterable[dict]) -> None:
    """Append a Parquet file to a dataset. Streaming queries read the files in the order they were appended."""
    dataset_dir = data_dir / f"{dataset}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(dataset_dir.iterdir()))
    path = dataset_dir / f"part-{file_index}.parquet"
    pq.write_table(make_arrow_table(dataset, rows), path)
    os.utime(path, (at(file_index).timestamp(),) * 2)


def shuffle_into_batches(rows: Sequence[dict], num_batches: int) -> list[list[dict]]:
    """Shuffle the rows and split them into batches to simulate out-of-order arrival."""
    shuffled = random.Random(num_batches).sample(rows, len(rows))
    return [shuffled[i::num_batches] for i in range(num_batches)]


def list_data_files(directory: Path | str) -> set[Path]:
    return set(Path(directory).rglob("part-*.parquet"))


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash right after the last micro-batch was written."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = str(
        max(int(path.name) for path in commits_dir.iterdir() if path.name.isdigit())
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").split(".")[0] == last_batch_id:
            path.unlink()
