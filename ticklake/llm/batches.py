"""Run vectorized functions on Arrow batches of text, in chunks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.types import StructType

from ticklake.llm.documents import column

# Text bytes or list elements per chunk. Intermediate arrays use tens of bytes for each one.
CHUNK_SIZE = 2 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_computed_columns(
    df: DataFrame, source: Column, schema: str, compute: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each chunk of ``source``.

    ``source`` must be a binary or array column without nulls. It is the only column sent to Python workers.
    """
    output_schema = StructType.fromDDL(schema)
    output_names = output_schema.names

    @arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(batches):
            yield pa.StructArray.from_arrays(compute(chunk), output_names)
        _release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    passthrough_cols = [
        column(name) for name in df.columns if name.lower() not in output_names
    ]
    # Wrapping the UDF in a generator evaluates it once, however many of its fields downstream filters use.
    return df.select(*passthrough_cols, inline(array(compute_udf(source))))


def summarise_texts(
    df: DataFrame,
    source: Column,
    schema: str,
    summarise: Callable[[Iterator[pa.Array]], Iterable[Sequence]],
) -> DataFrame:
    """Apply ``summarise`` to the chunks of ``source`` in each partition, returning a DataFrame with ``schema``."""
    output_names = StructType.fromDDL(schema).names

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in summarise(iter_chunks(batch.column(0) for batch in batches)):
            yield pa.record_batch(list(columns), output_names)

    _limit_arrow_batch_size(df.sparkSession)
    return df.select(source.alias("source")).mapInArrow(summarise_partition, schema)


def _release_memory() -> None:
    """Release unused memory to the OS. A reused Python worker would otherwise hold it through later stages."""
    # Arrow has its own allocator, while NumPy uses the system allocator.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured for the session.

    A task holds several off-heap copies of each batch, and text batches reach the 64 MB default limit.
    The plan is evaluated lazily, so the setting must remain in place after this call.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        # A batch includes the row that exceeds the limit, so leave headroom to keep it within two chunks.
        spark.conf.set(BATCH_BYTES_SETTING, CHUNK_SIZE * 15 // 8)


def iter_chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split text or list arrays into chunks of about ``CHUNK_SIZE``. An oversized value gets its own chunk, unsplit."""
    for values in filter(len, batches):
        if pa.types.is_large_binary(values.type):
            values = values.cast(pa.binary())
        offsets, start = _read_offsets(values), 0
        while start < len(values):
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + CHUNK_SIZE, "right") - 1,
            )
            yield values.slice(start, stop - start)
            start = stop


def _read_offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(
        values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)


def unpack_binary(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's bytes and its value offsets, including the final end offset."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = _read_offsets(values)
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. This is the inverse of ``unpack_binary``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, so that each distinct word is processed only once."""

    distinct: pa.BinaryArray
    # For each word occurrence, in order: its index in ``distinct`` and the index of its source text.
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.BinaryArray) -> "Words":
        """Tokenize texts by lowercasing ASCII letters and splitting on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
        tokens = token_lists.flatten().view(pa.binary())
        is_word = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).filter(is_word)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
        )
