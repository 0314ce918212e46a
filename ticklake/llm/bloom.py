"""Bloom filters, built per partition and merged, that prune most rows before a shuffle.

A filter has no false negatives, and every operator follows it with an exact check. Its size can therefore be
capped: once it reaches ``MAX_FILTER_BYTES``, more keys raise the false positive rate but do not change results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from ticklake.llm.batches import pack_binary, unpack_binary

# Maximum size to collect and broadcast. Up to this size, the false positive rate is about 0.5%.
MAX_FILTER_BYTES = 64 * 1024 * 1024
_BYTES_PER_KEY = 2
_NUM_HASHES = 3
# Per-partition filters are split into this many slices, which are merged in parallel.
_NUM_SLICES = 256


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes that may return false positives."""

    bits: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False means it is definitely absent."""
        return _test_bits(self.bits, _bit_positions(hashes, len(self.bits))).all(axis=0)


def build_membership_filter(
    hashes_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter from a bigint column without nulls. The input is scanned twice."""
    return _build_merged_filter(hashes_df, "once", max_bytes)


def build_duplicate_filter(
    hashes_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter of the values that are duplicated within or across partitions."""
    return _build_merged_filter(hashes_df, "twice", max_bytes)


def bloom_filter_predicate(key: Column, keys_df: DataFrame) -> Column:
    """Build a predicate matching every ``key`` in the single-column ``keys_df``, plus a few false positives."""
    bloom = build_membership_filter(
        keys_df.select(xxhash64(*keys_df.columns).alias("hash"))
    )

    @arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom.may_hold(hashes.to_numpy()))

    return might_contain(xxhash64(key))


def _build_merged_filter(
    hashes_df: DataFrame, bitmap_col: str, max_bytes: int
) -> BloomFilter:
    slice_bytes = max(
        1,
        min(
            math.ceil(hashes_df.count() * _BYTES_PER_KEY / _NUM_SLICES),
            max_bytes // _NUM_SLICES,
        ),
    )
    schema = "slice long, once binary, twice binary"
    partial_filters_df = hashes_df.mapInArrow(
        partial(_build_partition_filters, slice_bytes), schema
    )
    merged = (
        partial_filters_df.groupBy("slice")
        .applyInArrow(_merge_slice, schema)
        .select("slice", bitmap_col)
        .toArrow()
    )
    if not merged.num_rows:
        return BloomFilter(np.zeros(1, np.uint8))
    return BloomFilter(
        unpack_binary(
            merged.sort_by("slice")[bitmap_col].combine_chunks().cast(pa.binary())
        )[0]
    )


def _build_partition_filters(
    slice_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a partition's bitmaps. A bit is set in ``once`` on its first hit and in ``twice`` on its second."""
    once, twice = np.zeros((2, slice_bytes * _NUM_SLICES), np.uint8)
    for batch in batches:
        positions, hits = np.unique(
            _bit_positions(batch.column(0).to_numpy(), len(once)), return_counts=True
        )
        _set_bits(twice, positions[(hits > 1) | _test_bits(once, positions)])
        _set_bits(once, positions)
    offsets = np.arange(_NUM_SLICES + 1) * slice_bytes
    yield pa.record_batch(
        {
            "slice": np.arange(_NUM_SLICES),
            "once": pack_binary(once, offsets),
            "twice": pack_binary(twice, offsets),
        }
    )


def _merge_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally merge the partial bitmaps of one slice. A bit set by two partitions is also set in ``twice``."""
    once = twice = np.uint8(0)
    for batch in batches:
        slice_id = batch["slice"][0].as_py()
        for bitmaps in zip(batch["once"], batch["twice"]):
            partition_once, partition_twice = (
                np.frombuffer(bitmap.as_buffer(), np.uint8) for bitmap in bitmaps
            )
            once, twice = once | partition_once, twice | partition_twice | (
                once & partition_once
            )
    yield pa.record_batch(
        {"slice": [slice_id], "once": [once.tobytes()], "twice": [twice.tobytes()]}
    )


def _bit_positions(hashes: np.ndarray, num_bytes: int) -> np.ndarray:
    """Compute the bit positions for each hash using double hashing, with one row per probe."""
    hashes = hashes.view(np.uint64)
    probe_offsets = np.arange(_NUM_HASHES, dtype=np.uint64)[:, None] * (
        (hashes >> 32) | 1
    )
    return ((hashes + probe_offsets) % (8 * num_bytes)).astype(np.int64)


def _test_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (bits[positions >> 3] >> (positions & 7)) & 1 == 1


def _set_bits(bits: np.ndarray, positions: np.ndarray) -> None:
    np.bitwise_or.at(bits, positions >> 3, (1 << (positions & 7)).astype(np.uint8))
