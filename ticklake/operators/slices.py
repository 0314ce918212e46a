"""Range-partition ordered groups into slices of bounded size, regardless of data skew.

``Window.partitionBy("symbol")`` sends all ticks of a symbol to one task, and fixed time buckets do not
solve this, because they grow with the feed rate. Slice boundaries are sampled from the data instead.
A small group stays in one slice, while a hot key is split into as many as needed, even within a single
timestamp. Sampling only affects load balancing: any set of boundaries gives the same results.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    lit,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, IntegralType, TimestampType

SLICE_COLUMN = "slice_no"

SLICE_ROWS_SETTING = "spark.ticklake.sliceRows"
DEFAULT_SLICE_ROWS = 32_768
# Caps the boundary list sent to every task at a few megabytes. Beyond this limit, slices grow instead.
MAX_SLICES = 131_072
_MIN_ROWS_PER_CORE = 4_096
_SAMPLES_PER_SLICE = 8
_SLICES_PER_TASK = 16


class RangeSlicer:
    """Range partitioner for rows grouped on ``by`` and sorted on ``order``.

    Computing the boundaries scans these columns twice. The ``order`` columns must be non-null integers,
    booleans or timestamps. Rows of a group that tie on all of them share a slice. Slice assignment
    depends only on a row's values, so it is deterministic across task retries.
    """

    def __init__(self, rows: DataFrame, by: Sequence[str], order: Sequence[str]):
        self._by = by
        group_hash = [xxhash64(*by)] if by else []
        self._position = array(
            *group_hash, *[_as_long(rows, col_name) for col_name in order]
        )
        self.cuts = _sample_boundaries(rows.select(self._position))

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, the number of boundaries at or below each row's sort key.

        The slice number is non-decreasing in each group's sort order. It is computed by binary search,
        with one projection per bit.
        """
        sliced_df = rows.withColumns(
            {"_position": self._position, SLICE_COLUMN: lit(0)}
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = from_json(
                lit(json.dumps(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])),
                "array<array<bigint>>",
            )
            bit_value = when(
                get(pivots, SLICE_COLUMN) <= col("_position"), 1
            ).otherwise(0)
            sliced_df = sliced_df.withColumn(
                SLICE_COLUMN, col(SLICE_COLUMN) * 2 + bit_value
            )
        return sliced_df.drop("_position")

    def distribute(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN`` and repartition by group and slice.

        Use this for compute-heavy work whose cost Spark would underestimate from the data size.
        """
        num_partitions = max(
            rows.sparkSession.sparkContext.defaultParallelism,
            len(self.cuts) // _SLICES_PER_TASK,
        )
        return self.apply(rows).repartition(num_partitions, *self._by, SLICE_COLUMN)


def _as_long(rows: DataFrame, col_name: str) -> Column:
    data_type = rows.schema[col_name].dataType
    if isinstance(data_type, TimestampType):
        return unix_micros(col_name)
    if isinstance(data_type, (IntegralType, BooleanType)):
        return col(col_name).cast("long")
    raise TypeError(f"cannot slice along {col_name} of type {data_type.simpleString()}")


def _sample_boundaries(sort_keys_df: DataFrame) -> list[list[int]]:
    """Sample ascending range boundaries that split the rows into slices of roughly equal size."""
    spark = sort_keys_df.sparkSession
    row_count = sort_keys_df.count()
    slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    slice_rows = min(
        slice_rows,
        max(_MIN_ROWS_PER_CORE, row_count // spark.sparkContext.defaultParallelism),
    )
    slice_rows = max(slice_rows, row_count // MAX_SLICES)
    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    sample = sort_keys_df.sample(stride / slice_rows, seed=0).collect()
    return sorted(sort_key for (sort_key,) in sample)[stride - 1 :: stride]
