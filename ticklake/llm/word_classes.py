"""Exchange clustering: assign words to classes to maximize the likelihood of a class bigram model.

Follows Kneser and Ney, Eurospeech 1993, distributed as in Uszkoreit and Brants, ACL 2008. The items to cluster are
*units* with integer IDs, each with materialized successor and predecessor counts. In each iteration, tasks find the
best class for a subset of the units using the same class counts. The reassignments are accepted if the likelihood
improves; otherwise the next iteration uses a smaller subset.

Counts and class assignments are DataFrames, so the number of units is unbounded. Only the classes of the lowest-ID
(*hot*) units are sent to tasks; the classes of the remaining (*cold*) units are looked up with a join.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from ticklake.llm.batches import to_list_array, lengths_to_offsets
from ticklake.sources.workspace import materialize, scratch_space

# Unit ID of the separator between texts. The class with the same ID is reserved for it.
BOUNDARY = 0
BIGRAM_SHARD_SCHEMA = "lane long, size long, cells binary"

# Bigram counts are sharded by unit. The shard count grows with the corpus so that each shard fits in one task.
_MIN_SHARDS = 256
_TOKENS_PER_SHARD = 500_000
_BIGRAMS_PER_CHUNK = 1_000_000
_UNITS_PER_BLOCK = 32
_SHARD_COLUMNS = ["lane", "size", "cells"]
_PROFILE_SCHEMA = "unit long, slots array<int>, counts array<long>, loops long"


@dataclass(frozen=True)
class Layout:
    """Layout of bigram counts across ``lanes`` shards for ``units`` units, of which the first ``hot`` are hot.

    Each unit has one *slot* per hot successor, followed by one per hot predecessor. A *cell* is a (unit, slot) pair.
    """

    units: int
    hot: int
    lanes: int

    @classmethod
    def of(
        cls, spark: SparkSession, unit_count: int, hot_count: int, token_count: int
    ) -> "Layout":
        """Create a layout with enough shards for ``token_count`` tokens and at least one per shuffle partition."""
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            unit_count,
            hot_count,
            max(_MIN_SHARDS, shuffle_partitions, token_count // _TOKENS_PER_SHARD),
        )

    @property
    def lane_size(self) -> int:
        """Number of cells per shard, most of which are empty."""
        return (self.units // self.lanes + 1) * 2 * self.hot

    def cells(self, unit_ids: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the flat cell index of each (unit, slot) pair. Indices are contiguous within a shard."""
        rows, shard_ids = _fast_divmod(unit_ids.astype(np.int64), self.lanes)
        return shard_ids * self.lane_size + rows * (2 * self.hot) + slots


@dataclass(frozen=True)
class Clustering:
    """Class assignments of the hot units and the class bigram count matrix."""

    classes: np.ndarray
    bigrams: np.ndarray

    @property
    def log_likelihood(self) -> float:
        """Corpus log likelihood under the class bigram model, up to a constant independent of the clustering."""
        return float(
            _n_log_n(self.bigrams).sum() - 2 * _n_log_n(self.bigrams.sum(axis=1)).sum()
        )


def count_bigrams(
    sequences: Iterable[np.ndarray], layout: Layout
) -> Iterator[list[pa.Array]]:
    """Count bigrams in ``BOUNDARY``-terminated sequences of hot units, yielding ``BIGRAM_SHARD_SCHEMA`` columns.

    A negative ID marks a word whose unit must be looked up with a join. Its bigrams are skipped here and passed to
    ``cluster_units`` in ``pairs_df`` instead.
    """
    for sequence in _chunk_sequences(sequences):
        previous = np.roll(sequence, 1)
        is_known = (previous >= 0) & (sequence >= 0)
        predecessors = previous[is_known]
        successors = sequence[is_known]
        for unit_ids, slots in [
            (predecessors, successors),
            (successors, predecessors + layout.hot),
        ]:
            yield _encode_shards(
                *np.unique(layout.cells(unit_ids, slots), return_counts=True), layout
            )


def _chunk_sequences(sequences: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate sequences into chunks of about ``_BIGRAMS_PER_CHUNK`` units."""
    buffer = []
    for sequence in sequences:
        buffer.append(sequence)
        if sum(map(len, buffer)) >= _BIGRAMS_PER_CHUNK:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _encode_shards(
    cells: np.ndarray, counts: np.ndarray, layout: Layout
) -> list[pa.Array]:
    """Encode ascending cell indices and their counts as ``BIGRAM_SHARD_SCHEMA`` columns.

    Indices are delta-encoded, then deltas and counts are byte-shuffled so that their high bytes compress well.
    """
    shard_ids, sizes = np.unique(cells // layout.lane_size, return_counts=True)
    payloads = []
    for start, size in zip(lengths_to_offsets(sizes), sizes):
        shard_slice = slice(start, start + size)
        values = np.concatenate(
            [np.diff(cells[shard_slice], prepend=0), counts[shard_slice]], dtype="<i8"
        )
        payloads.append(
            pa.compress(
                values.view(np.uint8).reshape(-1, 8).T.ravel(), "zstd", asbytes=True
            )
        )
    return [pa.array(shard_ids), pa.array(sizes), pa.array(payloads, pa.binary())]


def _decode_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Decode each ``BIGRAM_SHARD_SCHEMA`` row into cell indices and counts."""
    for batch in batches:
        for size, payload in zip(batch["size"].to_pylist(), batch["cells"]):
            byte_planes = np.frombuffer(
                pa.decompress(payload.as_buffer(), 16 * size, "zstd"), np.uint8
            ).reshape(8, -1)
            deltas, counts = (
                np.stack(list(byte_planes), axis=1).view("<i8").reshape(2, -1)
            )
            yield np.cumsum(deltas), counts


def cluster_units(
    shards_df: DataFrame,
    pairs_df: DataFrame,
    layout: Layout,
    rank: Column,
    class_count: int,
    iterations: int,
) -> tuple[Clustering, DataFrame]:
    """Cluster units into ``class_count`` classes. The returned DataFrame has every hot and cold unit's ``class``.

    Each bigram is counted in either ``shards_df`` or ``pairs_df``, which has a ``count`` per ``before`` and ``after``
    unit. ``rank`` orders each ``unit`` by descending frequency, with the boundary first.
    """
    if class_count < 2:
        raise ValueError("cannot cluster into fewer than 2 classes")
    spark = pairs_df.sparkSession
    with scratch_space(spark) as store:
        neighbours_df = _neighbours(store(pairs_df))
        is_hot = col("other") < layout.hot
        contexts_df = store(
            _merge_context_counts(shards_df, neighbours_df.filter(is_hot), layout)
        )

        def evaluate_assignments(
            assignments_df: DataFrame,
        ) -> tuple[Clustering, DataFrame]:
            classes = (
                assignments_df.filter(col("unit") < layout.hot)
                .toArrow()
                .sort_by("unit")["class"]
                .to_numpy()
            )
            hot_df = contexts_df.mapInArrow(
                partial(_compute_hot_profiles, layout, classes, class_count),
                _PROFILE_SCHEMA,
            )
            cold_df = _compute_joined_profiles(
                neighbours_df.filter(~is_hot), assignments_df, class_count
            )
            profiles_df = store(_merge_profiles(hot_df, cold_df, assignments_df))
            partial_counts = profiles_df.mapInArrow(
                partial(_count_class_bigrams, class_count), "cell long, count double"
            ).toArrow()
            bigrams = np.bincount(
                partial_counts["cell"].to_numpy(),
                partial_counts["count"].to_numpy(),
                class_count**2,
            )
            return (
                Clustering(
                    classes,
                    bigrams.reshape(class_count, class_count).astype(np.float64),
                ),
                profiles_df,
            )

        # Initialize the most frequent units as singleton classes and put all others in the last class.
        units_df = spark.range(layout.units).toDF("unit")
        assignments_df = units_df.withColumn(
            "class", least(rank, lit(class_count - 1)).cast("int")
        )
        (best, profiles_df), bucket_count = evaluate_assignments(assignments_df), 2
        for iteration in range(iterations):
            unit_hash = xxhash64(
                (rank % 2**31).cast("int"), lit(iteration // bucket_count)
            )
            is_selected = pmod(unit_hash, lit(bucket_count)) == iteration % bucket_count
            assignments_df = profiles_df.withColumn("chosen", is_selected).mapInArrow(
                partial(_reassign_classes, best), "unit long, class int"
            )
            candidate, candidate_profiles_df = evaluate_assignments(
                store(assignments_df)
            )
            if candidate.log_likelihood > best.log_likelihood:
                best, profiles_df = candidate, candidate_profiles_df
            elif not candidate_profiles_df.join(
                profiles_df, ["unit", "class"], "left_anti"
            ).isEmpty():
                bucket_count *= 2
        return best, materialize(profiles_df.select("unit", "class"))


def _neighbours(pairs_df: DataFrame) -> DataFrame:
    """Emit each pair in both directions. ``other`` follows ``unit`` if ``side`` is 0 and precedes it if 1."""
    successors_df = pairs_df.selectExpr(
        "before AS unit", "after AS other", "0 AS side", "count"
    )
    return successors_df.union(pairs_df.selectExpr("after", "before", "1", "count"))


def _merge_context_counts(
    shards_df: DataFrame, hot_neighbours_df: DataFrame, layout: Layout
) -> DataFrame:
    """Merge both inputs into one ``BIGRAM_SHARD_SCHEMA`` row per shard, summing partial counts incrementally."""

    def encode_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_ids, neighbour_ids, sides, counts = (
                column.to_numpy() for column in batch.columns
            )
            cells = layout.cells(unit_ids, neighbour_ids + sides * layout.hot)
            yield pa.record_batch(
                _encode_shards(*_sum_cell_counts([(cells, counts)]), layout),
                _SHARD_COLUMNS,
            )

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts, buffered_cells = [], 0
        for cells, counts in _decode_shards(batches):
            partial_counts.append((cells, counts))
            buffered_cells += len(cells)
            if buffered_cells >= _BIGRAMS_PER_CHUNK:
                partial_counts = [_sum_cell_counts(partial_counts)]
                buffered_cells = 0
        yield pa.record_batch(
            _encode_shards(*_sum_cell_counts(partial_counts), layout), _SHARD_COLUMNS
        )

    combined_df = shards_df.union(
        hot_neighbours_df.mapInArrow(encode_neighbours, BIGRAM_SHARD_SCHEMA)
    )
    return combined_df.groupBy("lane").applyInArrow(
        aggregate_shard, BIGRAM_SHARD_SCHEMA
    )


def _sum_cell_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cell indices in ascending order and their total counts."""
    cells, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(cells, kind="stable")
    group_starts = np.flatnonzero(np.diff(cells[order], prepend=-1))
    return cells[order[group_starts]], np.add.reduceat(counts[order], group_starts)


def _compute_hot_profiles(
    layout: Layout,
    classes: np.ndarray,
    class_count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each unit's hot successors and then hot predecessors by class, along with its self-loops."""
    class_by_slot = np.concatenate([classes, classes + class_count])
    width = 2 * class_count
    for cells, counts in _decode_shards(batches):
        shard_id = cells[0] // layout.lane_size
        rows, slots = _fast_divmod(cells - shard_id * layout.lane_size, 2 * layout.hot)
        unit_ids = np.arange(rows[-1] + 1) * layout.lanes + shard_id
        is_self_loop = (slots == unit_ids[rows]) & (slots < layout.hot)
        totals = np.bincount(rows * width + class_by_slot[slots], counts).astype(
            np.int64
        )
        nonzero_indices = np.flatnonzero(totals)
        lengths = np.bincount(nonzero_indices // width)
        profiles = {
            "unit": unit_ids,
            "slots": to_list_array((nonzero_indices % width).astype(np.int32), lengths),
            "counts": to_list_array(totals[nonzero_indices], lengths),
            "loops": np.bincount(
                rows[is_self_loop], counts[is_self_loop], len(unit_ids)
            ).astype(np.int64),
        }
        yield pa.record_batch(profiles)


def _compute_joined_profiles(
    neighbours_df: DataFrame, assignments_df: DataFrame, class_count: int
) -> DataFrame:
    """Compute profiles like ``_compute_hot_profiles`` for cold neighbours, whose classes require a join."""
    joined_df = neighbours_df.join(
        assignments_df.withColumnRenamed("unit", "other"), "other"
    )
    slot = (col("class") + col("side") * class_count).alias("slot")
    self_loops = F.sum(
        when((col("unit") == col("other")) & (col("side") == 0), col("count"))
    ).alias("loops")
    by_slot_df = joined_df.groupBy("unit", slot).agg(
        F.sum("count").alias("count"), self_loops
    )
    cells = collect_list(struct("slot", "count")).alias("cells")
    by_unit_df = by_slot_df.groupBy("unit").agg(cells, F.sum("loops").alias("loops"))
    return by_unit_df.selectExpr(
        "unit", "cells.slot AS slots", "cells.count AS counts", "loops"
    )


def _merge_profiles(
    hot_df: DataFrame, cold_df: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    """Return each unit's ``class`` with its hot and cold profiles concatenated. A slot may appear twice."""
    cold_df = cold_df.toDF("unit", "more_slots", "more_counts", "more_loops")
    joined_df = assignments_df.join(hot_df.hint("merge"), "unit", "left").join(
        cold_df.hint("merge"), "unit", "left"
    )
    return joined_df.selectExpr(
        "unit",
        "class",
        "concat(coalesce(slots, array()), coalesce(more_slots, array())) AS slots",
        "concat(coalesce(counts, array()), coalesce(more_counts, array())) AS counts",
        "coalesce(loops, 0) + coalesce(more_loops, 0) AS loops",
    )


def _to_class_matrices(
    profiles: pa.RecordBatch, class_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return dense successor and predecessor count matrices with one row per unit and one column per class."""
    width = 2 * class_count
    rows = profiles["slots"].value_parent_indices().to_numpy()
    cells = rows * width + profiles["slots"].flatten().to_numpy()
    totals = np.bincount(
        cells, profiles["counts"].flatten().to_numpy(), len(profiles) * width
    ).reshape(-1, width)
    return totals[:, :class_count], totals[:, class_count:]


def _count_class_bigrams(
    class_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bigrams = np.zeros((class_count, class_count))
    for batch in batches:
        np.add.at(
            bigrams,
            batch["class"].to_numpy(),
            _to_class_matrices(batch, class_count)[0],
        )
    cells = np.flatnonzero(bigrams)
    yield pa.record_batch({"cell": cells, "count": bigrams.ravel()[cells]})


def _reassign_classes(
    clustering: Clustering, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Move the units flagged ``chosen`` to their best class and yield the assignments of all units."""
    for batch in batches:
        unit_ids, classes, self_loops, is_selected = (
            np.array(batch[name]) for name in ("unit", "class", "loops", "chosen")
        )
        successors, predecessors = _to_class_matrices(batch, len(clustering.bigrams))
        eligible_rows = np.flatnonzero(
            is_selected & (unit_ids != BOUNDARY) & successors.any(axis=1)
        )
        for start in range(0, len(eligible_rows), _UNITS_PER_BLOCK):
            rows = eligible_rows[start : start + _UNITS_PER_BLOCK]
            gains = compute_exchange_gains(
                clustering.bigrams,
                classes[rows],
                successors[rows],
                predecessors[rows],
                self_loops[rows],
            )
            gains[:, BOUNDARY] = -np.inf
            classes[rows] = np.where(
                gains.max(axis=1) > 1e-6, gains.argmax(axis=1), classes[rows]
            )
        yield pa.record_batch({"unit": unit_ids, "class": classes})


def compute_exchange_gains(
    bigrams: np.ndarray,
    current_classes: np.ndarray | int,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: np.ndarray | int,
) -> np.ndarray:
    """Compute the log likelihood gain of moving a unit from its current class to each class.

    Accepts multiple units, one per row. Each is evaluated with all other assignments held fixed.
    """
    shape = successors.shape
    current_classes = np.atleast_1d(current_classes)
    self_loops = np.reshape(self_loops, (-1, 1))
    current_mask = np.arange(len(bigrams)) == current_classes[:, None]
    successors, predecessors, occurrences = (
        successors - self_loops * current_mask,
        predecessors - self_loops * current_mask,
        successors.sum(axis=-1, keepdims=True),
    )
    diagonal_delta = successors + predecessors + self_loops
    diagonal = bigrams.diagonal() - diagonal_delta * current_mask
    class_totals = bigrams.sum(axis=1) - occurrences * current_mask
    insertion_gains = (
        _n_log_n(diagonal + diagonal_delta)
        - _n_log_n(diagonal)
        - 2 * (_n_log_n(class_totals + occurrences) - _n_log_n(class_totals))
    )

    # Off-diagonal counts can change only for classes that contain a neighbour of the unit.
    for by_neighbour, counts, reverse_counts in [
        (bigrams.T, successors, predecessors),
        (bigrams, predecessors, successors),
    ]:
        unit_rows, neighbour_classes = np.nonzero(counts)
        base_counts = by_neighbour[neighbour_classes]
        deltas = counts[unit_rows, neighbour_classes]
        rows = np.arange(len(unit_rows))
        is_current_class = neighbour_classes == current_classes[unit_rows]
        base_counts[rows, current_classes[unit_rows]] -= deltas
        base_counts[is_current_class] -= reverse_counts[unit_rows[is_current_class]]
        off_diagonal_gains = _n_log_n(base_counts + deltas[:, None]) - _n_log_n(
            base_counts
        )
        off_diagonal_gains[rows, neighbour_classes] = 0
        group_starts = np.flatnonzero(np.diff(unit_rows, prepend=-1))
        insertion_gains[unit_rows[group_starts]] += np.add.reduceat(
            off_diagonal_gains, group_starts
        )
    return (insertion_gains - insertion_gains[current_mask][:, None]).reshape(shape)


def _fast_divmod(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.divmod`` using ``//``, because ``np.divmod`` has no fast path for a scalar divisor."""
    quotients = values // divisor
    return quotients, values - quotients * divisor


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
