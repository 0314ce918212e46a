"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

The tree is fitted on a bounded sample and every row is assigned to a leaf. Queries visit leaves in best-bin-first
order. The number of visits is calibrated: exact neighbours are computed by brute force for a sample of the queries,
and the number is increased until it reaches the target recall.

Queries and rows are cogrouped into tiles. Adjacent small leaves are packed into a *shard*, so a query is shuffled once
for all of them. To handle skew, a shard is salted into *parts* if it has too many rows, and into *lanes* if it has
too many queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from ticklake.llm.kmeans_tree import KMeansTree, squared_distances
from ticklake.operators.ranking import top_n_per_group
from ticklake.schemas import as_schema
from ticklake.sources.table import empty_dataframe
from ticklake.sources.workspace import materialize

# Maximum number of vector components used to fit the tree: 32 MB, e.g. 65,536 vectors of dimension 64.
SAMPLE_VALUES = 4 * 1024 * 1024
TILE_ROWS = 2_048

_MATCH_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_DISTANCES_PER_BATCH = 2**20
_PAIRS_PER_BATCH = 2**13
_QUERIES_PER_BATCH = 64
_EXPANSION_FACTOR = 1.1


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to visit per query, and the resulting recall measured against brute force."""

    visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, the indexed ``rows`` with their assigned ``leaf``, and the row count of each leaf node."""

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        branching: int = 16,
        leaf_size: int = 64,
        sample_values: int = SAMPLE_VALUES,
    ) -> "VectorIndex":
        """Build an index from ``vec_id`` and ``embedding``. Other columns are ignored and duplicate rows are kept.

        A row is skipped if its id or vector is null, if the vector is zero or has a null or non-finite
        component, or if its dimension is not the most common one. ``leaf_size`` is measured in sampled rows.
        """
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        dimension, row_count = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        valid_vectors = _filter_valid_vectors(vectors).filter(
            F.size("vector") == dimension
        )
        sample = _sample(valid_vectors, row_count, max(1, sample_values // dimension))[
            "vector"
        ]
        tree = KMeansTree.fit(
            _to_matrix(sample) if len(sample) else np.zeros((1, dimension)),
            branching,
            leaf_size,
        )

        @arrow_udf("int")
        def assign_leaf(batch: pa.Array) -> pa.Array:
            return pa.array(tree.leaves_of(_to_matrix(batch)))

        rows = materialize(
            valid_vectors.withColumns(
                {"leaf": assign_leaf("vector"), "row": monotonically_increasing_id()}
            )
        )
        leaf_counts = rows.groupBy("leaf").count().toArrow()
        leaf_sizes = np.zeros(len(tree.children), np.int64)
        leaf_sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
        return cls(tree, rows, leaf_sizes)

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        sample_queries: int = 256,
    ) -> Calibration:
        """Increase the leaf visits until a query sample reaches ``recall`` with a margin of two standard errors."""
        queries = self._distinct_queries(queries)
        sample = _sample(queries, queries.count(), sample_queries)
        if not len(sample):
            return Calibration(1, 1.0)
        ground_truth = _top_k_per_query(
            self.rows.mapInArrow(partial(_scan_brute_force, sample, k), _MATCH_SCHEMA),
            k,
        ).toArrow()

        required_visits = []
        for query_id, vector in zip(sample["vec_id"], _to_matrix(sample["vector"])):
            leaf_ranks = {
                leaf: rank
                for rank, leaf in enumerate(
                    _iter_non_empty_leaves(self.tree, self.leaf_sizes, vector), 1
                )
            }
            if (
                leaves := ground_truth["leaf"]
                .filter(pc.equal(ground_truth["query_id"], query_id))
                .to_pylist()
            ):
                required_visits.append(np.array([leaf_ranks[leaf] for leaf in leaves]))
        visits = 1
        while True:
            recalls = np.array(
                [np.mean(required <= visits) for required in required_visits] or [1.0]
            )
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
                recall, 1
            ):
                return Calibration(visits, float(recalls.mean()))
            visits = math.ceil(visits * _EXPANSION_FACTOR)

    def search(
        self, queries: DataFrame, k: int, visits: int, tile_rows: int = TILE_ROWS
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        The columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the exact distance). Ties go to
        the smaller id. Rows with the query's own id are excluded. A query visits more than ``visits`` leaves if
        needed to find ``k`` rows. Queries that would be invalid for indexing are skipped, and queries that share
        an id are deduplicated, keeping the smallest vector.
        """
        spark = self.rows.sparkSession
        shards = _assign_shards(self.leaf_sizes, tile_rows)
        route = partial(_route_queries, self.tree, self.leaf_sizes, shards, k, visits)
        schema = "vec_id long, vector array<double>, shard int, leaves array<int>"
        probes = materialize(self._distinct_queries(queries).mapInArrow(route, schema))
        probe_counts = probes.groupBy("shard").count().toArrow()
        if not len(probe_counts):
            return empty_dataframe(spark, as_schema(_RESULT_SCHEMA))

        # Both lookup tables have at most one row per tree node, so they are safe to broadcast.
        num_parts = np.ceil(np.bincount(shards, self.leaf_sizes) / tile_rows)[
            probe_counts["shard"].to_numpy()
        ]
        num_lanes = np.ceil(probe_counts["count"].to_numpy() / tile_rows)
        tiling = pa.table(
            {
                "shard": probe_counts["shard"],
                "parts": num_parts.astype(int),
                "lanes": num_lanes.astype(int),
            }
        )
        leaf_to_shard = pa.table(
            {"leaf": np.arange(len(shards), dtype=np.int32), "shard": shards}
        )

        def broadcast_table(table: pa.Table) -> DataFrame:
            return broadcast(spark.createDataFrame(table))

        rows = self.rows.join(broadcast_table(leaf_to_shard), "leaf").join(
            broadcast_table(tiling), "shard"
        )
        rows = rows.withColumns(
            {"part": _hash_bucket("parts", "row"), "lane": _explode_buckets("lanes")}
        )
        probes = probes.join(broadcast_table(tiling), "shard")
        probes = probes.withColumns(
            {"part": _explode_buckets("parts"), "lane": _hash_bucket("lanes", "vec_id")}
        )
        tiles = probes.groupBy("shard", "part", "lane").cogroup(
            rows.groupBy("shard", "part", "lane")
        )
        matches = tiles.applyInArrow(
            lambda probe_group, row_group: _scan_tile(probe_group, row_group, k),
            _MATCH_SCHEMA,
        )
        return _top_k_per_query(matches, k).select(*as_schema(_RESULT_SCHEMA).names)

    def _distinct_queries(self, queries: DataFrame) -> DataFrame:
        valid_queries = _filter_valid_vectors(queries).filter(
            F.size("vector") == self.tree.centres.shape[1]
        )
        return valid_queries.groupBy("vec_id").agg(
            F.min("vector").alias("vector"), count("*").alias("own_rows")
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def _sample(df: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Sample up to ``sample_size`` rows, independent of partitioning. A hash filter drops most rows before the sort."""
    bucket = pmod(xxhash64("vec_id", "vector"), lit(max(row_count, 1)))
    return (
        df.filter(bucket < sample_size)
        .orderBy(bucket, "vec_id")
        .limit(sample_size)
        .toArrow()
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(matches, ["query_id"], ["score", "vec_id"], k, "rank")


def _hash_bucket(num_buckets_col: str, key_col: str) -> Column:
    return pmod(xxhash64(key_col), col(num_buckets_col))


def _explode_buckets(num_buckets_col: str) -> Column:
    return explode(sequence(lit(0), col(num_buckets_col) - 1))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _assign_shards(leaf_sizes: np.ndarray, tile_rows: int) -> np.ndarray:
    """Return the shard of each node, packing consecutive leaves together while their rows fit in a tile."""
    shards = np.zeros(len(leaf_sizes), np.int32)
    shard = 0
    row_count = 0
    for node, size in enumerate(leaf_sizes.tolist()):
        if row_count + size > tile_rows:
            shard, row_count = shard + 1, 0
        shards[node], row_count = shard, row_count + size
    return shards


def _iter_non_empty_leaves(
    tree: KMeansTree, leaf_sizes: np.ndarray, query: np.ndarray
) -> Iterator[int]:
    return (leaf for leaf in tree.best_bins(query) if leaf_sizes[leaf])


def _route_queries(
    tree: KMeansTree,
    leaf_sizes: np.ndarray,
    shards: np.ndarray,
    k: int,
    visits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and shard, listing the leaves to visit in that shard."""
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_BATCH):
            queries = batch.slice(start, _QUERIES_PER_BATCH)
            leaves_by_probe = {}
            for row, (vector, self_matches) in enumerate(
                zip(_to_matrix(queries["vector"]), queries["own_rows"].to_pylist())
            ):
                num_candidates = -self_matches
                for num_visited, leaf in enumerate(
                    _iter_non_empty_leaves(tree, leaf_sizes, vector), 1
                ):
                    leaves_by_probe.setdefault((row, shards[leaf]), []).append(leaf)
                    num_candidates += leaf_sizes[leaf]
                    if num_visited >= visits and num_candidates >= k:
                        break
            query_idx, shard_ids = (
                np.array(list(leaves_by_probe), np.int32).reshape(-1, 2).T
            )
            probes = (
                queries.select(["vec_id", "vector"])
                .take(query_idx)
                .append_column("shard", pa.array(shard_ids))
            )
            yield probes.append_column(
                "leaves", pa.array(leaves_by_probe.values(), pa.list_(pa.int32()))
            )


@dataclass(frozen=True)
class _Points:
    """Ids and vectors, with their row indices (``places``) in the source Arrow table."""

    places: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "_Points":
        return cls(
            np.arange(len(rows)), rows["vec_id"].to_numpy(), _to_matrix(rows["vector"])
        )

    def __getitem__(self, index: np.ndarray | slice) -> "_Points":
        return _Points(self.places[index], self.ids[index], self.vectors[index])


def _scan_brute_force(
    queries: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_points = _Points.of(queries)
    for batch in filter(len, batches):
        yield from _build_match_table(
            queries, batch, list(_find_nearest(query_points, _Points.of(batch), k)), k
        ).to_batches()


def _scan_tile(probes: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Compare each leaf's rows with the queries that visit it."""
    matches = []
    if len(probes) and len(rows):
        queries = _Points.of(probes)
        candidates = _Points.of(rows)
        leaves = rows["leaf"].to_numpy()
        leaf_lists = probes["leaves"].combine_chunks()
        query_idx = pc.list_parent_indices(leaf_lists).to_numpy()
        visited_leaves = leaf_lists.flatten().to_numpy()
        for leaf in np.intersect1d(visited_leaves, leaves):
            matches += _find_nearest(
                queries[query_idx[visited_leaves == leaf]],
                candidates[leaves == leaf],
                k,
            )
    return _build_match_table(probes, rows, matches, k)


def _find_nearest(
    queries: _Points, candidates: _Points, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield query indices, row indices and exact distances for the ``k`` nearest candidates of each query.

    Candidates are prefiltered with a matrix product, allowing a tolerance for rounding error. Exact distances are
    then computed from vector differences.
    """
    batch_size = max(1, _DISTANCES_PER_BATCH // len(candidates.ids))
    kth = min(k, len(candidates.ids)) - 1
    max_squared_norm = np.square(candidates.vectors).sum(axis=1).max()
    for start in range(0, len(queries.ids), batch_size):
        batch = queries[start : start + batch_size]
        not_self = batch.ids[:, None] != candidates.ids
        estimates = np.where(
            not_self, squared_distances(batch.vectors, candidates.vectors), np.inf
        )
        tolerance = 1e-12 * (max_squared_norm + np.square(batch.vectors).sum(axis=1))
        query_idx, row_idx = np.nonzero(
            not_self
            & ~(
                estimates
                > (np.partition(estimates, kth, axis=1)[:, kth] + tolerance)[:, None]
            )
        )
        distances = np.empty(len(query_idx))
        for offset in range(0, len(query_idx), _PAIRS_PER_BATCH):
            pairs = slice(offset, offset + _PAIRS_PER_BATCH)
            distances[pairs] = np.sqrt(
                np.square(
                    batch.vectors[query_idx[pairs]] - candidates.vectors[row_idx[pairs]]
                ).sum(axis=1)
            )
        top_k = _top_k_indices(query_idx, distances, candidates.ids[row_idx], k)
        yield batch.places[query_idx[top_k]], candidates.places[
            row_idx[top_k]
        ], distances[top_k]


def _top_k_indices(
    queries: np.ndarray, distances: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    order = np.lexsort([ids, distances, queries])
    return order[
        np.arange(len(order)) - np.searchsorted(queries[order], queries[order]) < k
    ]


def _build_match_table(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, matches: list[tuple], k: int
) -> pa.Table:
    empty = np.zeros(0, np.int64)
    query_idx, row_idx, distances = map(
        np.concatenate, zip((empty, empty, np.zeros(0)), *matches)
    )
    top_k = _top_k_indices(query_idx, distances, rows["vec_id"].to_numpy()[row_idx], k)
    ids, leaves = (rows[name].to_numpy()[row_idx[top_k]] for name in ("vec_id", "leaf"))
    query_ids = queries["vec_id"].to_numpy()[query_idx[top_k]]
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": ids,
            "score": distances[top_k],
            "leaf": leaves,
        }
    )
