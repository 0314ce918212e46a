"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_rows_equal, to_sorted_tuples
from tests.llm.corpora import with_conflicting_columns
from ticklake.llm import jobs
from ticklake.llm.kmeans_tree import KMeansTree
from ticklake.llm.neighbours import VectorIndex


def make_embeddings_df(spark, rows):
    ids, vectors = zip(*rows)
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
        )
    )


def brute_force_knn(rows, query_ids, k) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        query = dict(rows)[query_id]
        nearest = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        ]
    return neighbours


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_best_bins_yields_each_leaf_once_with_query_leaf_early():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(8, 5))[rng.integers(8, size=800)] * 50 + rng.normal(
        size=(800, 5)
    )
    tree = KMeansTree.fit(points, branching=4, leaf_size=20)
    leaves = tree.leaves_of(points)
    visit_order = list(tree.best_bins(points[0]))
    assert sorted(visit_order) == [
        node for node, children in enumerate(tree.children) if not children
    ]
    assert len(visit_order) > 40 and visit_order.index(leaves[0]) < 3


def test_report_meets_recall_target_with_exact_distances(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = to_sorted_tuples(
        pq.read_table(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    vectors = dict(rows)
    expected = brute_force_knn(
        rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0], 10
    )
    actual = to_sorted_tuples(
        jobs.nearest_neighbours(spark, data_dir), "query_id", "rank", "vec_id", "score"
    )
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    assert all(
        score == pytest.approx(math.dist(vectors[a], vectors[b]), rel=1e-12)
        for a, _, b, score in actual
    )
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], row[3], row[2]))


def test_calibration_on_sample_generalizes_to_other_queries(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(3_000, 6)).tolist()))
    vectors_df = make_embeddings_df(spark, rows)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    index = VectorIndex.build(vectors_df, leaf_size=16, sample_values=9_000)
    low_recall, high_recall = (
        index.calibrate(queries_df, 10, target, sample_queries=40)
        for target in (0.5, 0.95)
    )
    assert (
        index.leaf_sizes.sum() == len(rows)
        and low_recall.visits
        < high_recall.visits
        < np.count_nonzero(index.leaf_sizes) / 2
    )
    assert (
        recall(
            to_sorted_tuples(index.search(queries_df, 10, high_recall.visits)),
            brute_force_knn(rows, range(0, 3_000, 20), 10),
        )
        >= 0.9
    )


def test_search_splits_skewed_leaves_and_shards_without_loss_and_breaks_ties_by_id(
    spark,
):
    # A third of the rows share one vector, and all values are so large that a matrix product alone is too imprecise to rank them.
    offsets = (
        np.random.default_rng(2).integers(4, size=(240, 3))
        * (np.arange(240) % 3 > 0)[:, None]
    )
    rows = list(enumerate((1e9 + offsets).tolist()))
    vectors_df = make_embeddings_df(spark, rows)
    neighbours_df = VectorIndex.build(vectors_df, leaf_size=8).search(
        vectors_df.filter("vec_id < 50"), 5, visits=1_000, tile_rows=20
    )
    assert_rows_equal(neighbours_df, brute_force_knn(rows, range(50), 5))


def test_search_skips_invalid_rows_and_visits_leaves_until_it_has_enough_candidates(
    spark,
):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 5.0]),
        (2, [0.0, 5.0]),
        (3, [9.0, 9.0]),
        (4, [-7.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = with_conflicting_columns(
        make_embeddings_df(
            spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
        ),
        "score",
        "rank",
    )
    neighbours_df = VectorIndex.build(vectors_df, leaf_size=1).search(
        vectors_df, 10, visits=1
    )
    assert_rows_equal(neighbours_df, brute_force_knn(valid_rows, [1, 2, 3, 4], 10))


def test_single_row_or_empty_index_returns_no_neighbours(spark):
    single_row_df = make_embeddings_df(spark, [(0, [1.0])])
    for index in map(
        VectorIndex.build, [single_row_df, single_row_df.filter(lit(False))]
    ):
        assert (
            index.search(
                single_row_df, 10, index.calibrate(single_row_df, 10).visits
            ).collect()
            == []
        )
