"""Tests for connected components against a label propagation reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from ticklake.operators.components import connected_components, spanning_forest
from ticklake.session import temporary_settings


def reference_component_roots(edges: list[tuple]) -> list[tuple]:
    roots = {node: node for edge in edges for node in edge}
    while unconverged_edges := [
        (left, right) for left, right in edges if roots[left] != roots[right]
    ]:
        for left, right in unconverged_edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return sorted((node, root) for node, root in roots.items() if node != root)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_spanning_forest_maps_each_node_to_component_minimum(edges):
    nodes, roots = spanning_forest(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert list(zip(nodes, roots)) == reference_component_roots(edges)


@pytest.mark.parametrize("name", [int, "né{}".format], ids=["numbers", "texts"])
def test_finds_chain_and_star_components_across_partitions(spark, name):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(200, spoke) for spoke in range(100, 140)],
        (300, 300),
        (200, 100),
    ]
    edges = [(name(left), name(right)) for left, right in edges]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows_equal(
            connected_components(spark.createDataFrame(edges)),
            reference_component_roots(edges),
        )
