"""Connected components using the alternating large-star/small-star algorithm.

Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of iterations grows
with the logarithm of a component's size, not with its diameter.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from ticklake.sources.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its component.

    ``input_edges`` has two columns, the endpoints of an undirected edge.
    """
    edges = input_edges.toDF("high", "low").hint("rebalance")
    edges = materialize(edges.mapInPandas(_contract_partition, edges.schema))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def spanning_forest(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Reduce edges that fit in one task to a two-row array of non-root nodes and their component's minimum node."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(src))
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parents]])[:, parents != np.arange(len(nodes))]


def _contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Contract the components within one partition, which avoids most of the global iterations."""
    if edge_arrays := [batch.to_numpy() for batch in batches]:
        high, low = spanning_forest(*np.concatenate(edge_arrays).T)
        yield pd.DataFrame({"high": high, "low": low})


def _lowest_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    """Find ``lowest`` for each node with a lower neighbour; aggregating reduces high-degree nodes map-side."""
    return edges.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum node in its neighbourhood."""
    joined = edges.join(_lowest_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    joined = edges.join(_lowest_neighbours(edges, "high"), "high")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has degree one, and so connects directly to its root."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return nodes.where((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
