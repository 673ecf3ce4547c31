"""Connected components of a graph given as edges between 64-bit node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from watchmill.scaling.joins import RepeatedJoin
from watchmill.scaling.scratch import materialize_as_parquet


def local_connected_components(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge from each non-root node to the minimum node of its component.

    Tasks apply this to the edges they find locally, so a dense cluster produces only one row per node.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
    return np.stack([nodes, nodes[parents]])[:, parents != np.arange(len(nodes))]


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the minimum smaller neighbour of each edge's ``endpoint_col``. High-degree nodes are salted."""
    min_neighbours = edges.groupBy(col("node").alias(endpoint_col)).agg(
        F.min(edges["root"]).alias("least")
    )
    return RepeatedJoin(edges, endpoint_col).join(
        min_neighbours, max_rows=edges.count(), how="left"
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return _with_min_neighbour(edges, "node").select(
        source_node.alias("node"), col("least").alias("root")
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, if that is smaller than the node itself."""
    return _with_min_neighbour(edges, "root").select(
        "node", coalesce("least", "root").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    return (
        endpoints.groupBy("end")
        .agg(((F.min("side") == 0) & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's minimum node, ``root``. The roots themselves get no row.

    Each input edge must point from a ``node`` to a smaller ``root``.

    Alternating small-star and large-star steps converge in a polylogarithmic number of rounds, even on a path graph
    (Kiveris et al., 2014). Each step is materialized, so losing an executor recomputes at most one step.
    """
    edges = materialize_as_parquet(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize_as_parquet(_small_star_step(edges).distinct(), "links")
        edges = materialize_as_parquet(_large_star_step(edges).distinct(), "links")
    return edges
