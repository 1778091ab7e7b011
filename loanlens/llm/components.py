"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode, when

from loanlens.llm.joins import with_group_min
from loanlens.storage.scratch import materialize


def build_spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a task-local edge list to one edge per non-root node, to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    labels = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(labels, endpoints.max(axis=1), endpoints.min(axis=1))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        endpoints = labels[endpoints]
    return np.column_stack([nodes, nodes[labels]])[nodes != nodes[labels]]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_min(
        edges.union(edges.select("other", "node")), "node", "other"
    )
    larger = neighbours.filter(col("other") > col("node"))
    return larger.select(
        col("other").alias("node"), least("node", "least").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    child = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    neighbours = with_group_min(edges, "node", "other")
    return neighbours.select(
        child.alias("node"), col("least").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(posexplode(array("node", "other")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.filter("side = 0 AND links > 1").count() == 0


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Root nodes get no row of their own. The edge count never grows, a node's edges are never
    collected in a single task, and each iteration is materialized to shared storage.
    """
    endpoint_cols = edges.columns
    oriented = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("other")
    )
    stars = materialize(oriented.filter(col("node") != col("other")).distinct())
    while not _is_star_forest(stars):
        stars = materialize(_small_star(_large_star(stars)))
    return stars.withColumnRenamed("other", "root")
