"""Approximate k-nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

A neighbour's neighbour is likely to be a neighbour. Each node is initialised with its nearest
neighbours from two random groups. Each pass then runs a local join around every node (the pivot):
its neighbours and a bounded sample of its reverse neighbours are compared pairwise, and each keeps
its top k. Nodes are processed in blocks of bounded size, and a vector is shuffled to a block only
once, however many of the block's nodes need it.

Each vector is still replicated to dozens of blocks. It is therefore quantized to one byte per
component wherever that is precise enough, and a large graph runs each pass in waves (subsets of the
blocks), whose files are deleted before the next wave starts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    pmod,
    row_number,
    struct,
)

from loanlens.llm.batches import (
    flatten_list_column,
    to_list_array,
    lengths_to_offsets,
    repeat_per_element,
    concat_ranges,
    run_start_mask,
)
from loanlens.llm.joins import hash_bucket
from loanlens.storage.scratch import IterationCheckpoint, materialize

GROUP_NODES = 256

_NEIGHBOUR_LIST_SCHEMA = "node long, neighbours array<long>, distances array<double>"
_RANDOM_LINKS = 2
_PIVOT_BATCH_SIZE = 128
_BLOCKS_PER_WAVE = 32
_MAX_WAVES = 8
# Maximum squared quantization error of a vector, as a fraction of its squared radius.
_MAX_QUANTIZATION_ERROR = 1e-3


def vector_matrix(table: pa.Table) -> np.ndarray:
    """Return the `vector` column of a non-empty table as a matrix."""
    return flatten_list_column(table["vector"]).reshape(len(table), -1)


def top_k_indices(
    sources: np.ndarray, targets: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each source's `k` nearest distinct targets.

    Results are ordered by source, distance and target. Duplicate edges keep their first occurrence.
    """
    order = np.lexsort((targets, sources))
    order = order[run_start_mask(sources[order], targets[order])]
    order = order[np.lexsort((distances[order], sources[order]))]
    sizes = np.unique(sources[order], return_counts=True)[1]
    return order[concat_ranges(np.zeros_like(sizes), sizes) < k]


def _squared_distances(points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances within each small point set, with an infinite diagonal."""
    centred = points.astype(float) - points[:, :1]
    sq_norms = np.einsum("spd,spd->sp", centred, centred)
    sq_dists = (
        sq_norms[:, :, None]
        + sq_norms[:, None, :]
        - 2 * centred @ centred.transpose(0, 2, 1)
    )
    sq_dists[:, np.eye(points.shape[1], dtype=bool)] = np.inf
    return sq_dists


def _quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = vector_matrix(batch).astype(float)
        steps = np.maximum(np.abs(points).max(axis=1) / 127, np.finfo(float).tiny)
        codes = np.rint(points / steps[:, None]).astype(np.int8)
        sq_errors = np.square(points - codes * steps[:, None]).sum(axis=1)
        within_tolerance = (
            sq_errors <= _MAX_QUANTIZATION_ERROR * batch["radius"].to_numpy()
        )
        columns = {
            "node": batch["node"],
            "radius": batch["radius"],
            "step": steps,
            "code": pa.array([code.tobytes() for code in codes], pa.binary()),
            "vector": batch["vector"].take(
                pa.array(np.arange(len(batch)), mask=within_tolerance)
            ),
        }
        yield pa.record_batch(columns)


def quantize_vectors(nodes: DataFrame) -> DataFrame:
    """Quantize the vector of each (node, radius, vector) row to an int8 `code` with scale `step`.

    The full-precision `vector` is kept only where the quantization error is too large relative to
    `radius`, which is a squared distance.
    """
    vector_type = nodes.schema["vector"].dataType.simpleString()
    schema = f"node long, radius double, step double, code binary, vector {vector_type}"
    return nodes.mapInArrow(_quantize_batches, schema)


def _dequantize(table: pa.Table) -> np.ndarray:
    codes = to_list_array(
        np.array([0, len(table)]), table["code"].cast(pa.binary()).combine_chunks()
    )
    components = np.frombuffer(pc.binary_join(codes, b"")[0].as_buffer(), np.int8)
    points = components.reshape(len(table), -1) * table["step"].to_numpy()[:, None]
    has_exact_vector = pc.is_valid(table["vector"]).to_numpy()
    points[has_exact_vector] = flatten_list_column(table["vector"]).reshape(
        -1, points.shape[1]
    )
    return points


def _sample_reverse_edges(edges: DataFrame, max_per_node: int, seed: int) -> DataFrame:
    """Sample up to `max_per_node` reverse edges per node. Hubs are capped before the shuffle."""
    window = Window.partitionBy("neighbour").orderBy(
        F.hash("node", "neighbour", lit(seed)), "node"
    )
    sampled = edges.withColumn("place", row_number().over(window)).filter(
        col("place") <= max_per_node
    )
    return sampled.select(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )


def _edges(graph: DataFrame, max_per_node: int) -> DataFrame:
    return graph.select(
        "node", explode(F.slice("neighbours", 1, max_per_node)).alias("neighbour")
    )


@dataclass(frozen=True)
class _NNDescent:
    """NN-descent steps for `degree` neighbours per node, partitioned by node id modulo `blocks`."""

    degree: int
    blocks: int

    @property
    def waves(self) -> int:
        """Number of waves per pass, capped because each wave rewrites the graph."""
        return min(math.ceil(self.blocks / _BLOCKS_PER_WAVE), _MAX_WAVES)

    def random_neighbours(self, nodes: DataFrame, groups: int, seed: int) -> DataFrame:
        """Assign each node to a random group and find its nearest neighbours within that group."""
        bucketed = nodes.withColumn(
            "group", hash_bucket(struct("node", lit(seed)), groups)
        )
        return bucketed.groupBy("group").applyInArrow(
            lambda table: self._start(table), _NEIGHBOUR_LIST_SCHEMA
        )

    def travellers(self, graph: DataFrame, nodes: DataFrame) -> DataFrame:
        """Quantize nodes for the shuffle and add `radius`, the squared k-th neighbour distance."""
        kth_distance = get("distances", self.degree - 1)
        radius = coalesce(kth_distance, lit(float("inf"))).alias("radius")
        return quantize_vectors(
            nodes.join(graph.select("node", radius).hint("merge"), "node")
        )

    def proposals(
        self, graph: DataFrame, quantized: DataFrame, seed: int, wave: int
    ) -> DataFrame:
        """Run one wave's local joins to find candidate neighbours within each node's radius."""

        def in_wave(pivot_col: str) -> Column:
            return pmod(pivot_col, lit(self.blocks)) % self.waves == wave

        edges = _edges(graph, self.degree)
        reverse_edges = _sample_reverse_edges(
            edges.filter(in_wave("neighbour")), self.degree, seed
        )
        members = (
            edges.filter(in_wave("node"))
            .union(reverse_edges)
            .toDF("pivot", "node")
            .repartition("node")
            .withColumn("block", pmod("pivot", lit(self.blocks)))
            .groupBy("node", "block")
            .agg(collect_set("pivot").alias("pivots"))
            .join(quantized.hint("merge"), "node")
        )
        return members.groupBy("block").applyInArrow(
            lambda table: self._introduce(table), _NEIGHBOUR_LIST_SCHEMA
        )

    def merge(self, graph: DataFrame, candidates: DataFrame) -> DataFrame:
        """Merge candidates into each node's top k and count the new neighbours in `replaced`."""
        return (
            self._by_block(graph)
            .cogroup(self._by_block(candidates))
            .applyInArrow(
                lambda old, new: self._update(old, new),
                f"{_NEIGHBOUR_LIST_SCHEMA}, replaced long",
            )
        )

    def _by_block(self, df: DataFrame) -> GroupedData:
        return df.withColumn("block", pmod("node", lit(self.blocks))).groupBy("block")

    def _lists(
        self, sources: np.ndarray, targets: np.ndarray, distances: np.ndarray
    ) -> tuple:
        """Return a table of top-k neighbour lists and the input indices of the selected edges."""
        indices = top_k_indices(sources, targets, distances, self.degree)
        nodes, sizes = np.unique(sources[indices], return_counts=True)
        columns = [
            to_list_array(lengths_to_offsets(sizes), values[indices])
            for values in (targets, distances)
        ]
        return (
            pa.table([nodes, *columns], names=["node", "neighbours", "distances"]),
            indices,
        )

    def _start(self, group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        nodes = group["node"].to_numpy()
        sq_dists = _squared_distances(vector_matrix(group)[None])[0]
        nearest = np.argsort(sq_dists, kind="stable")[
            :, : min(self.degree, len(nodes) - 1)
        ]
        sources = np.repeat(np.arange(len(nodes)), nearest.shape[1])
        return self._lists(
            nodes[sources], nodes[nearest.ravel()], sq_dists[sources, nearest.ravel()]
        )[0]

    def _introduce(self, members: pa.Table) -> pa.Table:
        """Compare a block's nodes that share a pivot; keep each node's top k within its radius."""
        members = members.sort_by("node")
        nodes = members["node"].to_numpy()
        radii = members["radius"].to_numpy()
        points = _dequantize(members)
        pivots = flatten_list_column(members["pivots"])
        sizes = np.unique(pivots, return_counts=True)[1]
        valid_mask = np.arange(sizes.max()) < sizes[:, None]
        rows_by_pivot = np.zeros(valid_mask.shape, np.int32)
        rows = repeat_per_element(np.arange(len(nodes)), members["pivots"])
        rows_by_pivot[valid_mask] = rows[np.argsort(pivots, kind="stable")]
        candidates = []
        size_order = np.argsort(sizes, kind="stable")
        for batch in np.split(
            size_order, range(_PIVOT_BATCH_SIZE, len(sizes), _PIVOT_BATCH_SIZE)
        ):
            batch_rows, is_valid = (
                matrix[batch, : sizes[batch[-1]]]
                for matrix in (rows_by_pivot, valid_mask)
            )
            sq_dists = _squared_distances(points[batch_rows])
            is_closer = (
                (sq_dists < radii[batch_rows][:, :, None])
                & is_valid[:, :, None]
                & is_valid[:, None]
            )
            pivot, i, j = np.nonzero(is_closer)
            candidates.append(
                (batch_rows[pivot, i], batch_rows[pivot, j], sq_dists[is_closer])
            )
        sources, targets, distances = map(np.concatenate, zip(*candidates))
        return self._lists(nodes[sources], nodes[targets], distances)[0]

    def _update(self, current: pa.Table, candidates: pa.Table) -> pa.Table:
        combined = pa.concat_tables([current, candidates], promote_options="permissive")
        sources = repeat_per_element(combined["node"], combined["neighbours"])
        table, indices = self._lists(
            sources,
            flatten_list_column(combined["neighbours"]),
            flatten_list_column(combined["distances"]),
        )
        cumulative_new = lengths_to_offsets(
            indices >= len(flatten_list_column(current["neighbours"]))
        )
        offsets = table["neighbours"].combine_chunks().offsets.to_numpy()
        return table.append_column(
            "replaced", pa.array(np.diff(cumulative_new[offsets]))
        )


def build_knn_graph(
    nodes: DataFrame,
    *,
    degree: int,
    groups: int,
    blocks: int,
    max_passes: int,
    tolerance: float,
) -> DataFrame:
    """Build a search graph of adjacency lists (`links`) from materialized (node, vector) rows.

    Stops early once a pass replaces less than a `tolerance` fraction of all neighbours. Links
    include nearest neighbours, reverse neighbours and a few of the initial random neighbours, which
    connect clusters whose members would otherwise link only to each other.
    """
    descent = _NNDescent(degree, blocks)
    graph_checkpoint = IterationCheckpoint()
    vector_checkpoint = IterationCheckpoint()
    initial_graphs = (descent.random_neighbours(nodes, groups, seed) for seed in (0, 1))
    graph = graph_checkpoint.store(descent.merge(*initial_graphs))
    random_edges = materialize(_edges(graph, _RANDOM_LINKS))
    for pass_index in range(max_passes):
        quantized = descent.travellers(graph, nodes)
        avg_replaced = 0
        if descent.waves > 1:
            quantized = vector_checkpoint.store(quantized)
        for wave in range(descent.waves):
            candidates = descent.proposals(graph, quantized, pass_index, wave)
            graph = graph_checkpoint.store(descent.merge(graph, candidates))
            avg_replaced += graph.agg(avg("replaced")).first()[0] or 0
        if avg_replaced < tolerance * degree:
            break
    edges = _edges(graph, degree).union(random_edges)
    placeholder_edges = nodes.select("node", lit(None))
    all_edges = edges.union(_sample_reverse_edges(edges, 2 * degree, max_passes)).union(
        placeholder_edges
    )
    return all_edges.groupBy("node").agg(collect_set("neighbour").alias("links"))
