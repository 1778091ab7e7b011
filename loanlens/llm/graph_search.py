"""Greedy beam search over a distributed nearest-neighbour graph.

All queries, identified by the `walker` column, advance in lockstep. Each hop expands a query's
frontier (its nearest unexpanded nodes), computes distances to their neighbours in the blocks that
hold those vectors, and keeps the nearest. A query finishes once every node in its beam has been
expanded. Neither the graph nor the queries are collected or broadcast, and each hop is checkpointed
to shared storage.

Edges are traversed by id only, and a query's vector is sent to each block once per hop. A hop
expands a bounded number of nodes per query and replaces the previous checkpoint, so a wider beam
takes more hops rather than larger shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    get,
    lit,
    pmod,
    sequence,
    size,
)

from loanlens.llm.batches import (
    flatten_list_column,
    to_list_array,
    lengths_to_offsets,
    repeat_per_element,
    run_start_mask,
)
from loanlens.llm.nn_descent import top_k_indices, vector_matrix
from loanlens.operators.joins import union_by_name
from loanlens.storage.scratch import IterationCheckpoint

_REQUEST_SCHEMA = (
    "block long, walkers array<long>, sizes array<long>, nodes array<long>"
)
_DISTANCES_SCHEMA = "walker long, nodes array<long>, distances array<double>"
_QUERY_STATE_SCHEMA = f"{_DISTANCES_SCHEMA}, vector array<double>, left array<boolean>, frontier array<long>"
_DISTANCE_BATCH_SIZE = 1 << 11
_EXPANSION_BATCH_SIZE = 1 << 15
_MAX_FRONTIER_SIZE = 256


def _with_block(df: DataFrame, key: str, blocks: int) -> DataFrame:
    return df.withColumn("block", pmod(key, lit(blocks)))


@contextmanager
def _cache_node_blocks(stored_nodes: DataFrame, blocks: int) -> Iterator[GroupedData]:
    """Partition nodes by block and cache them for all hops. Lost blocks are reread from storage."""
    partitioned = _with_block(stored_nodes, "node", blocks).repartition(blocks, "block")
    cached = partitioned.sortWithinPartitions("block").persist()
    try:
        cached.count()
        yield cached.groupBy("block")
    finally:
        cached.unpersist()


def _find_row_indices(nodes: np.ndarray, block: pa.Table) -> np.ndarray:
    return pc.index_in(nodes, block["node"].combine_chunks()).to_numpy()


def _unpack_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Flatten requests into aligned query and node ids. `sizes` holds the node count per query."""
    return np.repeat(
        flatten_list_column(requests["walkers"]), flatten_list_column(requests["sizes"])
    ), flatten_list_column(requests["nodes"])


def _compute_distances(block: pa.Table, mail: pa.Table) -> pa.Table:
    """Return squared distances to the requested nodes that are within each query's radius.

    `mail` holds the request rows, plus one row per query with its vector and radius.
    """
    queries = mail.filter(pc.is_valid(mail["walker"])).sort_by("walker")
    query_ids, nodes = _unpack_requests(mail)
    query_idx = np.searchsorted(queries["walker"].to_numpy(), query_ids)
    sq_distances = np.empty(0)
    if len(nodes):
        pair_keys = np.sort(query_idx * len(block) + _find_row_indices(nodes, block))
        query_idx, node_idx = np.divmod(
            pair_keys[run_start_mask(pair_keys)], len(block)
        )
        nodes = block["node"].to_numpy()[node_idx]
        sq_distances = np.empty(len(node_idx))
        node_vectors = vector_matrix(block)
        query_vectors = vector_matrix(queries)
        for start in range(0, len(nodes), _DISTANCE_BATCH_SIZE):
            batch = slice(start, start + _DISTANCE_BATCH_SIZE)
            sq_distances[batch] = np.square(
                node_vectors[node_idx[batch]] - query_vectors[query_idx[batch]]
            ).sum(axis=1)
    in_radius = sq_distances <= queries["radius"].to_numpy()[query_idx]
    offsets = lengths_to_offsets(
        np.bincount(query_idx[in_radius], minlength=len(queries))
    )
    candidates = {
        "nodes": to_list_array(offsets, nodes[in_radius]),
        "distances": to_list_array(offsets, sq_distances[in_radius]),
    }
    return pa.table({"walker": queries["walker"], **candidates}).filter(
        np.diff(offsets) > 0
    )


@dataclass(frozen=True)
class _Hop:
    """The steps of one search iteration. Nodes and queries are partitioned by id mod `blocks`."""

    beam: int
    blocks: int

    def ask(self, queries: DataFrame) -> DataFrame:
        """Build per-block requests for each query's frontier nodes."""

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in map(pa.table, batches):
                query_ids = repeat_per_element(batch["walker"], batch["frontier"])
                yield from self._route(
                    query_ids, flatten_list_column(batch["frontier"])
                ).to_batches()

        return queries.select("walker", "frontier").mapInArrow(
            route_batches, _REQUEST_SCHEMA
        )

    def senders(self, queries: DataFrame) -> DataFrame:
        """Replicate each query's vector and pruning radius to every block.

        Once a beam is full, nodes farther away than its last entry cannot enter it.
        """
        radius = coalesce(get("distances", self.beam - 1), lit(float("inf"))).alias(
            "radius"
        )
        block = explode(sequence(lit(0), lit(self.blocks - 1).cast("long"))).alias(
            "block"
        )
        return queries.select("walker", "vector", radius).select("*", block)

    def _route(self, query_ids: np.ndarray, nodes: np.ndarray) -> pa.Table:
        """Group (query, node) pairs into one request row per node block."""
        order = np.argsort(nodes % self.blocks, kind="stable")
        query_ids, nodes = query_ids[order], nodes[order]
        blocks = nodes % self.blocks
        run_offsets = np.append(
            np.flatnonzero(run_start_mask(blocks, query_ids)), len(nodes)
        )
        block_offsets = np.append(
            np.flatnonzero(run_start_mask(blocks[run_offsets[:-1]])),
            len(run_offsets) - 1,
        )
        columns = {
            "block": blocks[run_offsets[block_offsets[:-1]]],
            "walkers": to_list_array(block_offsets, query_ids[run_offsets[:-1]]),
            "sizes": to_list_array(block_offsets, np.diff(run_offsets)),
            "nodes": to_list_array(run_offsets[block_offsets], nodes),
        }
        return pa.table(columns)

    def follow(self, block: pa.Table, requests: pa.Table) -> pa.Table:
        """Expand the requested nodes into requests for their neighbours."""
        query_ids, nodes = _unpack_requests(requests)
        split_points = range(_EXPANSION_BATCH_SIZE, len(nodes), _EXPANSION_BATCH_SIZE)
        neighbour_requests = []
        for batch_query_ids, node_idx in zip(
            np.split(query_ids, split_points),
            np.split(_find_row_indices(nodes, block), split_points),
        ):
            links = block["links"].take(node_idx)
            neighbour_requests.append(
                self._route(
                    repeat_per_element(batch_query_ids, links),
                    flatten_list_column(links),
                )
            )
        return pa.concat_tables(neighbour_requests)

    def advance(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Merge scored candidates into each query's beam and select the next frontier.

        The `left` column flags the nodes that have been selected for expansion.
        """
        queries = queries.sort_by("walker")
        combined = pa.concat_tables([queries, candidates], promote_options="permissive")
        query_ids = repeat_per_element(combined["walker"], combined["nodes"])
        nodes = flatten_list_column(combined["nodes"])
        distances = flatten_list_column(combined["distances"])
        expanded = flatten_list_column(queries["left"])
        expanded = np.pad(expanded, (0, len(nodes) - len(expanded)))
        top_idx = top_k_indices(query_ids, nodes, distances, self.beam)
        query_idx = np.searchsorted(queries["walker"].to_numpy(), query_ids[top_idx])
        offsets = lengths_to_offsets(np.bincount(query_idx, minlength=len(queries)))
        expanded = expanded[top_idx]
        unexpanded_before = lengths_to_offsets(~expanded)
        frontier_limit = min(self.beam // 2 + 1, _MAX_FRONTIER_SIZE)
        in_frontier = ~expanded & (
            unexpanded_before[:-1] - unexpanded_before[offsets[query_idx]]
            < frontier_limit
        )
        columns = {
            "walker": queries["walker"],
            "nodes": to_list_array(offsets, nodes[top_idx]),
            "distances": to_list_array(offsets, distances[top_idx]),
            "vector": queries["vector"],
            "left": to_list_array(offsets, expanded | in_frontier),
            "frontier": to_list_array(
                lengths_to_offsets(in_frontier)[offsets], nodes[top_idx][in_frontier]
            ),
        }
        return pa.table(columns)


def beam_search(
    vectors: DataFrame, links: DataFrame, queries: DataFrame, beam: int, blocks: int
) -> DataFrame:
    """Search the graph for the `beam` nearest nodes to each query.

    Takes `queries` as (walker, vector, frontier) and returns (walker, vector, nodes).
    """
    hop = _Hop(beam, blocks)
    element_types = {"nodes": "long", "distances": "double", "left": "boolean"}
    active = queries.withColumns(
        {c: array().cast(f"array<{t}>") for c, t in element_types.items()}
    )
    requests = hop.ask(active)
    checkpoint = IterationCheckpoint()
    finished = active.select("walker", "vector", "nodes").limit(0)
    with _cache_node_blocks(vectors, blocks) as vector_blocks, _cache_node_blocks(
        links, blocks
    ) as link_blocks:
        while True:
            messages = union_by_name([requests, hop.senders(active)])
            candidates = vector_blocks.cogroup(messages.groupBy("block")).applyInArrow(
                _compute_distances, _DISTANCES_SCHEMA
            )
            updated = (
                _with_block(active, "walker", blocks)
                .groupBy("block")
                .cogroup(_with_block(candidates, "walker", blocks).groupBy("block"))
                .applyInArrow(
                    lambda beams, scored: hop.advance(beams, scored),
                    _QUERY_STATE_SCHEMA,
                )
            )
            state = checkpoint.store(
                union_by_name([updated, finished.withColumn("frontier", array())])
            )
            finished = state.filter(size("frontier") == 0).select(finished.columns)
            active = state.filter(size("frontier") > 0)
            if active.isEmpty():
                return finished
            requests = link_blocks.cogroup(
                hop.ask(active).groupBy("block")
            ).applyInArrow(
                lambda block, block_requests: hop.follow(block, block_requests),
                _REQUEST_SCHEMA,
            )
