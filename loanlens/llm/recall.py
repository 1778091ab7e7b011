"""Recall evaluation for graph search, using brute-force search on a bounded sample of queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, xxhash64

from loanlens.llm.nn_descent import top_k_indices, vector_matrix
from loanlens.operators.ranking import top_n_per_key

_PAIR_SCHEMA = "walker long, node long, square double"


def find_exact_neighbours(
    nodes: DataFrame, queries: DataFrame, k: int, audited: int
) -> DataFrame:
    """Return the exact `k` nearest nodes for `audited` hash-sampled queries, as (walker, node).

    `walker` is the query id. Nodes equal to the query vector are excluded, since the graph search
    starts there. The sampled vectors are shipped in the task closure, so the nodes are scanned once
    and only each task's top-k results are shuffled.
    """
    sample = queries.orderBy(xxhash64("walker"), "walker").limit(audited)
    query_vectors = {
        query_id: np.array(v)
        for query_id, v in sample.select("walker", "vector").collect()
    }

    def search_batch(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        ids = batch["node"].to_numpy()
        vectors = vector_matrix(batch).astype(float)
        kth = min(k, len(ids) - 1)
        for query_id, query_vector in query_vectors.items():
            sq_dists = np.square(vectors - query_vector).sum(axis=1)
            is_candidate = (sq_dists > 0) & (
                sq_dists <= np.partition(sq_dists, kth)[kth]
            )
            yield np.full(is_candidate.sum(), query_id), ids[is_candidate], sq_dists[
                is_candidate
            ]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        for batch in batches:
            merged = [
                np.concatenate(parts) for parts in zip(top_k, *search_batch(batch))
            ]
            indices = top_k_indices(*merged, k)
            top_k = [column[indices] for column in merged]
        yield pa.record_batch(top_k, names=["walker", "node", "square"])

    candidates = nodes.select("node", "vector").mapInArrow(
        search_partition, _PAIR_SCHEMA
    )
    return top_n_per_key(candidates, ["walker"], ["square", "node"], k, "place").select(
        "walker", "node"
    )


def compute_recall(ground_truth: DataFrame, retrieved: DataFrame) -> float:
    """Return the fraction of ground-truth (walker, node) pairs retrieved, or 1 if none exist."""
    joined = ground_truth.join(
        retrieved.withColumn("found", lit(1)), ["walker", "node"], "left"
    )
    n_found, n_total = joined.agg(count("found"), count("*")).first()
    return n_found / n_total if n_total else 1.0
