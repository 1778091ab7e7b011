"""Approximate nearest-neighbour search by Euclidean distance.

`nn_descent` builds one graph over the distinct vectors and `graph_search` traverses it. Duplicate
vectors share a node, so they neither displace other neighbours nor cause task skew. Recall at a
fixed beam width drops as the graph grows, so each search measures it and widens the beam as needed.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    row_number,
    size,
    sqrt,
    zip_with,
)

from loanlens.llm.graph_search import beam_search
from loanlens.llm.joins import block_count, hash_bucket, with_group_min
from loanlens.llm.nn_descent import GROUP_NODES, build_knn_graph
from loanlens.llm.recall import compute_recall, find_exact_neighbours
from loanlens.storage.scratch import materialize, transient_scratch

# Build blocks also load their nodes' neighbours; search blocks hold only their own nodes.
_BUILD_ELEMENTS_PER_BLOCK = 1 << 18
_SEARCH_ELEMENTS_PER_BLOCK = 1 << 21
_MAX_RECALL_K = 100

_log = logging.getLogger(__name__)


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Keep finite, non-zero vectors with no nulls, and deduplicate to the smallest per id."""
    vectors = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_vectors = vectors.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _target_vector() -> Column:
    return col("vector").cast("array<double>").alias("target")


def _next_prime(start: int) -> int:
    """Return the first prime >= `start`. A prime modulus partitions strided ids evenly."""
    return next(
        n for n in count(start) if all(n % d for d in range(2, math.isqrt(n) + 1))
    )


def distance(left: Column | str, right: Column | str) -> Column:
    """Compute the Euclidean distance between two vectors in double precision."""
    diffs = zip_with(left, right, lambda x, y: x.cast("double") - y.cast("double"))
    return sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))


@dataclass(frozen=True)
class RecallTarget:
    """The minimum recall@k (`share`) that a search must reach, with k capped at 100.

    Recall is measured by brute force on a hash-based sample of `audited` distinct queries. The
    default leaves a margin above 0.9 for sampling error. A search that still misses the target at
    `max_beam`, or with a beam as wide as the graph, returns its results and logs a warning.
    """

    share: float = 0.93
    audited: int = 256
    max_beam: int = 1 << 14


@dataclass(frozen=True)
class NeighbourIndex:
    """A k-NN graph index: the valid `rows`, their distinct vectors (`nodes`) and edges (`links`).

    A row is excluded, as both query and candidate, if its id or vector is null, if the vector is
    empty or zero or has a null or non-finite component, or if its dimension is not the most common
    one in the index. Rows are deduplicated by id. Other columns are ignored, regardless of name.
    An empty index or query set returns an empty result.
    """

    rows: DataFrame
    nodes: DataFrame
    links: DataFrame
    dimensions: int
    groups: int
    blocks: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        degree: int = 24,
        max_passes: int = 10,
        tolerance: float = 0.1,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> NeighbourIndex:
        """Build the index, stopping once a pass replaces less than `tolerance` of the neighbours."""
        rows = materialize(_select_valid_vectors(vectors, id_col, vector_col))
        length_counts = rows.groupBy(size("vector").alias("length")).count()
        most_common = length_counts.orderBy(desc("count"), "length").first()
        dimensions = most_common.length if most_common else 0
        rows = rows.filter(size("vector") == dimensions)
        nodes = materialize(rows.groupBy("vector").agg(F.min("id").alias("node")))
        num_nodes = nodes.count()
        num_groups = max(1, num_nodes // GROUP_NODES)
        build_blocks, search_blocks = (
            _next_prime(block_count(nodes, num_nodes * max(dimensions, 64), block_size))
            for block_size in (_BUILD_ELEMENTS_PER_BLOCK, _SEARCH_ELEMENTS_PER_BLOCK)
        )
        build_params = {
            "degree": degree,
            "max_passes": max_passes,
            "tolerance": tolerance,
        }
        with transient_scratch(vectors.sparkSession):
            links = build_knn_graph(
                nodes, groups=num_groups, blocks=build_blocks, **build_params
            )
            links = materialize(links, lasting=True)
        return cls(rows, nodes, links, dimensions, num_groups, search_blocks)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        beam: int = 256,
        target: RecallTarget | None = RecallTarget(),
        skip_own_id: bool = True,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return the top `k` matches per query as `query_id`, `rank`, `neighbour_id`, `distance`.

        Distances are exact, and ties are broken by the smaller id. A wider `beam` costs more but
        improves recall; it is doubled until the `target`, if any, is met. If there are fewer than
        `k` candidates, all are returned.
        """
        valid_queries = _select_valid_vectors(queries, id_col, vector_col).filter(
            size("vector") == self.dimensions
        )
        valid_queries = valid_queries.select(
            col("id").alias("query_id"), _target_vector()
        )
        valid_queries = with_group_min(valid_queries, "target", "query_id")
        valid_queries = materialize(valid_queries.withColumnRenamed("least", "walker"))
        with transient_scratch(queries.sparkSession):
            initial_state = materialize(self._starts(valid_queries))
            candidates = materialize(
                self._reach(initial_state, k, beam, target), lasting=True
            )
        pairs = candidates.join(self._first_copies(k + 1), "node").join(
            valid_queries, "walker"
        )
        if skip_own_id:
            pairs = pairs.filter(col("id") != col("query_id"))
        rank_window = Window.partitionBy("query_id").orderBy("distance", "id")
        return (
            pairs.withColumn("distance", distance("target", "vector"))
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
            .select("query_id", "rank", col("id").alias("neighbour_id"), "distance")
        )

    def _reach(
        self, initial_state: DataFrame, k: int, beam: int, target: RecallTarget | None
    ) -> DataFrame:
        """Find candidate nodes per query. Each wider search resumes from the previous beam."""
        num_candidates = 2 * (k + 1)
        beam = max(beam, num_candidates)
        node = explode(F.slice("nodes", 1, num_candidates)).alias("node")
        beams = beam_search(self.nodes, self.links, initial_state, beam, self.blocks)
        if target:
            recall_k = min(k, _MAX_RECALL_K)
            max_beam = min(target.max_beam, self.nodes.count())
            ground_truth = materialize(
                find_exact_neighbours(
                    self.nodes, initial_state, recall_k, target.audited
                )
            )
            recall = compute_recall(ground_truth, beams.select("walker", node))
            while recall < target.share and beam < max_beam:
                beam = min(2 * beam, max_beam)
                resume_state = beams.withColumnRenamed("nodes", "frontier")
                beams = beam_search(
                    self.nodes, self.links, resume_state, beam, self.blocks
                )
                recall = compute_recall(ground_truth, beams.select("walker", node))
            level = logging.INFO if recall >= target.share else logging.WARNING
            _log.log(
                level,
                "recall %.3f with a beam of %d; wanted %s",
                recall,
                beam,
                target.share,
            )
        return beams.select("walker", node)

    def _starts(self, queries: DataFrame) -> DataFrame:
        """Build the initial search state for each distinct query vector.

        The frontier is a hash-selected group of entry points, plus any node with the same vector.
        """
        group = hash_bucket("node", self.groups).alias("group")
        entry_points = self.nodes.groupBy(group).agg(
            collect_list("node").alias("entries")
        )
        frontier = array_compact(
            array_append(coalesce("entries", array()), col("node"))
        )
        return (
            queries.filter(col("walker") == col("query_id"))
            .join(self.nodes.select(_target_vector(), "node"), "target", "left")
            .withColumn("group", hash_bucket("walker", self.groups))
            .join(entry_points, "group", "left")
            .select("walker", col("target").alias("vector"), frontier.alias("frontier"))
        )

    def _first_copies(self, limit: int) -> DataFrame:
        """Return each node's `limit` lowest-id rows; no others can rank in the top `limit`."""
        vector_window = Window.partitionBy("vector").orderBy("id")
        top_rows = self.rows.withColumn(
            "copy", row_number().over(vector_window)
        ).filter(f"copy <= {limit}")
        return top_rows.select(
            F.min("id").over(vector_window).alias("node"), "id", "vector"
        )
