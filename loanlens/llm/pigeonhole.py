"""Exact Hamming search over 64-bit fingerprints using the generalised pigeonhole principle.

Split the bits into m partitions and give each a threshold of -1 or more. If the thresholds add up
to d - m + 1, two fingerprints within distance d are within the threshold in some partition (Qin et
al., 2018). Thresholds can therefore be chosen per fingerprint to minimise cost: skip a partition
where its value is common and search a wider radius in another.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, explode, lit, map_from_arrays, struct

from loanlens.llm.batches import lengths_to_offsets, concat_ranges, run_start_mask
from loanlens.llm.components import build_spanning_edges
from loanlens.llm.joins import block_count, hash_bucket, join_lookup_table
from loanlens.storage.scratch import materialize

BITS = 64

_ENTRY_SCHEMA = "mask long, signature long, fingerprint long, indexed boolean"
_PIECE_BITS = 11
# A shuffled probe costs about as much as verifying this many candidates.
_PROBE_COST = 50
_CELL_ROWS = 500_000
_PAIR_BATCH_SIZE = 1 << 20


def bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of bits, least significant bit first."""
    return np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def _bit_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _bit_flip_masks(bits: Sequence[int], num_flips: int) -> np.ndarray:
    return np.array(
        [_bit_mask(subset) for subset in combinations(bits, num_flips)], np.int64
    )


def _pieces(partition: list[int]) -> list[list[int]]:
    return [
        partition[i : i + _PIECE_BITS] for i in range(0, len(partition), _PIECE_BITS)
    ]


def _piece_values(matrix: np.ndarray, piece: list[int]) -> np.ndarray:
    return matrix[:, piece] @ (1 << np.arange(len(piece)))


def _aggregate_bit_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `count_fn` to each batch's bit matrix and sum the resulting fixed-shape arrays."""
    zero_counts = count_fn(np.zeros((0, BITS), np.uint8))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (count_fn(bit_matrix(batch[0].to_numpy())) for batch in batches),
            zero_counts,
        ).ravel()
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "part": sums[cells].astype(np.int64)})

    totals = (
        fingerprints.mapInArrow(aggregate_partition, "cell long, part long")
        .groupBy("cell")
        .sum("part")
    )
    cells, sums = totals.toArrow().columns
    return np.bincount(cells.to_numpy(), sums.to_numpy(), zero_counts.size).reshape(
        zero_counts.shape
    )


def partition_bits_by_correlation(
    cooccurrence: np.ndarray, num_fingerprints: int, num_partitions: int
) -> list[list[int]]:
    """Greedily group correlated bits, given counts of how often each pair is set together."""
    frequencies = np.diag(cooccurrence) / num_fingerprints
    std_devs = np.sqrt(np.maximum(frequencies * (1 - frequencies), 1e-12))
    covariance = cooccurrence / num_fingerprints - np.outer(frequencies, frequencies)
    affinity = np.abs(covariance) / np.outer(std_devs, std_devs)
    np.fill_diagonal(affinity, 0)
    unassigned, partitions = list(range(BITS)), []
    for remaining_partitions in range(num_partitions, 0, -1):
        size = len(unassigned) // remaining_partitions
        members = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(members) < size:
            members.append(
                unassigned.pop(
                    affinity[np.ix_(unassigned, members)].sum(axis=1).argmax()
                )
            )
        partitions.append(members)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each fingerprint's minimum-cost valid thresholds by dynamic programming over partitions.

    `costs[p, t + 1, f]` is the cost of threshold t in partition p for fingerprint f. The result is
    indexed by partition and fingerprint.
    """
    _, num_levels, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[budget::-1] + cost[: budget + 1] for budget in range(num_levels)
        ]
        min_costs = np.array([option.min(axis=0) for option in options])
        choices.append(np.array([option.argmin(axis=0) for option in options]))
    remaining_budget = np.full(num_fingerprints, num_levels - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining_budget, np.arange(num_fingerprints)])
        remaining_budget = remaining_budget - allocations[-1]
    return np.array([remaining_budget, *reversed(allocations)]) - 1


@dataclass(frozen=True)
class _PartitionLayout:
    """Bit partitions and the fixed-size statistics used to estimate candidate counts.

    `nearby[i][d, v]` is the fraction of fingerprints whose i-th piece is at Hamming distance d from
    value v.
    """

    partitions: list[list[int]]
    nearby: list[np.ndarray]
    total: int
    distance: int

    @classmethod
    def fit(
        cls,
        fingerprints: DataFrame,
        num_fingerprints: int,
        distance: int,
        num_partitions: int,
    ) -> _PartitionLayout:
        cooccurrence = _aggregate_bit_counts(
            fingerprints, lambda bits: bits.T.astype(float) @ bits
        )
        partitions = partition_bits_by_correlation(
            cooccurrence, num_fingerprints, num_partitions
        )
        pieces = [piece for partition in partitions for piece in _pieces(partition)]
        values = np.arange(1 << _PIECE_BITS)

        def build_histograms(bits: np.ndarray) -> np.ndarray:
            columns = (_piece_values(bits, piece) for piece in pieces)
            return np.array(
                [np.bincount(column, minlength=len(values)) for column in columns]
            )

        flip_masks = [
            _bit_flip_masks(range(_PIECE_BITS), radius)
            for radius in range(distance + 1)
        ]
        nearby = [
            np.array(
                [
                    frequencies[values[:, None] ^ masks].sum(axis=1)
                    for masks in flip_masks
                ]
            )
            for frequencies in _aggregate_bit_counts(fingerprints, build_histograms)
            / num_fingerprints
        ]
        return cls(partitions, nearby, num_fingerprints, distance)

    def _costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate probe plus verification costs, assuming a partition's pieces are independent."""
        bits = bit_matrix(fingerprints)
        tables = iter(self.nearby)
        radii = range(self.distance + 1)
        costs = np.zeros((len(self.partitions), self.distance + 2, len(fingerprints)))
        for cost, partition in zip(costs, self.partitions):
            probs, *remaining_probs = [
                next(tables)[:, _piece_values(bits, p)] for p in _pieces(partition)
            ]
            for piece_probs in remaining_probs:
                probs = np.array(
                    [(probs[d::-1] * piece_probs[: d + 1]).sum(axis=0) for d in radii]
                )
            probe_counts = np.array([[math.comb(len(partition), d)] for d in radii])
            cost[1:] = np.cumsum(
                self.total * probs + _PROBE_COST * probe_counts, axis=0
            )
        return costs

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's index entry and probes for every bit partition."""

        def build_batch(
            mask: int, values: np.ndarray, flip_masks: np.ndarray, indexed: bool
        ) -> pa.RecordBatch:
            signatures = ((values[:, None] & mask) ^ flip_masks).ravel()
            columns = {
                "mask": np.full(len(signatures), mask),
                "signature": signatures,
                "fingerprint": np.repeat(values, len(flip_masks)),
                "indexed": np.full(len(signatures), indexed),
            }
            return pa.record_batch(columns)

        for batch in batches:
            fingerprints = batch[0].to_numpy()
            for bits, thresholds in zip(
                self.partitions, allocate_thresholds(self._costs(fingerprints))
            ):
                yield build_batch(
                    _bit_mask(bits), fingerprints, _bit_flip_masks(bits, 0), True
                )
                for radius in range(thresholds.max(initial=-1) + 1):
                    queries = fingerprints[thresholds >= radius]
                    yield build_batch(
                        _bit_mask(bits), queries, _bit_flip_masks(bits, radius), False
                    )


def _subpartition_masks(mask: int, distance: int) -> list[int]:
    """Split the bits outside `mask` so fingerprints within `distance` match on at least one part."""
    unmasked_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
    return [
        _bit_mask(unmasked_bits[offset :: distance + 1])
        for offset in range(distance + 1)
    ]


def _split_oversized_buckets(
    entries: DataFrame, distance: int, bucket_rows: int
) -> DataFrame:
    """Reapply the pigeonhole principle to oversized buckets until they fit or cannot be split."""
    finalized, columns = [], entries.columns
    while True:
        keyed = entries.withColumn("bucket", struct("mask", "signature"))
        splittable = keyed.filter(bit_count("mask") < BITS - distance)
        oversized = materialize(
            splittable.groupBy("bucket").count().filter(f"count > {bucket_rows}")
        )
        masks = [
            row.mask for row in oversized.select("bucket.mask").distinct().collect()
        ]
        if not masks:
            return reduce(DataFrame.union, [*finalized, entries])
        with_counts = join_lookup_table(
            keyed, oversized, "bucket", spread_by="fingerprint"
        )
        finalized.append(with_counts.filter("count IS NULL").select(columns))
        submasks_by_mask = map_from_arrays(
            lit(masks), lit([_subpartition_masks(m, distance) for m in masks])
        )
        submask = col("part")
        refined_keys = {
            "mask": submask.bitwiseOR(col("mask")),
            "signature": submask.bitwiseAND(col("fingerprint")).bitwiseOR(
                col("signature")
            ),
        }
        exploded_submasks = explode(submasks_by_mask[col("mask")])
        split_entries = with_counts.filter("count IS NOT NULL").withColumn(
            "part", exploded_submasks
        )
        entries = materialize(split_entries.withColumns(refined_keys).select(columns))


def _verify_candidates(cell: pa.Table, distance: int) -> pa.Table:
    """Compare each probe with its bucket's index entries; return a spanning forest of matches."""
    mask, signature, fingerprint, indexed = (
        column.to_numpy()
        for column in cell.sort_by(
            [("mask", "ascending"), ("signature", "ascending")]
        ).columns[:4]
    )
    bucket = np.cumsum(run_start_mask(mask, signature))
    index = fingerprint[indexed]
    probes = fingerprint[~indexed]
    starts = np.searchsorted(bucket[indexed], bucket[~indexed])
    sizes = np.searchsorted(bucket[indexed], bucket[~indexed], "right") - starts
    batch_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // _PAIR_BATCH_SIZE)
    )
    edges = np.empty((0, 2), np.int64)
    for batch in np.split(np.arange(len(probes)), batch_starts[1:]):
        left = np.repeat(probes[batch], sizes[batch])
        right = index[concat_ranges(starts[batch], sizes[batch])]
        is_match = (left > right) & (
            np.bitwise_count((left ^ right).view(np.uint64)) <= distance
        )
        edges = build_spanning_edges(
            np.vstack([edges, np.column_stack([left[is_match], right[is_match]])])
        )
    return pa.table({"fingerprint": edges[:, 0], "linked": edges[:, 1]})


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    distance: int,
    *,
    partitions: int | None = None,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within Hamming `distance`.

    The input must be a single materialized column of distinct longs. Each task emits a spanning
    forest of its verified pairs rather than every pair. By default a partition has about log2(n)
    bits to keep buckets small; buckets with more than `bucket_rows` rows are split. Neither setting
    affects the connected components.
    """
    num_fingerprints = max(fingerprints.count(), 2)
    partitions = partitions or min(
        distance + 1, max(2, round(BITS / math.log2(num_fingerprints)))
    )
    layout = _PartitionLayout.fit(fingerprints, num_fingerprints, distance, partitions)
    entries = materialize(fingerprints.mapInArrow(layout.entries, _ENTRY_SCHEMA))
    entries = _split_oversized_buckets(entries, distance, bucket_rows)
    cell_count = block_count(entries, entries.count(), _CELL_ROWS)
    cell = hash_bucket(struct("mask", "signature"), cell_count)
    cells = entries.withColumn("cell", cell).groupBy("cell")
    return cells.applyInArrow(
        lambda table: _verify_candidates(table, distance),
        "fingerprint long, linked long",
    )
