"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf i holds rank * width + i for the pair that starts at position i, and each internal node holds
the minimum of its children. The root is therefore the leftmost pair with the lowest rank. A merge
updates three leaves, each in log2(width) steps, so a piece of n bytes costs O(n log n).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from loanlens.llm.batches import to_list_array, lengths_to_offsets, concat_ranges

_TOMBSTONE = -1
# Minimum number of same-width pieces for which vectorized merging is faster.
_LOCKSTEP_PIECES = 24


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules in rank order: token id pairs packed as left << 32 | right, and merged ids."""

    pairs: np.ndarray
    results: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def merge(self, tokens: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return the merged token ids of each piece, given the pieces' concatenated `tokens`."""
        tokens = tokens.astype(np.int32)
        offsets = lengths_to_offsets(lengths)
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for width in np.unique(widths[widths > 1]).tolist():
            piece_idx = np.flatnonzero(widths == width)
            token_idx = concat_ranges(offsets[piece_idx], lengths[piece_idx])
            token_mask = np.arange(width + 1) < lengths[piece_idx, None]
            padded = np.full(token_mask.shape, _TOMBSTONE, np.int64)
            padded[token_mask] = tokens[token_idx]
            if len(piece_idx) >= _LOCKSTEP_PIECES:
                self._merge_in_lockstep(padded.ravel(), width)
            else:
                padded = np.array(
                    [self._merge_one(row, width) for row in padded.tolist()]
                )
            tokens[token_idx] = padded[token_mask]
        return to_list_array(
            lengths_to_offsets(tokens != _TOMBSTONE)[offsets],
            tokens[tokens != _TOMBSTONE],
        )

    def _merge_one(self, tokens: list[int], width: int) -> list[int]:
        """Merge one piece, padded to `width` + 1. A merged token replaces the pair's left token."""
        ranks = self._ranks
        sentinel_rank = len(self.pairs)
        next_pos = list(range(1, width + 1))
        prev_pos = list(range(-1, width))
        tree = [sentinel_rank * width] * (2 * width)

        def update_tree(pos: int) -> None:
            node = width + pos
            tree[node] = (
                ranks.get(tokens[pos] << 32 | tokens[next_pos[pos]], sentinel_rank)
                * width
                + pos
            )
            while node > 1 and tree[node >> 1] != (
                min_value := min(tree[node], tree[node ^ 1])
            ):
                node >>= 1
                tree[node] = min_value

        for pos in range(width):
            update_tree(pos)
        while tree[1] < sentinel_rank * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            tokens[left], tokens[right] = int(self.results[rank]), _TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (right, left, max(prev_pos[left], 0)):
                update_tree(pos)
        return tokens

    def _merge_in_lockstep(self, tokens: np.ndarray, width: int) -> None:
        """Merge concatenated padded pieces in place, one merge per piece per vectorized step."""
        sentinel_rank, stride = len(self.pairs), width + 1
        next_pos = np.arange(1, len(tokens) + 1)
        prev_pos = np.arange(-1, len(tokens))
        pieces = np.arange(len(tokens) // stride)

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            ranks = self._index.get_indexer(tokens[pos] << 32 | tokens[next_pos[pos]])
            return np.where(ranks < 0, sentinel_rank, ranks) * width + pos % stride

        levels = [
            compute_leaves(
                (pieces[:, None] * stride + np.arange(width)).ravel()
            ).reshape(-1, width)
        ]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        trees = np.hstack([levels[0], *levels]).ravel()

        def update_trees(pos: np.ndarray, tree_offsets: np.ndarray) -> None:
            node = width + pos % stride
            min_values = compute_leaves(pos)
            for _ in levels[1:]:
                trees[tree_offsets + node] = min_values
                min_values = np.minimum(min_values, trees[tree_offsets + (node ^ 1)])
                node >>= 1
            trees[tree_offsets + 1] = min_values

        while len(
            pieces := pieces[trees[pieces * 2 * width + 1] < sentinel_rank * width]
        ):
            tree_offsets, token_offsets = pieces * 2 * width, pieces * stride
            rank, local_pos = np.divmod(trees[tree_offsets + 1], width)
            left = token_offsets + local_pos
            right = next_pos[left]
            tokens[left], tokens[right] = self.results[rank], _TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (right, left, np.maximum(prev_pos[left], token_offsets)):
                update_trees(pos, tree_offsets)
