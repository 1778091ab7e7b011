"""Gradient-boosted trees, trained on a bounded sample and scored as a single SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from loanlens.llm.calibration import sigmoid

_SPLITS_PER_FEATURE = 24
_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 0.05


@dataclass(frozen=True)
class SplitNode:
    """An internal tree node. Leaves are plain floats holding their log-odds contribution."""

    feature: str
    threshold: float
    above: SplitNode | float
    otherwise: SplitNode | float


def _tree_to_sql(node: SplitNode | float, struct_col: str) -> str:
    if not isinstance(node, SplitNode):
        return f"{node:.6f}D"
    condition = f"{struct_col}.{node.feature} > {node.threshold}D"
    return f"if({condition}, {_tree_to_sql(node.above, struct_col)}, {_tree_to_sql(node.otherwise, struct_col)})"


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble over named features."""

    names: Sequence[str]
    trees: Sequence[SplitNode | float]

    @classmethod
    def fit(
        cls,
        feature_names: Sequence[str],
        features: np.ndarray,
        labels: np.ndarray,
        *,
        trees: int = 40,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Minimise the logistic loss with one Newton step per tree (Friedman, 2001)."""
        quantiles = np.linspace(0, 1, _SPLITS_PER_FEATURE)
        candidate_splits = [
            (feature_idx, threshold)
            for feature_idx, values in enumerate(features.T)
            for threshold in np.unique(
                np.quantile(np.unique(values), quantiles, method="lower")
            )
        ]
        split_masks = np.array(
            [
                features[:, feature_idx] > threshold
                for feature_idx, threshold in candidate_splits
            ]
        ).T
        margins = np.zeros(len(labels))

        def score_node(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + _L2_REGULARIZATION)

        def build_tree(
            rows: np.ndarray, grad_hess: np.ndarray, remaining_depth: int
        ) -> SplitNode | float:
            node_sums = grad_hess[:, rows].sum(axis=1, keepdims=True)
            above_sums = grad_hess[:, rows] @ split_masks[rows]
            gains = (
                score_node(above_sums)
                + score_node(node_sums - above_sums)
                - score_node(node_sums)
            )
            if remaining_depth == 0 or gains.max() < _MIN_SPLIT_GAIN:
                leaf_value = round(
                    learning_rate
                    * float(node_sums[0, 0] / (node_sums[1, 0] + _L2_REGULARIZATION)),
                    6,
                )
                margins[rows] += leaf_value
                return leaf_value
            best_split = gains.round(6).argmax()
            (feature_idx, threshold), is_above = (
                candidate_splits[best_split],
                split_masks[rows, best_split],
            )
            children = (
                build_tree(rows[mask], grad_hess, remaining_depth - 1)
                for mask in (is_above, ~is_above)
            )
            return SplitNode(feature_names[feature_idx], float(threshold), *children)

        fitted_trees = []
        for _ in range(trees):
            probabilities = sigmoid(margins)
            grad_hess = np.array(
                [labels - probabilities, probabilities * (1 - probabilities)]
            )
            fitted_trees.append(build_tree(np.arange(len(labels)), grad_hess, depth))
        return cls(feature_names, fitted_trees)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of a small feature matrix."""

        def predict_tree(node: SplitNode | float) -> np.ndarray:
            if not isinstance(node, SplitNode):
                return np.full(len(features), node)
            is_above = features[:, self.names.index(node.feature)] > node.threshold
            return np.where(
                is_above, predict_tree(node.above), predict_tree(node.otherwise)
            )

        return sum(map(predict_tree, self.trees))

    def sql(self, struct_col: str) -> str:
        """Return a SQL expression for the log-odds, reading features from `struct_col`."""
        return " + ".join(_tree_to_sql(tree, struct_col) for tree in self.trees)
