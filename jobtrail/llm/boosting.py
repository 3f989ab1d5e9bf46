"""Gradient-boosted trees that train on aggregated samples and compile to a single SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """Tree node that branches to ``low`` if the feature is at most ``limit``, else to ``high``. Leaves are floats."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble that predicts the sigmoid of the summed leaf values, or 0 if it has no trees."""

    trees: tuple[Split | float, ...]

    def probability(self, features: Sequence[int]) -> float:
        def predict_tree(node: Split | float) -> float:
            while isinstance(node, Split):
                node = node.low if features[node.feature] <= node.limit else node.high
            return node

        return (
            float(_sigmoid(sum(map(predict_tree, self.trees)))) if self.trees else 0.0
        )

    def sql(self, features_col: str) -> str:
        """Return a SQL expression that computes the probability from the array named by ``features_col``."""

        def tree_to_sql(node: Split | float) -> str:
            if isinstance(node, Split):
                return f"if({features_col}[{node.feature}] <= {node.limit}, {tree_to_sql(node.low)}, {tree_to_sql(node.high)})"
            return f"{node!r}D"

        return (
            f"1 / (1 + exp(-({' + '.join(map(tree_to_sql, self.trees))})))"
            if self.trees
            else "0D"
        )


def fit_trees(
    samples: Sequence[tuple[Sequence[int], int, int]],
    n_trees: int = 24,
    max_depth: int = 5,
    learning_rate: float = 0.5,
    min_gain: float = 1.0,
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss. Each sample is (integer features, positive count, total count)."""
    if not samples:
        return BoostedTrees(())
    features, n_positive, n_total = map(np.array, zip(*samples))
    candidate_splits = [
        (index, int(threshold))
        for index, column in enumerate(features.T)
        for threshold in np.unique(column)
    ]
    left_masks = np.column_stack(
        [features[:, index] <= threshold for index, threshold in candidate_splits]
    )
    margins = np.zeros(len(samples))

    def score_node(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + 1)

    def grow_tree(
        rows: np.ndarray, grad_stats: np.ndarray, remaining_depth: int
    ) -> Split | float:
        node_stats = grad_stats[:, rows].sum(axis=1)
        left_stats = grad_stats[:, rows] @ left_masks[rows]
        gains = (
            score_node(*left_stats)
            + score_node(*(node_stats[:, None] - left_stats))
            - score_node(*node_stats)
        )
        best_split = gains.round(9).argmax()
        if not remaining_depth or gains[best_split] < min_gain:
            leaf_value = round(
                float(learning_rate * node_stats[0] / (node_stats[1] + 1)), 4
            )
            margins[rows] += leaf_value
            return leaf_value
        partitions = (
            rows[left_masks[rows, best_split]],
            rows[~left_masks[rows, best_split]],
        )
        return Split(
            *candidate_splits[best_split],
            *(
                grow_tree(child_rows, grad_stats, remaining_depth - 1)
                for child_rows in partitions
            ),
        )

    trees = []
    for _ in range(n_trees):
        probabilities = _sigmoid(margins)
        grad_stats = np.array(
            [
                n_positive - n_total * probabilities,
                n_total * probabilities * (1 - probabilities),
            ]
        )
        trees.append(grow_tree(np.arange(len(samples)), grad_stats, max_depth))
    return BoostedTrees(tuple(trees))


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))
