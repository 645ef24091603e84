"""Gradient-boosted trees for binary classification, fitted on a bounded sample and scored as a SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, exp, expr, lit


@dataclass(frozen=True)
class Split:
    """An internal tree node. Leaves are floats that are added to the log-odds."""

    feature: str
    threshold: float
    at_most: "Split | float"
    above: "Split | float"


@dataclass(frozen=True)
class GradientBoosting:
    """Newton boosting with logistic loss, with splits chosen among ``bins`` quantiles of each feature."""

    trees: int = 30
    depth: int = 4
    learning_rate: float = 0.3
    bins: int = 64
    l2: float = 1.0
    min_gain: float = 0.1

    def fit(
        self, feature_names: Sequence[str], features: np.ndarray, labels: np.ndarray
    ) -> list[Split | float]:
        """Fit trees to ``features``, with one 0/1 label per row. Empty input returns no trees."""
        if not len(labels):
            return []
        quantiles = np.linspace(0, 1, self.bins)
        bin_edges = [
            np.unique(np.quantile(column, quantiles, method="inverted_cdf"))
            for column in features.T
        ]
        bin_edges = [(values[:-1] + values[1:]) / 2 for values in bin_edges]
        binned = np.column_stack(
            [
                values.searchsorted(column)
                for values, column in zip(bin_edges, features.T)
            ]
        )
        log_odds = np.zeros(len(labels))

        def build_tree(rows: np.ndarray, depth: int) -> Split | float:
            probs = 1 / (1 + np.exp(-log_odds[rows]))
            residuals = labels[rows] - probs
            hessians = probs * (1 - probs)
            gain, feature, split_bin = (
                self._best_split(binned[rows], residuals, hessians)
                if depth
                else (0, 0, 0)
            )
            if gain <= self.min_gain:
                leaf_value = float(
                    self.learning_rate * residuals.sum() / (hessians.sum() + self.l2)
                )
                log_odds[rows] += leaf_value
                return leaf_value
            left_mask = binned[rows, feature] <= split_bin
            children = build_tree(rows[left_mask], depth - 1), build_tree(
                rows[~left_mask], depth - 1
            )
            return Split(
                feature_names[feature], float(bin_edges[feature][split_bin]), *children
            )

        return [
            build_tree(np.arange(len(labels)), self.depth) for _ in range(self.trees)
        ]

    def _best_split(
        self, binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple[float, int, int]:
        """Return the best split's gain, its feature index, and the last bin of its left child."""
        g, h = (
            np.array(
                [np.bincount(column, values, self.bins).cumsum() for column in binned.T]
            )
            for values in (residuals, hessians)
        )
        sum_g, sum_h = g[:, -1:], h[:, -1:]
        gains = (
            g**2 / (h + self.l2)
            + (sum_g - g) ** 2 / (sum_h - h + self.l2)
            - sum_g**2 / (sum_h + self.l2)
        )
        feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        return gains[feature, split_bin] / 2, feature, split_bin


def predict_probability(trees: Sequence[Split | float]) -> Column:
    """Return the probability of label 1 from columns named after the features, or 0.5 if there are no trees."""

    def to_sql(node: Split | float) -> str:
        if not isinstance(node, Split):
            return f"{node!r}D"
        return f"IF(`{node.feature}` <= {node.threshold!r}D, {to_sql(node.at_most)}, {to_sql(node.above)})"

    # Sum the trees as an array so codegen doesn't emit a single method too large for the JVM to compile.
    leaves = array(*(expr(to_sql(tree)) for tree in trees)).cast("array<double>")
    return 1 / (1 + exp(-aggregate(leaves, lit(0.0), lambda acc, leaf: acc + leaf)))
