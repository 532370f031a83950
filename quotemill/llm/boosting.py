"""Gradient-boosted trees for the logistic loss (Friedman, 2001), fitted on a sample and scored as a Spark expression.

Split finding uses histograms over each feature's quantile bins, and leaf values are regularised Newton steps.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when


@dataclass(frozen=True)
class BoostingConfig:
    trees: int = 30
    depth: int = 3
    rate: float = 0.3
    bins: int = 64
    min_leaf_rows: int = 5
    shrinkage: float = 1.0


@dataclass(frozen=True)
class Split:
    """A tree node that routes rows to `low` if their `feature` value is at most `threshold`, otherwise to `high`.

    Each child is another split or a leaf's log-odds.
    """

    feature: int
    threshold: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    base: float
    trees: tuple[Split | float, ...]

    def probability(self, features: Sequence[Column]) -> Column:
        """Return the probability of label 1 using nested CASE expressions. Features must be non-null."""

        def score_tree(node: Split | float) -> Column:
            if not isinstance(node, Split):
                return lit(node)
            return when(
                features[node.feature] <= node.threshold, score_tree(node.low)
            ).otherwise(score_tree(node.high))

        return 1 / (1 + exp(-sum(map(score_tree, self.trees), lit(self.base))))


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Fit a classifier on `features` and 0/1 `labels`. If either class is absent, it predicts the smoothed prior."""
    base_log_odds = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return BoostedTrees(base_log_odds, ())
    thresholds = [_compute_bin_thresholds(values, config.bins) for values in features.T]
    binned = np.array(
        [
            np.searchsorted(edges, values)
            for edges, values in zip(thresholds, features.T, strict=True)
        ]
    )
    log_odds = np.full(len(labels), base_log_odds)

    def build_tree(row_indices: np.ndarray, depth: int) -> Split | float:
        """Build a tree for the given rows and add its leaf values to their log-odds in place."""
        probabilities = 0.5 + 0.5 * np.tanh(log_odds[row_indices] / 2)
        residuals = labels[row_indices] - probabilities
        hessians = probabilities * (1 - probabilities)
        if depth and (
            best_split := _find_best_split(
                binned[:, row_indices], residuals, hessians, config
            )
        ):
            feature, split_bin = best_split
            is_low = binned[feature, row_indices] <= split_bin
            children = build_tree(row_indices[is_low], depth - 1), build_tree(
                row_indices[~is_low], depth - 1
            )
            return Split(feature, float(thresholds[feature][split_bin]), *children)
        leaf_value = float(
            config.rate * residuals.sum() / (hessians.sum() + config.shrinkage)
        )
        log_odds[row_indices] += leaf_value
        return leaf_value

    return BoostedTrees(
        base_log_odds,
        tuple(
            build_tree(np.arange(len(labels)), config.depth)
            for _ in range(config.trees)
        ),
    )


def _compute_bin_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return fewer than `max_bins` thresholds, each the midpoint of two adjacent distinct values or quantiles."""
    unique_values = np.unique(values)
    if len(unique_values) > max_bins:
        unique_values = np.unique(
            np.quantile(values, np.linspace(0, 1, max_bins), method="nearest")
        )
    return (unique_values[:-1] + unique_values[1:]) / 2


def _find_best_split(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[int, int] | None:
    """Return the highest-gain split as (feature index, last bin of the low branch).

    Return None if no split has positive gain. Ties go to the first candidate.
    """
    cum_counts, cum_residuals, cum_hessians = (
        np.array(
            [np.bincount(bin_indices, weights, config.bins) for bin_indices in binned]
        ).cumsum(axis=1)
        for weights in (None, residuals, hessians)
    )

    def score_node(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + config.shrinkage)

    totals = cum_residuals[:, -1:], cum_hessians[:, -1:]
    gains = (
        score_node(cum_residuals, cum_hessians)
        + score_node(totals[0] - cum_residuals, totals[1] - cum_hessians)
        - score_node(*totals)
    )
    gains[
        np.minimum(cum_counts, len(residuals) - cum_counts)
        < max(config.min_leaf_rows, 1)
    ] = 0
    return divmod(int(gains.argmax()), config.bins) if gains.max() > 1e-9 else None
