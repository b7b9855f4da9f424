"""An isolation forest (Liu, Ting and Zhou, ICDM 2008) that scores anomalies relative to normal samples.

Low-quality samples tend to form clusters, whose members a standard forest struggles to isolate. In this
variant, known anomalies widen the ranges that split thresholds are drawn from, but only inliers count
towards a node's size: a path ends when at most one inlier remains. Ranges are narrowed only by ancestor
splits, not refitted to the remaining samples, so a rare but small deviation does not isolate a sample.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of complete binary trees, one per array row. Node `i` has children `2i` and `2i + 1`.

    Attributes:
        features, cuts: Split feature and threshold per node. A sample goes right if it exceeds the threshold.
        path_lengths: Expected path length per leaf, normalized by the average path length.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        inlier_mask: np.ndarray,
        n_trees: int,
        max_samples: int,
        seed: int,
    ) -> IsolationForest:
        """Fit each tree on an independent random subsample. With too few samples to split, all scores are equal."""
        rng = np.random.default_rng(seed)
        max_depth = math.ceil(math.log2(max_samples))
        shape = n_trees, 1 << max_depth
        forest = cls(np.zeros(shape, np.intp), np.full(shape, np.inf), np.zeros(shape))
        for tree_idx in range(n_trees if len(samples) else 0):
            sample_idx = rng.permutation(len(samples))[:max_samples]
            forest._grow(tree_idx, samples[sample_idx], inlier_mask[sample_idx], rng)
        return forest

    def scores(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's anomaly score: about 0.5 or less for inliers, approaching 1 for outliers."""
        n_trees, n_leaves = self.path_lengths.shape
        sample_idx = np.arange(len(samples))[:, None]
        tree_idx = np.arange(n_trees)
        nodes = np.ones((len(samples), n_trees), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                samples[sample_idx, self.features[tree_idx, nodes]]
                > self.cuts[tree_idx, nodes]
            )
        return 2.0 ** -self.path_lengths[tree_idx, nodes - n_leaves].mean(axis=1)

    def _grow(
        self,
        tree_idx: int,
        samples: np.ndarray,
        inlier_mask: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        n_leaves = self.path_lengths.shape[1]
        avg_length = max(_average_path_length(inlier_mask.sum()), 1.0)
        varying_features = np.flatnonzero(np.ptp(samples, axis=0))
        mins = samples.min(axis=0)
        maxs = samples.max(axis=0)
        stack = [
            (
                1,
                samples[inlier_mask],
                {
                    feature: (mins[feature], maxs[feature])
                    for feature in varying_features
                },
            )
        ]
        while stack:
            node, inliers, ranges = stack.pop()
            if node >= n_leaves or len(inliers) <= 1 or not ranges:
                # All thresholds in this subtree are infinite, so its samples reach the leftmost leaf.
                leaf = (node << (n_leaves.bit_length() - node.bit_length())) - n_leaves
                self.path_lengths[tree_idx, leaf] = (
                    node.bit_length() - 1 + _average_path_length(len(inliers))
                ) / avg_length
                continue
            feature = self.features[tree_idx, node] = varying_features[
                rng.integers(len(varying_features))
            ]
            low, high = ranges[feature]
            threshold = self.cuts[tree_idx, node] = rng.uniform(low, high)
            right_mask = inliers[:, feature] > threshold
            stack.append(
                (2 * node, inliers[~right_mask], ranges | {feature: (low, threshold)})
            )
            stack.append(
                (
                    2 * node + 1,
                    inliers[right_mask],
                    ranges | {feature: (threshold, high)},
                )
            )


def _average_path_length(n_samples: int) -> float:
    """Return the expected number of random splits needed to isolate one of `n_samples` samples."""
    return 2 * sum(1 / size for size in range(2, n_samples + 1))
