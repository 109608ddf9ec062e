"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as (tree, node) arrays, where node ``n`` has children ``2n`` and ``2n + 1``.

    ``lows`` and ``highs`` give the bounding box of each node's sample; ``features`` and ``splits``
    give its split feature and threshold. ``rests`` is the expected remaining path length at a leaf,
    and NaN elsewhere. Features are chosen in proportion to their range, so they should be on
    comparable scales.
    """

    features: np.ndarray
    splits: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    rests: np.ndarray
    sample_size: int

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, sample_size: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on an independent random sample of up to ``sample_size`` points."""
        rng = np.random.default_rng(seed)
        points, num_samples = points.astype(np.float32), min(sample_size, len(points))
        first_leaf = 1 << math.ceil(math.log2(max(num_samples, 2)))
        features = np.zeros((trees, 2 * first_leaf), np.int64)
        splits, remaining_depths = np.full((2, *features.shape), np.nan)
        lows, highs = np.zeros((2, *features.shape, points.shape[1]), np.float32)
        for tree in range(trees):
            stack = [(1, points[rng.choice(len(points), num_samples, replace=False)])]
            while stack:
                node, sample = stack.pop()
                if node >= first_leaf or (sample == sample[:1]).all():
                    remaining_depths[tree, node] = _average_path_length(len(sample))
                    continue
                low = lows[tree, node] = sample.min(axis=0)
                high = highs[tree, node] = sample.max(axis=0)
                cum_ranges = np.cumsum(high - low, dtype=float)
                feature = features[tree, node] = cum_ranges.searchsorted(
                    rng.uniform(0, cum_ranges[-1])
                )
                splits[tree, node] = rng.uniform(low[feature], high[feature])
                right_mask = sample[:, feature] > splits[tree, node]
                stack += [
                    (2 * node, sample[~right_mask]),
                    (2 * node + 1, sample[right_mask]),
                ]
        return cls(features, splits, lows, highs, remaining_depths, num_samples)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]: about 0.5 or less for inliers, higher for shorter paths.

        A point outside a node's bounding box is isolated there with the probability that a random
        split of the expanded box falls in the gap. Without this, a point far outside the sample
        would score no higher than the sample's most extreme point.
        """
        if self.sample_size < 2:
            return np.full(len(points), 0.5)
        points, path_lengths = points.astype(np.float32), np.zeros(len(points))
        for features, splits, lows, highs, remaining_depths in zip(
            self.features, self.splits, self.lows, self.highs, self.rests
        ):
            rows = np.arange(len(points))
            range_sums = (highs - lows).sum(axis=1)
            nodes = np.ones_like(rows)
            survival_probs = np.ones(len(points))
            while len(rows):
                is_internal = np.isnan(remaining_depths[nodes])
                path_lengths[rows] += survival_probs * np.where(
                    is_internal, 1, remaining_depths[nodes]
                )
                rows = rows[is_internal]
                nodes = nodes[is_internal]
                survival_probs = survival_probs[is_internal]
                active_points = points.take(rows, axis=0)
                clipped = active_points.clip(
                    lows.take(nodes, axis=0), highs.take(nodes, axis=0)
                )
                survival_probs *= range_sums[nodes] / (
                    range_sums[nodes] + sum(np.abs(active_points - clipped).T)
                )
                nodes = 2 * nodes + (points[rows, features[nodes]] > splits[nodes])
        return 2 ** (
            -path_lengths / len(self.features) / _average_path_length(self.sample_size)
        )


def _average_path_length(num_samples: int) -> float:
    """Return the mean leaf depth of a random binary tree over ``num_samples`` points."""
    return 2 * sum(1 / count for count in range(2, num_samples + 1))
