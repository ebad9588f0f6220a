"""ROC AUC from equal-width score histograms, which are computed per block and merged by addition."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class UniformBins(NamedTuple):
    """`bins` equal-width bins from `low` to `high`. Out-of-range values are clipped to the first or last bin."""

    low: float
    high: float
    bins: int

    @property
    def width(self) -> float:
        return (self.high - self.low) / self.bins

    def tally(
        self, scores: np.ndarray, groups: np.ndarray, group_count: int
    ) -> np.ndarray:
        """Return score counts indexed by [group, bin]."""
        bin_indices = (
            ((scores - self.low) / (self.width or 1))
            .clip(0, self.bins - 1)
            .astype(np.int64)
        )
        counts = np.bincount(
            (groups * self.bins + bin_indices).ravel(),
            minlength=group_count * self.bins,
        )
        return counts.reshape(group_count, self.bins)

    def occupied(self, counts: np.ndarray) -> UniformBins:
        """Return the same number of bins, narrowed to the range spanned by the non-empty bins in `counts`."""
        nonempty = np.flatnonzero(counts.reshape(-1, self.bins).any(axis=0))
        return UniformBins(
            self.low + nonempty[0] * self.width,
            self.low + (nonempty[-1] + 1) * self.width,
            self.bins,
        )


def encode_label_groups(labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Encode labels as groups 0 and 1 for training rows, and 2 and 3 for validation rows (zero weight)."""
    return 2 * (weights == 0) + (labels == 1)


def auc_from_histogram(counts: np.ndarray, tie_credit: float = 0.5) -> np.ndarray:
    """Compute the AUC from counts indexed by [..., label, bin], or 0 if either class is missing.

    A positive and a negative in the same bin count as a tie and contribute `tie_credit`.
    """
    negatives, positives = np.moveaxis(counts.astype(np.float64), -2, 0)
    negatives_below = negatives.cumsum(axis=-1) - (1 - tie_credit) * negatives
    return (positives * negatives_below).sum(axis=-1) / np.maximum(
        positives.sum(axis=-1) * negatives.sum(axis=-1), 1
    )
