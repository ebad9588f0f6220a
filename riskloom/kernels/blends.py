"""Score histograms for a block of loans under many model blends, with best-case bounds for regions of blend weights."""

from __future__ import annotations

import numpy as np

from riskloom.kernels.ranking import UniformBins

SCORES_PER_STEP = 1 << 17

# Larger than any floating-point difference caused by summing a blend in a different order.
ROUNDING_TOLERANCE = 1e-12


def compute_best_case_histograms(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray, binning: UniformBins
) -> np.ndarray:
    """Count loans by their best-case blended score in each region, indexed by [region, label, bin].

    Each row of `weights` defines a region: it fixes the weights of the first models and leaves the remainder to the
    free models. The best case assigns that remainder to the highest-scoring free model for a defaulted loan, and to
    the lowest-scoring one for a repaid loan.
    """
    fixed_scores, free_scores = np.hsplit(scores, [weights.shape[1]])
    signs = np.where(labels == 1, 1.0, -1.0)
    best_free_scores = (
        signs * (free_scores * signs[:, None]).max(axis=1)
        if free_scores.size
        else np.zeros(len(scores))
    )
    inputs = np.vstack([fixed_scores.T, best_free_scores, signs])
    weights = np.column_stack(
        [weights, 1 - weights.sum(axis=1), np.full(len(weights), ROUNDING_TOLERANCE)]
    )
    histograms = []
    for chunk in np.array_split(
        weights, min(len(weights) * len(scores) // SCORES_PER_STEP + 1, len(weights))
    ):
        histograms.append(
            binning.tally(
                chunk @ inputs,
                2 * np.arange(len(chunk))[:, None] + labels,
                2 * len(chunk),
            )
        )
    return np.concatenate(histograms).reshape(len(weights), 2, binning.bins)
