"""Batched inference for linear-chain conditional random fields (CRFs) with binary labels.

A label sequence's score is the sum of the unary scores of the positions labeled 1, plus `coupling` for each
adjacent pair with the same label. With binary labels, each forward or backward message is a single log-odds value.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Posterior(NamedTuple):
    """The marginals for label 1, the expected number of same-label adjacent pairs, and the log partition function."""

    marginals: np.ndarray
    agreements: float
    log_partition: float


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def has_next(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that have a successor in the same chain."""
    has_successor = np.ones(offsets[-1] + 1, bool)
    has_successor[offsets] = False
    return has_successor[1:]


def add_neighbor_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Stack a bias term with the current, previous and next features, repeating the current ones at chain ends."""
    indices = np.arange(len(features))
    has_successor = has_next(offsets)
    prev_features = features[indices - np.roll(has_successor, 1)]
    next_features = features[indices + has_successor]
    return np.column_stack(
        [np.ones(len(features)), features, prev_features, next_features]
    )


def forward_backward(
    scores: np.ndarray, coupling: float, offsets: np.ndarray
) -> Posterior:
    """Compute the exact posterior from unary `scores`. Step `t` is vectorized over all chains longer than `t`."""
    lengths = np.diff(offsets)
    order = np.argsort(lengths)
    lengths = lengths[order]
    first_indices = offsets[:-1][order]
    last_indices = offsets[1:][order] - 1
    messages = np.concatenate([scores, scores[::-1]])
    starts = np.column_stack([first_indices, len(messages) - 1 - last_indices])
    steps = np.arange(1, lengths.max(initial=0))
    for step, num_finished in zip(
        steps, np.searchsorted(lengths, steps, "right"), strict=True
    ):
        indices = starts[num_finished:] + step
        prev_messages = messages[indices - 1]
        messages[indices] += np.logaddexp(prev_messages + coupling, 0) - np.logaddexp(
            prev_messages, coupling
        )

    forward = messages[: len(scores)]
    backward = messages[len(scores) :][::-1]
    has_successor = has_next(offsets)
    left = forward[has_successor]
    right = backward[np.roll(has_successor, 1)]
    agreements = _sigmoid(
        coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    ).sum()
    log_partition = np.logaddexp(forward, coupling * has_successor).sum()
    return Posterior(_sigmoid(forward + backward - scores), agreements, log_partition)
