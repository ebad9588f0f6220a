"""Histogram-based tree split finding, using histograms aggregated by Spark or built locally in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from riskloom.kernels.trees import BinnedBlock, TreeSampler, NodeSplits, Sample, Tree

MAX_BINS = 256
MAX_FRONT_SUMS = 1 << 21
# Number of candidate splits scored at a time, small enough to keep the arrays in the CPU cache.
SPLIT_SCORING_CELLS = 1 << 15
# Shuffling a large table takes about as long as aggregating histograms for this many tree levels in place.
LEVELS_PER_SHUFFLE = 3

# Relative tolerance: a split must reduce the loss by more than the floating-point error of the compared scores.
ROUNDING_TOLERANCE = 1e-10

# `sums` holds a node's gradient sum, cover and row count.
NODE_DTYPE = np.dtype(
    [
        ("no", "i8"),
        ("feature", "i4"),
        ("cut", "i4"),
        ("left", "i4"),
        ("gain", "f8"),
        ("sums", "f8", 3),
    ]
)


class SplitRule(NamedTuple):
    """Tree growth constraints and leaf regularization (Chen and Guestrin, 2016).

    Let T be a node's gradient sum, soft-thresholded by `l1`. The node's score is T^2 / (cover + `l2`) and its leaf
    value is -`rate` * T / (cover + `l2`). A split's gain is the children's total score minus the parent's score.
    """

    depth: int
    min_rows: int
    min_cover: float = 0.0
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 0.0
    rate: float = 1.0

    def _terms(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gradient = sums[0] - sums[0].clip(-self.l1, self.l1) if self.l1 else sums[0]
        return gradient, np.maximum(sums[1] + self.l2, ROUNDING_TOLERANCE)

    def score(self, sums: np.ndarray) -> np.ndarray:
        gradient, cover = self._terms(sums)
        return gradient * gradient / cover

    def value(self, sums: np.ndarray) -> np.ndarray:
        gradient, cover = self._terms(sums)
        return -self.rate * gradient / cover

    def holds(self, sums: np.ndarray, leaves: int = 1) -> np.ndarray:
        """Check whether the row count and cover meet the minimums for the given number of `leaves`."""
        return (sums[2] >= leaves * self.min_rows) & (
            sums[1] >= leaves * self.min_cover
        )

    def best_splits(
        self, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the nodes to split, each with its best histogram cell (first on ties), gain and left-child sums."""
        chunk_size = max(SPLIT_SCORING_CELLS // histograms[0, 0].size, 1)
        results = []
        for start in range(0, histograms.shape[1], chunk_size):
            nodes, *splits = self._best_splits(
                histograms[:, start : start + chunk_size]
            )
            results.append((start + nodes, *splits))
        return tuple(map(np.hstack, zip(*results, strict=True)))

    def _best_splits(
        self, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        prefix_sums = histograms.cumsum(axis=3).reshape(3, -1)
        totals = histograms[:, :, 0].sum(axis=2)
        cells_per_node = histograms[0, 0].size
        non_empty = np.flatnonzero(histograms[2].ravel() > 0)
        left = prefix_sums.take(non_empty, axis=1)
        right = totals.take(non_empty // cells_per_node, axis=1) - left
        scores = np.zeros((totals.shape[1], cells_per_node))
        scores.ravel()[non_empty] = (self.score(left) + self.score(right)) * (
            self.holds(left) & self.holds(right)
        )
        best_cells = scores.argmax(axis=1)
        best_scores = scores.max(axis=1)
        gains = best_scores - self.score(totals)
        nodes = np.flatnonzero(
            (gains > ROUNDING_TOLERANCE * best_scores) & (gains >= self.min_gain)
        )
        return (
            nodes,
            best_cells[nodes],
            gains[nodes],
            prefix_sums[:, nodes * cells_per_node + best_cells[nodes]],
        )


class Frontier(NamedTuple):
    """Leaves queued for splitting. Only the rows of the `counted` leaves are scanned.

    If the parent histograms are available in `parents`, those of the `siblings` are derived by histogram subtraction.
    """

    counted: np.ndarray
    siblings: np.ndarray | None = None
    parents: np.ndarray | None = None


def _create_leaf_nodes(numbers: np.ndarray, start_idx: int) -> np.ndarray:
    nodes = np.zeros(len(numbers), NODE_DTYPE)
    nodes["no"], nodes["cut"], nodes["left"] = (
        numbers,
        MAX_BINS,
        start_idx + np.arange(len(numbers)),
    )
    return nodes


@dataclass
class TreeBuilder:
    """Builds a tree incrementally. `fronts` is a LIFO stack, which keeps few histograms in memory at any depth.

    Siblings with at most `small_rows` rows each are added to `small` instead of a frontier. With `in_step`, they stay
    in the frontier until a whole level is small, or until the tree is complete if only a few levels remain by then.
    """

    rule: SplitRule
    draw: TreeSampler
    small_rows: int = 0
    in_step: bool = False
    nodes: np.ndarray = field(default_factory=lambda: _create_leaf_nodes(np.ones(1), 0))
    fronts: list[Frontier] = field(
        default_factory=lambda: [Frontier(np.zeros(1, np.int64))]
    )
    small: list[int] = field(default_factory=list)

    def outline(self) -> TreeBuilder:
        """Return a lightweight copy with only the state that a task needs."""
        return TreeBuilder(self.rule, self.draw, nodes=self.nodes.copy(), fronts=[])

    @property
    def routes(self) -> NodeSplits:
        return NodeSplits(self.nodes["feature"], self.nodes["cut"], self.nodes["left"])

    @property
    def sums_per_node(self) -> int:
        return 3 * self.draw.per_node * self.draw.bins

    def sample(
        self,
        block: BinnedBlock,
        margins: np.ndarray,
        leaf_idx: np.ndarray,
        leaves: Sequence[int],
    ) -> Sample:
        """Sample the block's rows in `leaves`, given each row's leaf index. Other rows are skipped to save work."""
        is_selected = np.zeros(len(self.nodes), bool)
        is_selected[leaves] = True
        rows = np.flatnonzero(is_selected.take(leaf_idx))
        subset = BinnedBlock(
            block.fit,
            block.ids[rows],
            block.bins[:0, rows],
            block.labels[rows],
            block.weights[rows],
        )
        sampled_idx, derivatives = self.draw.sample(subset, margins[rows])
        return Sample(rows[sampled_idx], derivatives)

    def histograms(
        self,
        block: BinnedBlock,
        sample: Sample,
        leaf_idx: np.ndarray,
        target_leaves: np.ndarray,
    ) -> np.ndarray:
        """Build the histograms for `target_leaves`, given each sampled row's leaf index."""
        slots = np.full(len(self.nodes), -1)
        slots[target_leaves] = np.arange(len(target_leaves))
        return self.draw.histograms(
            block, sample, slots.take(leaf_idx), self.nodes["no"][target_leaves]
        )

    def split(self, frontier: Frontier, histograms: np.ndarray) -> None:
        """Split the leaves in `frontier` that have sufficient gain, given the histograms of its `counted` leaves."""
        leaves = frontier.counted
        if frontier.parents is not None:
            leaves = np.append(leaves, frontier.siblings)
            histograms = np.hstack([histograms, frontier.parents - histograms])
        self.nodes["sums"][leaves] = histograms[:, :, 0].sum(axis=2).T
        split_slots, cells, gains, left_sums = self.rule.best_splits(histograms)
        parents, (feature_idx, split_bins) = self.nodes[leaves[split_slots]], np.divmod(
            cells, self.draw.bins
        )
        parents["feature"] = self.draw.features_of(parents["no"])[
            np.arange(len(parents)), feature_idx
        ]
        parents["cut"], parents["gain"], parents["left"] = (
            split_bins,
            gains,
            len(self.nodes) + 2 * np.arange(len(parents)),
        )
        children = _create_leaf_nodes(
            (2 * parents["no"][:, None] + [0, 1]).ravel(), len(self.nodes)
        )
        children["sums"][::2], children["sums"][1::2] = (
            left_sums.T,
            parents["sums"] - left_sums.T,
        )
        self.nodes[leaves[split_slots]] = parents
        self.nodes = np.append(self.nodes, children)
        self._queue_children(children.reshape(-1, 2), histograms, split_slots)

    def _queue_children(
        self,
        sibling_pairs: np.ndarray,
        histograms: np.ndarray,
        parent_slots: np.ndarray,
    ) -> None:
        node_idx = sibling_pairs["left"]
        sums = np.moveaxis(sibling_pairs["sums"], 2, 0)
        can_split = self.rule.holds(sums, leaves=2) & (
            sibling_pairs["no"] < 1 << self.rule.depth
        )
        is_small = sums[2].max(axis=1, keepdims=True) <= self.small_rows
        if self.in_step:
            is_worth_shuffling = (
                sibling_pairs["no"] << LEVELS_PER_SHUFFLE < 1 << self.rule.depth
            )
            is_small &= (is_small & is_worth_shuffling)[can_split].all()
        self.small += node_idx[can_split & is_small].tolist()
        if not self.draw.shares_features:
            self.fronts += map(
                Frontier, self._portions(node_idx[can_split & ~is_small])
            )
            return
        for pair_idx in self._portions(
            np.flatnonzero((can_split & ~is_small).any(axis=1))
        ):
            smaller = sums[2, pair_idx].argmin(axis=1)
            parent_hists = histograms.take(parent_slots[pair_idx], axis=1)
            self.fronts.append(
                Frontier(
                    node_idx[pair_idx, smaller],
                    node_idx[pair_idx, 1 - smaller],
                    parent_hists,
                )
            )

    def _portions(self, items: np.ndarray) -> list[np.ndarray]:
        chunk_size = max(MAX_FRONT_SUMS // self.sums_per_node, 1)
        return [
            items[start : start + chunk_size]
            for start in range(0, len(items), chunk_size)
        ]

    def finish(
        self, leaves: Sequence[int], block: BinnedBlock, margins: np.ndarray
    ) -> np.ndarray:
        """Grow full subtrees under `leaves` and return their nodes. `block` must contain all rows of those leaves."""
        initial_node_count = len(self.nodes)
        leaf_idx = self.routes.leaves(block.bins)
        sample = self.sample(block, margins, leaf_idx, leaves)
        leaf_idx, self.fronts = leaf_idx[sample.rows], list(
            map(Frontier, self._portions(np.array(leaves)))
        )
        while self.fronts:
            frontier = self.fronts.pop()
            self.split(
                frontier, self.histograms(block, sample, leaf_idx, frontier.counted)
            )
            leaf_idx = self.routes.step(block.bins, sample.rows, leaf_idx)
        return np.append(self.nodes[leaves], self.nodes[initial_node_count:])

    def tree(self, subtrees: Sequence[np.ndarray], edges: np.ndarray) -> Tree:
        """Assemble the final tree, replacing small leaves with `subtrees`. `edges` holds each feature's bin edges."""
        nodes = np.concatenate([*subtrees, self.nodes])
        nodes = nodes[np.unique(nodes["no"], return_index=True)[1]]
        numbers, features, split_bins, gains = (
            nodes[name].copy() for name in ("no", "feature", "cut", "gain")
        )
        left = np.where(
            gains > 0, numbers.searchsorted(2 * numbers), np.arange(len(nodes))
        ).astype(np.int32)
        thresholds = np.where(
            gains > 0, edges[features, split_bins * (gains > 0)], np.inf
        )
        gradients, covers, counts = sums = nodes["sums"].T.copy()
        values = self.rule.value(sums)
        return Tree(
            numbers,
            features,
            split_bins,
            thresholds,
            left,
            values,
            gains,
            gradients,
            covers,
            counts.astype(np.int64),
        )
