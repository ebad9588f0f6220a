"""Array-backed regression trees, and the per-block gradient histograms used to find their splits."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple

import numpy as np

# 2^64 divided by the golden ratio, the usual odd multiplier for mixing bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Poisson(1) CDF: the probability that a row appears at most 0, 1, 2, ... times in a large bootstrap sample.
BOOTSTRAP_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)])

# Features share a joint histogram as long as it fits in the CPU cache and has enough rows per cell.
MAX_JOINT_CELLS = 1 << 14
ROWS_PER_JOINT_CELL = 4


class NodeSplits(NamedTuple):
    """Split rules per node: rows go to node `left`, or to `left + 1` if their `feature` exceeds `limit`.

    A leaf points to itself.
    """

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray

    def step(
        self, columns: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the next node for `rows` at their current `nodes`, given one array of values or bins per feature."""
        values = columns.take(
            self.feature.take(nodes) * np.intp(columns.shape[1]) + rows
        )
        return self.left.take(nodes) + (values > self.limit.take(nodes))

    def leaves(
        self, columns: np.ndarray, nodes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each row's leaf index, traversing from `nodes` or, by default, from the root."""
        flat_values = columns.ravel()
        rows = np.arange(columns.shape[1])
        feature_offsets = self.feature * np.intp(len(rows))
        left = self.left.astype(np.intp)
        nodes = (
            left[0] + (columns[self.feature[0]] > self.limit[0])
            if nodes is None
            else nodes.astype(np.intp)
        )
        while not np.array_equal(nodes, left_children := left.take(nodes)):
            nodes = left_children + (
                flat_values.take(feature_offsets.take(nodes) + rows)
                > self.limit.take(nodes)
            )
        return nodes.astype(np.int32)


class Tree(NamedTuple):
    """A tree with one entry per node, ordered by `node_no`: the root is 1, and the children of n are 2n and 2n + 1.

    `feature`, `threshold` and `left` form its `NodeSplits`, and `cut` is the threshold's bin index. `row_count` is
    the number of sampled rows in the node, and `gradient` and `cover` are the sums of their loss gradients and
    Hessians. A split has a positive `gain`, and a leaf predicts its `value`.
    """

    node_no: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    gradient: np.ndarray
    cover: np.ndarray
    row_count: np.ndarray

    def routes(self, binned: bool) -> NodeSplits:
        return NodeSplits(
            self.feature, self.cut if binned else self.threshold, self.left
        )


def summed_predictions(
    trees: Sequence[tuple[NodeSplits, np.ndarray]], vectors: np.ndarray
) -> np.ndarray:
    """Sum each row's leaf values across all trees."""
    columns = np.ascontiguousarray(vectors.T)
    return sum(
        (values.take(splits.leaves(columns)) for splits, values in trees),
        np.zeros(len(vectors)),
    )


class BinnedBlock(NamedTuple):
    """A block of rows for one `fit`, with one array of `bins` per feature. Validation rows have zero weight."""

    fit: int
    ids: np.ndarray
    bins: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


class Sample(NamedTuple):
    """The `rows` of a block sampled for one tree, and the `derivatives` of their weighted loss.

    The gradient is stored as the real part and the Hessian as the imaginary part, so both are summed in one pass.
    """

    rows: np.ndarray
    derivatives: np.ndarray

    def take(self, indices: np.ndarray) -> Sample:
        return Sample(*(values.take(indices) for values in self))

    def totals(
        self, flat_indices: np.ndarray, num_nodes: int, num_bins: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return derivative sums and row counts indexed by [node, bin], given each row's flattened index."""
        sums = np.zeros(num_nodes * num_bins, complex)
        np.add.at(sums, flat_indices, self.derivatives)
        return sums.reshape(num_nodes, num_bins), np.bincount(
            flat_indices, minlength=len(sums)
        ).reshape(num_nodes, num_bins)


def _hash_to_uniform(keys: np.ndarray) -> np.ndarray:
    mixed = keys * HASH_MULTIPLIER
    return ((mixed ^ mixed >> 32) * HASH_MULTIPLIER >> 11).view(np.int64) / 2**53


def out_of_bag_sums(
    trees: Sequence[tuple[NodeSplits, np.ndarray, np.uint64]],
    vectors: np.ndarray,
    ids: np.ndarray,
    is_holdout: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield each row's running sum and count of out-of-bag predictions after each tree.

    A tree's bootstrap sample is determined by its salt and the row `ids`. Holdout rows are out of bag for every tree.
    """
    columns = np.ascontiguousarray(vectors.T)
    sums = np.zeros((len(vectors), 2))
    for splits, values, salt in trees:
        is_out_of_bag = is_holdout | (
            _hash_to_uniform(ids ^ salt) <= BOOTSTRAP_POISSON_CDF[0]
        )
        yield (
            sums := sums
            + np.column_stack(
                [is_out_of_bag * values.take(splits.leaves(columns)), is_out_of_bag]
            )
        )


class TreeSampler(NamedTuple):
    """Row and feature sampling for one tree. Sampling hashes the `salt`, so it is consistent across tasks.

    The tree uses the fraction `row_share` of the rows, or a bootstrap sample if that is None, and each node considers
    `per_node` of the `features`. Derivatives are rounded to multiples of `quantum`, a power of two, which makes their
    sums exact. The tree is therefore independent of how the rows are partitioned. `used_bins` gives the number of
    `bins` used by each feature of the fit, and defaults to all of them.
    """

    salt: np.uint64
    logistic: bool
    row_share: float | None
    features: np.ndarray
    per_node: int
    bins: int
    quantum: float
    used_bins: np.ndarray | None = None

    def weights(self, block: BinnedBlock) -> np.ndarray:
        """Return each row's weight multiplied by the number of times it is sampled."""
        uniforms = _hash_to_uniform(block.ids ^ self.salt)
        sample_counts = (
            BOOTSTRAP_POISSON_CDF.searchsorted(uniforms)
            if self.row_share is None
            else uniforms < self.row_share
        )
        return block.weights * sample_counts

    def sample(self, block: BinnedBlock, margins: np.ndarray) -> Sample:
        """Sample rows and compute their loss derivatives at the `margins` predicted by the previous trees."""
        weights = self.weights(block)
        rows = np.flatnonzero(weights)
        predictions = margins[rows]
        weights = weights[rows]
        hessians = 1
        if self.logistic:
            predictions = 0.5 + 0.5 * np.tanh(predictions / 2)
            hessians = predictions * (1 - predictions)
        derivatives = np.column_stack(
            [weights * (predictions - block.labels[rows]), weights * hessians]
        )
        return Sample(
            rows,
            (np.rint(derivatives / self.quantum) * self.quantum).view(complex).ravel(),
        )

    @property
    def shares_features(self) -> bool:
        """Whether all nodes have the same candidate features."""
        return self.per_node == len(self.features)

    def features_of(self, node_numbers: np.ndarray) -> np.ndarray:
        """Return one row of candidate features per node, in ascending order."""
        if self.shares_features:
            return np.broadcast_to(self.features, (len(node_numbers), self.per_node))
        uniforms = _hash_to_uniform(
            ((node_numbers.astype(np.uint64) ^ self.salt) * HASH_MULTIPLIER)[:, None]
            ^ self.features.view(np.uint64)
        )
        return self.features[
            np.sort(uniforms.argpartition(self.per_node, axis=1)[:, : self.per_node])
        ]

    def histograms(
        self,
        block: BinnedBlock,
        sample: Sample,
        node_indices: np.ndarray,
        node_numbers: np.ndarray,
    ) -> np.ndarray:
        """Build gradient, Hessian and row count histograms, each indexed by [node, feature, bin].

        `node_indices` gives each sampled row's index into `node_numbers`, and is negative for rows in other nodes.
        """
        active_rows = np.flatnonzero(node_indices >= 0)
        num_nodes = len(node_numbers)
        sample = sample.take(active_rows)
        node_indices = node_indices.take(active_rows)
        aggregate = self._count_jointly if self.shares_features else self._count_singly
        histograms = np.zeros((3, num_nodes, self.per_node, self.bins))
        for feature_index, sums, counts in aggregate(
            block, sample, node_indices, node_numbers
        ):
            histograms[:, :, feature_index, : sums.shape[1]] = (
                sums.real,
                sums.imag,
                counts,
            )
        return histograms

    def _used_cells(self) -> np.ndarray | slice:
        if self.used_bins is None or not self.shares_features:
            return slice(None)
        return np.flatnonzero(
            np.arange(self.bins) < self.used_bins[self.features, None]
        )

    def trimmed(self, histograms: np.ndarray) -> np.ndarray:
        """Compact `histograms` for transfer by dropping unused bins."""
        return histograms.reshape(*histograms.shape[:2], -1)[..., self._used_cells()]

    def padded(self, trimmed: np.ndarray) -> np.ndarray:
        """Restore `trimmed` histograms to their full shape, filling unused bins with zeros."""
        histograms = np.zeros((*trimmed.shape[:2], self.per_node * self.bins))
        histograms[..., self._used_cells()] = trimmed
        return histograms.reshape(*trimmed.shape[:2], self.per_node, self.bins)

    def _count_singly(
        self,
        block: BinnedBlock,
        sample: Sample,
        node_indices: np.ndarray,
        node_numbers: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield each index into a node's candidate features, with its derivative sums and row counts by [node, bin]."""
        node_offsets = node_indices * self.bins
        for feature_index, node_features in enumerate(self.features_of(node_numbers).T):
            flat_indices = node_offsets + block.bins.take(
                (node_features * len(block.ids)).take(node_indices) + sample.rows
            )
            yield feature_index, *sample.totals(
                flat_indices, len(node_numbers), self.bins
            )

    def _count_jointly(
        self,
        block: BinnedBlock,
        sample: Sample,
        node_indices: np.ndarray,
        node_numbers: np.ndarray,
    ) -> Iterator[tuple]:
        """Like `_count_singly`, but marginalize joint histograms so that a row is added once per feature group."""
        num_nodes = len(node_numbers)
        for group in self._teams(
            min(MAX_JOINT_CELLS, len(node_indices) // ROWS_PER_JOINT_CELL) // num_nodes
        ):
            joint_bins = math.prod(group.values())
            flat_indices = node_indices.astype(
                np.min_scalar_type(num_nodes * joint_bins)
            )
            for feature_index, num_bins in group.items():
                flat_indices *= num_bins
                flat_indices += block.bins[self.features[feature_index]].take(
                    sample.rows
                )
            tables = sample.totals(flat_indices.astype(np.intp), num_nodes, joint_bins)
            *leading, last = group
            for feature_index in leading:
                tables = [
                    table.reshape(num_nodes, group[feature_index], -1)
                    for table in tables
                ]
                yield feature_index, *(table.sum(axis=2) for table in tables)
                tables = [table.sum(axis=1) for table in tables]
            yield last, *tables

    def _teams(self, max_joint_bins: int) -> list[dict[int, int]]:
        """Group features into {feature index: bin count} dicts with at most `max_joint_bins` joint bins each.

        A feature that cannot be combined within the limit gets its own group.
        """
        bin_counts = (
            np.full(self.per_node, self.bins)
            if self.used_bins is None
            else self.used_bins[self.features]
        )
        pending = deque(sorted(enumerate(bin_counts.tolist()), key=itemgetter(1)))
        groups = []
        while pending:
            (feature_index, num_bins), group = pending.pop(), {}
            while (
                pending
                and num_bins * math.prod(group.values()) * pending[0][1]
                <= max_joint_bins
            ):
                group.update([pending.popleft()])
            groups.append(group | {feature_index: num_bins})
        return groups
