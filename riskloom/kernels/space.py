"""A distance metric for loan feature vectors, and a k-d tree that partitions them into cells."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

LEAF = -1
ROUNDING_TOLERANCE = 1e-12
WIDTH_SAMPLE_SIZE = 128


@dataclass(frozen=True)
class DistanceMetric:
    """Euclidean distance with each numeric feature divided by its scale.

    Vector elements after the numeric features are categorical; each one that differs adds `mismatch` to
    the squared distance.
    """

    scales: tuple[float, ...]
    mismatch: float = 0.0

    def along(self, deltas: np.ndarray, axes: np.ndarray | None = None) -> np.ndarray:
        """Return each delta's contribution to the squared distance. `axes` defaults to all axes in order."""
        if axes is None and deltas.shape[-1] == len(self.scales):
            return np.square(deltas / self.scales)
        axes = np.arange(deltas.shape[-1]) if axes is None else axes
        scaled = np.square(deltas / np.take(self.scales, axes, mode="clip"))
        is_numeric = axes < len(self.scales)
        return (
            scaled
            if is_numeric.all()
            else np.where(is_numeric, scaled, self.mismatch * (deltas != 0))
        )

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return row-wise distances. Subtracting before scaling keeps equal differences exactly equal."""
        terms = self.along(left - right)
        num_numeric = len(self.scales)
        return np.sqrt(
            terms[:, :num_numeric].sum(axis=1) + terms[:, num_numeric:].sum(axis=1)
        )

    def estimate(
        self, queries: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise squared distances of two small blocks by matrix product, and per-row rounding error bounds."""
        num_numeric = len(self.scales)
        left, right = (
            (block[:, :num_numeric] - points[0, :num_numeric]) / self.scales
            for block in (queries, points)
        )
        left_norms = np.square(left).sum(axis=1)
        right_norms = np.square(right).sum(axis=1)
        # A categorical feature that is constant across the points adds the same penalty to all of a query's distances.
        is_constant = (points[:, num_numeric:] == points[0, num_numeric:]).all(axis=0)
        penalties = self.mismatch * (
            is_constant
            & (queries[:, num_numeric : points.shape[1]] != points[0, num_numeric:])
        ).sum(axis=1)
        left = np.column_stack([left, left_norms + penalties, np.ones(len(left))])
        sq_distances = left @ np.vstack(
            [-2 * right.T, np.ones(len(right)), right_norms]
        )
        for column in num_numeric + np.flatnonzero(~is_constant):
            sq_distances += self.mismatch * (
                queries[:, column, None] != points[:, column]
            )
        return sq_distances, ROUNDING_TOLERANCE * (
            left_norms + right_norms.max() + self.mismatch
        )

    def rotated(self, points: np.ndarray, rotation: np.ndarray | None) -> np.ndarray:
        """Apply `rotation`, if given, to the numeric features. Distances are preserved."""
        if rotation is None:
            return points
        num_numeric = len(self.scales)
        return np.hstack(
            [
                points[:, :num_numeric] / self.scales @ rotation * self.scales,
                points[:, num_numeric:],
            ]
        )

    def random_rotation(self, sample: np.ndarray, seed: int) -> np.ndarray:
        """Return a random rotation whose leading axes are biased toward the high-variance directions of `sample`.

        Splits along those axes separate few neighbor pairs.
        """
        scaled = sample[:, : len(self.scales)] / self.scales
        centered = scaled - scaled.mean(axis=0)
        scatter_matrix = centered.T @ centered
        return np.linalg.qr(
            scatter_matrix
            @ np.random.default_rng(seed).standard_normal(scatter_matrix.shape)
        ).Q

    def to_box(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return squared distances to the bounding box of `points`, a lower bound for every point in it."""
        return self.along(
            queries - queries.clip(points.min(axis=0), points.max(axis=0))
        ).sum(axis=1)


def _find_median_split(
    points: np.ndarray, metric: DistanceMetric
) -> tuple[int, float] | None:
    """Return the axis with the largest spread, and a threshold between two values near its median.

    The spread of a numeric feature excludes its top and bottom deciles. Categorical features are not trimmed,
    because rows of a rare category would need a large search radius if they shared a cell with other categories.
    """
    sorted_sample = np.sort(points[:: len(points) // WIDTH_SAMPLE_SIZE + 1], axis=0)
    trim_count = len(sorted_sample) // 10
    num_numeric = len(metric.scales)
    trimmed_ranges = sorted_sample[-1 - trim_count] - sorted_sample[trim_count]
    spreads = metric.along(
        np.append(trimmed_ranges[:num_numeric], np.ptp(points[:, num_numeric:], axis=0))
    )
    spreads = spreads if spreads.any() else metric.along(np.ptp(points, axis=0))
    if not spreads.any():
        return None
    axis = int(np.argmax(spreads))
    values = points[:, axis]
    median = np.partition(values, len(values) // 2)[len(values) // 2]
    below = values[values < median]
    above = values[values > median]
    low, high = (
        (below.max(), median) if len(below) >= len(above) else (median, above.min())
    )
    return axis, float(min(low / 2 + high / 2, np.nextafter(high, low)))


class KDTree:
    """An array-backed k-d tree (Bentley 1975). Values <= `cut` go to node `left`, the rest to `left + 1`."""

    def __init__(
        self,
        axis: Iterable[int] = (0,),
        cut: Iterable[float] = (0.0,),
        left: Iterable[int] = (LEAF,),
    ):
        self.axis = np.array(axis)
        self.cut = np.array(cut)
        self.left = np.array(left)
        self.low, self.high = self._extents()

    @classmethod
    def fit(
        cls, points: np.ndarray, metric: DistanceMetric, leaf_size: float
    ) -> KDTree:
        nodes, stack = [(0, 0.0, LEAF)], [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) > leaf_size and (
                split := _find_median_split(node_points, metric)
            ):
                is_left = node_points[:, split[0]] <= split[1]
                nodes[node] = (*split, len(nodes))
                stack += [
                    (len(nodes), node_points[is_left]),
                    (len(nodes) + 1, node_points[~is_left]),
                ]
                nodes += 2 * [(0, 0.0, LEAF)]
        return cls(*zip(*nodes, strict=True))

    def refined(self, subtrees: Iterable[tuple[int, KDTree]]) -> KDTree:
        """Return a copy of this tree with the given leaves replaced by subtrees."""
        nodes = list(zip(self.axis, self.cut, self.left, strict=True))
        for leaf, subtree in subtrees:
            reindexed_left = np.where(
                subtree.left == LEAF, LEAF, subtree.left + len(nodes) - 1
            )
            nodes[leaf], *descendants = zip(
                subtree.axis, subtree.cut, reindexed_left, strict=True
            )
            nodes += descendants
        return KDTree(*zip(*nodes, strict=True))

    def _extents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's lower and upper bounds on its split axis, as set by its ancestors' splits."""
        internal_nodes = np.flatnonzero(self.left != LEAF)
        parents = np.zeros(len(self.left), dtype=int)
        parents[self.left[internal_nodes]] = parents[self.left[internal_nodes] + 1] = (
            internal_nodes
        )
        low = np.full(len(parents), -np.inf)
        high = np.full(len(parents), np.inf)
        node = np.arange(len(parents))
        while node.any():
            parent = parents[node]
            is_same_axis = (node > 0) & (self.axis[parent] == self.axis)
            is_left = self.left[parent] == node
            high = np.where(
                is_same_axis & is_left, np.minimum(high, self.cut[parent]), high
            )
            low = np.where(
                is_same_axis & ~is_left, np.maximum(low, self.cut[parent]), low
            )
            node = parent
        return low, high

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        nodes = np.zeros(len(points), dtype=np.int64)
        while len(rows := np.flatnonzero(self.left[nodes] != LEAF)):
            current = nodes[rows]
            nodes[rows] = self.left[current] + (
                points[rows, self.axis[current]] > self.cut[current]
            )
        return nodes

    def within(
        self, points: np.ndarray, metric: DistanceMetric, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (point, leaf) index pairs whose squared distance is at most the point's squared radius."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        distances = np.zeros(len(points))
        matches = [(rows[:0], nodes[:0])]
        while len(rows):
            is_leaf = self.left[nodes] == LEAF
            matches.append((rows[is_leaf], nodes[is_leaf]))
            rows = rows[~is_leaf]
            nodes = nodes[~is_leaf]
            distances = distances[~is_leaf]
            axes = self.axis[nodes]
            thresholds = self.cut[nodes]
            x = points[rows, axes]
            previous_terms = metric.along(
                x - x.clip(self.low[nodes], self.high[nodes]), axes
            )
            far_distances = (
                distances + metric.along(x - thresholds, axes) - previous_terms
            )
            crosses_split = far_distances <= sq_radii[rows]
            near_child = self.left[nodes] + (x > thresholds)
            far_child = self.left[nodes] + (x <= thresholds)
            rows = np.append(rows, rows[crosses_split])
            nodes = np.append(near_child, far_child[crosses_split])
            distances = np.append(distances, far_distances[crosses_split])
        rows, leaves = map(np.concatenate, zip(*matches, strict=True))
        return rows, leaves
