"""Per-cell steps of the nearest-neighbor join. Input tables have `key` and `vector` columns."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.kernels.arrays import coalesce_batches, groups, to_list_array, to_matrix
from riskloom.kernels.space import KDTree, DistanceMetric

BLOCK_POINTS = 256
BLOCK_QUERIES = 8_192
MAX_PENDING_HITS = 2**18
# Bounds the probes a task emits or processes at a time, regardless of search radius.
MAX_BUFFERED_PROBES = 2**16
# Bounds the (query, cell) pairs tested for overlap at a time.
MAX_ADDRESSES = 2**20
RADIUS_MARGIN = 1 + 1e-9


class Probes(NamedTuple):
    """Query vectors and their search radii for one cell."""

    vectors: np.ndarray
    radii: np.ndarray


class NeighborPairs(NamedTuple):
    """(query index, point index) pairs and their distances."""

    query: np.ndarray
    point: np.ndarray
    distance: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[NeighborPairs]) -> NeighborPairs:
        empty = cls(np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))
        return cls(*map(np.concatenate, zip(empty, *parts, strict=True)))

    def nearest(self, k: int) -> NeighborPairs:
        """Keep the k nearest points per query, breaking ties by lowest point index."""
        order = np.lexsort((self.point, self.distance, self.query))
        ranks = np.arange(len(order)) - np.searchsorted(
            self.query[order], self.query[order]
        )
        return NeighborPairs(*(column[order[ranks < k]] for column in self))

    def between(self, queries: pa.Table, points: pa.Table) -> pa.Table:
        """Resolve row indices to keys and return a (key, neighbor, distance) table."""
        keys = {
            "key": queries["key"].take(self.query),
            "neighbor": points["key"].take(self.point),
        }
        return pa.table(keys | {"distance": self.distance})


def _kth_smallest(values: np.ndarray, k: int) -> np.ndarray:
    return (
        np.partition(values, k - 1, axis=1)[:, k - 1]
        if values.shape[1] >= k
        else np.full(len(values), np.inf)
    )


class BlockIndex:
    """A k-d tree index that partitions `points` into small blocks. Built lazily and reused across queries."""

    def __init__(self, points: np.ndarray, metric: DistanceMetric):
        self.points, self._metric = points, metric

    @cached_property
    def tree(self) -> KDTree:
        return KDTree.fit(self.points, self._metric, BLOCK_POINTS)

    @cached_property
    def positions(self) -> dict[int, np.ndarray]:
        """The indices of the points in each leaf."""
        return groups(self.tree.home(self.points))

    @cached_property
    def corners(self) -> dict[int, np.ndarray]:
        """The min and max corners of the bounding box of each leaf's points."""
        blocks = (
            (leaf, self.points.take(block, axis=0))
            for leaf, block in self.positions.items()
        )
        return {
            leaf: np.array([block.min(axis=0), block.max(axis=0)])
            for leaf, block in blocks
        }


def _split_by_cell_and_role(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches wherever `cell` or `is_guest` changes."""
    for batch in filter(len, batches):
        group_keys = 2 * batch["cell"].to_numpy() + batch["is_guest"].to_numpy(
            zero_copy_only=False
        )
        yield from (
            batch.slice(rows[0], len(rows)) for rows in groups(group_keys).values()
        )


@dataclass(frozen=True)
class CellSearch:
    """Finds each query's `k` nearest neighbors, including the query itself. Radii are squared distances.

    If `rotation` is set, `cells` partitions the space along the rotated axes.
    """

    cells: KDTree
    metric: DistanceMetric
    k: int
    rotation: np.ndarray | None = None

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's home cell, i.e. the cell that contains it."""
        return self.cells.home(self.metric.rotated(vectors, self.rotation))

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append a `cell` column with each row's home cell."""
        for batch in filter(len, batches):
            yield batch.append_column(
                "cell", pa.array(self.home(to_matrix(batch["vector"])))
            )

    def divide(self, sample: pa.Table, max_leaf_size: int) -> pa.Table:
        """Return the k-d tree splits that partition one cell's sample into leaves of at most `max_leaf_size` rows."""
        points = self.metric.rotated(
            to_matrix(sample.sort_by("key")["vector"]), self.rotation
        )
        tree = KDTree.fit(points, self.metric, max_leaf_size)
        return pa.table(
            {
                "cell": sample["cell"][:1],
                "axis": [tree.axis],
                "cut": [tree.cut],
                "left": [tree.left],
            }
        )

    def route(self, members: pa.Table) -> pa.Table:
        """Collect all probes from `dispatch` into one table."""
        return pa.Table.from_batches(self.dispatch(members.to_batches()))

    def dispatch(
        self, cell_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute each query's search radius from its local neighbors and emit a probe for every cell in range.

        The home-cell probe already lists those neighbors in `found`, as indices into the members sorted by key.
        Non-query members get a home-cell probe with an empty list, so the home-cell probes cover the whole cell.
        """
        members, index = self._settled(pa.Table.from_batches(cell_batches))
        points = index.points
        home_cell = members["cell"][0].as_py()
        member_columns = {
            name: members[name].combine_chunks() for name in ("key", "vector")
        }
        is_query = members["is_query"].to_numpy()
        block_order = np.concatenate(list(index.positions.values()))
        initial_radii = self._block_radii(index, is_query)
        block_order = block_order[is_query[block_order]]

        def build_probes(
            rows: np.ndarray, found: pa.Array, radii: np.ndarray, cells: np.ndarray
        ) -> pa.RecordBatch:
            columns = {
                name: column.take(rows) for name, column in member_columns.items()
            }
            return pa.record_batch(
                columns | {"found": found, "radius": radii, "cell": cells}
            )

        non_queries = np.flatnonzero(~is_query)
        empty_lists = to_list_array(np.empty((len(non_queries), 0), np.int64))
        yield build_probes(
            non_queries,
            empty_lists,
            np.zeros(len(non_queries)),
            np.full(len(non_queries), home_cell),
        )
        for queries in np.array_split(
            block_order, len(block_order) // BLOCK_QUERIES + 1
        ):
            vectors, radii = points[queries], initial_radii[queries]
            pairs = self._nearest(Probes(vectors, radii), points, index)
            if len(points) >= self.k:
                radii = np.zeros(len(queries))
                np.maximum.at(
                    radii, pairs.query, np.square(pairs.distance) * RADIUS_MARGIN
                )
            found = pa.ListArray.from_arrays(
                pairs.query.searchsorted(np.arange(len(queries) + 1)), pairs.point
            )
            for rows, cells in self._addresses(Probes(vectors, radii)):
                yield build_probes(
                    queries[rows],
                    found.take(pa.array(rows, mask=cells != home_cell)),
                    radii[rows],
                    cells,
                )

    def _addresses(self, probes: Probes) -> Iterator[np.ndarray]:
        """Yield bounded two-row arrays that pair query indices (row 0) with the cells in their radius (row 1)."""
        rotated = self.metric.rotated(probes.vectors, self.rotation)
        num_cells = len(self.cells.left) // 2 + 1
        for chunk in np.array_split(
            np.arange(len(rotated)), len(rotated) * num_cells // MAX_ADDRESSES + 1
        ):
            rows, cells = self.cells.within(
                rotated[chunk], self.metric, probes.radii[chunk]
            )
            yield from np.array_split(
                np.array([chunk[rows], cells]),
                len(rows) // MAX_BUFFERED_PROBES + 1,
                axis=1,
            )

    def serve(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find neighbors for probes sorted by `cell` and `is_guest`.

        Home-cell probes are the cell's members. They stay in memory while probes from other cells are streamed.
        """
        for _, cell_batches in groupby(
            _split_by_cell_and_role(batches), lambda batch: batch["cell"][0].as_py()
        ):
            members = index = None
            for is_guest, probe_batches in groupby(
                cell_batches, lambda batch: batch["is_guest"][0].as_py()
            ):
                if not is_guest:
                    members, index = self._settled(pa.Table.from_batches(probe_batches))
                    probe_batches = members.to_batches()
                for probes in coalesce_batches(
                    probe_batches if index else (), MAX_BUFFERED_PROBES
                ):
                    yield from self._answer(probes, members, index).to_batches()

    def answer(self, probes: pa.Table, members: pa.Table) -> pa.Table:
        """Return each probe's nearest cell members within its search radius."""
        if len(probes) and len(members):
            return self._answer(probes, *self._settled(members))
        return NeighborPairs.joined([]).between(probes, members)

    def _settled(self, members: pa.Table) -> tuple[pa.Table, BlockIndex]:
        members = members.sort_by("key")
        return members, BlockIndex(to_matrix(members["vector"]), self.metric)

    def _answer(
        self, probes: pa.Table, members: pa.Table, index: BlockIndex
    ) -> pa.Table:
        vectors = to_matrix(probes["vector"])
        points = index.points
        found = probes["found"].combine_chunks()
        query_idx = found.value_parent_indices().to_numpy()
        point_idx = found.flatten().to_numpy()
        local_pairs = NeighborPairs(
            query_idx, point_idx, self._distances(vectors, query_idx, points, point_idx)
        )
        remote_idx = np.flatnonzero(found.is_null())
        remote_pairs = self._nearest(
            Probes(vectors[remote_idx], probes["radius"].to_numpy()[remote_idx]),
            points,
            index,
        )
        return NeighborPairs.joined(
            [local_pairs, remote_pairs._replace(query=remote_idx[remote_pairs.query])]
        ).between(probes, members)

    def answer_at_home(self, members: pa.Table) -> pa.Table:
        """Return each member's nearest neighbors within its own cell."""
        members = members.sort_by("key")
        points = to_matrix(members["vector"])
        return self._among(points, points).between(members, members)

    def scan(
        self, queries: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Scan a whole partition for the vectors nearest to each of a few `queries`, identified by index."""
        best = NeighborPairs.joined([])
        vectors = queries[:0]
        for batch in filter(len, batches):
            points = to_matrix(batch["vector"])
            pairs = self._among(queries, points)
            best = NeighborPairs.joined(
                [best, pairs._replace(point=pairs.point + len(vectors))]
            ).nearest(self.k)
            best, vectors = (
                best._replace(point=np.arange(len(best.point))),
                np.vstack([vectors, points])[best.point],
            )
        if len(vectors):
            yield pa.record_batch(
                {
                    "query": best.query,
                    "distance": best.distance,
                    "vector": to_list_array(vectors),
                }
            )

    def introduce(self, members: pa.Table) -> pa.Table:
        """Generate candidate pairs from members that share a neighborhood in `circles`.

        A pair is kept if the candidate is within the query's `reach` and not already in its `known` list.
        """
        points = to_matrix(members["vector"])
        radii = np.square(members["reach"].to_numpy())
        pair_ids = []
        memberships = members["circles"].combine_chunks()
        member_idx = memberships.value_parent_indices().to_numpy()
        for entries in groups(memberships.flatten().to_numpy()).values():
            neighborhood = member_idx[entries]
            sq_distances, error = self.metric.estimate(
                points[neighborhood], points[neighborhood]
            )
            row, column = np.nonzero(
                sq_distances <= (radii[neighborhood] + error)[:, None]
            )
            pair_ids.append(neighborhood[row] * len(points) + neighborhood[column])
        (query_idx, point_idx), tags = (
            np.divmod(np.unique(np.concatenate(pair_ids)), len(points)),
            members["tag"].to_numpy(),
        )
        for known_tags in to_matrix(members["known"]).T:
            is_new = known_tags[query_idx] != tags[point_idx]
            query_idx = query_idx[is_new]
            point_idx = point_idx[is_new]
        return NeighborPairs(
            query_idx, point_idx, self._distances(points, query_idx, points, point_idx)
        ).between(members, members)

    def _distances(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        points: np.ndarray,
        point_idx: np.ndarray,
    ) -> np.ndarray:
        chunks = (
            slice(start, start + BLOCK_QUERIES)
            for start in range(0, len(query_idx) + 1, BLOCK_QUERIES)
        )
        pairs = (
            (
                queries.take(query_idx[chunk], axis=0),
                points.take(point_idx[chunk], axis=0),
            )
            for chunk in chunks
        )
        return np.concatenate([self.metric.between(*pair) for pair in pairs])

    def _among(self, queries: np.ndarray, points: np.ndarray) -> NeighborPairs:
        """Run a brute-force search over all `points`, one block of queries at a time."""
        results = []
        for rows in np.array_split(
            np.arange(len(queries)), len(queries) // BLOCK_POINTS + 1
        ):
            sq_distances, error = self.metric.estimate(queries[rows], points)
            row, point_idx = np.nonzero(
                sq_distances
                <= (_kth_smallest(sq_distances, self.k) + 2 * error)[:, None]
            )
            results.append(
                NeighborPairs(
                    rows[row],
                    point_idx,
                    self._distances(queries, rows[row], points, point_idx),
                ).nearest(self.k)
            )
        return NeighborPairs.joined(results)

    def _block_radii(self, index: BlockIndex, is_query: np.ndarray) -> np.ndarray:
        """Return an initial radius covering k points for each query, using the k-th nearest point in its block."""
        points = index.points
        radii = np.full(len(is_query), np.inf)
        for block in index.positions.values():
            candidates = points[block] if len(block) >= self.k else points
            queries = block[is_query[block]]
            for rows in filter(
                len, np.array_split(queries, len(queries) // BLOCK_POINTS + 1)
            ):
                sq_distances, error = self.metric.estimate(points[rows], candidates)
                radii[rows] = (
                    _kth_smallest(sq_distances, self.k) + error
                ) * RADIUS_MARGIN
        return radii

    def _nearest(
        self, probes: Probes, points: np.ndarray, index: BlockIndex | None = None
    ) -> NeighborPairs:
        """Search only the blocks within each query's radius, in bounded chunks. Results are sorted by query."""
        if not len(probes.radii):
            return NeighborPairs.joined([])
        index, results = index or BlockIndex(points, self.metric), []

        def filter_by_bounding_box(
            probe_idx: np.ndarray, leaf: int
        ) -> tuple[np.ndarray, np.ndarray]:
            box_distances = self.metric.to_box(
                probes.vectors.take(probe_idx, axis=0), index.corners[leaf]
            )
            return (
                probe_idx[box_distances <= probes.radii[probe_idx]],
                index.positions[leaf],
            )

        block_order = np.argsort(index.tree.home(probes.vectors))
        for chunk in np.array_split(
            block_order, math.ceil(len(block_order) / BLOCK_QUERIES)
        ):
            rows, leaves = index.tree.within(
                probes.vectors[chunk], self.metric, probes.radii[chunk]
            )
            candidates = (
                filter_by_bounding_box(chunk[rows[idx]], leaf)
                for leaf, idx in groups(leaves).items()
            )
            results.append(
                self.closest(
                    probes, points, (pair for pair in candidates if len(pair[0]))
                )
            )
        pairs = NeighborPairs.joined(results)
        order = np.argsort(pairs.query, kind="stable")
        return NeighborPairs(*(column[order] for column in pairs))

    def closest(
        self,
        probes: Probes,
        points: np.ndarray,
        *passes: Iterable[tuple[np.ndarray, np.ndarray]],
    ) -> NeighborPairs:
        """Find each probe's nearest points over search `passes`, each yielding (probe indices, point indices) blocks.

        After each pass, and whenever the buffer exceeds `MAX_PENDING_HITS`, candidates are pruned to the top k per
        query and the search radii are tightened to match.
        """
        probes, best = probes._replace(radii=probes.radii.copy()), NeighborPairs.joined(
            []
        )

        def prune_candidates(parts: list[NeighborPairs]) -> NeighborPairs:
            top_k = NeighborPairs.joined(parts).nearest(self.k)
            kth_idx = np.flatnonzero(
                np.arange(len(top_k.query)) - top_k.query.searchsorted(top_k.query)
                == self.k - 1
            )
            np.minimum.at(
                probes.radii,
                top_k.query[kth_idx],
                np.square(top_k.distance[kth_idx]) * RADIUS_MARGIN,
            )
            return top_k

        for search_pass in passes:
            buffer, num_pairs = [best], 0
            for probe_idx, block in search_pass:
                buffer.append(self._compare(probes, points, probe_idx, block))
                if (num_pairs := num_pairs + len(buffer[-1].query)) > MAX_PENDING_HITS:
                    buffer, num_pairs = [prune_candidates(buffer)], 0
            best = prune_candidates(buffer)
        return best

    def _compare(
        self,
        probes: Probes,
        points: np.ndarray,
        probe_idx: np.ndarray,
        block: np.ndarray,
    ) -> NeighborPairs:
        """Pair each selected probe with the points in `block` that could be among its k nearest neighbors."""
        sq_distances, error = self.metric.estimate(
            probes.vectors.take(probe_idx, axis=0), points.take(block, axis=0)
        )
        limits = probes.radii[probe_idx] + error
        is_candidate = sq_distances <= limits[:, None]
        if np.count_nonzero(is_candidate) > 2 * self.k * len(probe_idx):
            is_candidate = (
                sq_distances
                <= np.minimum(limits, _kth_smallest(sq_distances, self.k) + 2 * error)[
                    :, None
                ]
            )
        row, column = np.divmod(np.flatnonzero(is_candidate), len(block))
        query_idx = probe_idx[row]
        point_idx = block[column]
        return NeighborPairs(
            query_idx,
            point_idx,
            self._distances(probes.vectors, query_idx, points, point_idx),
        )
