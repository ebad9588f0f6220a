"""Per-task kernels for neighbor search in a two-level inverted file (IVF) index (Jégou, Douze and Schmid, 2011).

Each row is assigned to the region with the nearest centroid, then to the inverted list with the nearest centroid in
that region. Rows are shuffled by region and compared by list.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa

from riskloom.kernels.arrays import coalesce_batches, groups, to_list_array, to_matrix
from riskloom.kernels.cells import RADIUS_MARGIN, CellSearch, NeighborPairs, Probes
from riskloom.kernels.parcels import serialize_arrays, unpack
from riskloom.kernels.space import KDTree, DistanceMetric

LLOYD_STEPS = 8
BATCH_ROWS = 8_192
MAX_PAIRS = 2**20


def _squared_distances_to_centers(
    points: np.ndarray, centers: np.ndarray, metric: DistanceMetric
) -> np.ndarray:
    """Return squared distances over numeric features only, since categorical features have no mean."""
    return metric.estimate(points, centers)[0]


def nearest_center(
    points: np.ndarray, centers: np.ndarray, metric: DistanceMetric
) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    chunks = np.array_split(points, len(points) * len(centers) // MAX_PAIRS + 1)
    return np.concatenate(
        [
            _squared_distances_to_centers(chunk, centers, metric).argmin(axis=1)
            for chunk in chunks
        ]
    )


def fit_centers(
    sample: np.ndarray,
    metric: DistanceMetric,
    rows_per_center: int,
    min_cluster_size: int,
) -> np.ndarray:
    """Fit about one k-means centroid per `rows_per_center` sampled rows.

    Clusters smaller than `min_cluster_size` are dropped, but the largest cluster is always kept.
    """
    numeric = sample[:, : len(metric.scales)]
    centers = np.random.default_rng(0).permutation(numeric)[
        : len(numeric) // rows_per_center + 1
    ]
    for _ in range(LLOYD_STEPS):
        clusters = groups(nearest_center(numeric, centers, metric))
        centers = np.array([numeric[rows].mean(axis=0) for rows in clusters.values()])
    cluster_sizes = np.bincount(
        nearest_center(numeric, centers, metric), minlength=len(centers)
    )
    return centers[cluster_sizes >= min(min_cluster_size, cluster_sizes.max())]


def _unpack_payload(parcel: pa.StructScalar) -> pa.RecordBatch:
    columns, probes = unpack(parcel["content"].as_py())
    return pa.record_batch(
        {
            "key": parcel["keys"].values,
            "vector": to_list_array(columns.T),
            "probes": probes,
        }
    )


@dataclass(frozen=True)
class RegionSearch:
    """Finds each query's `k` nearest neighbors, including itself, in the inverted lists that it probes.

    A query searches every region whose squared distance is at most `reach` times that of its own region. In the n-th
    nearest region it probes the nearest ceil(`probes` / n) of the `lists`. `rooms` holds the number of shards per
    region, which is 1 unless the region is oversized. A region's rows are hash-partitioned across its shards, and
    queries are replicated to all of them.
    """

    metric: DistanceMetric
    k: int
    regions: np.ndarray
    lists: Sequence[np.ndarray] = ()
    rooms: Sequence[int] = ()
    reach: float = 1.0
    probes: int = 1

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append a `cell` column with each row's region id."""
        for batch in filter(len, batches):
            region_ids = nearest_center(
                to_matrix(batch["vector"]), self.regions, self.metric
            )
            yield batch.append_column("cell", pa.array(region_ids))

    def _remoteness(self, vectors: np.ndarray) -> np.ndarray:
        """Return the minimum `reach` for each vector to search each region (at most 1 for its own region)."""
        sq_distances = _squared_distances_to_centers(vectors, self.regions, self.metric)
        return sq_distances / np.maximum(
            sq_distances.min(axis=1, keepdims=True), np.finfo(np.float32).tiny
        )

    def demands(
        self, queries: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum `reach` and `probes` for each query to be compared with the point in the same row."""
        region_ids = nearest_center(points, self.regions, self.metric)
        distance_ratios = self._remoteness(queries)
        min_reach = distance_ratios[np.arange(len(region_ids)), region_ids]
        list_ranks = np.zeros(len(region_ids), int)
        for region, rows in groups(region_ids).items():
            sq_distances = _squared_distances_to_centers(
                queries[rows], self.lists[region], self.metric
            )
            target_sq_distances = sq_distances[
                np.arange(len(rows)),
                nearest_center(points[rows], self.lists[region], self.metric),
            ]
            list_ranks[rows] = (sq_distances < target_sq_distances[:, None]).sum(axis=1)
        region_ranks = (distance_ratios < min_reach[:, None]).sum(axis=1) + 1
        return np.maximum(min_reach, 1) * RADIUS_MARGIN, list_ranks * region_ranks + 1

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serialize rows into shuffle payloads for their own shard and for every other shard that they query.

        Input rows have the columns `key`, `vector`, `is_query` and `tag`, a hash that selects the shard.
        """
        for table in coalesce_batches(batches, BATCH_ROWS):
            vectors = to_matrix(table["vector"])
            keys = table["key"].combine_chunks()
            distance_ratios = self._remoteness(vectors)
            is_query = table["is_query"].to_numpy()
            region_ids = distance_ratios.argmin(axis=1)
            hashes = table["tag"].to_numpy()
            for region, num_shards in enumerate(self.rooms):
                rows = np.flatnonzero(
                    (region_ids == region)
                    | is_query & (distance_ratios[:, region] <= self.reach)
                )
                region_ranks = (
                    distance_ratios[rows] < distance_ratios[rows, region, None]
                ).sum(axis=1) + 1
                probes = -(-self.probes // region_ranks) * is_query[rows]
                for shard in range(num_shards):
                    for is_remote, indices in groups(
                        (region_ids[rows] != region)
                        | (hashes[rows] % num_shards != shard)
                    ).items():
                        if is_remote and not len(
                            indices := indices[probes[indices] > 0]
                        ):
                            continue
                        routing_columns = {
                            "room": [shard * len(self.regions) + region],
                            "is_guest": [is_remote],
                        }
                        key_list = pa.ListArray.from_arrays(
                            [0, len(indices)], keys.take(rows[indices])
                        )
                        content = serialize_arrays(
                            vectors[rows[indices]].T, probes[indices]
                        )
                        yield pa.record_batch(
                            routing_columns | {"keys": key_list, "content": [content]}
                        )

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run the neighbor search on payloads sorted by `room` and `is_guest`.

        A shard's own rows stay in memory while queries from other shards are streamed against them.
        """
        payloads = (payload for batch in batches for payload in batch.to_struct_array())
        for shard, shard_payloads in groupby(
            payloads, lambda parcel: parcel["room"].as_py()
        ):
            centers = self.lists[shard % len(self.regions)]
            lists = None
            for is_remote, payload_group in groupby(
                shard_payloads, lambda parcel: parcel["is_guest"].as_py()
            ):
                row_batches = map(_unpack_payload, payload_group)
                if not is_remote:
                    local_rows = (
                        pa.Table.from_batches(row_batches)
                        .sort_by("key")
                        .combine_chunks()
                    )
                    local_queries = local_rows.filter(
                        local_rows["probes"].to_numpy() > 0
                    )
                    points = to_matrix(local_rows["vector"])
                    row_batches = local_queries.to_batches()
                    lists = groups(nearest_center(points, centers, self.metric))
                for queries in coalesce_batches(
                    row_batches if lists else (), BATCH_ROWS
                ):
                    yield from self._probe(queries, points, centers, lists).between(
                        queries, local_rows
                    ).to_batches()

    def _probe(
        self,
        queries: pa.Table,
        points: np.ndarray,
        centers: np.ndarray,
        lists: dict[int, np.ndarray],
    ) -> NeighborPairs:
        """Search each query's nearest list first, then use the resulting radius to prune the remaining lists."""
        vectors = to_matrix(queries["vector"])
        probe_counts = queries["probes"].to_numpy()
        sq_distances = _squared_distances_to_centers(vectors, centers, self.metric)
        sorted_distances = np.sort(sq_distances, axis=1)
        cutoffs = np.where(
            probe_counts > 0,
            sorted_distances[
                np.arange(len(probe_counts)), probe_counts.clip(1, len(centers)) - 1
            ],
            -np.inf,
        )
        rows, list_ids = np.nonzero(sq_distances <= cutoffs[:, None])
        is_secondary = sq_distances[rows, list_ids] > sorted_distances[rows, 0]

        def iter_candidate_blocks(
            selected: np.ndarray,
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for list_id, indices in groups(list_ids[selected]).items():
                if (block := lists.get(list_id)) is not None:
                    for query_rows in np.array_split(
                        rows[selected[indices]],
                        len(indices) * len(block) // MAX_PAIRS + 1,
                    ):
                        yield query_rows, block

        search = CellSearch(KDTree(), self.metric, self.k)
        probes = Probes(vectors, np.full(len(vectors), np.inf))
        return search.closest(
            probes, points, *map(iter_candidate_blocks, groups(is_secondary).values())
        )
