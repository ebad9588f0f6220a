"""A k-nearest-neighbor self-join that avoids a cross join.

1. Duplicate vectors are capped at k + 1 rows each to prevent data skew.
2. A k-d tree, fitted on samples inside tasks, partitions the space into cells of bounded size by median splits.
3. Rows are shuffled by cell. Each query gets a search radius guaranteed to contain its neighbors,
   and is routed to every cell within that radius.
4. Each cell returns candidates for its queries, and a window keeps the top k per query.

In high dimensions the radius overlaps most cells, so the cost is quadratic in the row count. With `recall`
below 1, the space is instead partitioned under a fixed number of random rotations (views), and each row searches
only its own cell in each view. Recall is estimated by comparing a sample of queries with all rows. While it is
below the target, the neighbor lists are refined with NN-Descent (Dong, Charikar and Li, 2011). Every step
replicates a row a bounded number of times, regardless of table size.

That still means dozens of copies per round, which takes too much disk for large tables. These use a k-means
index fitted on bounded samples instead: see `RegionSearch`. The sampled queries calibrate how far to search for
the target recall, and each row is then compressed and shuffled to the few regions within that reach.
Large query sets run in sequential batches to limit the shuffle data on disk at any one time.
"""

from __future__ import annotations

import logging
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.columns import KEY_COLUMN, with_sql_columns, to_aliased_columns
from riskloom.functions.draws import pick, uniform
from riskloom.functions.literals import double, quoted
from riskloom.functions.numeric import finite
from riskloom.kernels.arrays import to_matrix
from riskloom.kernels.cells import RADIUS_MARGIN, CellSearch
from riskloom.kernels.regions import RegionSearch, fit_centers
from riskloom.kernels.space import KDTree, DistanceMetric
from riskloom.operators.quantiles import summarize_columns
from riskloom.operators.rows import union_all
from riskloom.runtime import (
    RollingCheckpoint,
    broadcast_if_small,
    run_concurrently,
    materialize,
    get_shuffle_partitions,
)
from riskloom.session import SHUFFLE_CLEANUP_SETTINGS, tuned

log = logging.getLogger(__name__)

# Cell sizes depend only on the data, so approximate results are reproducible on any cluster.
MIN_CELL_ROWS = 2_048
MAX_CELL_VALUES = 2**20
PREFERRED_CELLS = 32
MAX_CELLS = 2**20
MAX_CROWDED_TAGS = 2**18

# The product of these two bounds the sample size that one task uses to fit splits.
SAMPLES_PER_CELL = 64
MAX_PARTS_PER_STEP = 1_024

# Searching costs far more per byte than other shuffle stages, so it uses more, smaller tasks.
TASK_ROWS = 16_384
MAX_TASKS_PER_PARTITION = 8

CALIBRATION_QUERIES = 512
STANDARD_ERRORS = 2
NUM_VIEWS = 6
# Candidate list size for each NN-Descent round, as a multiple of k. Lists grow if more rounds are needed.
LIST_WIDTHS = (4, 4, 5, 6, 7, 8, 10, 12, 14, 16)
MIN_CANDIDATES = 5
MAX_BUCKET_ENTRIES = 2**17
MAX_CELLS_PER_VIEW = 2**15
CUTS_SCHEMA = "cell bigint, axis array<bigint>, cut array<double>, left array<bigint>"

MIN_INDEXED_ROWS = 2**15
MAX_REGION_VALUES = 2**22
LIST_ROWS = 256
# A region is split across several tasks once it exceeds this multiple of the target row count.
REGION_SLACK = 3
# These bound the k-means training samples and the number of centroids sent to every task.
MAX_REGIONS = 1_024
SAMPLES_PER_REGION = 128
MAX_LISTS = 2**16
SAMPLES_PER_LIST = 16
# Fractions of the allowed recall loss allocated to skipped regions, and to skipped regions plus unprobed lists.
REGION_MISS_BUDGET = 0.6
TOTAL_MISS_BUDGET = 0.9
# Each query batch (wave) reshuffles all rows to their own region, so keep the number of batches small.
MIN_WAVE_QUERIES = 2**15
MAX_WAVES = 3


def standardized_points(
    loans: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DistanceMetric]:
    """Return mean-imputed loan feature vectors and a metric that scales each feature by its standard deviation."""
    features = materialize(loans.selectExpr(KEY_COLUMN, *map(quoted, columns)))
    summary = summarize_columns(
        features, columns, {"mean": "mean", "deviation": "population_std"}
    ).fillna(0.0)
    moments = defaultdict(
        lambda: (0.0, 0.0), {name: stats for name, *stats in summary.collect()}
    )
    imputed_values = ", ".join(
        f"coalesce({finite(quoted(name))}, {double(moments[name][0])})"
        for name in columns
    )
    scales = tuple(moments[name][1] or 1.0 for name in columns)
    return features.selectExpr(
        KEY_COLUMN, f"array({imputed_values}) AS vector"
    ), DistanceMetric(scales)


def _thinned(points: DataFrame, k: int) -> DataFrame:
    window = "PARTITION BY vector ORDER BY key"
    capped = with_sql_columns(points, copy_no=f"row_number() OVER ({window})").filter(
        f"copy_no <= {k + 1}"
    )
    with_duplicate_keys = with_sql_columns(
        capped,
        crowd=f"IF(copy_no > {k}, collect_list(key) OVER ({window} ROWS {k} PRECEDING), NULL)",
    )
    return with_duplicate_keys.drop("copy_no")


def _cap_duplicate_vectors(points: DataFrame, k: int) -> DataFrame:
    """Keep the first k + 1 rows per vector. If the cap is reached, the last row lists the retained keys in `crowd`.

    Hash counts identify the vectors that may reach the cap. Only those are shuffled and sorted, unless there are
    too many hashes to broadcast.
    """
    hash_expr = "xxhash64(vector)"
    frequent_hashes = materialize(
        points.groupBy(F.expr(f"{hash_expr} AS tag"))
        .count()
        .filter(f"count > {k}")
        .select("tag")
    )
    if (hash_count := frequent_hashes.count()) > MAX_CROWDED_TAGS:
        return _thinned(points, k)
    joined = points.join(
        frequent_hashes.hint("broadcast"), F.expr(f"{hash_expr} = tag"), "left"
    )
    rare, frequent = (
        joined.filter(f"tag IS {null_check}").drop("tag")
        for null_check in ("NULL", "NOT NULL")
    )
    return union_all(
        [rare, _thinned(frequent, k)]
        if hash_count
        else [points, _thinned(points.limit(0), k)]
    )


def _dropped_duplicate_neighbors(
    points: DataFrame, duplicate_groups: DataFrame, k: int
) -> DataFrame:
    """Return the neighbors of queries dropped as duplicates: the first k rows with the same vector."""
    dropped = (
        points.filter("is_query")
        .join(duplicate_groups, "vector")
        .filter(f"key > crowd[{k}]")
    )
    exploded = dropped.selectExpr(
        "key", f"posexplode(slice(crowd, 1, {k})) AS (position, neighbor)"
    )
    return exploded.selectExpr(
        "key", "position + 1 AS neighbor_rank", "neighbor", "0D AS distance"
    )


def _assign_cells(rows: DataFrame, search: CellSearch | RegionSearch) -> DataFrame:
    return rows.mapInArrow(search.place, rows.selectExpr("*", "0L AS cell").schema)


def _fit_cell_cuts(
    sites: DataFrame, search: CellSearch, target_rows: int
) -> list[tuple[int, KDTree]]:
    """Fit a k-d tree for each current cell that splits it into subcells of about `target_rows` rows."""
    samples_per_subcell = min(SAMPLES_PER_CELL, target_rows)
    sample = sites.filter(
        f"{uniform('key', 'cells')} < {double(samples_per_subcell / target_rows)}"
    )
    by_cell = _assign_cells(sample, search).groupBy("cell")
    splits = by_cell.applyInArrow(
        lambda cell: search.divide(cell, samples_per_subcell), CUTS_SCHEMA
    )
    return [(cell, KDTree(*arrays)) for cell, *arrays in sorted(splits.collect())]


def _partition_space(
    sites: DataFrame, site_count: int, cell_rows: int, search: CellSearch
) -> CellSearch:
    """Split the cells iteratively so that the sample size per task stays bounded."""
    rows_per_cell = site_count
    while rows_per_cell > cell_rows:
        rows_per_cell = max(cell_rows, rows_per_cell // MAX_PARTS_PER_STEP)
        search = replace(
            search,
            cells=search.cells.refined(_fit_cell_cuts(sites, search, rows_per_cell)),
        )
    return search


def _target_cell_rows(site_count: int, metric: DistanceMetric, exact: bool) -> int:
    """Choose a cell size that fits easily in a task, increasing it if the tree would be too large to broadcast."""
    preferred_rows = site_count // (PREFERRED_CELLS if exact else MAX_CELLS_PER_VIEW)
    return max(
        MIN_CELL_ROWS,
        min(preferred_rows, MAX_CELL_VALUES // len(metric.scales)),
        site_count // MAX_CELLS,
    )


def _neighbor_schema(sites: DataFrame) -> StructType:
    return sites.selectExpr("key", "key AS neighbor", "0D AS distance").schema


def _top_k_neighbors(candidates: DataFrame, k: int) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY key ORDER BY distance, neighbor)"
    return with_sql_columns(
        candidates.filter("key <> neighbor"), neighbor_rank=rank_expr
    ).filter(f"neighbor_rank <= {k}")


def _search(sites: DataFrame, search: CellSearch, num_partitions: int) -> DataFrame:
    """Run the exact search. Cell sizes are bounded but probe counts per cell are not, so probes are streamed."""

    def dispatch_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return search.dispatch(batches)

    by_cell = (
        _assign_cells(sites, search).repartition(num_partitions, "cell").groupBy("cell")
    )
    found_expr = "CAST(NULL AS array<bigint>) AS found"
    probe_schema = sites.selectExpr(
        "key", "vector", found_expr, "0D AS radius", "0L AS cell"
    ).schema
    probes = with_sql_columns(
        by_cell.applyInArrow(dispatch_probes, probe_schema), is_guest="found IS NULL"
    )
    partitioned = probes.repartition(num_partitions, "cell").sortWithinPartitions(
        "cell", "is_guest"
    )
    return _top_k_neighbors(
        partitioned.mapInArrow(search.serve, _neighbor_schema(sites)), search.k - 1
    )


@dataclass(frozen=True)
class _GroundTruth:
    """Sampled `queries` (key, vector) with the `distances` and `vectors` of their exact neighbors, nearest first."""

    queries: pa.Table
    distances: np.ndarray
    vectors: np.ndarray

    @classmethod
    def find(
        cls, sites: DataFrame, queries: pa.Table, search: CellSearch
    ) -> _GroundTruth:
        """Find exact neighbors by scanning each partition. A query's nearest match is itself and is excluded."""
        scan = partial(search.scan, to_matrix(queries["vector"]))
        candidates = sites.select("vector").mapInArrow(
            scan, "query bigint, distance double, vector array<double>"
        )
        ranked = with_sql_columns(
            candidates,
            place="row_number() OVER (PARTITION BY query ORDER BY distance, vector)",
        )
        neighbors = ranked.filter(f"place <= {search.k} AND place > 1").toArrow()
        neighbors = neighbors.sort_by([("query", "ascending"), ("place", "ascending")])
        return cls(
            queries,
            neighbors["distance"].to_numpy().reshape(len(queries), -1),
            to_matrix(neighbors["vector"]),
        )

    def recall_of_views(self, views: Sequence[CellSearch]) -> float:
        """Return a lower confidence bound on the fraction of true neighbors in their query's cell in any view."""
        queries = to_matrix(self.queries["vector"])
        shape = self.distances.shape
        same_cell = [
            view.home(queries)[:, None] == view.home(self.vectors).reshape(shape)
            for view in views
        ]
        return _recall_lower_bound(np.any(same_cell, axis=0).mean(axis=1))

    def calibrated(self, search: RegionSearch, recall: float) -> RegionSearch:
        """Return `search` with the smallest reach, then the fewest probes, whose recall lower bound meets `recall`."""
        queries = np.repeat(
            to_matrix(self.queries["vector"]), self.distances.shape[1], axis=0
        )
        required_reach, required_probes = (
            required.reshape(self.distances.shape)
            for required in search.demands(queries, self.vectors)
        )

        def find_min_limit(
            requirements: np.ndarray, reachable: np.ndarray | bool, miss_budget: float
        ) -> float:
            def meets_recall(limit: float) -> bool:
                return _recall_lower_bound(
                    (reachable & (requirements <= limit)).mean(axis=1)
                ) >= 1 - miss_budget * (1 - recall)

            limits = np.unique(requirements).tolist()
            return limits[
                bisect_left(limits, True, hi=len(limits) - 1, key=meets_recall)
            ]

        reach = find_min_limit(required_reach, True, REGION_MISS_BUDGET)
        return replace(
            search,
            reach=reach,
            probes=find_min_limit(
                required_probes, required_reach <= reach, TOTAL_MISS_BUDGET
            ),
        )

    def recall_of(self, sampled_pairs: DataFrame) -> float:
        """Return a lower confidence bound on recall, counting neighbors within the true k-th distance as hits."""
        query_count, k = self.distances.shape
        max_distances = pa.table(
            {
                "key": self.queries["key"],
                "farthest": self.distances[:, -1] * RADIUS_MARGIN,
            }
        )
        pairs = sampled_pairs.join(
            sampled_pairs.sparkSession.createDataFrame(max_distances).hint("broadcast"),
            "key",
        )
        hits = (
            pairs.filter(f"neighbor_rank <= {k} AND distance <= farthest")
            .groupBy("key")
            .count()
        )
        hit_counts = hits.toArrow()["count"].to_numpy()
        return _recall_lower_bound(
            np.pad(hit_counts, (0, query_count - len(hit_counts))) / k
        )


def _recall_lower_bound(recalls: np.ndarray) -> float:
    return recalls.mean() - STANDARD_ERRORS * recalls.std() / math.sqrt(len(recalls))


def _search_views(
    sites: DataFrame, views: Sequence[CellSearch], width: int, num_partitions: int
) -> DataFrame:
    """Search each row's own cell in every view and keep its nearest `width` candidates."""

    def assign_view_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = to_matrix(batch["vector"])
            for view_index, view in enumerate(views):
                yield batch.append_column(
                    "cell", pa.array(view.home(vectors) * len(views) + view_index)
                )

    search = CellSearch(KDTree(), views[0].metric, width + 1)
    cells = sites.mapInArrow(
        assign_view_cells, sites.selectExpr("*", "0L AS cell").schema
    ).repartition(num_partitions, "cell")
    candidates = cells.groupBy("cell").applyInArrow(
        lambda cell: search.answer_at_home(cell), _neighbor_schema(sites)
    )
    return _top_k_neighbors(candidates.repartition("key").distinct(), width)


@dataclass(frozen=True)
class _CellAssignments:
    """The `key` to `cell` mapping for one view, with the total key count and the size of the largest cell."""

    cells: DataFrame
    count: int
    largest: int

    @classmethod
    def of(cls, sites: DataFrame, view: CellSearch) -> _CellAssignments:
        cells = materialize(_assign_cells(sites, view).select("key", "cell"))
        return cls(
            cells,
            *cells.groupBy("cell")
            .count()
            .selectExpr("sum(count)", "max(count)")
            .first(),
        )

    def rooms(self, neighborhood_size: int) -> DataFrame:
        """Assign each `host`'s neighborhood to a bucket (`room`) by cell, salting if buckets would be too large."""
        num_salts = neighborhood_size * self.largest // MAX_BUCKET_ENTRIES + 1
        return self.cells.selectExpr(
            "key AS host",
            f"cell * {num_salts} + pmod(xxhash64(key), {num_salts}) AS room",
        )


def _introduced(
    sites: DataFrame,
    assignments: _CellAssignments,
    pairs: DataFrame,
    search: CellSearch,
    width: int,
) -> DataFrame:
    """Run one NN-Descent round, keeping each row's nearest `width` among its neighbors and their neighbors.

    `pairs` must have at most `width` neighbors per row. A row's neighborhood consists of its neighbors and reverse
    neighbors. Only the nearest reverse neighbors are kept, so no hub has a large neighborhood or appears in many.
    Nearby rows have overlapping neighborhoods, so these share a bucket (`room`), which receives each vector once
    and emits each new pair once.

    Rows are identified by their key hash (`tag`), and `known` is padded with the row's own hash.
    """
    reverse_rank = "row_number() OVER (PARTITION BY neighbor ORDER BY distance, key)"
    edges = with_sql_columns(pairs, admirer_no=reverse_rank).filter(
        f"admirer_no <= {2 * width}"
    )
    symmetric_edges = edges.selectExpr(
        "stack(2, key, neighbor, neighbor, key) AS (key, host)"
    )
    bucketed_edges = symmetric_edges.join(assignments.rooms(2 * width), "host")
    neighbor_aggs = {
        "reach": f"IF(count(*) < {width}, double('inf'), max(distance))",
        "known": f"collect_list(xxhash64(neighbor)) || array_repeat(xxhash64(key), int({width + 1} - count(*)))",
    }
    memberships = (
        bucketed_edges.repartition("key")
        .groupBy("key", "room")
        .agg(*to_aliased_columns({"circles": "collect_set(xxhash64(host))"}))
    )
    members = sites.join(
        pairs.groupBy("key").agg(*to_aliased_columns(neighbor_aggs)), "key"
    ).join(memberships, "key")
    bucket_rows = members.selectExpr(
        "key", "xxhash64(key) AS tag", "vector", *neighbor_aggs, "room", "circles"
    )
    max_partitions = MAX_TASKS_PER_PARTITION * get_shuffle_partitions(
        sites.sparkSession
    )
    by_bucket = bucket_rows.repartition(
        min(2 * width * assignments.count // TASK_ROWS + 1, max_partitions), "room"
    ).groupBy("room")
    candidates = by_bucket.applyInArrow(
        lambda bucket: search.introduce(bucket), _neighbor_schema(sites)
    )
    return _top_k_neighbors(
        candidates.unionByName(pairs.drop("neighbor_rank"))
        .repartition("key")
        .distinct(),
        width,
    )


def _sample_calibration_queries(
    sites: DataFrame, query_count: int
) -> tuple[str, pa.Table]:
    """Return the sampling predicate and the sampled queries used to estimate recall."""
    is_sampled = (
        f"{uniform('key', 'calibration')} < {double(CALIBRATION_QUERIES / query_count)}"
    )
    return is_sampled, sites.filter(f"is_query AND {is_sampled}").select(
        "key", "vector"
    ).toArrow().sort_by("key")


def _fit_regions(
    sites: DataFrame, site_count: int, metric: DistanceMetric, k: int
) -> RegionSearch:
    """Fit region centroids on a sample, then each region's list centroids in a task, on a superset of that sample."""
    num_features = len(metric.scales)
    target_rows = max(
        min(site_count // PREFERRED_CELLS, MAX_REGION_VALUES // num_features),
        SAMPLES_PER_REGION,
    )
    region_fraction = SAMPLES_PER_REGION / max(target_rows, site_count / MAX_REGIONS)
    list_fraction = max(
        SAMPLES_PER_LIST / max(LIST_ROWS, site_count / MAX_LISTS), region_fraction
    )

    def sample_points(fraction: float) -> DataFrame:
        return sites.filter(f"{uniform('key', 'regions')} < {double(fraction)}").select(
            "key", "vector"
        )

    def fit_sample_centroids(sample: pa.Table, rows_per_centroid: int) -> np.ndarray:
        return fit_centers(
            to_matrix(sample.sort_by("key")["vector"]), metric, rows_per_centroid, k
        )

    def fit_region_lists(sample: pa.Table) -> pa.Table:
        centroids = fit_sample_centroids(sample, SAMPLES_PER_LIST).ravel()
        return pa.table(
            {"cell": sample["cell"][:1], "size": [len(sample)], "centers": [centroids]}
        )

    coarse_search = RegionSearch(
        metric,
        k,
        fit_sample_centroids(
            sample_points(region_fraction).toArrow(), SAMPLES_PER_REGION
        ),
    )
    by_region = _assign_cells(sample_points(list_fraction), coarse_search).groupBy(
        "cell"
    )
    fitted = by_region.applyInArrow(
        fit_region_lists, "cell bigint, size bigint, centers array<double>"
    ).toArrow()
    list_centroids = list(coarse_search.regions[:, None])
    bucket_counts = [1] * len(coarse_search.regions)
    for region, sample_size, centroids in zip(
        *(column.to_numpy() for column in fitted.columns), strict=True
    ):
        list_centroids[region] = centroids.reshape(-1, num_features)
        bucket_counts[region] = math.ceil(
            sample_size / list_fraction / (REGION_SLACK * target_rows)
        )
    return replace(coarse_search, lists=list_centroids, rooms=bucket_counts)


def _visit_regions(sites: DataFrame, search: RegionSearch) -> DataFrame:
    payload_schema = sites.selectExpr(
        "0L AS room", "true AS is_guest", "array(key) AS keys", "binary('') AS content"
    ).schema
    payloads = with_sql_columns(sites, tag="xxhash64(key)").mapInArrow(
        search.send, payload_schema
    )
    partitioned = payloads.repartition(
        2 * sum(search.rooms), "room"
    ).sortWithinPartitions("room", "is_guest")
    return _top_k_neighbors(
        partitioned.mapInArrow(search.answer, _neighbor_schema(sites)).repartition(
            "key"
        ),
        search.k - 1,
    )


def _search_regions(
    sites: DataFrame,
    site_count: int,
    query_count: int,
    base_search: CellSearch,
    recall: float,
) -> DataFrame:
    """Materialize neighbors at the target `recall`, releasing each query batch's shuffle files before the next."""
    spark, (_, queries) = sites.sparkSession, _sample_calibration_queries(
        sites, query_count
    )
    fit_index = partial(
        _fit_regions, sites, site_count, base_search.metric, base_search.k
    )
    ground_truth, search = run_concurrently(
        spark, partial(_GroundTruth.find, sites, queries, base_search), fit_index
    )
    search = ground_truth.calibrated(search, recall)
    log.info(
        "Searching %d regions with a reach of %.2f and %d probes",
        len(search.rooms),
        search.reach,
        search.probes,
    )
    num_batches = max(min(query_count // MIN_WAVE_QUERIES, MAX_WAVES), 1)
    batch_expr = pick(str(num_batches), "key", "wave")
    batches = (
        with_sql_columns(sites, is_query=f"is_query AND {batch_expr} = {batch_id}")
        for batch_id in range(1, num_batches + 1)
    )
    with tuned(spark, SHUFFLE_CLEANUP_SETTINGS):
        return union_all(
            [materialize(_visit_regions(batch, search)) for batch in batches]
        )


def _search_approximately(
    sites: DataFrame,
    query_count: int,
    base_search: CellSearch,
    build_index: Callable[[CellSearch], CellSearch],
    num_partitions: int,
    recall: float,
) -> DataFrame | None:
    """Return approximate neighbors at the target `recall`, or None if the target is not reached."""
    k = base_search.k - 1
    is_sampled, queries = _sample_calibration_queries(sites, query_count)
    rotations = [
        base_search.metric.random_rotation(to_matrix(queries["vector"]), seed)
        for seed in range(NUM_VIEWS)
    ]
    view_builders = (
        partial(build_index, replace(base_search, rotation=rotation))
        for rotation in rotations
    )
    ground_truth, *views = run_concurrently(
        sites.sparkSession,
        partial(_GroundTruth.find, sites, queries, base_search),
        *view_builders,
    )
    if ground_truth.recall_of_views(views) >= recall:
        return _search_views(sites, views, k, num_partitions)

    widths = [factor * max(k, MIN_CANDIDATES) for factor in LIST_WIDTHS]
    checkpoint = RollingCheckpoint()
    pairs = checkpoint.advance(_search_views(sites, views, widths[0], num_partitions))
    assignments = _CellAssignments.of(sites, views[0])
    for width in widths:
        pairs = checkpoint.advance(
            _introduced(sites, assignments, pairs, base_search, width)
        )
        recall_bound = ground_truth.recall_of(pairs.filter(is_sampled))
        log.info(
            "Lists of %d neighbors reach a recall of at least %.3f", width, recall_bound
        )
        if recall_bound >= recall:
            return pairs.filter(f"neighbor_rank <= {k}")
    log.warning(
        "A recall of %s was not reached, so the neighbors are searched exactly", recall
    )
    return None


def nearest_neighbors(
    points: DataFrame,
    metric: DistanceMetric,
    k: int,
    key: str,
    queries: str = "true",
    recall: float = 1.0,
    cell_rows: int | None = None,
) -> DataFrame:
    """Find the `k` nearest neighbors of each row matching the SQL predicate `queries`, excluding the row itself.

    `points` must have a finite `vector` and a unique `key`, a SQL expression of any orderable type that also
    breaks ties. The result has `key`, a 1-based `neighbor_rank`, `neighbor` and the exact `distance`.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    points = points.selectExpr(f"{key} AS key", "vector", f"{queries} AS is_query")
    checkpoint = RollingCheckpoint()
    sites = checkpoint.advance(_cap_duplicate_vectors(points, k))
    site_count, query_count, duplicate_group_count = sites.selectExpr(
        "count(*)", "count_if(is_query)", "count(crowd)"
    ).first()
    duplicate_groups = sites.filter("crowd IS NOT NULL").select("vector", "crowd")
    sites = sites.select(*points.columns)

    cell_rows = cell_rows or _target_cell_rows(site_count, metric, exact=recall == 1)
    cell_count = site_count // cell_rows + 1
    shuffle_partitions = get_shuffle_partitions(points.sparkSession)
    num_partitions = min(
        2 * cell_count,
        max(
            shuffle_partitions,
            min(site_count // TASK_ROWS, MAX_TASKS_PER_PARTITION * shuffle_partitions),
        ),
    )
    base_search = CellSearch(KDTree(), metric, k + 1)
    build_index = partial(_partition_space, sites, site_count, cell_rows)
    neighbors = None
    if recall < 1 and cell_count > 1 and query_count > CALIBRATION_QUERIES:
        if site_count >= MIN_INDEXED_ROWS:
            neighbors = _search_regions(
                sites, site_count, query_count, base_search, recall
            )
            # Only the duplicate groups are read again, so the other checkpointed vectors can be released.
            duplicate_groups = checkpoint.advance(duplicate_groups)
        else:
            neighbors = _search_approximately(
                sites, query_count, base_search, build_index, num_partitions, recall
            )
            if neighbors is not None and query_count < site_count:
                neighbors = neighbors.join(sites.filter("is_query"), "key", "left_semi")
    if neighbors is None:
        neighbors = _search(sites, build_index(base_search), num_partitions)

    neighbors = neighbors.select("key", "neighbor_rank", "neighbor", "distance")
    if duplicate_group_count:
        neighbors = neighbors.unionByName(
            _dropped_duplicate_neighbors(
                points,
                broadcast_if_small(
                    duplicate_groups, duplicate_group_count * len(metric.scales)
                ),
                k,
            )
        )
    return neighbors
