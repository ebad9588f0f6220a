"""Evaluate approximate nearest-neighbor results against an exact search on a sample of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.columns import with_sql_columns, to_aliased_columns
from riskloom.functions.draws import uniform
from riskloom.functions.literals import double
from riskloom.kernels.cells import RADIUS_MARGIN
from riskloom.kernels.space import DistanceMetric
from riskloom.operators.neighbors import nearest_neighbors

AUDIT_SAMPLE_ROWS = 2_000


def compare_neighbors(approximate: DataFrame, exact: DataFrame) -> DataFrame:
    """Compare `approximate` neighbors with the ground truth per `neighbor_rank`, for the keys in `exact`.

    `recall` at rank k is the fraction of the top k neighbors that are no farther than the true k-th neighbor, so
    tied neighbors are interchangeable and a missing neighbor counts as a miss. `standard_error` applies to the recall.
    Distance ratios divide the approximate distance by the true distance at that rank, excluding true distances of
    zero (duplicate vectors).
    """
    grouped = approximate.join(exact, "key", "left_semi").groupBy("key")
    approximate_distances = grouped.agg(
        *to_aliased_columns({"distances": "sort_array(collect_list(distance))"})
    )
    hit_count = f"coalesce(array_size(filter(distances, apart -> apart <= distance * {double(RADIUS_MARGIN)})), 0)"
    comparison = with_sql_columns(
        exact.join(approximate_distances, "key", "left"),
        share=f"least({hit_count}, neighbor_rank) / neighbor_rank",
        ratio="try_divide(get(distances, neighbor_rank - 1), distance)",
    )
    metrics = {
        "audited_rows": "count(*)",
        "recall": "avg(share)",
        "standard_error": "stddev_pop(share) / sqrt(count(*))",
        "mean_true_distance": "avg(distance)",
        "mean_distance_ratio": "avg(ratio)",
        "max_distance_ratio": "max(ratio)",
    }
    return comparison.groupBy("neighbor_rank").agg(*to_aliased_columns(metrics))


def sampled_exact_neighbors(
    points: DataFrame,
    point_count: int,
    metric: DistanceMetric,
    k: int,
    key: str,
    sample_size: int = AUDIT_SAMPLE_ROWS,
) -> DataFrame:
    """Find the exact neighbors among all `points` for about `sample_size` rows, in time linear in the point count.

    The sample is independent of the calibration sample that the approximate search uses to decide when to stop.
    """
    if sample_size < 1:
        raise ValueError("At least one row must be audited")
    is_sampled = (
        f"{uniform(key, 'audit')} < {double(sample_size / max(point_count, 1))}"
    )
    return nearest_neighbors(points, metric, k, key, queries=is_sampled)
