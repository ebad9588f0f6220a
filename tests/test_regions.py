"""Tests for indexed nearest-neighbor search on large tables, compared with brute force on synthetic points."""

from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pytest

from riskloom.kernels.regions import RegionSearch
from riskloom.kernels.space import DistanceMetric
from riskloom.operators import neighbors
from tests.support import to_pandas, brute_force_neighbors


def search(table, vectors, metric, num_partitions=3, **options):
    points_df = table(
        "id bigint, vector array<double>", *enumerate(vectors.tolist())
    ).repartition(num_partitions)
    neighbors_df = neighbors.nearest_neighbors(
        points_df, metric, 5, "struct(id)", recall=0.9, **options
    )
    flattened_df = neighbors_df.selectExpr(
        "key.id AS key", "neighbor_rank", "neighbor.id AS neighbor", "distance"
    )
    return to_pandas(flattened_df).sort_values(["key", "neighbor_rank"])


def test_large_table_meets_recall_target_with_one_shuffle_and_low_replication(
    spark, table, monkeypatch
):
    rng = np.random.default_rng(1)
    shuffled_count = spark.sparkContext.accumulator(0)
    vectors = rng.normal(size=(40_000, 24)) * 0.88 ** np.arange(24)

    def send_spy(region_search, batches, original_send=RegionSearch.send):
        for batch in original_send(region_search, batches):
            shuffled_count.add(len(pc.list_flatten(batch["keys"])))
            yield batch

    monkeypatch.setattr(RegionSearch, "send", send_spy)
    for expensive_func_name in ("_search", "_search_views", "_introduced"):
        monkeypatch.delattr(neighbors, expensive_func_name)
    result = search(table, vectors, DistanceMetric((1.0,) * 24))
    assert result.groupby("key").neighbor.nunique().tolist() == [5] * len(vectors)
    np.testing.assert_allclose(
        result.distance,
        np.linalg.norm(vectors[result.key] - vectors[result.neighbor], axis=1),
    )
    kth_distances = [
        np.partition(np.linalg.norm(vectors - point, axis=1), 5)[5]
        for point in vectors[:600]
    ]
    assert (result.distance[:3_000] <= np.repeat(kth_distances, 5) + 1e-9).mean() >= 0.9
    assert len(vectors) <= shuffled_count.value < neighbors.NUM_VIEWS * len(vectors)


def test_neighbors_are_unchanged_by_oversized_regions_and_repartitioning(
    table, monkeypatch
):
    rng = np.random.default_rng(2)
    numeric = rng.normal(size=(3_000, 8))
    category = rng.integers(2, size=(3_000, 1))
    numeric[:300], numeric[300:900], numeric[900] = 1, 3 + 1e-4 * numeric[300:900], 1e6
    vectors = np.hstack([numeric, category])
    metric = DistanceMetric((2.0,) * 8, 0.25)
    monkeypatch.setattr(neighbors, "MIN_INDEXED_ROWS", 1_000)
    result = search(table, vectors, metric, queries="id < 2500")
    kth_distances = brute_force_neighbors(
        numeric, 5, 2.0, 0.25 * (category != category.T)
    )[1][:, -1]
    assert result.groupby("key").neighbor.nunique().to_dict() == dict.fromkeys(
        range(2_500), 5
    )
    assert (result.distance <= kth_distances[result.key]).mean() >= 0.9

    monkeypatch.setattr(neighbors, "REGION_SLACK", 0.7)
    assert (
        search(table, vectors, metric, 2, queries="id < 2500").neighbor.tolist()
        == result.neighbor.tolist()
    )


def test_batched_search_matches_single_pass_and_leaves_no_checkpointed_vectors(
    spark, table, monkeypatch
):
    vectors = np.random.default_rng(3).normal(size=(3_000, 120)) * 0.8 ** np.arange(120)
    metric = DistanceMetric((1.0,) * 120)
    vectors[:20], checkpoint_dir = 1, Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.glob("*/rdd-*/part-*"))
    monkeypatch.setattr(neighbors, "MIN_INDEXED_ROWS", 1_000)
    single_pass_result = search(table, vectors, metric)
    assert (
        sum(
            file.stat().st_size
            for file in set(checkpoint_dir.glob("*/rdd-*/part-*")) - existing_files
        )
        < vectors.nbytes / 2
    )

    original_visit_regions = neighbors._visit_regions
    query_counts = []

    def visit_regions_spy(points_df, region_search):
        query_counts.append(points_df.where("is_query").count())
        return original_visit_regions(points_df, region_search)

    monkeypatch.setattr(neighbors, "MIN_WAVE_QUERIES", 900)
    monkeypatch.setattr(neighbors, "_visit_regions", visit_regions_spy)
    np.testing.assert_array_equal(search(table, vectors, metric), single_pass_result)
    assert len(query_counts) == 3 and max(query_counts) < 1_200
