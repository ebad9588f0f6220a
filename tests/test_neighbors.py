"""Test the nearest-neighbor join against a brute-force search."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from riskloom.kernels.arrays import to_list_array, to_matrix
from riskloom.kernels.cells import CellSearch
from riskloom.kernels.space import KDTree, DistanceMetric
from riskloom.models.preparation import (
    MODEL_CLEANING,
    TRAINING_OVERSAMPLING,
    Preprocessor,
)
from riskloom.operators import neighbors
from riskloom.operators.cleaning import Cleaner
from riskloom.operators.rows import deduplicate_by_key
from riskloom.plans.sampling import approx_default_neighbors
from riskloom.runtime import materialize
from riskloom.sources.tables import read_table
from tests.support import INF, NAN, to_pandas, brute_force_neighbors, read_deduplicated

RNG = np.random.default_rng(5)
POINT_DATASETS = {
    "skewed": RNG.lognormal(0, 1.5, (1_500, 4)),
    "lattice with ties": RNG.integers(0, 6, (1_200, 3)).astype(float),
    "a third are copies": RNG.permutation(
        np.vstack([np.ones((400, 3)), RNG.normal(1, 1, (800, 3))])
    ),
    "tight cluster and far outlier": np.vstack(
        [1e6 + 1e-6 * RNG.random((600, 2)), RNG.random((300, 2)), [[1e12, 0]]]
    ),
    "rare flags": (RNG.random((900, 12)) < 0.04).astype(float),
    "all equal": np.zeros((40, 2)),
    "fewer than k": RNG.random((3, 2)),
}


def search(table, points, scales, mismatch=0.0, **options):
    points_df = table("id bigint, vector array<double>", *enumerate(points.tolist()))
    result = to_pandas(
        neighbors.nearest_neighbors(
            points_df, DistanceMetric(scales, mismatch), 5, "id", **options
        )
    )
    return result.sort_values(["key", "neighbor_rank"])


def standardize_features(loans):
    numeric_features = (
        loans.drop(columns="is_default")
        .select_dtypes("number")
        .replace([INF, -INF], NAN)
    )
    return (
        (numeric_features - numeric_features.mean()) / numeric_features.std(ddof=0)
    ).fillna(0)


@pytest.mark.parametrize("name", POINT_DATASETS)
def test_exact_search_over_many_cells_matches_brute_force(table, name):
    points = POINT_DATASETS[name]
    scales = tuple(np.linspace(1, 3, points.shape[1]))
    indices, distances = brute_force_neighbors(points, 5, scales)
    result = search(table, points, scales, cell_rows=40)
    assert result.neighbor.tolist() == indices.ravel().tolist()
    np.testing.assert_array_equal(result.distance, distances.ravel())


def test_multi_step_cell_refinement_matches_brute_force_for_filtered_queries(
    table, monkeypatch
):
    monkeypatch.setattr(neighbors, "MAX_PARTS_PER_STEP", 4)
    points = POINT_DATASETS["a third are copies"]
    result = search(table, points, (1.0,) * 3, cell_rows=20, queries="id < 100")
    assert (
        result.neighbor.tolist()
        == brute_force_neighbors(points, 5)[0][:100].ravel().tolist()
    )


@pytest.mark.parametrize("mismatch", [0.0, 0.25])
def test_search_applies_mismatch_penalty_and_handles_rare_categories(table, mismatch):
    rng = np.random.default_rng(10)
    numeric_features = rng.normal(size=(1_200, 2)).round(1)
    categories = rng.geometric(0.6, (1_200, 2)) * 7_919 % 13
    penalties = mismatch * (categories[:, None] != categories).sum(axis=2)
    result = search(
        table,
        np.hstack([numeric_features, categories]),
        (1.0, 1.0),
        mismatch,
        cell_rows=80,
    )
    assert (
        result.neighbor.tolist()
        == brute_force_neighbors(numeric_features, 5, 1.0, penalties)[0]
        .ravel()
        .tolist()
    )


@pytest.mark.parametrize("size", [0, 1])
def test_empty_or_single_point_input_has_no_neighbors(table, size):
    assert search(table, np.zeros((size, 2)), (1.0, 1.0)).empty


@settings(max_examples=200, deadline=None, database=None)
@given(
    cloud=arrays(
        float,
        st.tuples(st.integers(1, 40), st.just(3)),
        elements=st.floats(-1e6, 1e6, width=32),
    ),
    cell_size=st.integers(1, 10),
)
def test_cell_search_matches_brute_force_for_any_point_cloud(cloud, cell_size):
    metric = DistanceMetric((1.0, 0.3, 7.0))
    cell_search = CellSearch(KDTree.fit(cloud[::2], metric, cell_size), metric, k=4)
    batch = pa.record_batch(
        {
            "key": np.arange(len(cloud)),
            "vector": to_list_array(cloud),
            "is_query": [True] * len(cloud),
        }
    )
    assigned_points = pa.Table.from_batches(cell_search.place([batch]))
    cells = {
        cell: assigned_points.filter(pc.field("cell") == cell)
        for cell in set(assigned_points["cell"].to_pylist())
    }
    probes = pa.concat_tables(map(cell_search.route, cells.values()))
    candidates = pa.concat_tables(
        cell_search.answer(probes.filter(pc.field("cell") == cell), cells[cell])
        for cell in cells
    )
    ranked = (
        candidates.to_pandas()
        .query("key != neighbor")
        .sort_values(["key", "distance", "neighbor"])
    )
    expected, _ = brute_force_neighbors(cloud, 3, metric.scales)
    assert ranked.groupby("key").head(3).neighbor.tolist() == expected.ravel().tolist()


def test_cells_visited_per_query_do_not_grow_with_the_number_of_cells():
    metric, visits = DistanceMetric((1.0,) * 3), []
    for size in (4_000, 64_000):
        points = np.random.default_rng(size).random((size, 3))
        squared_radius = (6 / size) ** (2 / 3)
        rows, _ = KDTree.fit(points, metric, 100).within(
            points, metric, np.full(size, squared_radius)
        )
        visits.append(len(rows) / size)
    assert visits[1] < 1.5 * visits[0] < 8


@pytest.mark.parametrize(
    "cell_rows", [100, 900], ids=["one block per cell", "several blocks per cell"]
)
def test_approximate_search_returns_k_neighbors_meets_recall_and_is_deterministic(
    table, cell_rows
):
    points = np.random.default_rng(6).normal(size=(2_000, 16))
    result = search(table, points, (1.0,) * 16, recall=0.9, cell_rows=cell_rows)
    kth_distances = brute_force_neighbors(points, 5)[1][:, -1]
    assert result.groupby("key").neighbor.nunique().tolist() == [5] * 2_000
    np.testing.assert_allclose(
        result.distance,
        np.linalg.norm(points[result.key] - points[result.neighbor], axis=1),
    )
    assert (result.distance <= kth_distances[result.key]).mean() > 0.89
    rerun_result = search(table, points, (1.0,) * 16, recall=0.9, cell_rows=cell_rows)
    assert result.neighbor.tolist() == rerun_result.neighbor.tolist()


def compute_sampled_recall(points, result, num_queries=500):
    kth_distances = np.array(
        [
            np.partition(np.linalg.norm(points - point, axis=1), 5)[5]
            for point in points[:num_queries]
        ]
    )
    sample = result[result.key < num_queries]
    return (sample.distance <= kth_distances[sample.key] + 1e-9).sum() / (
        5 * num_queries
    )


def test_shuffled_rows_grow_at_most_12x_for_8x_input(
    spark, table, data_root, monkeypatch
):
    defaults = deduplicate_by_key(
        read_table(spark, f"{data_root}/sf0.1/loans.parquet").where("is_default = 1")
    )
    preprocessor = Preprocessor(cleaner=Cleaner(MODEL_CLEANING)).fit(
        defaults := materialize(defaults)
    )
    features = to_matrix(
        preprocessor.transform(defaults, ["id"]).toArrow().sort_by("id")["vector"]
    )
    vector_count, pair_count = (spark.sparkContext.accumulator(0) for _ in range(2))

    def with_row_counts(method):
        def wrapper(cell_search, members):
            pairs = method(cell_search, members)
            vector_count.add(len(members))
            pair_count.add(len(pairs))
            return pairs

        return wrapper

    for name in ("answer_at_home", "introduce"):
        monkeypatch.setattr(
            CellSearch, name, with_row_counts(getattr(CellSearch, name))
        )
    monkeypatch.delattr(neighbors, "_search")
    totals = []
    for points in (features[::8], features):
        result = search(
            table,
            points,
            (1.0,) * points.shape[1],
            recall=TRAINING_OVERSAMPLING.recall,
            cell_rows=256,
        )
        assert (
            len(result) == 5 * len(points)
            and compute_sampled_recall(points, result) >= 0.9
        )
        totals.append(np.array([vector_count.value, pair_count.value]))
    assert features.shape[1] == 88 and (totals[1] - totals[0] <= 12 * totals[0]).all()


def test_hub_point_neighborhood_size_is_bounded(table, monkeypatch):
    def check_neighborhood_sizes(
        cell_search, members, original_method=CellSearch.introduce
    ):
        neighborhood_ids = pc.list_flatten(members["circles"])
        assert np.unique(neighborhood_ids, return_counts=True)[1].max() <= 3 * len(
            members["known"][0]
        )
        assert len(members["key"].unique()) == len(members)
        return original_method(cell_search, members)

    monkeypatch.setattr(CellSearch, "introduce", check_neighborhood_sizes)
    monkeypatch.delattr(neighbors, "_search")
    points = np.random.default_rng(7).normal(size=(1_500, 40))
    points[0], points[1_000:] = 0, points[1]
    result = search(
        table, points, (1.0,) * 40, recall=0.9, cell_rows=50, queries="id < 1400"
    )
    assert result.groupby("key").size().to_dict() == dict.fromkeys(range(1_400), 5)
    assert (result.neighbor == 0).sum() > 300 and compute_sampled_recall(
        points, result
    ) >= 0.89


def test_falls_back_to_exact_search_when_target_recall_is_not_reached(
    table, monkeypatch
):
    monkeypatch.setattr(neighbors, "LIST_WIDTHS", (1,))
    points = np.random.default_rng(8).normal(size=(700, 30))
    result = search(table, points, (1.0,) * 30, recall=0.99, cell_rows=60)
    assert (
        result.neighbor.tolist() == brute_force_neighbors(points, 5)[0].ravel().tolist()
    )


def test_search_over_all_numeric_features_imputes_missing_values_with_mean(
    spark, dirty_data
):
    scaled = standardize_features(
        read_deduplicated(dirty_data, "loans").query("is_default == 1")
    )
    result = to_pandas(approx_default_neighbors(spark, dirty_data)).sort_values(
        ["id", "neighbor_rank"]
    )
    differences = (
        scaled.loc[result.id].to_numpy() - scaled.loc[result.neighbor_id].to_numpy()
    )
    np.testing.assert_allclose(
        result.distance, np.linalg.norm(differences, axis=1), atol=1e-9
    )
    assert (
        result.distance
        <= np.repeat(brute_force_neighbors(scaled, 5)[1][:, -1], 5) + 1e-9
    ).mean() > 0.85


@pytest.mark.parametrize(("crowded_tags", "sorted_rows"), [(1, 5), (0, 45)])
def test_only_frequent_vectors_are_sorted_unless_hot_key_limit_is_exceeded(
    table, monkeypatch, crowded_tags, sorted_rows
):
    vectors = (
        [[0.0, 1.0], [-0.0, 1.0]] * 2
        + [[0.0, 1.0]]
        + [[float(i // 2), 7.0] for i in range(40)]
    )
    row_counts, original_fn = [], neighbors._thinned
    monkeypatch.setattr(neighbors, "MAX_CROWDED_TAGS", crowded_tags)
    monkeypatch.setattr(
        neighbors,
        "_thinned",
        lambda points, k: row_counts.append(points.count()) or original_fn(points, k),
    )
    capped_df = neighbors._cap_duplicate_vectors(
        table("key bigint, vector array<double>", *enumerate(vectors)), 2
    )
    expected = {0: None, 1: None, 2: [0, 1, 2]} | dict.fromkeys(range(5, 45))
    assert sorted((row.key, row.crowd) for row in capped_df.collect()) == list(
        expected.items()
    )
    assert row_counts == [sorted_rows]
