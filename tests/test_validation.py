"""Test the validation jobs against NumPy reference results. Scores and loans built by the tests are synthetic."""

import numpy as np
import pytest
from riskloom.kernels.space import DistanceMetric
from riskloom.operators.neighbor_audit import compare_neighbors, sampled_exact_neighbors
from riskloom.operators.neighbors import nearest_neighbors
from riskloom.sources.tables import read_table, write_table
from tests.support import to_pandas, brute_force_neighbors, rows

NEIGHBOR_PAIRS_SCHEMA = "key int, neighbor_rank int, neighbor int, distance double"
SCORES_SCHEMA = (
    "id bigint, model string, split string, true_label int, probability double"
)


@pytest.fixture(scope="module")
def narrow_loans(spark, small_data, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('validation')}/loans.parquet"
    loans = read_table(spark, f"{small_data}/loans.parquet")
    write_table(
        loans.select("id", "is_default", "dti", "fico_range_low", "annual_inc"), path
    )
    return path


def test_recall_counts_tied_neighbors_as_hits_and_absent_neighbors_as_misses(table):
    exact = table(
        NEIGHBOR_PAIRS_SCHEMA,
        (1, 1, 7, 0.0),
        (1, 2, 8, 2.0),
        (2, 1, 7, 1.0),
        (2, 2, 8, 2.0),
        (3, 1, 7, 1.0),
        (3, 2, 8, 2.0),
    )
    approx = table(
        NEIGHBOR_PAIRS_SCHEMA,
        (1, 1, 7, 0.0),
        (1, 2, 9, 2.0),
        (2, 1, 8, 2.0),
        (2, 2, 9, 3.0),
        (4, 1, 7, 9.0),
    )
    report = compare_neighbors(approx, exact).select(
        "neighbor_rank", "audited_rows", "recall", "max_distance_ratio"
    )
    np.testing.assert_allclose(
        rows(report, "neighbor_rank"), [(1, 3, 1 / 3, 2), (2, 3, 1 / 2, 1.5)]
    )
    assert compare_neighbors(
        table(NEIGHBOR_PAIRS_SCHEMA), table(NEIGHBOR_PAIRS_SCHEMA)
    ).isEmpty()


def test_sampled_recall_of_approximate_search_matches_brute_force(table, workspace):
    vectors = np.random.default_rng(4).normal(size=(1_200, 20))
    metric = DistanceMetric((1.0,) * 20)
    points = table("id bigint, vector array<double>", *enumerate(vectors.tolist()))
    approx = workspace.stage(
        nearest_neighbors(points, metric, 5, "id", recall=0.2, cell_rows=60)
    )
    report = compare_neighbors(
        approx, sampled_exact_neighbors(points, len(vectors), metric, 5, "id", 400)
    )
    metrics_at_5 = report.where("neighbor_rank = 5").first()
    approx_pdf = to_pandas(approx)
    recall = (
        approx_pdf.distance
        <= brute_force_neighbors(vectors, 5)[1][approx_pdf.key, -1] + 1e-9
    ).mean()
    assert 340 < metrics_at_5.audited_rows < 460 and recall < 0.9
    assert metrics_at_5.recall == pytest.approx(
        recall, abs=3 * metrics_at_5.standard_error
    )
