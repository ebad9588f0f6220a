"""Tests for curves, metrics, thresholds, calibration and blending against hand-computed and brute-force results."""

import numpy as np
import pandas as pd
import pytest

from riskloom.jobs import evaluation as jobs
from riskloom.operators import calibration, curves, metrics, thresholds
from riskloom.plans import evaluation as queries
from riskloom.sources.tables import read_table, write_table
from tests.support import to_pandas, pairwise_auc, read_pandas, rows

GROUP_COLUMNS = ["model"]
SCORE_SCHEMA = (
    "model string, split string, id bigint, true_label int, probability double"
)


@pytest.fixture
def scores(table):
    def build_scores(labels, probabilities, model="m", split="validation"):
        pairs = enumerate(zip(labels, probabilities, strict=True))
        return table(
            SCORE_SCHEMA,
            *(
                (model, split, index, int(label), float(p))
                for index, (label, p) in pairs
            ),
        )

    return build_scores


@pytest.fixture(scope="module")
def stored(dirty_data):
    pdf = read_pandas(dirty_data, "model_scores").drop_duplicates()
    return pdf[pdf.true_label.isin([0, 1]) & pdf.probability.between(0, 1)]


def test_classification_report_matches_hand_computed_values(scores):
    report = metrics.classification_report(
        scores([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8]), GROUP_COLUMNS, 0.4
    ).first()
    assert (report.tp, report.fp, report.tn, report.fn, report.mcc, report.kappa) == (
        1,
        1,
        1,
        1,
        0,
        0,
    )
    assert (report.roc_auc, report.pr_auc) == pytest.approx((0.75, 19 / 24))


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_has_null_auc_and_empty_roc_curve(scores, label):
    scores_df = scores([label, label], [0.0, 1.0])
    report = metrics.classification_report(scores_df, GROUP_COLUMNS).first()
    assert (report.roc_auc, report.pr_auc, report.mcc) == (None, None, 0)
    assert report.log_loss == pytest.approx(26 * np.log(2))
    assert curves.roc_curve(scores_df, GROUP_COLUMNS).isEmpty()
    assert curves.approx_roc_auc(scores_df, GROUP_COLUMNS).first().roc_auc is None
    assert thresholds.tune_threshold(scores_df, thresholds.roc_grid, "f1") == 0.5


def test_roc_curve_drops_only_intermediate_collinear_points(scores):
    curve_df = curves.roc_curve(
        scores([1, 1, 1, 0, 0], [0.9, 0.8, 0.7, 0.6, 0.5]), GROUP_COLUMNS
    )
    assert rows(curve_df.drop("model"), "point_no") == [
        (0, None, 0, 0),
        (1, 0.9, 0, 1 / 3),
        (2, 0.7, 0, 1),
        (3, 0.5, 1, 1),
    ]


def test_approx_auc_is_within_tolerance_for_uniform_tied_and_clustered_scores(scores):
    rng = np.random.default_rng(8)
    uniform = rng.random(2_000)
    labels = rng.random(2_000) < uniform
    cases = {
        "spread": uniform,
        "tied": uniform.round(1),
        "bunched": 0.3 + 1e-9 * uniform,
        "inverted": 1 - labels,
    }
    scores_df = scores([], [])
    for model, probabilities in cases.items():
        scores_df = scores_df.unionByName(scores(labels, probabilities, model))
    actual = {
        row.model: row.roc_auc
        for row in curves.approx_roc_auc(scores_df, GROUP_COLUMNS).collect()
    }
    assert actual == pytest.approx(
        {model: pairwise_auc(labels, p) for model, p in cases.items()}, rel=0.001
    )


def test_score_equal_to_threshold_is_classified_positive(scores):
    grid_pdf = to_pandas(
        thresholds.unit_grid_counts(
            scores([1] * 100, np.arange(100) / 99), GROUP_COLUMNS
        )
    ).sort_values("step")
    assert grid_pdf.tp.tolist() == list(range(100, 0, -1))


def test_range_grid_handles_constant_scores(scores):
    grid_df = thresholds.build_range_grid(
        scores([0, 1], [0.25, 0.25]), GROUP_COLUMNS, decimals=9
    )
    assert set(rows(grid_df.select("threshold", "tp", "fp"))) == {(0.25, 1, 1)}


def test_keeps_default_threshold_when_metric_never_improves(scores):
    grid_df = thresholds.unit_grid_counts(scores([0, 0], [0.1, 0.2]), GROUP_COLUMNS)
    best_thresholds = {
        row.metric: row.threshold
        for row in thresholds.select_best_thresholds(grid_df, GROUP_COLUMNS).collect()
    }
    assert best_thresholds == {
        "precision": 0.5,
        "recall": 0.5,
        "f1": 0.5,
        "accuracy": 20 / 99,
    }
    assert rows(
        thresholds.sweep(grid_df, GROUP_COLUMNS).dropna().select("step", "best_for")
    ) == [(20, "accuracy")]
    with pytest.raises(ValueError, match="Unknown metric"):
        thresholds.sweep(grid_df, GROUP_COLUMNS, ["lift"])


def test_regression_metrics_handle_zero_and_constant_labels(table):
    df = table(
        "kind string, model string, actual double, prediction double",
        ("varied", "b", 0.0, 1.0),
        ("varied", "b", 4.0, 3.0),
        ("varied", "a", 0.0, -1.0),
        ("varied", "a", 4.0, 5.0),
        ("constant", "a", 0.0, 2.0),
    )
    assert rows(metrics.regression_report(df, ["kind"]), "kind", "model") == [
        ("constant", "a", 1, 2.0, 2.0, None, None, False),
        ("varied", "a", 2, 1.0, 1.0, 0.75, 25.0, True),
        ("varied", "b", 2, 1.0, 1.0, 0.75, 25.0, False),
    ]


def test_sigmoid_calibration_minimizes_validation_loss(spark, dirty_data, stored):
    result = to_pandas(queries.calibrate_sigmoid(spark, dirty_data))
    assert len(result) == (stored.split == "test").sum()
    np.testing.assert_allclose(
        result.calibrated,
        1 / (1 + np.exp(-result.slope * result.probability - result.intercept)),
    )
    for model, (slope, intercept) in (
        result.groupby("model")[["slope", "intercept"]].first().iterrows()
    ):
        validation_pdf = stored[
            (stored.model == model) & (stored.split == "validation")
        ]
        residuals = (
            1 / (1 + np.exp(-slope * validation_pdf.probability - intercept))
            - validation_pdf.true_label
        )
        assert (
            residuals @ validation_pdf.probability + slope,
            residuals.sum(),
        ) == pytest.approx((0, 0), abs=1e-8)


def test_calibrators_drop_rows_of_unfitted_models(scores):
    single_class_df = scores([1, 1], [0.2, 0.9])
    assert (
        calibration.SigmoidCalibration.fit(single_class_df)
        .transform(single_class_df)
        .isEmpty()
    )
    assert (
        calibration.IsotonicCalibration.fit(single_class_df.limit(0))
        .transform(single_class_df)
        .isEmpty()
    )


def isotonic_by_min_max(validation_pdf, probabilities):
    """Compute closed-form isotonic regression: the max over interval starts of the min over ends of the mean label."""
    points = validation_pdf.groupby("probability").true_label.agg(["sum", "count"])
    sums, counts = (np.append(0, points[name].cumsum()) for name in ("sum", "count"))
    curve = np.zeros(len(points))
    for start in range(len(points)):
        means = (sums[start + 1 :] - sums[start]) / (
            counts[start + 1 :] - counts[start]
        )
        curve[start:] = np.maximum(
            curve[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return np.interp(probabilities, points.index, curve)


def calibration_errors(labels, probabilities):
    bins = np.searchsorted(np.arange(1, 10) / 10, probabilities)
    likelihoods = np.clip(
        np.where(labels == 1, probabilities, 1 - probabilities), 2.0**-52, 1 - 2.0**-52
    )
    bin_errors = pd.Series(probabilities - labels).groupby(bins).mean()
    return {
        "brier": np.square(probabilities - labels).mean(),
        "log_loss": -np.log(likelihoods).mean(),
        "ece": bin_errors.abs().mean(),
    }


def test_isotonic_calibration_and_report_match_closed_form(spark, dirty_data, stored):
    result = (
        to_pandas(queries.calibrate_isotonic(spark, dirty_data))
        .set_index(["model", "id"])
        .sort_index()
    )
    report = to_pandas(queries.calibration_report(spark, dirty_data)).set_index(
        ["model", "metric"]
    )
    for model, test_pdf in (
        stored[stored.split == "test"].sort_values("id").groupby("model")
    ):
        expected = isotonic_by_min_max(
            stored[(stored.model == model) & (stored.split == "validation")],
            test_pdf.probability,
        )
        np.testing.assert_allclose(result.calibrated[model], expected, atol=1e-12)
        labels = test_pdf.true_label.to_numpy()
        assert report.before_value[model].to_dict() == pytest.approx(
            calibration_errors(labels, test_pdf.probability.to_numpy())
        )
        assert report.after_value[model].to_dict() == pytest.approx(
            calibration_errors(labels, expected.round(9))
        )


def test_reports_are_written_sorted_rounded_and_in_long_format(
    spark, small_data, tmp_path
):
    for job in (jobs.evaluate_models, jobs.compare_models, jobs.sweep_thresholds):
        job(spark, f"{small_data}/model_scores.parquet", str(tmp_path))
    auc_values = to_pandas(read_table(spark, f"{tmp_path}/evaluation.csv")).roc_auc
    assert (
        auc_values.is_monotonic_decreasing
        and auc_values.tolist() == auc_values.round(4).tolist()
    )
    for name, expected_count in {
        "comparison": 4,
        "comparison_long": 24,
        "best_thresholds": 16,
    }.items():
        assert read_table(spark, f"{tmp_path}/{name}.csv").count() == expected_count
