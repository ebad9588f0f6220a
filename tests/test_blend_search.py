"""Tests for the blend weight search against an exhaustive grid search in steps of 0.1."""

from itertools import combinations_with_replacement

import numpy as np
import pytest

from riskloom.kernels.blends import compute_best_case_histograms
from riskloom.kernels.ranking import UniformBins, auc_from_histogram
from riskloom.operators.blend_search import WeightSearch, search_weights
from tests.support import pairwise_auc, weight_grid

SCORE_MATRIX_SCHEMA = "true_label int, scores array<double>"


def generate_noisy_scores(seed, n_models, n_loans=200):
    """Generate labels and model scores from a shared latent risk, with a different noise level per model."""
    rng = np.random.default_rng(seed)
    risk = rng.normal(size=n_loans)
    logits = risk[:, None] + rng.normal(size=(n_loans, n_models)) * rng.uniform(
        0.5, 3, n_models
    )
    return (risk + rng.logistic(size=n_loans) > 0.5).astype(int), 1 / (
        1 + np.exp(-logits)
    )


def compute_rank_aucs(labels, scores, blends):
    """Compute the rank-based AUC of each blend, assuming no tied scores."""
    sorted_labels = labels[(np.array(blends) @ scores.T).argsort(axis=1)]
    n_defaults = labels.sum()
    return (
        sorted_labels @ np.arange(len(labels)) - n_defaults * (n_defaults - 1) / 2
    ) / (n_defaults * (len(labels) - n_defaults))


def run_search_in_memory(labels, scores):
    """Run the search without Spark and return the weights found and the number of regions and blends evaluated."""
    batch_sizes = []
    centered = scores - scores.mean(axis=0)

    def compute_histograms(order, weights, bins):
        batch_sizes.append(len(weights))
        return compute_best_case_histograms(
            centered[:, order],
            labels,
            weights,
            UniformBins(centered.min(), centered.max(), bins),
        )

    def evaluate_blends(blends):
        return dict(zip(blends, compute_rank_aucs(labels, scores, blends), strict=True))

    return WeightSearch(
        scores.shape[1], "auc", compute_histograms, evaluate_blends
    ).run(), sum(batch_sizes)


def create_score_matrix_df(table, labels, scores):
    return table(
        SCORE_MATRIX_SCHEMA, *zip(labels.tolist(), scores.tolist(), strict=True)
    )


@pytest.mark.parametrize("models", [6, 7, 8])
def test_search_is_within_tolerance_of_grid_search_on_noisy_datasets(models):
    grid = weight_grid(models)
    for seed in range(20):
        labels, scores = generate_noisy_scores(seed, models)
        weights, _ = run_search_in_memory(labels, scores)
        assert (
            pairwise_auc(labels, scores @ weights)
            >= compute_rank_aucs(labels, scores, grid).max() - 0.001
        ), seed


def test_no_blend_exceeds_its_region_upper_bound():
    (labels, scores), grid = generate_noisy_scores(1, 5), weight_grid(5)
    aucs = compute_rank_aucs(labels, scores, grid)
    for region in combinations_with_replacement([0.0, 0.2, 0.5], 2):
        (upper_bound,) = auc_from_histogram(
            compute_best_case_histograms(
                scores, labels, np.array([region]), UniformBins(0, 1, 256)
            ),
            tie_credit=1,
        )
        assert aucs[(grid[:, :2] == region).all(axis=1)].max() <= upper_bound


def test_prunes_regions_with_weight_on_uninformative_models():
    scores = np.random.default_rng(4).random((300, 9))
    labels = (
        scores[:, :3] @ [0.6, 0.3, 0.1] + np.random.default_rng(5).normal(0, 0.05, 300)
        > 0.5
    ).astype(int)
    assert run_search_in_memory(labels, scores)[1] < len(weight_grid(9)) / 2


@pytest.mark.parametrize("metric", ["auc", "f1", "tpr_fpr"])
def test_spark_search_matches_grid_search_for_seven_models(table, metric):
    labels, scores = generate_noisy_scores(2, 7)
    blends = np.vstack(
        [
            search_weights(create_score_matrix_df(table, labels, scores), 7, metric),
            weight_grid(7),
        ]
    )
    predictions = blends @ scores.T >= 0.5
    metric_values = {
        "auc": compute_rank_aucs(labels, scores, blends),
        "f1": 2 * (predictions @ labels) / (predictions.sum(axis=1) + labels.sum()),
        "tpr_fpr": predictions[:, labels == 1].mean(axis=1)
        - predictions[:, labels == 0].mean(axis=1),
    }[metric]
    assert metric_values[0] >= metric_values.max() - (
        0.001 if metric == "auc" else 1e-12
    )


def test_threshold_metrics_equal_weight_fallback_and_invalid_options(table):
    scores_df = table(SCORE_MATRIX_SCHEMA, (1, [0.1, 0.52]), (0, [0.9, 0.48]))
    assert (
        search_weights(scores_df, 2, "f1")
        == search_weights(scores_df, 2, "tpr_fpr")
        == (0.0, 1.0)
    )
    assert (
        search_weights(scores_df.filter("true_label = 1"), 2)
        == search_weights(scores_df.limit(0), 2)
        == (0.5, 0.5)
    )
    with pytest.raises(ValueError, match="Unknown metric"):
        search_weights(scores_df, 2, "lift")
    with pytest.raises(ValueError, match="Unknown search"):
        search_weights(scores_df, 2, search="lucky")


def test_search_is_exact_for_score_differences_below_histogram_resolution(table):
    eps = 1e-7
    repaid_rows = [
        (0, [0.3 + 3 * eps, 0.3 - eps]),
        (0, [0.3 - 17 * eps, 0.3 + 3 * eps]),
    ]
    assert search_weights(
        table(SCORE_MATRIX_SCHEMA, (1, [0.3, 0.3]), *repaid_rows), 2
    ) == (0.2, 0.8)
    assert search_weights(
        table(SCORE_MATRIX_SCHEMA, (1, [0.3, 0.3]), (1, [1.0, 1.0]), *repaid_rows), 2
    ) == (0.2, 0.8)


@pytest.mark.parametrize("search", ["complete", "greedy"])
def test_search_scales_to_twelve_models(table, search):
    scores = np.random.default_rng(4).random((300, 12))
    labels = (scores[:, :3] @ [0.6, 0.3, 0.1] > 0.5).astype(int)
    weights = search_weights(
        create_score_matrix_df(table, labels, scores), 12, search=search
    )
    assert len(weights) == 12 and min(weights) >= 0 and sum(weights) == pytest.approx(1)
    assert pairwise_auc(labels, scores @ weights) > 0.995
