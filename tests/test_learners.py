"""Test each learner on synthetic data with a known signal, evaluating on held-out rows."""

from dataclasses import replace

import numpy as np
import pytest

from riskloom import resident
from riskloom.kernels.perceptron import AdamState, TrainingConfig, Perceptron
from riskloom.models import networks
from riskloom.models.boosting import (
    BoostedClassifier,
    BoostedRegressor,
    rounds_until_early_stop,
)
from riskloom.models.forests import ForestClassifier, ForestRegressor
from riskloom.models.learners import Logistic, best_iteration
from riskloom.models.networks import Network
from riskloom.models.predictors import load_predictor
from riskloom.models.preparation import Examples
from riskloom.operators.logistic import fit_logistic
from tests.support import to_pandas, pairwise_auc

FEATURES = ["strong", "weak", "noise", "constant", "wide"]
SMALL_BOOSTER = BoostedClassifier(rounds=60, depth=3, rate=0.2, patience=5)
CLASSIFIERS = {
    "logistic": Logistic(),
    "forest": ForestClassifier(trees=30, depth=5),
    "boosted": SMALL_BOOSTER,
    "network": Network(hidden=(8,), passes=20, rate=0.01, patience=3),
}


def generate_examples(table, seed, size, binary):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(size, 5)) * [1, 1, 1, 0, 1_000] + [0, 0, 0, 3, 5_000]
    signal = 2 * vectors[:, 0] + 0.7 * vectors[:, 1] - 2
    labels = (
        signal + rng.logistic(size=size) > 0
        if binary
        else signal + rng.normal(0, 0.3, size)
    )
    records = zip(
        range(size), vectors.tolist(), labels.astype(float).tolist(), strict=True
    )
    return Examples.of(
        table("id bigint, vector array<double>, y double", *records), "y"
    )


@pytest.fixture(scope="module")
def train(table):
    return generate_examples(table, 1, 2_500, binary=True)


@pytest.fixture(scope="module")
def held_out(table):
    return generate_examples(table, 2, 1_000, binary=True)


def collect_predictions(predictor, examples):
    return to_pandas(predictor.predict(examples.rows, "score")).sort_values(
        "example_id"
    )


@pytest.mark.parametrize("balanced", [False, True])
def test_logistic_regression_converges_to_regularized_optimum(train, balanced):
    predictor = Logistic(penalty=3.0, balanced=balanced).fit(train)
    scored = collect_predictions(predictor, train)
    weights = np.where(
        balanced & (scored.label == 1), (1 - scored.label).sum() / scored.label.sum(), 1
    )
    residuals = weights * (scored.score - scored.label).to_numpy()
    gradient = residuals @ np.stack(scored.vector) + 3 * np.array(
        predictor.curve.coefficients
    )
    np.testing.assert_allclose([*gradient, residuals.sum()], 0, atol=1e-5)


@pytest.mark.parametrize(
    "learner",
    [ForestRegressor(trees=20, depth=10), BoostedRegressor(rounds=30, depth=4)],
)
def test_regressor_explains_most_of_the_variance(table, learner):
    scored = collect_predictions(
        learner.fit(generate_examples(table, 3, 2_500, binary=False)),
        generate_examples(table, 4, 500, binary=False),
    )
    assert np.square(scored.score - scored.label).mean() < 0.1 * scored.label.var()


@pytest.mark.parametrize("rounds", [1, 2, 10])
def test_each_boosting_round_shrinks_noiseless_residuals_by_learning_rate(
    table, monkeypatch, rounds
):
    monkeypatch.setattr(resident, "STEPS_PER_CHECKPOINT", 4)
    records = ((n, [n % 4.0], n % 4 // 2) for n in range(40))
    examples = Examples.of(table("id int, vector array<double>, y int", *records), "y")
    scored = collect_predictions(
        BoostedRegressor(rounds=rounds, depth=1, rate=0.1).fit(examples), examples
    )
    np.testing.assert_allclose((scored.score - scored.label).abs(), 0.5 * 0.9**rounds)


def test_boosting_round_uses_best_split_and_newton_step(table):
    records = [
        (n, [float(n % 7), float(n % 5)], int(n % 5 > 2 or n % 11 == 0))
        for n in range(140)
    ]
    examples = Examples.of(table("id int, vector array<double>, y int", *records), "y")
    learner = BoostedClassifier(
        rounds=1,
        depth=1,
        rate=0.5,
        row_share=1,
        feature_share=1,
        penalty=2,
        balanced=False,
    )
    (tree,), labels = replace(learner, l1_penalty=0).fit(examples).trees, np.array(
        [label for *_, label in records]
    )
    base_rate = labels.mean()
    is_right = np.arange(140) % 5 > 2
    newton_steps = [
        (labels[mask] - base_rate).sum()
        / (mask.sum() * base_rate * (1 - base_rate) + 2)
        for mask in (~is_right, is_right)
    ]
    assert (tree.feature[0], tree.threshold[0]) == (1, 2) and tree.value[
        1:
    ] == pytest.approx(0.5 * np.array(newton_steps))


def test_boosted_tree_subsamples_class_balanced_rows(train):
    (tree,) = BoostedClassifier(rounds=1, depth=1).fit(train).trees
    assert tree.cover[0] == pytest.approx(0.8 * 2 * train.class_sizes[0] / 4, rel=0.05)


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_batched_fits_match_individual_fits_and_share_spark_jobs(
    spark, table, train, held_out, name
):
    overrides = {
        "boosted": {"rate": 0.9, "patience": 2},
        "network": {"passes": 4, "patience": 1, "local_steps": 12},
    }
    learner = replace(CLASSIFIERS[name], **overrides.get(name, {}))
    sc = spark.sparkContext
    train_sets = [
        train,
        generate_examples(table, 8, 700, binary=True),
        generate_examples(table, 9, 900, binary=True),
    ]

    def fit_and_count_jobs(job_group, datasets):
        sc.setJobGroup(job_group, job_group)
        predictors = learner.fit_each(datasets, [held_out] * len(datasets))
        sc.setLocalProperty("spark.jobGroup.id", None)
        return predictors, len(sc.statusTracker().getJobIdsForGroup(job_group))

    batched_models, batched_job_count = fit_and_count_jobs(name, train_sets)
    individual_models, job_counts = zip(
        *(
            fit_and_count_jobs(f"{name} {n}", [dataset])
            for n, dataset in enumerate(train_sets)
        ),
        strict=True,
    )
    for batched, (individual,) in zip(batched_models, individual_models, strict=True):
        np.testing.assert_allclose(
            collect_predictions(batched, held_out).score,
            collect_predictions(individual, held_out).score,
            atol=1e-9,
        )
    assert batched_job_count <= max(job_counts) + 1


def test_each_leaf_of_deep_tree_predicts_its_mean_residual(table):
    examples = generate_examples(table, 5, 600, binary=False)
    predictor = BoostedRegressor(rounds=1, depth=6, rate=1, min_leaf_rows=7).fit(
        examples
    )
    (tree,), scored = predictor.trees, collect_predictions(predictor, examples)
    labels_by_leaf = scored.groupby(
        tree.routes(binned=False).leaves(np.stack(scored.vector).T)
    ).label
    assert len(labels_by_leaf) > 32 and labels_by_leaf.size().min() >= 7
    np.testing.assert_allclose(scored.score, labels_by_leaf.transform("mean"))


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    network = Perceptron.initial(np.zeros(3), np.ones(3), (4, 3), seed=1)
    theta = network.parameters + rng.normal(0, 0.1, len(network.parameters))
    inputs = rng.normal(size=(20, 3))
    labels = rng.integers(0, 2, 20)
    weights = rng.random(20)

    def loss(parameters):
        perturbed = replace(network, parameters=parameters)
        logits = perturbed.log_odds(inputs)
        return (
            np.mean(weights * (np.logaddexp(0, logits) - labels * logits))
            + 0.01 * perturbed.squared_weights
        )

    config = TrainingConfig(batch_rows=20, rate=0.1, dropout=[0, 0], penalty=0.01)
    gradient = replace(network, parameters=theta).gradient(
        np.column_stack([inputs, labels, weights]), config, rng
    )
    expected = [
        (loss(theta + step) - loss(theta - step)) / 2e-6
        for step in 1e-6 * np.eye(len(theta))
    ]
    np.testing.assert_allclose(gradient, expected, atol=1e-8)


def test_dropout_rate_is_applied_per_hidden_layer():
    network = Perceptron.initial(np.zeros(1), np.ones(1), (900, 900, 900), seed=1)
    network = replace(network, parameters=np.abs(network.parameters) / 100)
    config = Network(hidden=(900, 900, 900), dropout=(0.6, 0.2)).descent(rate=0.1)
    gradient = network.gradient(
        np.ones((1, 3), np.float32), config, np.random.default_rng(1)
    )
    dropped_fractions = [
        (layer[-1] == 0).mean() for layer in network._layers(gradient)[:-1]
    ]
    assert dropped_fractions == pytest.approx([0.6, 0.2, 0.2], abs=0.05)


def test_averaging_preserves_adam_moments_and_step_count():
    initial_state = AdamState.at(
        Perceptron.initial(np.zeros(2), np.ones(2), (4,), seed=1)
    )
    rows = np.tile(np.float32([0.5, -1, 1, 1]), (10, 1))
    config = TrainingConfig(1, 0.05, [0], 0.001)
    halfway_state = initial_state.descend(rows[:5], config, [1])
    resumed_state = initial_state.averaged(
        halfway_state.weighted(3) + halfway_state.weighted(5)
    ).descend(rows[5:], config, [2])
    assert resumed_state.steps == 10
    np.testing.assert_allclose(
        resumed_state.weighted(1),
        initial_state.descend(rows, config, [3]).weighted(1),
        atol=1e-5,
    )


def test_network_auc_is_stable_across_partition_counts(table):
    def generate_nonlinear_examples(seed, size):
        rng = np.random.default_rng(seed)
        x = rng.normal(size=(size, 6))
        labels = (
            1.5 * x[:, 0] * x[:, 1]
            + x[:, 2]
            + np.abs(x[:, 3])
            - 2
            + rng.logistic(size=size)
            > 0
        )
        records = zip(range(size), x.tolist(), labels.astype(int).tolist(), strict=True)
        return Examples.of(
            table("id int, vector array<double>, is_default int", *records)
        )

    train = generate_nonlinear_examples(1, 24_000)
    validation = generate_nonlinear_examples(2, 5_000)
    learner = Network(
        hidden=(32, 16), passes=8, rate=0.01, batch_rows=64, local_steps=64
    )
    assert [replace(learner, workers=n).division(train.count) for n in (1, 4, 16)] == [
        (1, 6),
        (4, 2),
        (16, 1),
    ]
    histories = [
        replace(learner, workers=n).fit(train, validation).history for n in (1, 4, 16)
    ]
    aucs = [max(record.validation_auc for record in history) for history in histories]
    assert np.ptp(aucs) < 0.01 and min(aucs) > 0.8


def test_local_steps_between_worker_syncs_are_bounded_for_any_row_count():
    for row_count in (500, 10_000, 10_001, 10**6, 10**10):
        workers, sync_rounds = Network().division(row_count)
        assert (
            row_count / (workers * sync_rounds)
            <= Network.local_steps * Network.batch_rows
            and sync_rounds <= 32
        )


def test_learning_rate_is_reduced_after_each_plateau():
    learner = Network(rate=8, plateau_patience=2, plateau_gain=0.1, lowest_rate=1.5)
    losses = [5, 4.95, 4.85, 4.8, 4.76, 9, 9, 4.7, 9, 9, 9, 9]
    assert [learner.next_rate(losses[:epoch]) for epoch in range(13)] == [8] * 5 + [
        4
    ] * 2 + [2] * 3 + [1.5] * 3


def test_network_records_metrics_each_epoch_and_keeps_best_weights(train, held_out):
    predictor = Network(hidden=(8, 4), rate=0.05, patience=3, plateau_patience=1).fit(
        train, held_out
    )
    (best,) = (record for record in predictor.history if record.is_best)
    assert best.pass_no == best_iteration(
        [record.validation_auc for record in predictor.history]
    )
    assert (
        len(predictor.history) == best.pass_no + 3
        and predictor.history[-1].learning_rate < 0.05
    )
    hidden_weights = np.r_[
        predictor.network.parameters[:40], predictor.network.parameters[48:80]
    ]
    for name, examples in {"train": train, "validation": held_out}.items():
        scored = collect_predictions(predictor, examples)
        log_loss = -np.log(
            np.where(scored.label, scored.score, 1 - scored.score)
        ).mean()
        assert getattr(best, f"{name}_loss") == pytest.approx(
            log_loss + 0.001 * np.square(hidden_weights).sum(), 1e-5
        )
        assert getattr(best, f"{name}_auc") == pytest.approx(
            pairwise_auc(scored.label, scored.score), abs=1e-4
        )


def test_unconverged_fit_warns(train):
    with pytest.warns(RuntimeWarning, match="did not converge in 2 steps"):
        fit_logistic(train.weighted(balanced=False), max_steps=2)


def test_boosting_stops_early_and_keeps_best_round(train, held_out):
    predictor = SMALL_BOOSTER.fit(train, held_out)
    (best,) = (record for record in predictor.history if record.is_best)
    assert (
        len(predictor.history) == best.round_no + 5 < 60
        and predictor.tree_count == best.round_no
    )
    for examples, auc in ((train, best.train_auc), (held_out, best.validation_auc)):
        scored = collect_predictions(predictor, examples)
        assert pairwise_auc(scored.label, scored.score) == pytest.approx(
            auc, abs=0.0002
        )


def test_early_stopping_patience_resets_only_on_strict_improvement():
    assert rounds_until_early_stop([], patience=2) == 3
    assert rounds_until_early_stop([0.5, 0.6, 0.6, 0.6], patience=2) == 0
    assert rounds_until_early_stop([0.5, 0.6, 0.5, 0.7], patience=2) == 2


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_single_class_training_data_raises(table, name):
    examples = Examples.of(
        table(
            "id int, vector array<double>, is_default int", (1, [1.0], 0), (2, [2.0], 0)
        )
    )
    with pytest.raises(ValueError, match="both"):
        CLASSIFIERS[name].fit(examples)


def test_network_parameters_are_unchanged_when_workers_share_a_task(
    spark, train, monkeypatch
):
    learner = Network(hidden=(4,), passes=1, workers=4)
    task_counts = []
    run_sync_round = networks._run_leg

    def spy_on_sync_round(blocks, *args):
        task_counts.append(blocks.getNumPartitions())
        run_sync_round(blocks, *args)

    def fit_with_parallelism(cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        return learner.fit(train).network.parameters

    monkeypatch.setattr(networks, "_run_leg", spy_on_sync_round)
    np.testing.assert_allclose(
        fit_with_parallelism(2), fit_with_parallelism(4), atol=1e-6
    )
    assert task_counts == [2, 4]
