"""Test fitted trees against a brute-force split search and for determinism across execution strategies."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from riskloom import resident
from riskloom.kernels import growth
from riskloom.kernels.trees import BinnedBlock, TreeSampler
from riskloom.models import growing
from riskloom.models.boosting import BoostedClassifier
from riskloom.models.forests import ForestClassifier
from riskloom.models.preparation import Examples
from tests.support import to_pandas

RANDOM = np.random.default_rng(7)
VECTORS = RANDOM.integers(0, [9, 5, 2, 12], (1_500, 4)).astype(float)
LABELS = (VECTORS @ [0.3, -0.4, 1, 0] + RANDOM.logistic(size=1_500) > 2).astype(int)
REGULARIZED_BOOSTER = BoostedClassifier(
    3, 5, 0.3, row_share=1, feature_share=1, min_child_weight=9, min_split_gain=1.5
)
LEARNERS = {
    "boosted": BoostedClassifier(rounds=3, depth=4),
    "forest": ForestClassifier(trees=3, depth=4),
}


@pytest.fixture(scope="module")
def examples(table):
    loans = zip(range(len(LABELS)), VECTORS.tolist(), LABELS.tolist(), strict=True)
    return Examples.of(table("id int, vector array<double>, is_default int", *loans))


def brute_force_tree_nodes(learner, gradients, hessians, rows, node_no=1):
    """Return (node number, row count, gradient, cover, feature, threshold, gain, leaf value) per subtree node."""

    def soft_threshold(indices):
        return np.sign(total := gradients[indices].sum()) * max(
            abs(total) - learner.l1_penalty, 0
        )

    def score(indices):
        return soft_threshold(indices) ** 2 / (
            hessians[indices].sum() + learner.penalty
        )

    splits = []
    stats = (node_no, len(rows), gradients[rows].sum(), hessians[rows].sum())
    for feature, values in enumerate(VECTORS[rows].T):
        for threshold in np.unique(values)[:-1]:
            children = rows[values <= threshold], rows[values > threshold]
            if (
                min(hessians[child].sum() for child in children)
                >= learner.min_child_weight
            ):
                splits.append(
                    (
                        sum(map(score, children)) - score(rows),
                        feature,
                        threshold,
                        children,
                    )
                )
    gain, feature, threshold, children = max(
        splits, key=lambda split: split[0], default=(0,) * 4
    )
    if gain < learner.min_split_gain or node_no >= 2**learner.depth:
        return [
            (
                *stats,
                np.nan,
                np.nan,
                np.nan,
                -learner.rate * soft_threshold(rows) / (stats[3] + learner.penalty),
            )
        ]
    subtrees = (
        brute_force_tree_nodes(learner, gradients, hessians, c, n)
        for n, c in enumerate(children, 2 * node_no)
    )
    return sorted(
        [
            (*stats, feature, threshold, gain, np.nan),
            *(node for nodes in subtrees for node in nodes),
        ]
    )


def assert_same_trees(actual, expected):
    np.testing.assert_equal(
        list(map(tuple, actual.trees)), list(map(tuple, expected.trees))
    )


@pytest.mark.parametrize("l1_penalty", [0.0, 2.0])
def test_regularized_trees_match_brute_force_split_search(spark, examples, l1_penalty):
    learner = replace(REGULARIZED_BOOSTER, l1_penalty=l1_penalty)
    predictor = learner.fit(examples)
    margins = np.zeros(len(LABELS))
    nodes = (
        to_pandas(predictor.nodes(spark, "0123")).astype(float).sort_values("node_no")
    )
    weights = np.where(LABELS, (1 - LABELS).sum() / LABELS.sum(), 1)
    for tree_no, tree in enumerate(predictor.trees, 1):
        probabilities = 1 / (1 + np.exp(-margins))
        derivatives = weights * (probabilities - LABELS), weights * probabilities * (
            1 - probabilities
        )
        expected = brute_force_tree_nodes(learner, *derivatives, np.arange(len(LABELS)))
        np.testing.assert_allclose(
            nodes[nodes.tree_no == tree_no].iloc[:, 1:], expected, atol=1e-7
        )
        assert 15 < len(expected) < 63
        margins += tree.value[tree.routes(binned=False).leaves(VECTORS.T)]


@pytest.mark.parametrize(
    "task_rows",
    [0, 500],
    ids=["all nodes summed by Spark", "small nodes finished by tasks"],
)
@pytest.mark.parametrize("name", LEARNERS)
def test_trees_are_identical_regardless_of_partitioning_and_batching(
    spark, examples, monkeypatch, name, task_rows
):
    baseline = LEARNERS[name].fit(examples)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    repartitioned = replace(examples, rows=examples.rows.repartition(3))
    cached_before = len(get_cached_rdds())
    monkeypatch.setattr(resident, "MIN_TASK_ROWS", 300)
    monkeypatch.setattr(growing, "MAX_PASS_SUMS", 1_000)
    monkeypatch.setattr(growth, "MAX_FRONT_SUMS", 1_600)
    assert_same_trees(
        replace(LEARNERS[name], task_rows=task_rows).fit(repartitioned), baseline
    )
    assert len(get_cached_rdds()) <= cached_before


def test_boosting_recovers_from_checkpoint_after_cache_eviction(
    spark, examples, monkeypatch
):
    learner = replace(LEARNERS["boosted"], rounds=6)
    original_step = resident.StatefulBlockCache.step
    baseline = learner.fit(examples)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    checkpoint_counts = []

    def step_with_eviction(blocks, update_fn):
        for rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            rdd.unpersist(True)
        checkpoint_counts.append(
            len(set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before)
        )
        return original_step(blocks, update_fn)

    monkeypatch.setattr(resident, "STEPS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(resident.StatefulBlockCache, "step", step_with_eviction)
    assert_same_trees(learner.fit(examples), baseline)
    assert (
        checkpoint_counts == [0, 0, 1, 1, 1, 1]
        and set(checkpoint_dir.glob("*/rdd-*")) <= checkpoints_before
    )


def test_forest_caches_rows_once_and_keeps_node_index_within_memory_budget(
    spark, examples, monkeypatch
):
    learner = ForestClassifier(trees=7, depth=3)
    original_step = resident.StatefulBlockCache.step
    usage = []
    baseline = learner.fit(examples)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = len(get_cached_rdds())

    def step_with_usage_tracking(blocks, update_fn):
        sums = original_step(blocks, update_fn)
        index_bytes = blocks.pairs.map(
            lambda pair: sum(nodes.nbytes for nodes in pair[1][1].values())
        ).sum()
        usage.append(
            (len(get_cached_rdds()) - cached_before <= 2, index_bytes / examples.count)
        )
        return sums

    monkeypatch.setattr(resident.StatefulBlockCache, "step", step_with_usage_tracking)
    assert_same_trees(replace(learner, index_bytes=13).fit(examples), baseline)
    assert usage == [(True, 12), (True, 12), (True, 4)]


def test_rows_and_features_are_sampled_uniformly():
    ids = np.random.default_rng(1).integers(2**64, size=100_000, dtype=np.uint64)
    block = BinnedBlock(0, ids, None, None, np.ones(len(ids)))
    sampler = TreeSampler(np.uint64(5), False, None, np.arange(20), 4, 8, 1)
    weights = sampler.weights(block)
    assert (weights.mean(), weights.var(), (weights == 0).mean()) == pytest.approx(
        (1, 1, 1 / np.e), abs=0.015
    )
    assert sampler._replace(row_share=0.8).weights(block).mean() == pytest.approx(
        0.8, abs=0.005
    )
    features = sampler.features_of(np.arange(1, 10_001))
    assert (np.diff(features) > 0).all() and np.bincount(
        features.ravel()
    ) == pytest.approx(2_000, rel=0.08)


@pytest.mark.parametrize(
    "changes", [{"depth": 31}, {"bins": 300}, {"l1_penalty": -1}, {"row_share": 0}]
)
def test_rejects_invalid_hyperparameters(examples, changes):
    with pytest.raises(ValueError, match="need|must"):
        BoostedClassifier(**changes).fit(examples)
