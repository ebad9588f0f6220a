"""Tests for shuffle volume and task partitioning during tree training, using synthetic data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD

from riskloom import resident
from riskloom.models import growing
from riskloom.models.boosting import BoostedClassifier
from riskloom.models.forests import ForestClassifier
from riskloom.models.preparation import Examples


@pytest.fixture(scope="module")
def examples(table):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(3_000, 4))
    labels = (vectors @ [2, 1, 1, 0] + rng.logistic(size=3_000) > 0).astype(int)
    loans = zip(range(3_000), vectors.tolist(), labels.tolist(), strict=True)
    return Examples.of(table("id int, vector array<double>, is_default int", *loans))


def assert_same_trees(actual, expected):
    np.testing.assert_equal(
        list(map(tuple, actual.trees)), list(map(tuple, expected.trees))
    )


def record_calls(monkeypatch, target, method_name):
    calls = []
    original_method = getattr(target, method_name)
    monkeypatch.setattr(
        target, method_name, lambda *args: calls.append(args) or original_method(*args)
    )
    return calls


def test_forest_shuffles_rows_in_batches_and_cleans_up_each_shuffle(
    examples, monkeypatch
):
    estimator = ForestClassifier(trees=4, depth=8)
    baseline = estimator.fit(examples)
    monkeypatch.setattr(growing, "MAX_SENT_ROWS", examples.count)
    finish_calls = record_calls(monkeypatch, growing.TreeGrower, "_finish")
    cleanup_calls = record_calls(monkeypatch, RDD, "cleanShuffleDependencies")
    assert_same_trees(replace(estimator, task_rows=1_200).fit(examples), baseline)
    assert len(finish_calls) == len(cleanup_calls) == 3 and all(
        len(trees) < 4 for *_, trees in finish_calls
    )


def test_shallow_trees_on_large_input_avoid_shuffle_and_cache_once_per_round(
    examples, monkeypatch
):
    estimator = BoostedClassifier(rounds=2, depth=4)
    baseline = estimator.fit(examples)
    shuffles = record_calls(monkeypatch, RDD, "partitionBy")
    cache_updates = record_calls(monkeypatch, resident.StatefulBlockCache, "step")
    assert_same_trees(replace(estimator, task_rows=2_000).fit(examples), baseline)
    assert (len(shuffles), len(cache_updates)) == (0, 2)


def test_rebalances_skewed_blocks_into_equal_partitions_with_one_fit_each(
    spark, monkeypatch
):
    monkeypatch.setattr(resident, "MIN_TASK_ROWS", 250)
    monkeypatch.setattr(resident, "MAX_TASK_ROWS", 250)
    blocks = spark.sparkContext.parallelize(
        [(0, np.arange(720)), (0, np.arange(720, 750)), (1, np.arange(250))], 3
    )
    partitions = resident.rebalance_blocks(blocks, [750, 250]).glom().collect()
    assert [
        [(fit_id, len(rows)) for fit_id, rows in partition] for partition in partitions
    ] == [[(0, 250)]] * 3 + [[(1, 250)]]
    assert sorted(
        np.concatenate([partition[0][1] for partition in partitions[:3]])
    ) == list(range(750))


def test_binary_feature_uses_only_leading_bins_and_preserves_threshold(table):
    loans = [(i, [float(i % 10 == 0), float(i)], int(i % 10 == 0)) for i in range(400)]
    examples = Examples.of(
        table("id int, vector array<double>, is_default int", *loans)
    )
    estimator = BoostedClassifier(rounds=1, feature_share=1.0)
    with growing.TreeGrower(estimator, [examples], [0.0]) as grower:
        assert grower.draw((0, 0), True, 1.0).used_bins.tolist() == [3, 64]
    (tree,) = estimator.fit(examples).trees
    assert (tree.feature[0], tree.threshold[0]) == (0, 0.0)


def test_unbalanced_tree_aggregates_small_and_large_nodes_in_same_passes(
    table, monkeypatch
):
    rng = np.random.default_rng(3)
    flags = rng.random((3_000, 12)) < 0.04
    labels = (2 * flags.sum(axis=1) + rng.logistic(size=3_000) > 1).astype(int)
    loans = zip(range(3_000), (1.0 * flags).tolist(), labels.tolist(), strict=True)
    examples = Examples.of(
        table("id int, vector array<double>, is_default int", *loans)
    )
    estimator = BoostedClassifier(rounds=1)
    baseline = estimator.fit(examples)
    shuffles = record_calls(monkeypatch, RDD, "partitionBy")
    passes = record_calls(monkeypatch, growing.TreeGrower, "_pass")
    assert_same_trees(replace(estimator, task_rows=1_000).fit(examples), baseline)
    assert (len(shuffles), len(passes)) == (0, estimator.depth)
