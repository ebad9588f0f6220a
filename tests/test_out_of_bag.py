"""Test out-of-bag predictions against each tree's bootstrap sample, using small synthetic tables."""

import numpy as np
import pytest
from riskloom.kernels.trees import BinnedBlock, TreeSampler
from riskloom.models.forests import ForestClassifier
from riskloom.models.preparation import Examples
from riskloom.sources.tables import write_table
from tests.support import to_pandas, pairwise_auc

FOREST_CLASSIFIER = ForestClassifier(trees=12, min_leaf_rows=1, index_bytes=20)


@pytest.fixture(scope="module")
def memorized(table):
    """Return examples with random labels and a forest overfitted to them."""
    rng = np.random.default_rng(11)
    records = zip(
        range(800),
        rng.random((800, 4)).tolist(),
        rng.integers(2, size=800).tolist(),
        strict=True,
    )
    examples = Examples.of(
        table("id int, vector array<double>, is_default int", *records)
    )
    return examples, FOREST_CLASSIFIER.fit(examples)


def test_row_is_scored_by_exactly_the_trees_that_did_not_sample_it(memorized):
    examples, forest = memorized
    train_rows = to_pandas(examples.rows).sort_values("example_id")
    block = BinnedBlock(
        0,
        train_rows.example_id.to_numpy().view(np.uint64),
        None,
        None,
        np.ones(len(train_rows)),
    )
    samplers = (
        TreeSampler(
            FOREST_CLASSIFIER.luck_of(tree_index)[0], False, None, None, 0, 0, 0
        )
        for tree_index in range(FOREST_CLASSIFIER.trees)
    )
    in_bag = np.array([sampler.weights(block) > 0 for sampler in samplers])
    assert in_bag.sum(axis=1).tolist() == [tree.row_count[0] for tree in forest.trees]
    tree_predictions = [
        tree.value[tree.routes(binned=False).leaves(np.stack(train_rows.vector).T)]
        for tree in forest.trees
    ]
    result = to_pandas(
        FOREST_CLASSIFIER.out_of_bag(forest, examples.rows, [12, 2], "false")
    ).sort_values("example_id")
    for tree_count in (2, 12):
        actual = result[result.tree_count == tree_count]
        expected = np.ma.masked_array(tree_predictions, in_bag)[:tree_count]
        assert actual.voters.tolist() == expected.count(axis=0).tolist()
        np.testing.assert_allclose(
            actual.prediction, expected.mean(axis=0).filled(np.nan)
        )


def test_overfitted_forest_has_chance_auc_out_of_bag_and_high_auc_in_sample(memorized):
    examples, forest = memorized
    oob, in_sample = (
        to_pandas(FOREST_CLASSIFIER.out_of_bag(forest, examples.rows, [12], flag))
        for flag in ("false", "true")
    )
    assert pairwise_auc(oob.dropna().label, oob.dropna().prediction) == pytest.approx(
        0.5, abs=0.07
    )
    assert pairwise_auc(in_sample.label, in_sample.prediction) > 0.95
    joined = to_pandas(forest.predict(examples.rows, "whole")).merge(
        in_sample, on="example_id"
    )
    np.testing.assert_allclose(joined.prediction, joined.whole)
    with pytest.raises(ValueError, match="between 1 and 12"):
        FOREST_CLASSIFIER.out_of_bag(forest, examples.rows, [13], "false")
