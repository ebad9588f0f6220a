"""Tests for saving, loading and scoring with a forest too large for one RPC message, using synthetic data."""

import pickle
from pathlib import Path

import numpy as np
import pytest
from pyspark import Broadcast, SparkContext
from pyspark.sql import udf
from pyspark.sql.classic.dataframe import DataFrame

from riskloom.kernels.trees import summed_predictions
from riskloom.models import predictors
from riskloom.models.forests import ForestRegressor
from riskloom.models.preparation import Examples


@pytest.fixture(scope="module")
def grown(table):
    rng = np.random.default_rng(4)
    loans = zip(
        range(900), rng.random((900, 3)).tolist(), rng.random(900).tolist(), strict=True
    )
    examples = Examples.of(table("id int, vector array<double>, y double", *loans), "y")
    return examples, ForestRegressor(trees=6, min_leaf_rows=1).fit(examples)


def test_save_splits_trees_into_bounded_files_and_overwrites_existing(
    spark, grown, tmp_path, monkeypatch
):
    forest, model_dir = grown[1], str(tmp_path)
    node_count = sum(len(tree.node_no) for tree in forest.trees)
    monkeypatch.setattr(predictors, "NODES_PER_FILE", node_count // 3)
    predictors.ForestPredictor(forest.trees[:1]).save(spark, model_dir)
    forest.save(spark, model_dir)
    assert len(list(Path(model_dir, predictors.TREES_FILE).glob("*.parquet"))) == 3
    loaded = predictors.load_predictor(spark, model_dir)
    np.testing.assert_equal(
        list(map(tuple, loaded.trees)), list(map(tuple, forest.trees))
    )
    assert (
        forest.nodes(spark, "abc").select("tree_no", "node_no").distinct().count()
        == node_count
    )


def test_serialized_udf_closure_excludes_trees(grown, monkeypatch):
    (examples, forest), original_wrap, closure_sizes = grown, udf._wrap_function, []

    def record_closure_size(*args):
        wrapped_function = original_wrap(*args)
        closure_sizes.append(wrapped_function.command().size())
        return wrapped_function

    monkeypatch.setattr(udf, "_wrap_function", record_closure_size)
    assert (
        forest.predict(examples.rows, "score").filter("score BETWEEN 0 AND 1").count()
        == examples.count
    )
    assert max(closure_sizes) < sum(tree.value.nbytes for tree in forest.trees) / 2


def test_save_excludes_trees_from_serialized_tasks_and_destroys_broadcasts(
    spark, grown, tmp_path, monkeypatch
):
    forest = grown[1]
    original_write = DataFrame.write.fget
    partition_sizes = []
    destroy_calls = []
    serializer = spark.sparkContext._jsc.sc().env().closureSerializer().newInstance()
    original_destroy = Broadcast.destroy

    def record_partition_sizes(df):
        for partition in df._jdf.queryExecution().toRdd().partitions():
            partition_sizes.append(
                serializer.serialize(
                    partition, spark._jvm.scala.reflect.ClassTag.Any()
                ).remaining()
            )
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(record_partition_sizes))
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda broadcast: destroy_calls.append(original_destroy(broadcast)),
    )
    predictors.ForestPredictor(forest.trees * 10).save(spark, str(tmp_path))
    assert max(partition_sizes) < sum(tree.value.nbytes for tree in forest.trees)
    assert len(destroy_calls) == len(partition_sizes)


def test_scoring_halves_broadcast_size_without_changing_predictions(grown, monkeypatch):
    (examples, forest), original_broadcast, broadcast_sizes = (
        grown,
        SparkContext.broadcast,
        [],
    )
    raw_trees = [(tree.routes(binned=False), tree.value) for tree in forest.trees]

    def record_broadcast_size(sc, value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", record_broadcast_size)
    vectors, scores = zip(
        *forest.predict(examples.rows, "score").select("vector", "score").collect(),
        strict=True
    )
    np.testing.assert_array_equal(
        scores, summed_predictions(raw_trees, np.array(vectors)) / forest.tree_count
    )
    assert 0 < sum(broadcast_sizes) < len(pickle.dumps(raw_trees)) / 2
