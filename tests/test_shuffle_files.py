"""Tests that oversampling cleans up its shuffle files. All test data is synthetic."""

import time
from pathlib import Path

from riskloom.models.preparation import Experiment, Preprocessor
from riskloom.operators import resampling
from riskloom.operators.resampling import Oversampling


def test_oversampling_leaves_no_shuffle_files(spark, workspace):
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    loans = spark.range(200).selectExpr(
        "id", "'train' split", "int(id % 5 = 0) is_default", "array(sqrt(id)) vector"
    )
    experiment = Experiment(Preprocessor(), loans, "is_default", workspace)
    existing_files = list_shuffle_files()
    examples = experiment.oversampled(Oversampling(ratio=0.6))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - existing_files
    assert examples.rows.count() == 160 + 96


def test_large_smote_output_is_materialized_in_batches_without_broadcast(
    spark, workspace, monkeypatch
):
    vector_expr = "IF(id < 100, array(0D, 0D), array(sqrt(id), sin(id))) AS vector"
    loans = spark.range(600).selectExpr(
        "id", "int(id % 5 = 0) AS is_default", vector_expr
    )
    space = resampling.LoanSpace.of_vectors(workspace.stage_vectors(loans, 2))
    settings = Oversampling()
    batches = []
    expected = sorted(resampling.smote(space, settings).collect())

    def materialize_batch(df):
        batches.append(workspace.materialize(df))
        assert "SortMergeJoin" in df._jdf.queryExecution().sparkPlan().toString()
        return batches[-1]

    monkeypatch.setattr(resampling, "MAX_BROADCAST_VALUES", 0)
    monkeypatch.setattr(resampling, "MIN_PORTION_ROWS", 50)
    assert (
        sorted(
            resampling.materialize_smote(space, settings, materialize_batch)
            .select(*expected[0].asDict())
            .collect()
        )
        == expected
    )
    assert len(batches) == 3 and max(batch.count() for batch in batches) < 0.6 * len(
        expected
    )
