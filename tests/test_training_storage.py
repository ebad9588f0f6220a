"""Tests for the disk usage of training data preparation. All test data is synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from riskloom.models import preparation
from riskloom.models.boosting import BoostedClassifier
from riskloom.models.learners import Logistic
from riskloom.models.preparation import Experiment, Preprocessor
from riskloom.operators import ordering
from riskloom.operators.splits import ordered_split, split_by_date


def get_input_file_bytes(df):
    return sum(Path(urlparse(file).path).stat().st_size for file in df.inputFiles())


@pytest.fixture
def experiment(table, workspace):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 3))
    labels = (vectors @ [2, 1, 0] + rng.logistic(size=600) > 3).astype(int)
    loans = zip(
        range(600), ["train"] * 600, labels.tolist(), vectors.tolist(), strict=True
    )
    df = table("id bigint, split string, is_default int, vector array<double>", *loans)
    return Experiment(
        Preprocessor(), workspace.stage_vectors(df, 3), "is_default", workspace
    )


def test_staged_vectors_round_trip_using_less_than_half_the_storage(spark, workspace):
    flag_exprs = [f"pmod(xxhash64(id, {i}), 2) / 3D + sqrt({i})" for i in range(20)]
    df = spark.range(0, 150_000, 1, 1).selectExpr(
        f"array(sqrt(id), {', '.join(flag_exprs)}) AS vector", "id"
    )
    staged_df = workspace.stage_vectors(df, 21)
    checksum = ("count(*)", "bit_xor(xxhash64(*))")
    assert (
        staged_df.dtypes == df.dtypes
        and staged_df.selectExpr(*checksum).first() == df.selectExpr(*checksum).first()
    )
    assert (
        get_input_file_bytes(staged_df) < get_input_file_bytes(workspace.stage(df)) / 2
    )


def test_large_split_is_not_copied_and_trains_same_models(experiment, monkeypatch):
    copied = experiment.oversampled()
    stored_dfs = []
    materialize = experiment.workspace.materialize
    monkeypatch.setattr(preparation, "MAX_COPIED_ROWS", 100)
    monkeypatch.setattr(
        experiment.workspace,
        "materialize",
        lambda df: stored_dfs.append(materialize(df)) or stored_dfs[-1],
    )
    real = experiment.examples("train")
    in_place = experiment.oversampled()
    assert [df.count() for df in stored_dfs] == [in_place.count - real.count]
    assert sorted(in_place.rows.collect()) == sorted(copied.rows.collect())
    np.testing.assert_equal(
        *(
            tuple(BoostedClassifier(rounds=1).fit(dataset).trees[0])
            for dataset in (in_place, copied)
        )
    )
    np.testing.assert_allclose(
        *(Logistic().fit(dataset).curve.coefficients for dataset in (in_place, copied)),
        rtol=1e-9,
    )


@pytest.mark.parametrize("share", [0.0, 0.4, 0.9])
def test_split_by_date_does_not_materialize_unneeded_columns(table, monkeypatch, share):
    dates = ["Mar-2015", None, "2014-07-09", "soon", "Mar-2015"] * 4
    loans = table(
        "id bigint, issue_d string, title string",
        *zip([None, *range(19)], dates, "x" * 20, strict=True),
    )
    expected = ordered_split(loans, test_share=share).drop("row_no")
    stored_columns = []
    materialize = ordering.materialize
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: stored_columns.extend(df.columns) or materialize(df),
    )
    assert (
        split_by_date(loans, share).orderBy("id").collect()
        == expected.orderBy("id").collect()
    )
    assert "id" in stored_columns and "title" not in stored_columns


def test_class_weights_are_balanced_when_real_and_synthetic_rows_are_stored_separately(
    experiment, monkeypatch
):
    copied = experiment.oversampled()
    learner = Logistic(balanced=True)
    monkeypatch.setattr(preparation, "MAX_COPIED_ROWS", 100)
    in_place = experiment.oversampled()
    weight_totals = (
        in_place.weighted(balanced=True).groupBy("label").sum("weight").collect()
    )
    assert [total for _, total in weight_totals] == pytest.approx(
        [in_place.class_sizes[0]] * 2
    )
    np.testing.assert_allclose(
        *(learner.fit(dataset).curve.coefficients for dataset in (in_place, copied)),
        rtol=1e-9,
    )
