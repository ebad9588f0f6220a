"""Tests for profiling and collinearity, using hand-built edge cases and NumPy and pandas reference results."""

import numpy as np
import pandas as pd
import pytest

from riskloom.jobs.intake import profile_table
from riskloom.operators import collinearity
from riskloom.session import tuned
from tests.support import NAN, to_pandas, rows


def test_correlations_use_pairwise_deletion_and_are_stable_with_large_offset(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"a": rng.normal(size=300), "empty": NAN})
    pdf["offset"] = 1e9 + np.round(pdf.a + rng.normal(size=300), 3)
    pdf["sparse"] = np.where(pdf.index < 40, pdf.a**3, NAN)
    pdf["constant_on_sparse"] = np.where(pdf.index < 40, 0.1, pdf.a)
    matrix = collinearity.correlation_matrix(
        spark.createDataFrame(pdf).repartition(3), list(pdf)
    ).collect()
    expected = pdf.assign(offset=pdf.offset - 1e9).corr()
    assert len(matrix) == 10
    for a, b, count, correlation in matrix:
        assert count == len(pdf[[a, b]].dropna())
        is_undefined = "empty" in (a, b) or {a, b} == {"sparse", "constant_on_sparse"}
        assert correlation == (
            None if is_undefined else pytest.approx(expected[a][b], rel=1e-7)
        )


def brute_force_vif(pdf, feature):
    scaled = pdf / np.linalg.norm(pdf, axis=0)
    predictors = scaled.drop(columns=feature)
    return (
        1
        / np.square(
            scaled[feature]
            - predictors @ np.linalg.lstsq(predictors, scaled[feature])[0]
        ).sum()
    )


def test_perfectly_collinear_features_have_null_vif_and_do_not_affect_others(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(4).normal(size=(50, 3)), columns=["a", "b", "free"]
    )
    input_df = spark.createDataFrame(
        pdf.assign(total=1e6 * (pdf.a + pdf.b), constant=1.0)
    )
    actual = {
        row.feature: (row.vif, row.high_vif)
        for row in collinearity.variance_inflation(input_df, input_df.columns).collect()
    }
    expected = dict.fromkeys(["a", "b", "total"], (None, True))
    assert actual == expected | {
        "free": (pytest.approx(brute_force_vif(pdf, "free")), False)
    }
    assert collinearity.variance_inflation(
        input_df.limit(0), input_df.columns
    ).isEmpty()


def test_correlations_match_pandas_with_multiple_arrow_batches_per_task(spark, table):
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame(rng.normal(1e6, 1, (200, 3)).cumsum(axis=1), columns=list("abc"))
    pdf = pdf.mask(rng.random(pdf.shape) < 0.4)
    input_df = table("a double, b double, c double", *pdf.to_numpy().tolist()).coalesce(
        2
    )
    with tuned(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = to_pandas(collinearity.correlation_matrix(input_df, list("abc")))
    expected = [
        pdf[a].corr(pdf[b])
        for a, b in zip(actual.feature_a, actual.feature_b, strict=True)
    ]
    np.testing.assert_allclose(actual.correlation, expected)
