"""Tests that statistics computed for all folds at once match separate fits that each hold out one fold."""

import numpy as np
import pandas as pd
import pytest

from riskloom.columns import with_sql_columns
from riskloom.models.preparation import MODEL_CLEANING, Preprocessor
from riskloom.operators.cleaning import Cleaner
from riskloom.operators.fold_statistics import (
    NO_FOLD,
    POOLED_STATISTICS,
    summarize_excluding_folds,
)
from riskloom.operators.rows import deduplicate_by_key
from riskloom.sources.tables import read_table
from tests.support import INF, NAN, to_pandas, to_pandas_by_id, rows

STATISTICS = {
    **dict(zip(POOLED_STATISTICS, POOLED_STATISTICS, strict=True)),
    "lowest": 0.0,
    "q1": 0.25,
    "median": 0.5,
}


def reference_summary(values):
    finite = values[np.isfinite(values)]
    stats = [
        len(finite),
        len(values),
        finite.mean(),
        finite.std(),
        finite.std(ddof=0),
        finite.min(),
        finite.max(),
    ]
    return [*stats, *finite.quantile([0, 0.25, 0.5])]


@pytest.mark.parametrize("small_cell_rows", [3, 10_000])
def test_each_summary_excludes_held_out_fold(table, small_cell_rows):
    rng = np.random.default_rng(2)
    folds = rng.choice(4, 900, p=[0.6, 0.2, 0.1, 0.1])
    columns = {
        "drifting": rng.lognormal(folds, 1) - 3,
        "far from zero": 1e7 + rng.normal(size=900),
        "tied": rng.choice([0.0, 1.0, NAN, INF], 900),
        "constant but in one fold": np.where(folds == 1, 5, 0.1),
        "in one fold only": np.where(folds == 2, rng.random(900), NAN),
    }
    pdf = pd.DataFrame({"fold": folds, **columns})
    held_out_folds = [NO_FOLD, 0, 1, 2, 3]
    schema = ", ".join(["fold int", *(f"`{name}` double" for name in columns)])
    df = table(schema, *pdf.itertuples(index=False)).repartition(3)
    actual = to_pandas(
        summarize_excluding_folds(
            df, list(columns), STATISTICS, held_out_folds, small_cell_rows
        )
    )
    assert len(actual) == len(held_out_folds) * len(columns)
    for fold, name, *summary in actual.itertuples(index=False):
        np.testing.assert_allclose(
            summary, reference_summary(pdf[name][folds != fold]), rtol=1e-8, atol=1e-14
        )
    constant_summary = actual.set_index(["left_out", "feature"]).loc[
        1, "constant but in one fold"
    ]
    assert (constant_summary["mean"], constant_summary["std"]) == (0.1, 0)


def test_no_summary_when_only_fold_is_held_out_or_table_is_empty(table):
    summary_df = summarize_excluding_folds(
        table("fold int, x double", (0, 1.0)), ["x"], {"n": "count"}, [0, 1, 1]
    )
    assert rows(summary_df, "left_out") == [(1, "x", 1)]
    assert summarize_excluding_folds(
        table("fold int, x double"), ["x"], STATISTICS, [0]
    ).isEmpty()
    with pytest.raises(ValueError, match="cannot be pooled"):
        summarize_excluding_folds(
            table("fold int, x double"), ["x"], {"skew": "skewness"}, [0]
        )


def test_fit_folds_matches_separate_fits_without_leakage(spark, small_data, workspace):
    loans_df = with_sql_columns(
        deduplicate_by_key(read_table(spark, f"{small_data}/loans.parquet")),
        fold="int(pmod(hash(id), 3))",
    )
    fold_drift_exprs = {
        "annual_inc": "IF(fold = 1, 9 * annual_inc, annual_inc)",
        "purpose": "IF(fold = 1, 'a purpose of its own', purpose)",
        "title": "IF(fold = 1 OR pmod(id, 5) < 2, 'filled', NULL)",
    }
    staged_df = workspace.stage(with_sql_columns(loans_df, **fold_drift_exprs))
    preprocessor = Preprocessor(cleaner=Cleaner(MODEL_CLEANING))
    fitted_by_fold = preprocessor.fit_folds(staged_df, [NO_FOLD, 1])
    assert (
        "title" in fitted_by_fold[NO_FOLD].features
        and "title" not in fitted_by_fold[1].features
    )
    for fold, actual in fitted_by_fold.items():
        expected = preprocessor.fit(staged_df.where(f"fold <> {fold}"))
        assert (
            actual.engineer == expected.engineer
            and actual.features == expected.features
        )
        assert actual.cleaner.state.dropped == expected.cleaner.state.dropped
        assert (
            actual.cleaner.state.vocabulary.columns
            == expected.cleaner.state.vocabulary.columns
        )
        vectors = (
            np.stack(to_pandas_by_id(fitted.transform(staged_df, ["id"])).vector)
            for fitted in (actual, expected)
        )
        np.testing.assert_allclose(*vectors, rtol=1e-9, atol=1e-9)
