"""Test ranks, running totals, quantiles and splits against an in-memory sort."""

import math
import re

import numpy as np
import pandas as pd
import pytest

from riskloom.operators.ordering import (
    top_ranked,
    with_row_numbers,
    with_running_totals,
)
from riskloom.operators.quantiles import summarize, summarize_columns
from riskloom.operators.splits import ordered_split, stratified_folds, stratified_split
from riskloom.session import tuned
from tests.support import INF, NAN, to_pandas, collect_column, rows

QUANTILES = {"q0": 0.0, "q10": 0.1, "q50": 0.5, "q60": 0.6, "q100": 1.0}


def test_running_totals_and_look_ahead_span_partition_boundaries(table):
    rng = np.random.default_rng(1)
    groups = rng.choice(["hot", "hot", "hot", "cold", None], 400).tolist()
    input_df = table(
        "g string, x int, n bigint",
        *zip(groups, rng.permutation(400), rng.integers(0, 9, 400), strict=True),
    )
    result = to_pandas(
        with_running_totals(input_df, ["g"], ["-x"], ["n"], look_ahead=True)
    ).sort_values("x", ascending=False)
    amounts = result.groupby("g", dropna=False).n
    assert len(result) == 400
    assert result.running_n.tolist() == amounts.cumsum().tolist()
    assert result.total_n.tolist() == amounts.transform("sum").tolist()
    np.testing.assert_array_equal(result.next_n, amounts.shift(-1))


def test_row_numbers_follow_code_point_order_with_nulls_first(table):
    sorted_values = [None, "", "10", "2", "B", "a", "é", "～", "😀"]
    numbered_df = with_row_numbers(
        table("x string", *((x,) for x in reversed(sorted_values))), [], ["x"]
    )
    assert rows(numbered_df, "row_no") == [
        (x, row_number, 9) for row_number, x in enumerate(sorted_values, 1)
    ]


def test_partition_totals_are_broadcast_when_auto_broadcast_is_disabled(spark, capsys):
    with tuned(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with_row_numbers(spark.range(100), [], ["id"]).explain()
    plan = capsys.readouterr().out
    assert (
        re.search("BroadcastHashJoin.*BuildRight", plan)
        and plan.count("Exchange hashpartitioning") == 1
    )


def test_top_ranked_breaks_ties_by_secondary_sort_keys(table):
    input_df = table("name string, n int", ("b", 2), ("a", 2), ("c", 3), ("d", 1))
    assert rows(top_ranked(input_df, ["-n", "name"], 3, "place"), "place") == [
        (1, "c", 3),
        (2, "a", 2),
        (3, "b", 2),
    ]


@pytest.mark.parametrize("small_cell_rows", [2, 10_000])
def test_quantiles_are_exact_for_any_distribution(table, small_cell_rows):
    rng = np.random.default_rng(2)
    samples = {
        "heavy tail": rng.lognormal(0, 4, 1_000),
        "a third tied": np.append(np.zeros(300), rng.normal(0, 1, 600)),
        "bunched": np.append(0.5 + 1e-13 * rng.random(500), [-1e308, 1e308]),
        "denormal": np.array([0.0, 5e-324, 5e-324, 0.0, 1e-323]),
        "constant": np.full(50, 0.1),
        "single": np.array([7.0]),
        None: np.array([1.0, 2.0]),
    }
    input_df = table(
        "g string, value double",
        *((name, x) for name, sample in samples.items() for x in sample.tolist()),
    )
    actual = {
        name: quantiles
        for name, *quantiles in summarize(
            input_df, ["g"], QUANTILES, small_cell_rows
        ).collect()
    }
    assert actual.keys() == samples.keys()
    for name, sample in samples.items():
        np.testing.assert_allclose(
            actual[name],
            np.quantile(sample, list(QUANTILES.values())),
            rtol=1e-14,
            atol=5e-324,
        )


def test_column_summaries_ignore_non_finite_values(table):
    input_df = table(
        "a double, `no values` double",
        (1.0, None),
        (NAN, NAN),
        (INF, -INF),
        (4.0, None),
    )
    summary = summarize_columns(
        input_df,
        input_df.columns,
        {"n": "count", "all": "rows", "mean": "mean", "median": 0.5},
    )
    assert rows(summary, "feature") == [
        ("a", 2, 4, 2.5, 2.5),
        ("no values", 0, 4, None, None),
    ]
    assert rows(summarize_columns(input_df.limit(0), ["a"], {"median": 0.5})) == []
    assert rows(summarize_columns(input_df, [], {"median": 0.5})) == []


def make_labelled_df(spark, repaid, defaulted):
    return spark.range(repaid + defaulted).selectExpr(
        "id", f"int(id < {defaulted}) AS is_default"
    )


@pytest.mark.parametrize(("repaid", "defaulted"), [(803, 199), (15, 1), (20, 0)])
def test_split_sizes_are_exact_within_each_label(spark, repaid, defaulted):
    sizes = to_pandas(
        stratified_split(make_labelled_df(spark, repaid, defaulted))
    ).value_counts(["is_default", "split"])
    for label, size in enumerate([repaid, defaulted]):
        test_size = math.ceil(size / 5)
        validation_size = math.ceil((size - test_size) * 3 / 16)
        actual = [
            sizes.get((label, split), 0) for split in ("train", "validation", "test")
        ]
        assert actual == [
            size - test_size - validation_size,
            validation_size,
            test_size,
        ]


def test_split_depends_on_seed_but_not_on_partitioning_or_id_order(spark):
    loans = make_labelled_df(spark, 1_600, 400)
    baseline = collect_column(stratified_split(loans), "split")
    assert baseline == collect_column(
        stratified_split(loans.repartition(7).sortWithinPartitions(-loans.id)), "split"
    )
    assert baseline != collect_column(stratified_split(loans, seed=1), "split")
    assert abs(np.corrcoef(np.array(baseline) == "test", range(2_000))[0, 1]) < 0.07


@pytest.mark.parametrize(("repaid", "defaulted"), [(102, 32), (104, 33), (3, 1)])
def test_fold_sizes_are_balanced_per_label_and_overall(spark, repaid, defaulted):
    folds = to_pandas(stratified_folds(make_labelled_df(spark, repaid, defaulted)))
    sizes = pd.crosstab(folds.fold, folds.is_default).reindex(range(5), fill_value=0)
    assert sizes.sum().tolist() == [repaid, defaulted]
    assert max(np.ptp(sizes[0]), np.ptp(sizes[1]), np.ptp(sizes.sum(axis=1))) <= 1


def test_ordered_split_assigns_latest_loans_to_test_set(table):
    dates = ["Feb-2016", "n/a", "2016-02-01", "Dec-2015", None, "feb-2016"]
    split_df = ordered_split(table("id int, issue_d string", *enumerate(dates)))
    assert collect_column(split_df, "id", "row_no") == [1, 4, 3, 0, 2, 5]
    assert collect_column(split_df, "split", "row_no") == ["train"] * 4 + ["test"] * 2


def test_invalid_split_parameters_raise(spark):
    with pytest.raises(ValueError, match="shares"):
        stratified_split(
            make_labelled_df(spark, 5, 5), test_share=0.6, validation_share=0.4
        )
    with pytest.raises(ValueError, match="two folds"):
        stratified_folds(make_labelled_df(spark, 5, 5), folds=1)
