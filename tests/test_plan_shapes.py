"""Test the physical plan properties that keep the jobs scalable."""

import re

import pytest

from riskloom.plans import evaluation, features, lending, portfolio, sampling


@pytest.fixture
def plan(spark, small_data, capsys):
    def explain(query):
        query(spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text):
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_features_avoid_shuffles_and_prune_unused_columns(plan):
    plan_text = plan(features.time_features)
    assert count_shuffles(plan_text) == 0
    assert (
        "ReadSchema: struct<id:bigint,issue_d:string,emp_length:string,earliest_cr_line:string>"
        in plan_text
    )


@pytest.mark.parametrize(
    "query",
    [portfolio.stressed_loans, lending.recourse_options, lending.application_advice],
)
def test_what_if_scoring_shuffles_once_before_explode_and_stays_in_jvm(plan, query):
    plan_text = plan(query)
    assert count_shuffles(plan_text) == 1
    assert not re.search("Join|Cartesian|Python|Arrow|loan_desc", plan_text)
    assert "row_number(), 1, Partial" in plan_text


def test_filters_are_pushed_down_to_scan(plan):
    assert "EqualTo(split,validation)" in plan(evaluation.best_threshold_grid)
    assert "GreaterThanOrEqual(loan_amnt,1000.0)" in plan(lending.price_approved_loans)


@pytest.mark.parametrize(
    "query",
    [
        evaluation.roc_curve,
        sampling.stratified_folds,
        sampling.default_neighbors,
        portfolio.portfolio_summary,
    ],
)
def test_ordering_quantiles_and_neighbors_avoid_single_partition_and_cross_join(
    plan, query
):
    assert not re.search(
        r"SinglePartition|Cartesian|NestedLoop|percentile\(", plan(query)
    )
