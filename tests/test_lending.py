"""Test decisions, pricing, recommendations and recourse using scorers simple enough to verify by hand."""

from dataclasses import dataclass

import pytest

from riskloom.columns import with_sql_columns
from riskloom.jobs import lending as jobs
from riskloom.models.scorer import Scorer
from riskloom.operators import decisions, recourse
from riskloom.plans import lending as queries
from riskloom.plans.portfolio_sql import EXPECTED_LOSS_RUN
from riskloom.sources.files import read_json, write_json
from riskloom.sources.tables import read_table
from tests.support import (
    INF,
    NAN,
    to_pandas,
    collect_column,
    read_pandas,
    rows,
    run_sql,
)

LOAN_SCHEMA = (
    "id int, fico_range_low double, dti double, loan_amnt double, revol_util string"
)
BASE_APPLICATION = {
    "loan_amnt": 15_000,
    "fico_range_low": 700,
    "annual_inc": 60_000,
    "dti": 20,
    "revol_util": 50,
    "term": 0,
    "delinq_2yrs": 0,
    "inq_last_6mths": 0,
    "emp_length": 5,
}


@dataclass
class SqlScorer(Scorer):
    """A scorer that computes each target from a SQL expression."""

    pd: str
    lgd: str = "0.5"
    ead: str = "1000"

    def score(self, loans, targets=("pd", "lgd", "ead")):
        return with_sql_columns(
            loans, **{target: f"double({getattr(self, target)})" for target in targets}
        )


@pytest.fixture
def forms(table):
    def build_submissions(*overrides):
        column_types = {
            name: (
                "double"
                if name in ("loan_amnt", "annual_inc", "dti", "revol_util")
                else "int"
            )
            for name in BASE_APPLICATION
        }
        schema = ", ".join(
            [
                "submission_id int",
                *(f"{name} {dtype}" for name, dtype in column_types.items()),
            ]
        )
        return table(
            schema,
            *(
                (submission_id, *(BASE_APPLICATION | override).values())
                for submission_id, override in enumerate(overrides)
            ),
        )

    return build_submissions


def test_every_submission_is_either_valid_or_quarantined(forms):
    submissions = forms(
        {"dti": 45, "loan_amnt": 1000},
        {"dti": NAN},
        {"term": 2, "emp_length": None},
        {"annual_inc": INF},
    )
    assert collect_column(
        decisions.valid_submissions(submissions), "submission_id", "submission_id"
    ) == [0]
    reasons = collect_column(
        decisions.invalid_submissions(submissions), "invalid_inputs", "submission_id"
    )
    assert reasons == ["dti", "term, emp_length", "annual_inc"]


def test_template_fills_only_missing_columns(forms):
    loan = decisions.complete(
        forms({"term": 1}), {"purpose": "car", "dti": 99.0}
    ).first()
    assert (
        loan.purpose,
        loan.dti,
        loan.term,
        loan.emp_length,
        loan.fico_range_high,
    ) == ("car", 20, " 60 months", "5 years", 704)


def test_pd_on_tier_boundary_is_assigned_to_riskier_tier(forms):
    decisions_df = decisions.decide_submissions(
        forms(*({"dti": dti} for dti in (19, 20, 30, 40))), SqlScorer("dti / 100")
    )
    assert rows(
        decisions_df.orderBy("submission_id").select("decision", "tier", "pd_level")
    ) == [
        ("APPROVED", "Prime", "Low Risk"),
        ("APPROVED", "Standard", "Moderate Risk"),
        ("CONDITIONAL", "Subprime", "Elevated Risk"),
        ("REJECTED", "High Risk", "High Risk"),
    ]


def test_auto_reject_lists_all_reasons_and_allows_boundary_values(forms):
    submissions = forms(
        {"fico_range_low": 580, "dti": 43, "delinq_2yrs": 2, "loan_amnt": 8000},
        {"fico_range_low": 579, "dti": 44, "delinq_2yrs": 3, "loan_amnt": 8001},
    )
    decisions_df = decisions.decide_submissions(
        submissions, SqlScorer("0.125", "1", "8 * loan_amnt")
    )
    at_boundary, rejected = decisions_df.orderBy("submission_id").collect()
    assert (at_boundary.tier, at_boundary.reject_reasons, at_boundary.loss_level) == (
        "Prime",
        None,
        "High",
    )
    assert (rejected.decision, rejected.tier, rejected.pd_level) == (
        "REJECTED",
        "Auto-Reject",
        "Low Risk",
    )
    assert rejected.reject_reasons == "; ".join(decisions.AUTO_REJECT_RULES.values())


def test_only_approved_loans_are_priced(forms):
    (priced,) = decisions.price_approved(
        decisions.decide_submissions(
            forms({"dti": 10}, {"dti": 35}), SqlScorer("dti / 100")
        )
    ).collect()
    assert (priced.apr, priced.term_months) == (pytest.approx(5.7), 36)
    assert (priced.monthly_payment, priced.total_interest) == pytest.approx(
        (454.29, 1354.55), abs=0.01
    )


def test_recommends_first_four_changes_that_reach_target_pd(forms):
    scorer = SqlScorer(
        "IF(fico_range_low > 840 OR dti < 1 OR loan_amnt < 13000 OR revol_util < 45 OR delinq_2yrs = 1, 0.1, 0.35)"
    )
    submissions = forms(
        {"fico_range_low": 805, "delinq_2yrs": 2},
        {"fico_range_low": 600, "dti": 40, "delinq_2yrs": 4},
        {"dti": 0},
    )
    recommendations = decisions.recommend_changes(
        decisions.decide_submissions(submissions, scorer), scorer
    ).orderBy("submission_id", "option_no")
    assert rows(
        recommendations.select(
            "submission_id", "lever", "target_value", "target_pd", "difficulty"
        )
    ) == [
        (0, "fico_range_low", 845, 0.2, "High"),
        (0, "dti", 0, 0.2, "High"),
        (0, "loan_amnt", 12_750, 0.2, "Low"),
        (0, "revol_util", 40, 0.2, "Medium"),
        (1, "loan_amnt", 12_750, 0.3, "Low"),
        (1, "revol_util", 40, 0.3, "Medium"),
        (1, "delinq_2yrs", 1, 0.3, "Very High"),
    ]


def test_recourse_finds_smallest_step_for_non_monotonic_score(table):
    scorer = SqlScorer(
        "CASE WHEN fico_range_low IN (630, 690) OR loan_amnt = 18000 THEN 0.4 ELSE 0.5 END"
    )
    loans = table(
        LOAN_SCHEMA,
        (1, 600.0, 30.0, 20_000.0, "50%"),
        (2, 630.0, 30.0, 20_000.0, "50%"),
        (3, None, NAN, None, "n/a"),
    )
    options = recourse.recourse_options(loans, scorer)
    assert rows(
        options.select("id", "option_rank", "strategy", "step", "cost_score"),
        "option_rank",
    ) == [
        (1, 1, "Improve FICO Score", 30, 13.0),
        (1, 2, "Reduce Loan Amount", 10, 42.0),
    ]
    fico_option, amount_option = (
        recourse.explain(options).orderBy("option_rank").collect()
    )
    assert fico_option.description == "Raise the FICO score by 30 points, to 630"
    assert fico_option.changes == "fico_range_low: +30.0, fico_range_high: +30.0"
    assert amount_option[3:] == (
        "Cut the loan amount by 10%, to 18,000",
        "40.00%",
        "42.0",
        "loan_amnt: -2000.0",
    )


def test_cost_ties_break_by_strategy_order_and_clamping_does_not_reduce_cost(table):
    scorer = SqlScorer(
        "IF(fico_range_low = 610 OR loan_amnt IN (1000, 8550) OR dti = 0 AND revol_util = 0, 0.1, 0.9)"
    )
    loans = table(
        "id int, fico_range_low double, dti double, loan_amnt double, revol_util double",
        (1, 600.0, 30.0, 9_000.0, 90.0),
        (2, 700.0, 30.0, 1_010.0, 90.0),
        (3, 700.0, 3.0, 500.0, 8.0),
    )
    plans = recourse.cheapest_options(recourse.recourse_options(loans, scorer))
    assert rows(plans.select("id", "strategy", "cost_score", "num_changes"), "id") == [
        (1, "Improve FICO Score", pytest.approx(11), 2),
        (2, "Reduce Loan Amount", pytest.approx(3.01), 1),
        (3, "Combined Small Improvements", pytest.approx(36.85), 4),
    ]


def test_check_plans_reports_verdict_feasibility_and_cost(table):
    rules = table(
        "feature string, direction string, max_change double, min_value double, max_value double, base_cost double",
        ("dti", "decrease", 20.0, 0.0, None, 7.0),
        ("zip_code", "immutable", None, None, None, None),
    )
    cases = [
        ("DTI", 1.0, 1.0, "unlisted"),
        ("zip_code", None, 1.0, "immutable"),
        ("dti", NAN, -1.0, "incomplete"),
        ("dti", 5.0, 30.0, "wrong_direction"),
        ("dti", 5.0, -21.0, "too_large"),
        ("dti", 5.0, -6.0, "out_of_bounds"),
        ("dti", 20.0, -20.0, "ok"),
    ]
    changes = [(plan_id, *case[:3]) for plan_id, case in enumerate(cases)]
    checked_plans = recourse.check_plans(
        table(
            "plan_id int, feature string, current_value double, change_amount double",
            *changes * 2,
        ),
        rules,
    )
    assert collect_column(checked_plans, "verdict", "plan_id") == [
        case[3] for case in cases
    ]
    assert collect_column(checked_plans, "plan_feasible", "plan_id") == [
        True,
        False,
        False,
        False,
        False,
        False,
        True,
    ]
    assert collect_column(checked_plans, "plan_cost", "plan_id") == pytest.approx(
        [0, 0, 7.07, 9.1, 8.47, 7.42, 8.4]
    )


def test_rejected_loan_sample_is_unbiased_and_deterministic(spark, dirty_data):
    portfolio = (
        run_sql(dirty_data, EXPECTED_LOSS_RUN).to_pandas().set_index("id", drop=False)
    )
    rejected = portfolio[portfolio.pd >= 0.5]
    sample = to_pandas(queries.sample_rejected(spark, dirty_data)).sort_values(
        "sample_no"
    )
    assert sample.sample_no.tolist() == list(range(1, 101)) and sample.id.is_unique
    assert sample.pd.tolist() == pytest.approx(rejected.pd[sample.id].tolist())
    assert set(zip(sample.rejected_count, sample.approved_count, strict=True)) == {
        (len(rejected), len(portfolio) - len(rejected))
    }
    assert rejected[["id", "pd"]].rank(pct=True).loc[
        sample.id
    ].mean().tolist() == pytest.approx([0.5, 0.5], abs=0.1)
    repartitioned_sample = recourse.sample_rejected(
        spark.createDataFrame(portfolio[["id", "pd"]]).repartition(3)
    )
    assert collect_column(repartitioned_sample, "id", "sample_no") == sample.id.tolist()


def test_decision_job_accounts_for_every_submission_and_uses_the_template(
    spark, small_data, tmp_path
):
    job_args = (
        spark,
        f"{small_data}/applications.parquet",
        [small_data],
        f"{tmp_path}/out",
    )
    renter_decisions = to_pandas(jobs.decide_applications(*job_args))
    write_json(spark, {"home_ownership": "MORTGAGE"}, f"{tmp_path}/template.json")
    owner_decisions = to_pandas(
        jobs.decide_applications(*job_args, f"{tmp_path}/template.json")
    )
    quarantined = to_pandas(read_table(spark, f"{tmp_path}/out/quarantine.parquet"))
    submitted_ids = read_pandas(small_data, "applications").submission_id
    assert sorted(
        [*owner_decisions.submission_id, *quarantined.submission_id]
    ) == sorted(set(submitted_ids))
    assert owner_decisions.pd.mean() < renter_decisions.pd.mean()


def test_recourse_job_honors_its_threshold(spark, small_data, tmp_path):
    plans = to_pandas(
        jobs.find_recourse(
            spark,
            f"{small_data}/loans.parquet",
            [small_data],
            str(tmp_path),
            threshold=0.3,
        )
    )
    assert plans.new_pd.max() < 0.3 <= plans.original_pd.min() < 0.5
    approvals = read_json(spark, f"{tmp_path}/approvals.json")
    assert approvals["rejected_count"] >= len(plans)
    assert approvals["rejected_share"] + approvals["approved_share"] == pytest.approx(1)
    assert read_table(spark, f"{tmp_path}/summary.csv").where(
        "strategy = 'ALL'"
    ).first().loan_count == len(plans)
