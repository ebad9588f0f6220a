"""Catalog of the fifty derived loan features, defined as SQL templates over unscaled inputs.

A `{name}` placeholder refers to a loan column, a value parsed from a string column (see
`features.PARSED_INPUTS`) or an earlier feature. A feature is skipped if each of its terms has a missing input.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from riskloom.functions.numeric import clip


@dataclass(frozen=True)
class Feature:
    """A feature defined as the sum of the `terms` whose inputs are available; most have a single term.

    With `zero_filled`, nulls become 0 in the output column, but dependent features still see the null.
    """

    terms: tuple[str, ...]
    zero_filled: bool = False


def value(*terms: str) -> Feature:
    """Define a feature that is null where it cannot be computed."""
    return Feature(terms)


def score(*terms: str) -> Feature:
    """Define a feature whose nulls are filled with 0, treating missing data as no risk signal."""
    return Feature(terms, zero_filled=True)


def graded(comparison: str, grades: Mapping[int, int]) -> Feature:
    """Define an ordinal feature: the grade of the first threshold that satisfies `comparison`, otherwise 0."""
    branches = " ".join(
        f"WHEN {comparison} {threshold} THEN {grade}"
        for threshold, grade in grades.items()
    )
    return value(f"CASE {branches} ELSE 0 END")


def flag(condition: str) -> Feature:
    """Define an indicator feature: 1 where `condition` is true, 0 where it is false or null."""
    return value(f"IF({condition}, 1, 0)")


def smoothed_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio with 1 added to the denominator, so it is defined when `denominator` is 0."""
    return f"try_divide({numerator}, {denominator} + 1)"


def total(*columns: str) -> Feature:
    """Define a feature that sums `columns`, treating nulls as 0."""
    return value(*(f"coalesce({{{name}}}, 0)" for name in columns))


FEATURE_GROUPS: dict[str, dict[str, Feature]] = {
    "ratios": {
        "loan_to_income": value(smoothed_ratio("{loan_amnt}", "{annual_inc}")),
        "installment_to_income": value(
            smoothed_ratio("12 * {installment}", "{annual_inc}")
        ),
        "dti_ratio": value("{dti} / 100"),
        "credit_utilization": value("{utilization} / 100"),
        "payment_coverage": value(smoothed_ratio("{installment}", "{annual_inc} / 12")),
        "revol_bal_to_income": value(smoothed_ratio("{revol_bal}", "{annual_inc}")),
        "funded_ratio": value(smoothed_ratio("{funded_amnt}", "{loan_amnt}")),
    },
    "time": {
        "credit_age_years": value("datediff({as_of}, {first_credit_on}) / 365.25D"),
        "credit_age_months": value("datediff({as_of}, {first_credit_on}) / 30.44D"),
        "issue_year": value("year({issued_on})"),
        "issue_month": value("month({issued_on})"),
        "issue_quarter": value("quarter({issued_on})"),
        "loan_season": value("concat('Q', {issue_quarter})"),
        "emp_length_numeric": value("{years_employed}"),
    },
    "credit": {
        "account_diversity": value(smoothed_ratio("{open_acc}", "{total_acc}")),
        "recent_inquiry_rate": value("{inq_last_6mths} / 6"),
        "delinquency_score": value(
            "0D", "2 * {delinq_2yrs}", "3 * {pub_rec}", "5 * {pub_rec_bankruptcies}"
        ),
        "closed_acc": value("{total_acc} - {open_acc}"),
        "avg_account_balance": value(
            smoothed_ratio("{total_bal_ex_mort}", "{total_acc}")
        ),
    },
    "risk": {
        "delinq_recency_risk": graded(
            "{mths_since_last_delinq} <=", {12: 3, 24: 2, 36: 1}
        ),
        "composite_delinquency_risk": score(
            "{delinquency_score}", "{delinq_recency_risk}"
        ),
        "payment_burden_ratio": score(
            smoothed_ratio("12 * {installment}", "{annual_inc}")
        ),
        "high_payment_burden": flag("{payment_burden_ratio} > 0.3D"),
        "credit_stability_score": score(
            "0D",
            clip("{credit_age_years} / 10", 0, 3),
            clip("{emp_length_numeric} / 5", 0, 2),
            "CASE {home_ownership} WHEN 'OWN' THEN 2D WHEN 'MORTGAGE' THEN 1.5D WHEN 'RENT' THEN 0.5D ELSE 0D END",
        ),
        "revol_util_numeric": value("{utilization}"),
        "high_utilization_risk": graded("{utilization} >", {80: 3, 60: 2, 40: 1}),
        "total_debt_to_income": score(smoothed_ratio("{tot_cur_bal}", "{annual_inc}")),
        "excessive_debt_flag": flag("{total_debt_to_income} > 5"),
        "inquiry_risk": graded("{inq_last_6mths} >=", {5: 3, 3: 2, 1: 1}),
        "account_activity_ratio": value(smoothed_ratio("{open_acc}", "{total_acc}")),
        "active_bc_ratio": value(smoothed_ratio("{num_actv_bc_tl}", "{num_bc_tl}")),
        "account_health_score": score(
            "0D",
            clip("3 * {account_activity_ratio}", 0, 3),
            clip("2 * {active_bc_ratio}", 0, 2),
        ),
        "fico_dti_risk": score("(850 - {fico_range_low}) / 100 * {dti} / 10"),
        "high_risk_purpose": flag(
            "{purpose} IN ('small_business', 'debt_consolidation', 'credit_card')"
        ),
        "low_risk_purpose": flag(
            "{purpose} IN ('home_improvement', 'house', 'car', 'major_purchase')"
        ),
        "credit_stress_score": value(
            "0",
            "IF({mths_since_recent_bc} <= 6, 2, 0)",
            "IF({mths_since_recent_inq} <= 3, 2, 0)",
            "IF({mths_since_recent_revol_delinq} <= 12, 3, 0)",
        ),
        "loan_to_income_ratio": score(smoothed_ratio("{loan_amnt}", "{annual_inc}")),
        "high_loan_to_income": flag("{loan_to_income_ratio} > 0.5D"),
        "overall_risk_score": score(
            "0.25D * {composite_delinquency_risk}",
            "-0.15D * {credit_stability_score}",
            "0.2D * {high_utilization_risk}",
            "0.2D * {credit_stress_score}",
            "2D * {payment_burden_ratio}",
        ),
    },
    "interactions": {
        "int_rate_x_dti": value("{int_rate} * {dti}"),
        "loan_amnt_x_int_rate": value("{loan_amnt} * {int_rate}"),
        "int_rate_x_term": value("{int_rate} * {months}"),
        "fico_x_dti": value("{fico} * {dti}"),
        "income_x_emp_length": value("{annual_inc} * {emp_length_numeric}"),
    },
    "totals": {
        "total_credit_accounts": total(
            "open_acc", "total_acc", "num_actv_bc_tl", "num_bc_tl", "num_sats"
        ),
        "total_balance_all": total(
            "tot_cur_bal", "total_bal_ex_mort", "total_bc_limit", "total_rev_hi_lim"
        ),
    },
}

# The "buckets" feature group: each feature's input and default bin edges, used unless edges have been fitted.
BUCKETS = {
    "fico_bucket": ("fico", (0, 600, 660, 720, 780, 850)),
    "dti_bucket": ("dti", (0, 10, 20, 30, 40, math.inf)),
    "income_bucket": ("annual_inc", (0, 30_000, 50_000, 75_000, 100_000, math.inf)),
    "loan_amnt_bucket": ("loan_amnt", (0, 5_000, 10_000, 20_000, 30_000, math.inf)),
}
