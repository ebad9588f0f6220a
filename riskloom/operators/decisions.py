"""Lending policy: application validation, credit decisions, pricing and recommendations for unapproved applicants."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import with_sql_columns
from riskloom.functions.literals import double, text, texts
from riskloom.functions.numeric import clip_lower, clip_upper
from riskloom.functions.parsing import EMPLOYMENT_LABELS
from riskloom.models.scorer import Scorer
from riskloom.operators.loss import EXPECTED_LOSS
from riskloom.operators.what_if import (
    FeatureAdjustment,
    find_first_passing_steps,
    adjustment_case_sql,
)

SUBMISSION_KEY = "submission_id"

# Valid inclusive range of each form field. `term` is 0 for 36 months and 1 for 60.
FORM_RANGES = {
    "loan_amnt": (1_000, 35_000),
    "fico_range_low": (300, 850),
    "annual_inc": (10_000, 200_000),
    "dti": (0, 45),
    "revol_util": (0, 100),
    "term": (0, 1),
    "delinq_2yrs": (0, 10),
    "inq_last_6mths": (0, 10),
    "emp_length": (0, 10),
}

# Default values for fields that the form does not collect.
DEFAULT_TEMPLATE = {"home_ownership": "RENT"}


@dataclass(frozen=True)
class Tier:
    """A risk tier for applications with a PD below `pd_limit`. The first matching tier applies."""

    pd_limit: float
    name: str
    decision: str
    pd_level: str
    base_rate: float | None


TIERS = (
    Tier(0.2, "Prime", "APPROVED", "Low Risk", 4.5),
    Tier(0.3, "Standard", "APPROVED", "Moderate Risk", 6.0),
    Tier(0.4, "Subprime", "CONDITIONAL", "Elevated Risk", 9.0),
    Tier(math.inf, "High Risk", "REJECTED", "High Risk", None),
)

# Conditions that reject an application regardless of tier, mapped to the reason given to the applicant.
AUTO_REJECT_RULES = {
    "fico_range_low < 580": "FICO score below minimum threshold (580)",
    "dti > 43": "DTI ratio exceeds maximum (43%)",
    "delinq_2yrs >= 3": "Too many recent delinquencies (3+)",
    "expected_loss > 8000": "Expected loss exceeds risk tolerance (£8,000)",
}

ACCEPTABLE_LOSS = 5_000
RISK_PREMIUM = 12
TARGET_PD = "CASE decision WHEN 'REJECTED' THEN 0.3D WHEN 'CONDITIONAL' THEN 0.2D END"
ADVICE_OPTIONS = 4


@dataclass(frozen=True, kw_only=True)
class Advice(FeatureAdjustment):
    """An adjustment to the column `name`, with a SQL expression that rates the difficulty of each step."""

    difficulty: str


ADVICE = (
    Advice(
        name="fico_range_low",
        steps="sequence(10, 80, 10)",
        new_values={
            "fico_range_low": clip_upper("fico_range_low + step", 850),
            "fico_range_high": clip_upper("fico_range_high + step", 850),
        },
        difficulty="CASE WHEN step > 60 THEN 'Very High' WHEN step > 30 THEN 'High' ELSE 'Medium' END",
    ),
    Advice(
        name="dti",
        applies="dti > 5",
        steps="sequence(5, 25, 5)",
        new_values={"dti": clip_lower("dti - step", 0)},
        difficulty="IF(step > 15, 'High', 'Medium')",
    ),
    Advice(
        name="loan_amnt",
        steps="sequence(10, 40, 5)",
        new_values={"loan_amnt": "loan_amnt * (100 - step) / 100"},
        difficulty="'Low'",
    ),
    Advice(
        name="revol_util",
        applies="revol_util > 10",
        steps="sequence(10, 30, 5)",
        new_values={"revol_util": clip_lower("revol_util - step", 0)},
        difficulty="'Medium'",
    ),
    Advice(
        name="delinq_2yrs",
        applies="delinq_2yrs >= 1",
        steps="sequence(int(delinq_2yrs), 1)",
        new_values={"delinq_2yrs": "delinq_2yrs - step"},
        difficulty="'Very High'",
    ),
)


def _in_range_sql(name: str) -> str:
    low, high = FORM_RANGES[name]
    return f"{name} BETWEEN {low} AND {high}"


def valid_submissions(applications: DataFrame) -> DataFrame:
    """Return the submissions whose inputs are all within `FORM_RANGES`."""
    return applications.filter(" AND ".join(map(_in_range_sql, FORM_RANGES)))


def invalid_submissions(applications: DataFrame) -> DataFrame:
    """Return the submissions that fail validation, listing missing or out-of-range fields in `invalid_inputs`."""
    invalid_fields_sql = ", ".join(
        f"IF({_in_range_sql(name)}, NULL, {text(name)})" for name in FORM_RANGES
    )
    return with_sql_columns(
        applications, invalid_inputs=f"concat_ws(', ', {invalid_fields_sql})"
    ).filter("invalid_inputs <> ''")


def complete(
    submissions: DataFrame, template: Mapping[str, Any] = DEFAULT_TEMPLATE
) -> DataFrame:
    """Convert form submissions to the loan schema, filling missing columns from `template`."""
    loans = with_sql_columns(
        with_sql_columns(submissions, term_months="IF(term = 0, 36, 60)"),
        term="concat(' ', term_months, ' months')",
        emp_length=f"get({texts(EMPLOYMENT_LABELS)}, int(emp_length))",
        fico_range_high="fico_range_low + 4",
    )
    missing_columns = {
        name: F.lit(value)
        for name, value in template.items()
        if name not in loans.columns
    }
    return loans.withColumns(missing_columns)


def _tier_case_sql(to_literal: Callable[[Tier], str]) -> str:
    *bounded_tiers, last_tier = TIERS
    branches = " ".join(
        f"WHEN pd < {double(tier.pd_limit)} THEN {to_literal(tier)}"
        for tier in bounded_tiers
    )
    return f"CASE {branches} ELSE {to_literal(last_tier)} END"


def apply_policy(scored: DataFrame) -> DataFrame:
    """Add `decision`, `tier`, `pd_level`, `loss_level` and `reject_reasons`, given `pd` and `expected_loss`."""
    reasons = ", ".join(
        f"IF({condition}, {text(reason)}, NULL)"
        for condition, reason in AUTO_REJECT_RULES.items()
    )
    return with_sql_columns(
        with_sql_columns(
            scored, reject_reasons=f"nullif(concat_ws('; ', {reasons}), '')"
        ),
        decision=f"IF(reject_reasons IS NULL, {_tier_case_sql(lambda tier: text(tier.decision))}, 'REJECTED')",
        tier=f"IF(reject_reasons IS NULL, {_tier_case_sql(lambda tier: text(tier.name))}, 'Auto-Reject')",
        pd_level=_tier_case_sql(lambda tier: text(tier.pd_level)),
        loss_level=f"IF(expected_loss < {ACCEPTABLE_LOSS}, 'Acceptable', 'High')",
    )


def decide_submissions(
    submissions: DataFrame,
    scorer: Scorer,
    template: Mapping[str, Any] = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Convert valid submissions to loans, score them and apply the policy. Also supports streaming DataFrames."""
    return apply_policy(
        with_sql_columns(
            scorer.score(complete(submissions, template)), expected_loss=EXPECTED_LOSS
        )
    )


def price_approved(decisions: DataFrame) -> DataFrame:
    """Return approved applications with a risk-based `apr` (in percent), monthly payment and repayment totals."""
    apr = f"{_tier_case_sql(lambda tier: double(tier.base_rate))} + {RISK_PREMIUM} * pd"
    monthly_rate = "(apr / 1200)"
    compound_factor = f"pow(1 + {monthly_rate}, term_months)"
    payment = f"coalesce(try_divide(loan_amnt * {monthly_rate} * {compound_factor}, {compound_factor} - 1), loan_amnt / term_months)"
    priced = with_sql_columns(
        with_sql_columns(decisions.filter("decision = 'APPROVED'"), apr=apr),
        monthly_payment=payment,
    )
    repayment = "term_months * monthly_payment"
    return with_sql_columns(
        priced, total_interest=f"{repayment} - loan_amnt", total_repayment=repayment
    )


def recommend_changes(
    decisions: DataFrame, scorer: Scorer, max_options: int = ADVICE_OPTIONS
) -> DataFrame:
    """Return the first `max_options` adjustments that each move a rejected or conditional applicant to a better tier."""
    candidates = with_sql_columns(decisions, target_pd=TARGET_PD).filter(
        "target_pd IS NOT NULL"
    )
    recommendations = find_first_passing_steps(
        candidates, scorer, ADVICE, SUBMISSION_KEY
    ).selectExpr(
        SUBMISSION_KEY,
        f"row_number() OVER (PARTITION BY {SUBMISSION_KEY} ORDER BY lever_no) AS option_no",
        "lever",
        f"{adjustment_case_sql(f'before.{adjustment.name}' for adjustment in ADVICE)} AS current_value",
        f"{adjustment_case_sql(adjustment.name for adjustment in ADVICE)} AS target_value",
        "original_pd AS pd",
        "target_pd",
        "new_pd",
        f"{adjustment_case_sql(adjustment.difficulty for adjustment in ADVICE)} AS difficulty",
    )
    return recommendations.filter(f"option_no <= {max_options}")
