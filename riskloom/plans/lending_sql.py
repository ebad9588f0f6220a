"""DuckDB SQL equivalents of the `lending` queries."""

from riskloom.plans.common_sql import (
    PORTFOLIO_LOANS,
    NEW_LOAN_NUMERIC_COLUMNS,
    risk_band_totals_sql,
    format_columns,
    finite_or_null,
    clean_numeric_sql,
    score_loans_sql,
)

_INPUT_RANGES = {
    "loan_amnt": "1000 AND 35000",
    "fico_range_low": "300 AND 850",
    "annual_inc": "10000 AND 200000",
    "dti": "0 AND 45",
    "revol_util": "0 AND 100",
    "term": "0 AND 1",
    "delinq_2yrs": "0 AND 10",
    "inq_last_6mths": "0 AND 10",
    "emp_length": "0 AND 10",
}
_RANGE_CHECKS = (
    f"IF(NOT isnan({name}) AND {name} BETWEEN {bounds}, NULL, '{name}')"
    for name, bounds in _INPUT_RANGES.items()
)
_CHECKED_APPLICATIONS = f"(SELECT DISTINCT *, concat_ws(', ', {', '.join(_RANGE_CHECKS)}) AS invalid_inputs FROM applications)"
_VALID_APPLICATIONS = f"(SELECT *, 'RENT' AS home_ownership FROM {_CHECKED_APPLICATIONS} WHERE invalid_inputs = '')"

INVALID_APPLICATIONS = f"SELECT submission_id, applicant_id, invalid_inputs FROM {_CHECKED_APPLICATIONS} WHERE invalid_inputs <> ''"

_DECISIONS = f"""(
    SELECT *, nullif(concat_ws('; ',
               IF(fico_range_low < 580, 'FICO score below minimum threshold (580)', NULL),
               IF(dti > 43, 'DTI ratio exceeds maximum (43%)', NULL),
               IF(delinq_2yrs >= 3, 'Too many recent delinquencies (3+)', NULL),
               IF(el > 8000, 'Expected loss exceeds risk tolerance (£8,000)', NULL)), '') AS reject_reasons,
           1 + (pd >= 0.2)::INTEGER + (pd >= 0.3)::INTEGER + (pd >= 0.4)::INTEGER AS grade,
           IF(reject_reasons IS NULL, ['Prime', 'Standard', 'Subprime', 'High Risk'][grade], 'Auto-Reject') AS tier,
           IF(reject_reasons IS NULL, ['APPROVED', 'APPROVED', 'CONDITIONAL', 'REJECTED'][grade], 'REJECTED')
               AS decision
    FROM {score_loans_sql(_VALID_APPLICATIONS)})"""

DECIDE_APPLICATIONS = f"""
    SELECT submission_id, pd, lgd, ead, el AS expected_loss, decision, tier,
           ['Low Risk', 'Moderate Risk', 'Elevated Risk', 'High Risk'][grade] AS pd_level,
           IF(el < 5000, 'Acceptable', 'High') AS loss_level, reject_reasons
    FROM {_DECISIONS}"""

PRICE_APPROVED_LOANS = f"""
    SELECT submission_id, tier, pd, IF(tier = 'Prime', 4.5, 6) + 12 * pd AS apr, 36 + 24 * term AS term_months,
           loan_amnt * apr / 1200 / (1 - (1 + apr / 1200) ** -term_months) AS monthly_payment,
           term_months * monthly_payment - loan_amnt AS total_interest, term_months * monthly_payment AS total_repayment
    FROM {_DECISIONS} WHERE decision = 'APPROVED'"""

_INPUT_COLUMNS = "loan_amnt, annual_inc, dti, fico_range_low, revol_util, delinq_2yrs, inq_last_6mths, home_ownership"


def _decrease_with_floor_sql(column: str, amount: str, floor: int = 0) -> str:
    return (
        f"IF({column} - {amount} < {floor}, {floor}, {column} - {amount}) AS {column}"
    )


def _score_adjustments_sql(*adjustments: tuple[str, str, str, str]) -> str:
    """Build SQL that scores the `hopeful` CTE at each step of each adjustment.

    An adjustment is a tuple of (name, steps, column replacements, filter condition).
    """
    subqueries = (
        f"""SELECT * REPLACE ({replacements}), '{name}' AS lever, {index} AS lever_no
            FROM (SELECT *, unnest({steps})::INTEGER AS step FROM hopeful WHERE {condition})"""
        for index, (name, steps, replacements, condition) in enumerate(adjustments, 1)
    )
    return score_loans_sql(f"({' UNION ALL '.join(subqueries)})")


_RAISED_FICO = (
    "IF(fico_range_low + step > 850, 850, fico_range_low + step) AS fico_range_low"
)
_AMOUNT_REDUCTION = "loan_amnt * step / 100"
_ADJUSTABLE_VALUES = "[fico_range_low, dti, loan_amnt, revol_util, delinq_2yrs]"
_ADVICE_CANDIDATES = _score_adjustments_sql(
    ("fico_range_low", "range(10, 81, 10)", _RAISED_FICO, "true"),
    ("dti", "range(5, 26, 5)", _decrease_with_floor_sql("dti", "step"), "dti > 5"),
    (
        "loan_amnt",
        "range(10, 41, 5)",
        _decrease_with_floor_sql("loan_amnt", _AMOUNT_REDUCTION),
        "true",
    ),
    (
        "revol_util",
        "range(10, 31, 5)",
        _decrease_with_floor_sql("revol_util", "step"),
        "revol_util > 10",
    ),
    ("delinq_2yrs", "range(delinq_2yrs)", "step AS delinq_2yrs", "true"),
)

APPLICATION_ADVICE = f"""
    WITH hopeful AS MATERIALIZED (
        SELECT submission_id, {_INPUT_COLUMNS}, {_ADJUSTABLE_VALUES} AS current_values, pd AS original_pd,
               IF(decision = 'REJECTED', 0.3, 0.2)::DOUBLE AS target_pd
        FROM {_DECISIONS} WHERE decision <> 'APPROVED'
    )
    SELECT submission_id, (row_number() OVER (PARTITION BY submission_id ORDER BY lever_no))::INTEGER AS option_no,
           lever,
           current_values[lever_no] AS current_value, {_ADJUSTABLE_VALUES}[lever_no] AS target_value,
           pd AS new_pd, original_pd AS pd, target_pd,
           [IF(step > 60, 'Very High', IF(step > 30, 'High', 'Medium')), IF(step > 15, 'High', 'Medium'),
            'Low', 'Medium', 'Very High'][lever_no] AS difficulty
    FROM (FROM {_ADVICE_CANDIDATES} WHERE pd < target_pd QUALIFY step = min(step) OVER (PARTITION BY submission_id, lever))
    QUALIFY option_no <= 4"""

_COMBINED_ADJUSTMENTS = f"fico_range_low + 20 AS fico_range_low, {_decrease_with_floor_sql('dti', '5')}, {_decrease_with_floor_sql('revol_util', '10')}"
_STRATEGY_CANDIDATES = _score_adjustments_sql(
    ("Improve FICO Score", "range(10, 101, 10)", _RAISED_FICO, "true"),
    (
        "Reduce Debt-to-Income Ratio",
        "range(2, 21, 2)",
        _decrease_with_floor_sql("dti", "step"),
        "dti > 5",
    ),
    (
        "Reduce Loan Amount",
        "range(5, 31, 5)",
        _decrease_with_floor_sql("loan_amnt", _AMOUNT_REDUCTION, 1000),
        "loan_amnt > 1000",
    ),
    (
        "Reduce Credit Utilization",
        "range(5, 51, 5)",
        _decrease_with_floor_sql("revol_util", "step"),
        "revol_util > 10",
    ),
    ("Combined Small Improvements", "[1]", _COMBINED_ADJUSTMENTS, "true"),
)

# Returns every `recourse_options` column except the text description, plus the original PD.
RANKED_OPTIONS = f"""
    WITH hopeful AS MATERIALIZED (
        SELECT id, {_INPUT_COLUMNS}, loan_amnt AS asked, pd AS original_pd FROM {score_loans_sql(PORTFOLIO_LOANS)} WHERE pd >= 0.5
    )
    SELECT id, lever AS strategy, step, original_pd, pd AS new_pd,
           [10 + step / 10, 7 + 0.07 * step, 2 + asked * step / 5000, 5 + step / 20, 36.85][lever_no] AS cost_score,
           (row_number() OVER (PARTITION BY id ORDER BY round(cost_score, 6), lever_no))::INTEGER AS option_rank
    FROM (FROM {_STRATEGY_CANDIDATES} WHERE pd < 0.5 QUALIFY step = min(step) OVER (PARTITION BY id, lever))"""

COUNTERFACTUAL_RECOURSE = f"""
    SELECT * EXCLUDE (option_rank),
           CASE strategy WHEN 'Improve FICO Score' THEN 2 WHEN 'Combined Small Improvements' THEN 4 ELSE 1 END
               AS num_changes
    FROM ({RANKED_OPTIONS}) WHERE option_rank = 1"""

RECOURSE_SUMMARY = f"""
    SELECT coalesce(strategy, 'ALL') AS strategy, count(*) AS loan_count,
           {format_columns(["mean", "median", "min", "max"], "{0}(cost_score) AS {0}_cost")},
           avg(original_pd - new_pd) AS mean_pd_reduction, avg(new_pd) AS mean_new_pd
    FROM ({COUNTERFACTUAL_RECOURSE}) GROUP BY ROLLUP (strategy) HAVING count(*) > 0"""

RECOURSE_FEASIBILITY = f"""
    SELECT *, sum(cost_score) OVER (PARTITION BY plan_id) AS plan_cost,
           bool_and(verdict IN ('ok', 'unlisted')) OVER (PARTITION BY plan_id) AS plan_feasible
    FROM (
        SELECT plan_id, feature,
               CASE WHEN direction IS NULL THEN 'unlisted' WHEN direction = 'immutable' THEN 'immutable'
                    WHEN old + change IS NULL THEN 'incomplete'
                    WHEN sign(change) = CASE direction WHEN 'increase' THEN -1 WHEN 'decrease' THEN 1 END
                        THEN 'wrong_direction'
                    WHEN abs(change) > {finite_or_null("max_change")} THEN 'too_large'
                    WHEN old + change NOT BETWEEN {finite_or_null("min_value")} AND {finite_or_null("max_value")} THEN 'out_of_bounds'
                    ELSE 'ok' END AS verdict,
               coalesce({finite_or_null("base_cost")} * (100 + abs(change)) / 100, 0) AS cost_score
        FROM (SELECT DISTINCT plan_id, feature, {finite_or_null("current_value")} AS old, {finite_or_null("change_amount")} AS change
              FROM change_plans)
        LEFT JOIN recourse_rules USING (feature))"""

STREAM_RISK_SEGMENTS = risk_band_totals_sql(
    clean_numeric_sql(
        "(SELECT DISTINCT ON (id) * FROM new_loans)", NEW_LOAN_NUMERIC_COLUMNS
    )
)

STREAM_DAILY_TIER_MIX = f"""
    SELECT submitted_at::DATE AS submitted_on, tier, count(*) AS submission_count, sum(loan_amnt) AS total_amount,
           avg(pd) AS mean_pd, sum(el) AS total_el
    FROM {_DECISIONS} GROUP BY ALL"""

STREAM_LATEST_DECISIONS = f"""
    SELECT applicant_id, submission_id, pd, el AS expected_loss, decision, tier FROM {_DECISIONS}
    QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY submitted_at DESC, submission_id DESC) = 1"""
