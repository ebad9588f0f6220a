"""DuckDB reference implementations of the `features` queries."""

from riskloom.plans.common_sql import (
    SETTLED_LOANS,
    clip,
    parse_date,
    parse_decimal,
    format_columns,
    finite_or_null,
    clean_numeric_sql,
)

_YEARS_EMPLOYED = f"""
    CASE WHEN emp_length = '< 1 year' THEN 0 WHEN emp_length = '1 year' THEN 1 WHEN emp_length = '10+ years' THEN 10
         WHEN regexp_full_match(emp_length, '[2-9] years') THEN try_cast(emp_length[1] AS DOUBLE)
         ELSE {parse_decimal("emp_length")} END"""

_PREPARED_LOANS = f"""(
    SELECT *, nullif(annual_inc + 1, 0) AS income, {_YEARS_EMPLOYED} AS years_employed, {parse_date("issue_d")} AS issued,
           DATE '2020-12-31' - {parse_date("earliest_cr_line")} AS credit_days,
           2 * delinq_2yrs + 3 * pub_rec + 5 * pub_rec_bankruptcies AS bad_marks
    FROM {clean_numeric_sql("loans")})"""


def _count_true(*conditions: str) -> str:
    return f"({' + '.join(f'IF({condition}, 1, 0)' for condition in conditions)})"


def _bucketize(expr: str, edges: str) -> str:
    bucket_index = _count_true(
        *(f"{expr} > {edges}[{position}]" for position in range(2, 6))
    )
    return f"CASE WHEN isfinite({expr}) AND {expr} BETWEEN {edges}[1] AND {edges}[6] THEN {bucket_index} END"


RATIO_FEATURES = f"""
    SELECT id, loan_amnt / income AS loan_to_income, 12 * installment / income AS installment_to_income,
           dti / 100 AS dti_ratio, revol_util / 100 AS credit_utilization,
           installment / nullif(annual_inc / 12 + 1, 0) AS payment_coverage, revol_bal / income AS revol_bal_to_income,
           funded_amnt / nullif(loan_amnt + 1, 0) AS funded_ratio
    FROM {_PREPARED_LOANS}"""

TIME_FEATURES = f"""
    SELECT id, credit_days / 365.25 AS credit_age_years, credit_days / 30.44 AS credit_age_months,
           {format_columns(["year", "month", "quarter"], "{0}(issued)::INTEGER AS issue_{0}")},
           'Q' || quarter(issued) AS loan_season, years_employed AS emp_length_numeric
    FROM {_PREPARED_LOANS}"""

CREDIT_BEHAVIOR_FEATURES = f"""
    SELECT id, open_acc / nullif(total_acc + 1, 0) AS account_diversity, inq_last_6mths / 6 AS recent_inquiry_rate,
           bad_marks AS delinquency_score, total_acc - open_acc AS closed_acc,
           total_bal_ex_mort / nullif(total_acc + 1, 0) AS avg_account_balance,
           account_diversity AS account_activity_ratio, num_actv_bc_tl / nullif(num_bc_tl + 1, 0) AS active_bc_ratio,
           coalesce({clip("3 * account_diversity", 0, 3)} + {clip("2 * active_bc_ratio", 0, 2)}, 0)
               AS account_health_score
    FROM {_PREPARED_LOANS}"""

RISK_FLAGS = f"""
    SELECT id, coalesce(12 * installment / income, 0) AS payment_burden_ratio,
           IF(payment_burden_ratio > 0.3, 1, 0) AS high_payment_burden,
           coalesce(tot_cur_bal / income, 0) AS total_debt_to_income,
           IF(total_debt_to_income > 5, 1, 0) AS excessive_debt_flag,
           coalesce(loan_amnt / income, 0) AS loan_to_income_ratio,
           IF(loan_to_income_ratio > 0.5, 1, 0) AS high_loan_to_income,
           coalesce((850 - fico_range_low) * dti / 1000, 0) AS fico_dti_risk,
           {_count_true(*(f"inq_last_6mths >= {threshold}" for threshold in (1, 3, 5)))} AS inquiry_risk,
           IF(purpose IN ('small_business', 'debt_consolidation', 'credit_card'), 1, 0) AS high_risk_purpose,
           IF(purpose IN ('home_improvement', 'house', 'car', 'major_purchase'), 1, 0) AS low_risk_purpose
    FROM {_PREPARED_LOANS}"""

OVERALL_RISK_SCORE = f"""
    WITH parts AS (
        SELECT *, {_count_true(*(f"mths_since_last_delinq <= {threshold}" for threshold in (12, 24, 36)))} AS recency,
               {clip("credit_days / 3652.5", 0, 3)} + {clip("years_employed / 5", 0, 2)}
                   + CASE home_ownership WHEN 'OWN' THEN 2 WHEN 'MORTGAGE' THEN 1.5 WHEN 'RENT' THEN 0.5 ELSE 0 END
                   AS stability,
               {_count_true(*(f"revol_util > {threshold}" for threshold in (40, 60, 80)))} AS high_utilization_risk,
               2 * {_count_true("mths_since_recent_bc <= 6", "mths_since_recent_inq <= 3")}
                   + 3 * {_count_true("mths_since_recent_revol_delinq <= 12")} AS credit_stress_score
        FROM {_PREPARED_LOANS}
    )
    SELECT id, recency AS delinq_recency_risk, coalesce(recency + bad_marks, 0) AS composite_delinquency_risk,
           coalesce(stability, 0) AS credit_stability_score, revol_util AS revol_util_numeric,
           high_utilization_risk, credit_stress_score,
           coalesce((recency + bad_marks) / 4 - 0.15 * stability + (high_utilization_risk + credit_stress_score) / 5
                    + 24 * installment / income, 0) AS overall_risk_score
    FROM parts"""

INTERACTION_FEATURES = f"""
    SELECT id, int_rate * dti AS int_rate_x_dti, loan_amnt * int_rate AS loan_amnt_x_int_rate,
           int_rate * try_cast(regexp_extract(term, '[0-9]+') AS DOUBLE) AS int_rate_x_term,
           fico_range_high * dti AS fico_x_dti, annual_inc * years_employed AS income_x_emp_length,
           list_sum([0, open_acc, total_acc, num_actv_bc_tl, num_bc_tl, num_sats]) AS total_credit_accounts,
           list_sum([0, tot_cur_bal, total_bal_ex_mort, total_bc_limit, total_rev_hi_lim]) AS total_balance_all
    FROM {_PREPARED_LOANS}"""

FIXED_BUCKETS = f"""
    SELECT id, {_bucketize("fico_range_high", "[0, 600, 660, 720, 780, 850]")} AS fico_bucket,
           {_bucketize("dti", "[0, 10, 20, 30, 40, 'inf'::DOUBLE]")} AS dti_bucket,
           {_bucketize("annual_inc", "[0, 30000, 50000, 75000, 100000, 'inf'::DOUBLE]")} AS income_bucket,
           {_bucketize("loan_amnt", "[0, 5000, 10000, 20000, 30000, 'inf'::DOUBLE]")} AS loan_amnt_bucket
    FROM loans"""

_QUINTILES = f"(SELECT quantile_cont({finite_or_null('{0}')}, [0, 0.2, 0.4, 0.6, 0.8, 1]) FROM {SETTLED_LOANS}) AS {{0}}_edges"

QUANTILE_BUCKETS = f"""
    SELECT id, {_bucketize("annual_inc", "annual_inc_edges")} AS income_bucket,
           {_bucketize("loan_amnt", "loan_amnt_edges")} AS loan_amnt_bucket
    FROM (SELECT *, {format_columns(["annual_inc", "loan_amnt"], _QUINTILES)} FROM new_loans)"""
