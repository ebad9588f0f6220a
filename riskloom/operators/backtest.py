"""Backtest predicted default probabilities against observed outcomes by risk grade."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.columns import LABEL_COLUMN, with_sql_columns, to_aliased_columns
from riskloom.functions.literals import double, texts
from riskloom.functions.numeric import bucketize, finite
from riskloom.operators.rows import filter_settled

# Upper bound on the probability of default for each grade.
PD_GRADES = {"A": 0.05, "B": 0.1, "C": 0.15, "D": 0.2, "E": 0.3, "F": 0.5, "G": 1.0}

# Critical value for a two-sided z-test at the 1% significance level.
CRITICAL_Z = 2.576


def backtest(
    scored_df: DataFrame, group_cols: Sequence[str] = (), critical_z: float = CRITICAL_Z
) -> DataFrame:
    """Aggregate expected and actual defaults by `group_cols` and PD `grade`, with totals under the grade 'ALL'.

    `z_score` is actual minus expected defaults, in standard deviations, assuming that loans default independently
    with probability `pd`. If its magnitude exceeds `critical_z`, the `verdict` is that risk was 'understated' or
    'overstated'; otherwise it is 'consistent'. If every pd is 0 or 1, `z_score` is null and any difference between
    actual and expected defaults fails the test. Amounts are based on `loan_amnt`, skipping missing values.
    Unsettled loans and loans without a valid probability are excluded.
    """
    grade_sql = f"{texts(PD_GRADES)}[{bucketize('pd', [0.0, *PD_GRADES.values()])}]"
    amount_sql = finite("loan_amnt")
    graded_df = with_sql_columns(
        filter_settled(scored_df).filter("pd BETWEEN 0 AND 1"),
        grade=f"explode(array('ALL', {grade_sql}))",
    )
    excess_defaults = f"sum({LABEL_COLUMN} - pd)"
    stddev = "sqrt(sum(pd * (1 - pd)))"
    agg_exprs = {
        "loan_count": "count(*)",
        "default_count": f"count_if({LABEL_COLUMN} = 1)",
        "mean_pd": "avg(pd)",
        "default_rate": f"avg({LABEL_COLUMN})",
        "brier_score": f"avg(pow({LABEL_COLUMN} - pd, 2))",
        "expected_default_amount": f"sum(pd * {amount_sql})",
        "actual_default_amount": f"sum({LABEL_COLUMN} * {amount_sql})",
        "z_score": f"try_divide({excess_defaults}, {stddev})",
        "verdict": f"""CASE WHEN abs({excess_defaults}) <= {double(critical_z)} * {stddev} THEN 'consistent'
                            WHEN {excess_defaults} > 0 THEN 'understated' ELSE 'overstated' END""",
    }
    return graded_df.groupBy(*group_cols, "grade").agg(*to_aliased_columns(agg_exprs))
