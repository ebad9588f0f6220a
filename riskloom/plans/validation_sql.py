"""DuckDB SQL equivalents of the `validation` queries that do not fit a model."""

from riskloom.plans.common_sql import (
    PORTFOLIO_LOANS,
    NUMERIC_COLUMNS,
    SETTLED_LOANS,
    cells,
    parse_date,
    finite_or_null,
    score_loans_sql,
)

_LOANS_WITH_ISSUE_YEAR = f"(SELECT DISTINCT ON (id) *, year({parse_date('issue_d')})::INTEGER AS issued FROM {SETTLED_LOANS})"

# The join replicates each value for every other vintage year; only practical for test-sized tables.
VINTAGE_SENSITIVITY = f"""
    WITH measured AS MATERIALIZED (
        SELECT issued, feature, {finite_or_null("x")} AS x FROM {cells(_LOANS_WITH_ISSUE_YEAR, NUMERIC_COLUMNS, keep="issued,")}
    ),
    whole AS (
        SELECT feature, avg(x) AS whole_mean, quantile_cont(x, 0.5) AS whole_median, nullif(stddev_samp(x), 0) AS unit
        FROM measured GROUP BY feature
    ),
    reduced AS (
        SELECT vintage, feature, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
               quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
        FROM measured JOIN (SELECT DISTINCT issued AS vintage FROM measured WHERE issued IS NOT NULL)
          ON issued IS DISTINCT FROM vintage
        GROUP BY vintage, feature
    )
    SELECT reduced.*, (mean - whole_mean) / unit AS mean_shift, (median - whole_median) / unit AS median_shift
    FROM reduced JOIN whole USING (feature)"""

BACKTEST_SAVED_MODELS = f"""
    WITH graded AS (
        SELECT year({parse_date("issue_d")})::INTEGER AS vintage, pd, is_default, loan_amnt,
               CASE WHEN pd > 0.5 THEN 'G' WHEN pd > 0.3 THEN 'F' WHEN pd > 0.2 THEN 'E' WHEN pd > 0.15 THEN 'D'
                    WHEN pd > 0.1 THEN 'C' WHEN pd > 0.05 THEN 'B' ELSE 'A' END AS letter
        FROM {score_loans_sql(PORTFOLIO_LOANS)} WHERE is_default IN (0, 1) AND pd IS NOT NULL
    )
    SELECT vintage, coalesce(letter, 'ALL') AS grade, count(*) AS loan_count, sum(is_default)::BIGINT AS default_count,
           avg(pd) AS mean_pd, avg(is_default) AS default_rate, avg((is_default - pd) ** 2) AS brier_score,
           sum(pd * loan_amnt) AS expected_default_amount, sum(is_default * loan_amnt) AS actual_default_amount,
           (default_count - sum(pd)) / nullif(sqrt(sum(pd - pd ** 2)), 0) AS z_score,
           CASE WHEN z_score > 2.576 THEN 'understated' WHEN z_score < -2.576 THEN 'overstated'
                ELSE 'consistent' END AS verdict
    FROM graded GROUP BY vintage, ROLLUP (letter)"""
