"""DuckDB SQL equivalents of the `portfolio` queries."""

from riskloom.plans.common_sql import (
    PORTFOLIO_LOANS,
    SCORE_COLUMNS,
    band,
    risk_band_totals_sql,
    cells,
    format_columns,
    finite_or_null,
    score_loans_sql,
)

_LOSS_LABELS = ("lgd", "ead", "ead_utilization")
_DEFAULT_LOSSES = "(SELECT DISTINCT * FROM loan_losses WHERE id IN (SELECT id FROM loans WHERE is_default = 1))"


def _hash_sample_flag_sql(salt: str, fraction: str) -> str:
    return f"IF((('0x' || md5(id || ':{salt}')[1:8])::BIGINT + 0.5) / 2 ** 32 < {fraction}, 1, 0)"


def _apply_stress_sql(table: str) -> str:
    fico_template = (
        "CASE WHEN {0} IS NOT NULL THEN greatest({0} - fico_decrease, 300) END AS {0}"
    )
    stressed_loans_sql = f"""(
        SELECT * REPLACE (
            dti * dti_multiplier AS dti, annual_inc * income_multiplier AS annual_inc,
            CASE WHEN revol_util IS NOT NULL THEN least(revol_util + util_increase, 100) END AS revol_util,
            {format_columns(["fico_range_low", "fico_range_high"], fico_template)},
            delinq_2yrs + {_hash_sample_flag_sql("delinq", "delinq_share")} AS delinq_2yrs,
            inq_last_6mths + 2 * {_hash_sample_flag_sql("inq", "inquiry_share")} AS inq_last_6mths)
        FROM (SELECT *, unnest((SELECT list(scenarios) FROM scenarios), recursive := true) FROM {table}))"""
    downturn_lgd = "CASE WHEN lgd IS NOT NULL THEN least(lgd * lgd_multiplier, 1) END"
    return f"(SELECT * REPLACE ({downturn_lgd} AS lgd, pd * {downturn_lgd} * ead AS el) FROM {score_loans_sql(stressed_loans_sql)})"


def _compare_to_baseline_sql(aggregates: str, metric: str, delta_column: str) -> str:
    baseline = f"max({metric}) FILTER (scenario = 'Baseline') OVER ()"
    return f"""SELECT *, {metric} - {baseline} AS {delta_column}, 100 * {delta_column} / nullif({baseline}, 0) AS {delta_column}_pct
               FROM (SELECT scenario, count(*) AS loan_count, {aggregates} FROM {_apply_stress_sql(PORTFOLIO_LOANS)} GROUP BY scenario)"""


LOSS_LABEL_SUMMARY = f"""
    SELECT measure, count(x) AS value_count, avg(x) AS mean_value, median(x) AS median_value,
           min(x) AS min_value, max(x) AS max_value, stddev_samp(x) AS std_value
    FROM (SELECT unnest([{format_columns(_LOSS_LABELS, "'{0}'")}]) AS measure)
    LEFT JOIN (SELECT feature, {finite_or_null("x")} AS x FROM {cells(_DEFAULT_LOSSES, _LOSS_LABELS)}) ON measure = feature
    GROUP BY measure"""

EXPECTED_LOSS_RUN = f"""
    SELECT id, pd, lgd, ead, el AS expected_loss, {band("el")} AS risk_category, is_default AS actual_default
    FROM {score_loans_sql(PORTFOLIO_LOANS)}"""

RISK_SEGMENTS = risk_band_totals_sql(PORTFOLIO_LOANS)

PORTFOLIO_SUMMARY = f"""
    SELECT IF(grouping(state), 'book', 'state') AS scope, IF(grouping(state), 'ALL', state) AS segment,
           count(*) AS loan_count,
           {format_columns(["pd", "lgd", "ead", "el"], "avg({0}) AS mean_{0}, median({0}) AS median_{0}")},
           sum(el) AS total_el
    FROM (SELECT *, coalesce(addr_state, 'unknown') AS state FROM {score_loans_sql(PORTFOLIO_LOANS)}) GROUP BY ROLLUP (state)"""

STRESS_TEST_PD = _compare_to_baseline_sql(
    f"""avg(pd) AS mean_pd, median(pd) AS median_pd, stddev_pop(pd) AS std_pd, min(pd) AS min_pd,
        {format_columns([10, 25, 75, 90], "quantile_cont(pd, 0.{0}) AS p{0}")}, max(pd) AS max_pd""",
    "mean_pd",
    "pd_increase",
)

STRESS_TEST_EXPECTED_LOSS = _compare_to_baseline_sql(
    f"""{format_columns(["pd", "lgd", "ead", "el"], "avg({0}) AS mean_{0}")}, median(el) AS median_el, sum(el) AS total_el,
        {format_columns([75, 90], "quantile_cont(el, 0.{0}) AS p{0}_el")}, max(el) AS max_el""",
    "total_el",
    "el_increase",
)

STRESSED_LOANS = f"""
    SELECT id, scenario, dti, revol_util, annual_inc, fico_range_low, fico_range_high, delinq_2yrs, inq_last_6mths,
           loan_to_income, pd, lgd, ead, el AS expected_loss
    FROM {_apply_stress_sql(PORTFOLIO_LOANS)}"""

STRESS_BAND_MIGRATION = f"""
    SELECT scenario, coalesce({band("calm_el")}, 'None') AS from_band, coalesce({band("el")}, 'None') AS to_band,
           count(*) AS loan_count, sum(calm_el) AS unshocked_el, sum(el) AS stressed_el
    FROM {_apply_stress_sql(f"(SELECT * EXCLUDE ({SCORE_COLUMNS}), el AS calm_el FROM {score_loans_sql(PORTFOLIO_LOANS)})")} GROUP BY ALL"""
