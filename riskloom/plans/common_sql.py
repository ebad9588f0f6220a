"""SQL fragments shared by the DuckDB reference queries, kept independent of the library under test."""

NUMERIC_COLUMNS = (
    "loan_amnt",
    "funded_amnt",
    "installment",
    "int_rate",
    "annual_inc",
    "dti",
    "fico_range_low",
    "fico_range_high",
    "revol_bal",
    "delinq_2yrs",
    "pub_rec",
    "pub_rec_bankruptcies",
    "inq_last_6mths",
    "acc_now_delinq",
    "collections_12_mths_ex_med",
    "open_acc",
    "total_acc",
    "num_actv_bc_tl",
    "num_bc_tl",
    "num_sats",
    "tot_cur_bal",
    "total_bal_ex_mort",
    "total_bc_limit",
    "total_rev_hi_lim",
    "mths_since_last_delinq",
    "mths_since_recent_bc",
    "mths_since_recent_inq",
    "mths_since_recent_revol_delinq",
    "policy_code",
    "hardship_amount",
)
STRING_COLUMNS = (
    "term",
    "issue_d",
    "purpose",
    "title",
    "loan_desc",
    "application_type",
    "initial_list_status",
    "emp_title",
    "emp_length",
    "home_ownership",
    "zip_code",
    "addr_state",
    "earliest_cr_line",
    "revol_util",
)
NEW_LOAN_NUMERIC_COLUMNS = tuple(
    name for name in NUMERIC_COLUMNS if name != "total_bc_limit"
)

SETTLED_LOANS = "(FROM loans WHERE is_default IN (0, 1))"

# DuckDB evaluates predicates from Parquet statistics, which exclude NaN, so check for NaN explicitly.
NAN_TO_NULL = "CASE WHEN NOT isnan({0}) THEN {0} END AS {0}"
VALID_SCORES = """(
    SELECT DISTINCT * FROM model_scores
    WHERE true_label IN (0, 1) AND NOT isnan(probability) AND probability BETWEEN 0 AND 1)"""


def format_columns(columns, template: str) -> str:
    """Format `template` with each column name as {0} and join the results with commas."""
    return ", ".join(template.format(name) for name in columns)


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def clip(expr: str, low: float, high: float) -> str:
    return (
        f"CASE WHEN {expr} IS NOT NULL THEN least(greatest({expr}, {low}), {high}) END"
    )


def parse_decimal(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+([.][0-9]+)?') THEN try_cast({expr} AS DOUBLE) END"


def parse_date(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[A-Za-z]{{3}}-[0-9]{{4}}') THEN try_strptime({expr}, '%b-%Y')::DATE
                    WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({expr} AS DATE) END"""


def cells(table: str, columns, data_type: str = "DOUBLE", keep: str = "") -> str:
    """Build a subquery that unpivots `columns` of `table` into `feature` (column name) and `x` (value)."""
    values = format_columns(columns, f"{{0}}::{data_type}")
    return f"(SELECT {keep} unnest([{format_columns(columns, "'{0}'")}]) AS feature, unnest([{values}]) AS x FROM {table})"


UTILIZATION = parse_decimal("trim(replace(revol_util, '%', ''), ' ')")


def clean_numeric_sql(table: str, numeric_columns=NUMERIC_COLUMNS) -> str:
    """Build a subquery that replaces non-finite values with null and parses `revol_util` as a number."""
    return f"(SELECT * REPLACE ({format_columns(numeric_columns, finite_or_null('{0}') + ' AS {0}')}, {UTILIZATION} AS revol_util) FROM {table})"


PORTFOLIO_LOANS = clean_numeric_sql("(SELECT DISTINCT ON (id) * FROM loans)")

_MODEL_NUMERIC_FEATURES = (
    "loan_amnt",
    "annual_inc",
    "dti",
    "fico_range_low",
    "revol_util",
    "delinq_2yrs",
    "inq_last_6mths",
    "loan_to_income",
)


def score_loans_sql(table: str) -> str:
    """Build a subquery that adds pd, lgd, ead and el by joining feature values to their matching model terms."""

    def weighted_average_sql(target: str) -> str:
        target_filter = f"FILTER (predicts = '{target}')"
        return f"sum(weight * output) {target_filter} / nullif(sum(weight) {target_filter}, 0)"

    return f"""(
        WITH inputs AS MATERIALIZED (
            SELECT *, row_number() OVER () AS input_no, loan_amnt / nullif(annual_inc + 1, 0) AS loan_to_income
            FROM {table}
        ), matches AS (
            SELECT input_no, model, base + IF(kind = 'range', slope * x, 0) AS part
            FROM {cells("inputs", _MODEL_NUMERIC_FEATURES, keep="input_no,")} JOIN model_terms USING (feature)
            WHERE IF(x IS NULL, kind = 'missing',
                     kind = 'range' AND coalesce(lower_bound < x, true) AND coalesce(x <= upper_bound, true))
            UNION ALL
            SELECT input_no, model, base
            FROM {cells("inputs", ["home_ownership"], "VARCHAR", "input_no,")} JOIN model_terms USING (feature)
            WHERE IF(x IS NULL, kind = 'missing', kind = 'category' AND category = x)
            UNION ALL
            SELECT input_no, unnest((SELECT list(DISTINCT model) FROM model_terms)), 0 FROM inputs
        ), outputs AS (
            SELECT input_no, predicts, weight,
                   IF(predicts = 'pd', 1 / (1 + exp(-intercept - sum(part))), intercept + sum(part)) AS output
            FROM matches JOIN saved_models USING (model) GROUP BY input_no, model, predicts, weight, intercept
        ), blends AS (
            SELECT input_no, {weighted_average_sql("pd")} AS pd, {clip(weighted_average_sql("lgd"), 0, 1)} AS lgd,
                   {clip(weighted_average_sql("ead"), 0, 35000)} AS ead
            FROM outputs GROUP BY input_no
        )
        SELECT * EXCLUDE (input_no), pd * lgd * ead AS el FROM inputs LEFT JOIN blends USING (input_no))"""


SCORE_COLUMNS = "pd, lgd, ead, el, loan_to_income"


def band(loss: str) -> str:
    return f"""CASE WHEN {loss} > 5000 THEN 'Very High Risk' WHEN {loss} > 2000 THEN 'High Risk'
                    WHEN {loss} > 500 THEN 'Medium Risk' WHEN {loss} > 0 THEN 'Low Risk' END"""


def risk_band_totals_sql(table: str) -> str:
    return f"""
        SELECT {band("el")} AS risk_category, count(*) AS loan_count,
               round(avg(el), 4) AS mean_el, round(sum(el), 4) AS total_el
        FROM {score_loans_sql(table)} WHERE el > 0 GROUP BY ALL"""
