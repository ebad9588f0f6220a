"""DuckDB reference implementations of the `cleaning` queries."""

from riskloom.plans.common_sql import (
    NUMERIC_COLUMNS,
    NEW_LOAN_NUMERIC_COLUMNS,
    SETTLED_LOANS,
    STRING_COLUMNS,
    cells,
    format_columns,
    finite_or_null,
)

_CONFORMED_NEW_LOANS = "(SELECT *, NULL::DOUBLE AS total_bc_limit FROM new_loans)"


def _fitted_stats_ctes(table: str, numeric_columns, string_columns) -> str:
    """Build two CTEs of fitted statistics: `numbers` per numeric column and `categories` per categorical value."""
    return f"""
        WITH numbers AS MATERIALIZED (
            SELECT feature, median(x) AS middle, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
                   avg(x) AS mean, stddev_samp(x) AS deviation, 2 * count(x) >= count(*) AS kept,
                   avg(filled) AS center, coalesce(nullif(stddev_pop(filled), 0), 1) AS scale
            FROM (SELECT *, coalesce(x, median(x) OVER (PARTITION BY feature)) AS filled
                  FROM (SELECT feature, {finite_or_null("x")} AS x FROM {cells(table, numeric_columns)}))
            GROUP BY feature
        ), categories AS MATERIALIZED (
            SELECT feature, x AS category, count(*) AS fit_count,
                   row_number() OVER (PARTITION BY feature ORDER BY x) - 1 AS code,
                   row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, x) = 1 AS commonest,
                   2 * sum(count(*)) OVER (PARTITION BY feature) >= (SELECT count(*) FROM {table}) AS kept
            FROM {cells(table, string_columns, "VARCHAR")} WHERE x IS NOT NULL GROUP BY feature, x
        )"""


def _numeric_stat_sql(statistic: str) -> str:
    return f"(SELECT {statistic} FROM numbers WHERE feature = '{{0}}')"


_SETTLED_STATS_CTES = _fitted_stats_ctes(SETTLED_LOANS, NUMERIC_COLUMNS, STRING_COLUMNS)
_IMPUTED_NUMERIC = f"coalesce({finite_or_null('{0}')}, {_numeric_stat_sql('middle')})"
_IMPUTED_STRING = "coalesce({0}, (SELECT category FROM categories WHERE feature = '{0}' AND commonest))"

IMPUTE_MISSING = f"""{_SETTLED_STATS_CTES}
    SELECT id, {format_columns(NUMERIC_COLUMNS, _IMPUTED_NUMERIC + " AS {0}")}, {format_columns(STRING_COLUMNS, _IMPUTED_STRING + " AS {0}")}
    FROM {_CONFORMED_NEW_LOANS}"""

_NEW_LOAN_STRING_COLUMNS = (*STRING_COLUMNS, "disbursement_method")

REPAIR_NONFINITE = f"""{_fitted_stats_ctes("new_loans", NEW_LOAN_NUMERIC_COLUMNS, _NEW_LOAN_STRING_COLUMNS)}
    SELECT id, {format_columns(NEW_LOAN_NUMERIC_COLUMNS, f"coalesce({_IMPUTED_NUMERIC}, 0) AS {{0}}")},
           {format_columns(_NEW_LOAN_STRING_COLUMNS, f"coalesce({_IMPUTED_STRING}, '0') AS {{0}}")}
    FROM new_loans"""


def _cap_outliers_sql(low: str, high: str) -> str:
    clip_template = f"CASE WHEN NOT isnan({{0}}) THEN least(greatest({{0}}, {_numeric_stat_sql(low)}), {_numeric_stat_sql(high)}) END AS {{0}}"
    return f"{_SETTLED_STATS_CTES} SELECT id, {format_columns(NEW_LOAN_NUMERIC_COLUMNS, clip_template)} FROM new_loans"


CAP_OUTLIERS = _cap_outliers_sql("mean - 3 * deviation", "mean + 3 * deviation")
CAP_OUTLIERS_IQR = _cap_outliers_sql("q1 - 3 * (q3 - q1)", "q3 + 3 * (q3 - q1)")

PREPROCESS_NEW_LOANS = f"""{_SETTLED_STATS_CTES},
    numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM {_CONFORMED_NEW_LOANS}), cleaned AS (
        SELECT n, id, feature,
               (least(greatest(coalesce({finite_or_null("x")}, middle), q1 - 3 * (q3 - q1)), q3 + 3 * (q3 - q1)) - center)
                   / scale AS x
        FROM {cells("numbered", NUMERIC_COLUMNS, keep="n, id,")} JOIN numbers USING (feature) WHERE kept
        UNION ALL
        SELECT n, id, cell.feature, coalesce(own.code, 0)
        FROM {cells("numbered", STRING_COLUMNS, "VARCHAR", "n, id,")} AS cell
        JOIN categories AS usual ON usual.feature = cell.feature AND usual.commonest AND usual.kept
        LEFT JOIN categories AS own ON own.feature = cell.feature AND own.category = coalesce(x, usual.category)
    )
    SELECT id, {format_columns(NUMERIC_COLUMNS, "max(x) FILTER (feature = '{0}') AS {0}")},
           {format_columns(STRING_COLUMNS, "(max(x) FILTER (feature = '{0}'))::BIGINT AS {0}")}
    FROM cleaned GROUP BY n, id"""

_ENCODED_COLUMNS = tuple(name for name in STRING_COLUMNS if name != "loan_desc")

ENCODE_CATEGORIES = f"""{_fitted_stats_ctes(SETTLED_LOANS, NUMERIC_COLUMNS, _ENCODED_COLUMNS)}
    SELECT feature, category, {format_columns(["code", "fit_count", "new_count"], "coalesce({0}, 0) AS {0}")},
           kept IS NULL AS unseen
    FROM categories FULL JOIN (
        SELECT feature, x AS category, count(*) AS new_count
        FROM {cells("new_loans", _ENCODED_COLUMNS, "VARCHAR")} WHERE x IS NOT NULL GROUP BY ALL
    ) USING (feature, category)"""

SELECT_TRAINING_COLUMNS = f"""
    SELECT feature AS column_name, count(*) FILTER (missing) AS missing_count, count(*) AS fit_rows,
           CASE WHEN feature = 'id' THEN 'key' WHEN feature = 'is_default' THEN 'label'
                WHEN feature IN ('funded_amnt', 'installment', 'int_rate', 'recoveries') THEN 'leakage'
                WHEN 2 * missing_count > fit_rows THEN 'sparse' ELSE kind END AS column_role,
           (SELECT count(*) FROM loans) - count(*) AS excluded_rows,
           feature NOT IN (SELECT later.column_name FROM (DESCRIBE new_loans) AS later) AS absent_later
    FROM (SELECT feature, 'numeric' AS kind, x IS NULL OR isnan(x) AS missing
          FROM {cells(SETTLED_LOANS, ["id", "is_default", *NUMERIC_COLUMNS])}
          UNION ALL SELECT feature, 'categorical', x IS NULL FROM {cells(SETTLED_LOANS, STRING_COLUMNS, "VARCHAR")})
    GROUP BY feature, kind"""

LABEL_LOAN_STATUSES = """
    SELECT loans.* REPLACE ((loan_status IN ('Charged Off', 'Default'))::INTEGER AS is_default)
    FROM loans JOIN (SELECT DISTINCT id, loan_status FROM loan_statuses) USING (id)
    WHERE loan_status IN ('Fully Paid', 'Paid Early', 'Charged Off', 'Default')"""
