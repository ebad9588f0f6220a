"""DuckDB SQL equivalents of the `profiling` queries."""

from riskloom.plans.common_sql import (
    NUMERIC_COLUMNS,
    NEW_LOAN_NUMERIC_COLUMNS,
    SETTLED_LOANS,
    STRING_COLUMNS,
    NAN_TO_NULL,
    cells,
    format_columns,
    finite_or_null,
)


def _validate_table_sql(table: str, numeric_columns, other_columns) -> str:
    cleaned_sql = f"(SELECT * REPLACE ({format_columns(numeric_columns, NAN_TO_NULL)}) FROM {table})"
    return f"""
        SELECT '{table}' AS dataset, feature AS column_name, count(*) AS row_count,
               {len(numeric_columns) + len(other_columns)} AS column_count,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {cleaned_sql})) AS duplicate_rows,
               count(x) = 0 AS all_null, count(DISTINCT x) = 1 AS all_same,
               count(*) FILTER (feature IN ({format_columns(numeric_columns, "'{0}'")}) AND x IN ('inf', '-inf')) AS infinite_count
        FROM {cells(cleaned_sql, [*numeric_columns, *other_columns], "VARCHAR")} GROUP BY feature"""


VALIDATE_DATASET = f"""
    {_validate_table_sql("loans", NUMERIC_COLUMNS, ["id", "is_default", *STRING_COLUMNS])}
    UNION ALL {_validate_table_sql("new_loans", NEW_LOAN_NUMERIC_COLUMNS, ["id", "disbursement_method", *STRING_COLUMNS])}"""

CLASS_BALANCE = """
    WITH labels AS (SELECT is_default, count(*) AS row_count FROM loans GROUP BY ALL)
    SELECT coalesce(is_default::VARCHAR, 'missing') AS label_value, row_count,
           100 * row_count / sum(row_count) OVER () AS pct,
           CASE WHEN is_default IN (0, 1)
                THEN avg(row_count) FILTER (is_default IN (0, 1)) OVER () / row_count END AS balanced_weight,
           coalesce(sum(IF(is_default = 0, row_count, 0)) OVER () / sum(row_count) FILTER (is_default = 1) OVER (), 1)
               AS positive_weight
    FROM labels"""

MISSING_REPORT = f"""
    SELECT feature AS column_name, (row_number() OVER (ORDER BY count(*) DESC, feature))::INTEGER AS missing_rank,
           count(*) AS missing_count, 100 * count(*) / (SELECT count(*) FROM loans) AS missing_pct
    FROM (SELECT feature FROM {cells("loans", ["id", "is_default", *NUMERIC_COLUMNS])} WHERE x IS NULL OR isnan(x)
          UNION ALL SELECT feature FROM {cells("loans", STRING_COLUMNS, "VARCHAR")} WHERE x IS NULL)
    GROUP BY feature QUALIFY missing_rank <= 20"""


def _unpivot_finite_sql(table: str, columns, keep: str = "") -> str:
    return f"(SELECT * REPLACE ({finite_or_null('x')} AS x) FROM {cells(table, columns, keep=keep)})"


_DISTRIBUTION_AGGREGATES = """
    avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value"""
_CARDINALITY_AGGREGATES = """
    count(*) - count(x) AS missing_count, 100 * (count(*) - count(x)) / count(*) AS missing_pct,
    count(DISTINCT x) AS distinct_count, 100 * count(DISTINCT x) / count(*) AS distinct_pct"""

DESCRIBE_NEW_LOANS = f"""
    SELECT feature, count(x) AS value_count, {_DISTRIBUTION_AGGREGATES}
    FROM {_unpivot_finite_sql("new_loans", NEW_LOAN_NUMERIC_COLUMNS)} GROUP BY feature"""

FEATURE_STATISTICS = f"""
    SELECT feature, IF(feature = 'is_default', 'int', 'double') AS data_type, {_CARDINALITY_AGGREGATES}, {_DISTRIBUTION_AGGREGATES},
           CASE WHEN count(x) > 2 THEN IF(min(x) = max(x), 0, skewness(x - center)) END AS skewness,
           CASE WHEN count(x) > 3 THEN IF(min(x) = max(x), 0, kurtosis(x - center)) END AS kurtosis
    FROM (SELECT *, avg(x) OVER (PARTITION BY feature) AS center
          FROM {_unpivot_finite_sql("loans", ["is_default", *NUMERIC_COLUMNS])})
    GROUP BY feature
    UNION ALL BY NAME
    SELECT feature, 'string' AS data_type, {_CARDINALITY_AGGREGATES} FROM {cells("loans", STRING_COLUMNS, "VARCHAR")} GROUP BY feature"""

NUMERIC_HISTOGRAMS = f"""
    WITH present AS (FROM {cells("loans", NUMERIC_COLUMNS)} WHERE isfinite(x)), ranges AS (
        SELECT feature, min(x) - IF(min(x) = max(x), 0.5, 0) AS lo, max(x) + IF(min(x) = max(x), 0.5, 0) AS hi
        FROM present GROUP BY feature
    ), counts AS (
        SELECT feature, least(floor(30 * (x - lo) / (hi - lo)), 29)::INTEGER AS bin, count(*) AS n
        FROM present JOIN ranges USING (feature) GROUP BY ALL
    )
    SELECT feature, bin, lo + bin * (hi - lo) / 30 AS bin_low, lo + (bin + 1) * (hi - lo) / 30 AS bin_high,
           coalesce(n, 0) AS row_count
    FROM (SELECT *, unnest(range(30))::INTEGER AS bin FROM ranges) LEFT JOIN counts USING (feature, bin)"""

OUTLIER_REPORT = f"""
    WITH summary AS (SELECT feature, {_DISTRIBUTION_AGGREGATES} FROM {_unpivot_finite_sql("loans", NUMERIC_COLUMNS)} GROUP BY feature),
    bounds AS (
        SELECT feature, 'iqr' AS outlier_method, p25 - 3 * (p75 - p25) AS lower_bound,
               p75 + 3 * (p75 - p25) AS upper_bound
        FROM summary
        UNION ALL SELECT feature, 'zscore', mean_value - 3 * std_value, mean_value + 3 * std_value FROM summary
    )
    SELECT feature, outlier_method, lower_bound, upper_bound,
           count(*) FILTER (NOT isnan(x) AND x NOT BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9) AS outlier_count,
           100 * outlier_count / count(*) AS outlier_pct
    FROM {cells("loans", NUMERIC_COLUMNS)} JOIN bounds USING (feature) GROUP BY 1, 2, 3, 4"""

CORRELATION_MATRIX = f"""
    WITH numbered AS MATERIALIZED (
        SELECT * REPLACE (IF(is_default IN (0, 1), is_default, NULL) AS is_default), row_number() OVER () AS n
        FROM loans
    ), long AS (FROM {_unpivot_finite_sql("numbered", ["is_default", *NUMERIC_COLUMNS], "n,")})
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS pair_count,
           {finite_or_null("corr(a.x, b.x)")} AS correlation
    FROM long AS a JOIN long AS b ON a.n = b.n AND a.feature < b.feature GROUP BY 1, 2"""

TARGET_CORRELATION_TOP = f"""
    SELECT *, (row_number() OVER (ORDER BY round(abs(correlation), 12) DESC, feature))::INTEGER AS correlation_rank
    FROM (SELECT feature, count(x) AS pair_count, corr(x, is_default) AS correlation
          FROM {_unpivot_finite_sql(SETTLED_LOANS, NUMERIC_COLUMNS, "is_default,")} GROUP BY feature)
    WHERE isfinite(correlation) QUALIFY correlation_rank <= 10"""
