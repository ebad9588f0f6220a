"""DuckDB SQL equivalents of the `sampling` queries that use no random sampling."""

from riskloom.plans.common_sql import SETTLED_LOANS, parse_date, format_columns

_FEATURES = (
    "loan_amnt",
    "annual_inc",
    "dti",
    "fico_range_low",
    "int_rate",
    "revol_bal",
)

ORDERED_SPLIT = f"""
    SELECT *, row_number() OVER (ORDER BY issue_date NULLS FIRST, id) AS row_no,
           IF(5 * row_no <= 4 * count(*) OVER (), 'train', 'test') AS split
    FROM (SELECT DISTINCT id, {parse_date("issue_d")} AS issue_date FROM loans)"""

# Brute-force self-join over all pairs of defaulted loans; only practical for test-sized tables.
DEFAULT_NEIGHBORS = f"""
    WITH defaults AS MATERIALIZED (
        SELECT *, {format_columns(_FEATURES, "coalesce(nullif(stddev_pop({0}) OVER (), 0), 1) AS {0}_scale")}
        FROM (SELECT DISTINCT id, is_default, {format_columns(_FEATURES, "{0}")} FROM {SETTLED_LOANS}
              WHERE {" AND ".join(f"isfinite({name})" for name in _FEATURES)})
        QUALIFY is_default = 1
    )
    SELECT a.id, b.id AS neighbor_id,
           sqrt(list_sum([{format_columns(_FEATURES, "((a.{0} - b.{0}) / a.{0}_scale) ** 2")}])) AS distance,
           (row_number() OVER (PARTITION BY a.id ORDER BY distance, b.id))::INTEGER AS neighbor_rank
    FROM defaults AS a JOIN defaults AS b ON a.id <> b.id QUALIFY neighbor_rank <= 5"""
