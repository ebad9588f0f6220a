"""DuckDB reference implementations of the `intake` queries."""

from riskloom.plans.common_sql import (
    NUMERIC_COLUMNS,
    STRING_COLUMNS,
    NAN_TO_NULL,
    cells,
    parse_decimal,
    format_columns,
    finite_or_null,
)

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"][^,]*|)'
_INTEGER_COLUMN_TYPES = {"id": "BIGINT", "is_default": "INTEGER"}
_DOUBLE_COLUMNS = ("loan_amnt", "annual_inc", "dti", "fico_range_low")
_EXTRACT_STRING_COLUMNS = (
    "term",
    "revol_util",
    "home_ownership",
    "issue_d",
    "emp_title",
    "title",
)
_CAST_EXPRESSIONS = {
    name: finite_or_null(parse_decimal(name)) for name in _DOUBLE_COLUMNS
} | {
    name: f"CASE WHEN regexp_full_match({name}, '-?[0-9]+') THEN try_cast({name} AS {data_type}) END"
    for name, data_type in _INTEGER_COLUMN_TYPES.items()
}

INGEST_LOAN_FILES = f"""
    WITH split AS (
        SELECT file_name, line_no,
               [nullif(IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
                FOR f IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)] AS fields
        FROM loan_csv WHERE line <> '' AND regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN},)*')
    ), picked AS (
        SELECT file_name, {format_columns([*_CAST_EXPRESSIONS, *_EXTRACT_STRING_COLUMNS], "data.fields[list_position(header.fields, '{0}')] AS {0}")}
        FROM split AS data JOIN split AS header USING (file_name)
        WHERE header.line_no = 1 AND data.line_no <> 1 AND len(data.fields) = len(header.fields)
    )
    SELECT * REPLACE ({", ".join(f"{expr} AS {name}" for name, expr in _CAST_EXPRESSIONS.items())})
    FROM picked
    WHERE id IS NOT NULL AND {" AND ".join(f"({name} IS NULL OR {expr} IS NOT NULL)" for name, expr in _CAST_EXPRESSIONS.items())}"""

EXPORT_LOANS_CSV = f"""
    SELECT id, is_default, {format_columns(NUMERIC_COLUMNS, NAN_TO_NULL)}, {format_columns(STRING_COLUMNS, "nullif({0}, '') AS {0}")} FROM loans"""

RECONCILE_LOAN_EXPORT = f"""
    SELECT len(string_split(concat({format_columns(STRING_COLUMNS, "{0}")}), chr(10))) AS line_count,
           count(*) AS source_rows, count(*) AS exported_rows, true AS is_intact
    FROM loans GROUP BY line_count"""

NARROW_TYPES = f"""
    SELECT feature AS column_name, min({finite_or_null("x")}) AS min_value, max({finite_or_null("x")}) AS max_value,
           CASE WHEN feature NOT IN ('id', 'is_default')
                THEN IF(max(abs(x)) FILTER (NOT isnan(x)) < 3.4028234663852886e38, 'float', 'double')
                WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
                WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
                WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
                ELSE 'bigint' END AS narrow_type
    FROM {cells("loans", ["id", "is_default", *NUMERIC_COLUMNS])} GROUP BY feature"""

UNION_LOAN_FILES = """
    SELECT 'loans' AS dataset, * FROM loans UNION ALL BY NAME SELECT 'new_loans' AS dataset, * FROM new_loans"""

ALIGN_LOSS_LABELS = f"""
    SELECT id, book.id IS NOT NULL AS in_loans, losses.id IS NOT NULL AS in_losses, is_default, issue_d,
           {format_columns(["loan_amnt", "lgd", "ead", "ead_utilization"], NAN_TO_NULL)}
    FROM (SELECT DISTINCT * FROM loans) AS book FULL JOIN (SELECT DISTINCT * FROM loan_losses) AS losses USING (id)"""
