"""Ingestion of raw CSV extracts whose columns and column order vary between files.

Spark's CSV reader applies one schema to all files. This module loads extracts as a DataFrame of lines
(`file_name`, `line_no`, `line`), joins each line to its file's header, and selects fields by name.
This handles any number of layouts in one scan and preserves the raw text of malformed lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import (
    KEY_COLUMN,
    with_sql_columns,
    with_sql_columns_no_pushdown,
    to_aliased_columns,
)
from riskloom.functions.literals import quoted, text
from riskloom.functions.numeric import finite
from riskloom.functions.parsing import parse_plain_number
from riskloom.runtime import materialize_lookup, materialize
from riskloom.sources.tables import load, read_table, infer_table_format

EXTRACT_COLUMNS = {
    "id": "bigint",
    "is_default": "int",
    "loan_amnt": "double",
    "term": "string",
    "annual_inc": "double",
    "dti": "double",
    "fico_range_low": "double",
    "revol_util": "string",
    "home_ownership": "string",
    "issue_d": "string",
    "emp_title": "string",
    "title": "string",
}

# Matches one field and its trailing comma, anchored at the end of the previous match. Possessive
# quantifiers prevent a stack overflow in the regex engine on long fields.
CSV_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'


def _read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as raw lines. Files are read in splits, so only the header gets a line number."""
    lines_df = materialize(
        load(spark, path, "text").selectExpr(
            "_metadata.file_path AS file_name",
            "struct(_metadata.file_block_start, monotonically_increasing_id()) AS position",
            "value AS line",
        )
    )
    header_positions_df = materialize_lookup(
        lines_df.groupBy("file_name").agg(
            *to_aliased_columns({"start": "min(position)"})
        )
    )
    return lines_df.join(header_positions_df, "file_name").selectExpr(
        "file_name", "IF(position = start, 1L, NULL) AS line_no", "line"
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read and union raw lines from `.csv` files or globs, and from Parquet tables that already hold lines."""
    dfs = [
        (
            _read_csv_lines(spark, path)
            if infer_table_format(path) == "csv"
            else read_table(spark, path)
        )
        for path in paths
    ]
    return reduce(
        DataFrame.unionByName, [df.select("file_name", "line_no", "line") for df in dfs]
    )


def _fields(line: str) -> str:
    return f"regexp_extract_all(concat({line}, ','), r'{CSV_FIELD_PATTERN}', 1)"


def _unquote_field(field: str) -> str:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""nullif(IF(startswith({field}, '"'), {unquoted}, {field}), '')"""


def _cast_field(field: str, data_type: str) -> str:
    if data_type == "string":
        return field
    return (
        finite(parse_plain_number(field))
        if data_type == "double"
        else parse_plain_number(field, data_type)
    )


def parse_extracts(
    lines_df: DataFrame,
    columns: Mapping[str, str] = EXTRACT_COLUMNS,
    key_col: str = KEY_COLUMN,
) -> DataFrame:
    """Parse non-empty data lines into typed `columns`, plus a `problem` column that is null for valid lines."""
    headers_df = lines_df.filter("line_no = 1").selectExpr(
        "file_name",
        f"transform({_fields('line')}, name -> {_unquote_field('name')}) AS names",
    )
    field_indices_sql = ", ".join(
        f"int(array_position(names, {text(name)})) - 1" for name in columns
    )
    layouts_df = materialize_lookup(
        headers_df.selectExpr(
            "file_name", "size(names) AS width", f"array({field_indices_sql}) AS slots"
        )
    )

    data_lines_df = lines_df.filter("NOT line_no <=> 1 AND line <> ''").join(
        layouts_df, "file_name", "left"
    )
    raw_aliases = {name: f"_raw_{index}" for index, name in enumerate(columns)}
    raw_df = with_sql_columns(
        with_sql_columns(data_lines_df, fields=_fields("line")),
        **{
            alias: _unquote_field(f"get(fields, slots[{index}])")
            for index, alias in enumerate(raw_aliases.values())
        },
    )
    typed_df = with_sql_columns(
        raw_df,
        **{
            name: _cast_field(raw_aliases[name], data_type)
            for name, data_type in columns.items()
        },
    )
    cast_error_cases = " ".join(
        f"WHEN {quoted(name)} IS NULL AND {raw_aliases[name]} IS NOT NULL THEN {text(f'{name} is not a valid {data_type}')}"
        for name, data_type in columns.items()
        if data_type != "string"
    )
    error_expr = f"""
        CASE WHEN width IS NULL THEN 'the file has no header'
             WHEN array_join(fields, ',') <> line THEN 'a quoted field is not closed'
             WHEN size(fields) <> width THEN 'the field count differs from the header'
             {cast_error_cases}
             WHEN {quoted(key_col)} IS NULL THEN {text(f'{key_col} is missing')} END"""
    return with_sql_columns_no_pushdown(typed_df, problem=error_expr).selectExpr(
        "file_name", "line", "problem", *map(quoted, columns)
    )
