"""Column names shared across the library, and helpers for inspecting and adding DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, NumericType, StringType

from riskloom.functions.literals import quoted
from riskloom.functions.numeric import finite
from riskloom.functions.parsing import percent

KEY_COLUMN = "id"
LABEL_COLUMN = "is_default"
SPLITS = ("train", "validation", "test")


def _get_columns_by_type(
    df: DataFrame, data_type: type[DataType], exclude: Iterable[str]
) -> list[str]:
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in excluded
    ]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of numeric columns."""
    return _get_columns_by_type(df, NumericType, exclude)


def fractional_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of float, double and decimal columns, which excludes integer keys and labels."""
    return _get_columns_by_type(df, FractionalType, exclude)


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of string columns."""
    return _get_columns_by_type(df, StringType, exclude)


def require_columns(
    df: DataFrame, columns: Iterable[str], table_description: str
) -> None:
    """Fail fast with a `ValueError` listing any required columns missing from `df`."""
    missing_columns = sorted(set(columns) - set(df.columns))
    if missing_columns:
        raise ValueError(f"The {table_description} lacks the columns {missing_columns}")


def to_aliased_sql(expressions: Mapping[str, str]) -> list[str]:
    """Convert a name-to-SQL mapping to aliased SQL strings for `selectExpr`."""
    return [f"{sql} AS {quoted(name)}" for name, sql in expressions.items()]


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a name-to-SQL mapping to aliased columns for `select` or `agg`."""
    return [F.expr(sql) for sql in to_aliased_sql(expressions)]


def with_sql_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in a single projection, using SQL expressions over the existing columns."""
    if expressions.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *to_aliased_sql(expressions))
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_sql_columns_no_pushdown(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Like `with_sql_columns`, but block predicate pushdown for expensive expressions used in downstream filters.

    Spark pushes a filter through a projection by inlining the projected expressions into it. Columns
    produced by a single-row generator are evaluated once and filtered afterwards.
    """
    passthrough_columns = [
        quoted(name) for name in df.columns if name not in expressions
    ]
    return df.selectExpr(
        *passthrough_columns,
        f"inline(array(struct({', '.join(to_aliased_sql(expressions))})))",
    )


def build_numeric_casts(df: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    """Build expressions that cast the `columns` present in `df` to finite doubles. Strings may end in '%'."""
    existing_names = set(df.columns)
    string_names = set(string_columns(df))
    return {
        name: (percent if name in string_names else finite)(quoted(name))
        for name in columns
        if name in existing_names
    }
