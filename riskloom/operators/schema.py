"""Schema utilities: conform to a schema, infer column roles for training, and choose narrower numeric types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from riskloom.columns import (
    KEY_COLUMN,
    LABEL_COLUMN,
    fractional_columns,
    numeric_columns,
    string_columns,
)
from riskloom.functions.literals import quoted
from riskloom.functions.numeric import finite
from riskloom.operators.profiling import missing_counts

MAX_MISSING_SHARE = 0.5
INTEGER_TYPES = {
    "tinyint": np.iinfo(np.int8),
    "smallint": np.iinfo(np.int16),
    "int": np.iinfo(np.int32),
}
FLOAT_LIMIT = float(np.finfo(np.float32).max)


class ColumnRole(NamedTuple):
    column_name: str
    column_role: str
    missing_count: int
    fit_rows: int


class NarrowType(NamedTuple):
    column_name: str
    min_value: float | None
    max_value: float | None
    narrow_type: str


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, then the `schema` columns cast to their types; missing ones become typed nulls."""
    existing_columns = set(df.columns)
    cast_exprs = [
        f"try_cast({quoted(name) if name in existing_columns else 'NULL'} AS {data_type}) AS {quoted(name)}"
        for name, data_type in schema.items()
    ]
    return df.selectExpr(*map(quoted, keep), *cast_exprs)


def column_roles(
    loans: DataFrame,
    leakage_columns: Sequence[str] = (),
    max_missing_share: float = MAX_MISSING_SHARE,
) -> list[ColumnRole]:
    """Assign each column its first matching role: 'key', 'label', 'leakage', 'sparse', 'categorical' or 'numeric'."""
    categorical_columns = set(string_columns(loans))

    def infer_role(name: str, missing_count: int, row_count: int) -> str:
        role_conditions = {
            "key": name == KEY_COLUMN,
            "label": name == LABEL_COLUMN,
            "leakage": name in leakage_columns,
            "sparse": missing_count > max_missing_share * row_count,
            "categorical": name in categorical_columns,
        }
        return next(
            (role for role, applies in role_conditions.items() if applies), "numeric"
        )

    counts = missing_counts(loans).collect()
    return [
        ColumnRole(
            name, infer_role(name, missing_count, row_count), missing_count, row_count
        )
        for name, missing_count, row_count in counts
    ]


def narrow_types(df: DataFrame) -> list[NarrowType]:
    """Find the narrowest type for each numeric column such that all values are strictly within its limits."""
    fractional_names = set(fractional_columns(df))
    numeric_names = numeric_columns(df)

    def build_stats_sql(name: str) -> str:
        value_sql = finite(quoted(name)) if name in fractional_names else quoted(name)
        return f"struct(min({value_sql}), max({value_sql}), count_if(abs(double({quoted(name)})) = double('inf')))"

    def infer_type(
        name: str, min_value: float | None, max_value: float | None, inf_count: int
    ) -> NarrowType:
        if min_value is None:
            return NarrowType(
                name, None, None, "double" if name in fractional_names else "bigint"
            )
        if name in fractional_names:
            data_type = (
                "float"
                if not inf_count
                and -FLOAT_LIMIT < min_value
                and max_value < FLOAT_LIMIT
                else "double"
            )
        else:
            candidate_types = (
                int_type
                for int_type, limits in INTEGER_TYPES.items()
                if limits.min < min_value and max_value < limits.max
            )
            data_type = next(candidate_types, "bigint")
        return NarrowType(name, float(min_value), float(max_value), data_type)

    column_stats = (
        df.selectExpr(*map(build_stats_sql, numeric_names)).first()
        if numeric_names
        else []
    )
    return [
        infer_type(name, *stats)
        for name, stats in zip(numeric_names, column_stats, strict=True)
    ]
