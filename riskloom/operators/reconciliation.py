"""Reconcile an export with its source using row counts and checksums, without a join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.columns import (
    with_sql_columns,
    fractional_columns,
    to_aliased_columns,
    string_columns,
)
from riskloom.functions.literals import quoted
from riskloom.functions.numeric import nan_to_null


def _checksums(df: DataFrame, sign: int) -> DataFrame:
    text_columns = [quoted(name) for name in string_columns(df)]
    normalize_exprs = {
        name: nan_to_null(quoted(name)) for name in fractional_columns(df)
    }
    normalize_exprs |= {
        name: f"nullif({quoted(name)}, '')" for name in string_columns(df)
    }
    newline_count = (
        f"regexp_count(concat_ws({', '.join(["''", *text_columns])}), '\\n')"
    )
    checksum = "CAST(xxhash64(to_json(struct(*))) AS decimal(28))"
    return with_sql_columns(df, **normalize_exprs).select(
        *to_aliased_columns(
            {"line_count": f"1L + {newline_count}", "sign": str(sign), "hash": checksum}
        )
    )


def reconcile_export(source: DataFrame, exported: DataFrame) -> DataFrame:
    """Compare row counts and checksum totals of both tables, grouped by the `line_count` of each CSV record.

    Row order is ignored, but duplicates count. NaN and empty strings are treated as null, as in a CSV round trip.
    Each table is scanned once, and only partial aggregates are shuffled.
    """
    checksums = _checksums(source, 1).union(
        _checksums(exported.selectExpr(*map(quoted, source.columns)), -1)
    )
    aggregates = {
        "source_rows": "count_if(sign > 0)",
        "exported_rows": "count_if(sign < 0)",
        "is_intact": "sum(sign) = 0 AND sum(IF(sign > 0, hash, -hash)) = 0",
    }
    return checksums.groupBy("line_count").agg(*to_aliased_columns(aggregates))
