"""Row-level operations: deduplicate, filter, union, join and unpivot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import KEY_COLUMN, LABEL_COLUMN, with_sql_columns
from riskloom.functions.literals import quoted, text, texts


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on `keys` (the loan id by default), assuming rows with the same key are identical.

    Spark also applies the window group limit before the shuffle, so each task shuffles one row per
    key. On wide rows this is twice as fast as `dropDuplicates`, which aggregates every column.
    """
    keys_sql = ", ".join(map(quoted, keys or [KEY_COLUMN]))
    numbered_df = with_sql_columns(
        df, _copy=f"row_number() OVER (PARTITION BY {keys_sql} ORDER BY {keys_sql})"
    )
    return numbered_df.filter("_copy = 1").drop("_copy")


def filter_settled(loans: DataFrame) -> DataFrame:
    """Return loans with a known outcome: repaid (0) or defaulted (1)."""
    return loans.filter(f"{LABEL_COLUMN} IN (0, 1)")


def binarize_target(
    loans: DataFrame,
    status_column: str = LABEL_COLUMN,
    defaulted: Sequence[Any] = (1,),
    repaid: Sequence[Any] = (0,),
    excluded: Sequence[Any] = (),
) -> DataFrame:
    """Replace a status column with the 0/1 label, dropping loans whose status is excluded, unlisted or null.

    If a status appears in several lists, the precedence is `excluded`, then `repaid`, then `defaulted`.
    """
    status = F.col(quoted(status_column))
    settled_df = loans.filter(
        status.isin([value for value in (*repaid, *defaulted) if value not in excluded])
    )
    labelled_df = settled_df.withColumn(
        LABEL_COLUMN, (~status.isin(list(repaid))).cast("int")
    )
    return (
        labelled_df
        if status_column == LABEL_COLUMN
        else labelled_df.drop(status_column)
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_origin(
    dfs_by_name: Mapping[str, DataFrame], origin_column: str = "dataset"
) -> DataFrame:
    """Union named DataFrames, recording each row's source name in `origin_column`."""
    return union_all(
        [
            df.selectExpr(f"{text(name)} AS {quoted(origin_column)}", "*")
            for name, df in dfs_by_name.items()
        ]
    )


def align_by_key(
    dfs_by_name: Mapping[str, DataFrame], join_key: str = KEY_COLUMN
) -> DataFrame:
    """Deduplicate and full outer join named DataFrames on `join_key`; `in_<name>` flags which contain the key."""
    flag_columns = [f"in_{name}" for name in dfs_by_name]
    flagged_dfs = [
        with_sql_columns(deduplicate_by_key(df, join_key), **{f"in_{name}": "true"})
        for name, df in dfs_by_name.items()
    ]
    return reduce(
        lambda left, right: left.join(right, join_key, "full"), flagged_dfs
    ).fillna(False, flag_columns)


def join_groups(
    df: DataFrame, groups_df: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group results back to `df`, using null-safe equality to match `groupBy` semantics."""
    aliases = {name: f"_group_{index}" for index, name in enumerate(by)}
    # Use plain equality for non-nullable keys so that Spark can use an array lookup for integer keys.
    join_conditions = (
        f"{quoted(name)} {'<=>' if df.schema[name].nullable else '='} {aliases[name]}"
        for name in by
    )
    return df.join(
        groups_df.withColumnsRenamed(aliases),
        F.expr(" AND ".join(join_conditions)),
        how,
    ).drop(*aliases.values())


def to_long_form(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str,
    id_columns: Sequence[str] = (),
    value: str = "value",
) -> DataFrame:
    """Unpivot `columns` to one row per value, so that a single aggregation covers them all.

    `feature` holds the source column's name, and `feature_no` its index in `columns`.
    """
    values_sql = f"CAST(array({', '.join(map(quoted, columns))}) AS array<{data_type}>)"
    exploded_df = df.selectExpr(
        *map(quoted, id_columns),
        f"posexplode({values_sql}) AS (feature_no, {quoted(value)})",
    )
    return with_sql_columns(exploded_df, feature=feature_name_sql(columns))


def feature_name_sql(columns: Sequence[str]) -> str:
    """Return SQL for the column name at index `feature_no`."""
    return f"{texts(columns)}[feature_no]"
