"""Leave-one-fold-out statistics, computed in the same number of scans as a single summary.

Rows are aggregated once by `fold`. Only the partial aggregates are replicated to the summaries that include that
fold, so neither scans nor shuffles scale with the number of summaries times the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.columns import to_aliased_sql, with_sql_columns, to_aliased_columns
from riskloom.functions.literals import quoted
from riskloom.operators.quantiles import (
    SMALL_CELL_ROWS,
    Statistic,
    finite_values,
    initial_cells,
    narrow_to_quantiles,
)
from riskloom.operators.rows import feature_name_sql, join_groups

# Sentinel fold that matches no rows, so holding it out keeps the full dataset.
NO_FOLD = -1

FOLD_MOMENTS = (
    "struct(fold, count(value) AS n, avg(value) AS mean, var_pop(value) AS variance)"
)
POOLED_STATISTICS = {
    "count": "n",
    "rows": "row_count",
    "mean": "center",
    "std": "IF(n > 1, sqrt(squares / (n - 1)), NULL)",
    "population_std": "sqrt(try_divide(squares, n))",
    "min": "low",
    "max": "high",
}
SUMMARY_KEYS = ("left_out", "feature_no")


def replicate_per_held_out_fold(
    partials: DataFrame, held_out_folds: Iterable[int]
) -> DataFrame:
    """Replicate each row once per held-out fold other than its own `fold`, recording that fold in `left_out`."""
    folds_sql = f"CAST(array({', '.join(str(int(fold)) for fold in dict.fromkeys(held_out_folds))}) AS array<int>)"
    return with_sql_columns(partials, left_out=f"explode({folds_sql})").filter(
        "left_out <> fold"
    )


def _sum_over_folds(term: str) -> str:
    return f"aggregate(folds, 0D, (total, own) -> total + coalesce({term}, 0))"


def _pool_moments(
    values: DataFrame, held_out_folds: Sequence[int], statistic_exprs: Mapping[str, str]
) -> DataFrame:
    """Pool the per-fold central moments (Chan, Golub and LeVeque 1979), always summing in fold order."""
    fold_aggs = {
        "moments": FOLD_MOMENTS,
        "row_count": "count(*)",
        "low": "min(value)",
        "high": "max(value)",
    }
    partials = replicate_per_held_out_fold(
        values.groupBy("fold", "feature_no").agg(*to_aliased_columns(fold_aggs)),
        held_out_folds,
    )
    pooled_aggs = {
        "folds": "sort_array(collect_list(moments))",
        "n": "sum(moments.n)",
        "row_count": "sum(row_count)",
        "low": "min(low)",
        "high": "max(high)",
    }
    pooled = partials.groupBy(*SUMMARY_KEYS).agg(*to_aliased_columns(pooled_aggs))
    with_mean = with_sql_columns(
        pooled,
        center=f"IF(low = high, low, try_divide({_sum_over_folds('own.n * own.mean')}, n))",
    )
    sum_squares = _sum_over_folds("own.n * (own.variance + pow(own.mean - center, 2))")
    return with_sql_columns(
        with_mean, squares=f"IF(low = high, 0D, {sum_squares})"
    ).selectExpr(*SUMMARY_KEYS, *to_aliased_sql(statistic_exprs))


def _quantiles(
    values: DataFrame,
    held_out_folds: Sequence[int],
    fractions: Mapping[str, float],
    small_cell_rows: int,
) -> DataFrame:
    def join_values(cells: DataFrame) -> DataFrame:
        return join_groups(values, cells, ["feature_no"]).filter("left_out <> fold")

    partials = replicate_per_held_out_fold(
        initial_cells(values, ["fold", "feature_no"]), held_out_folds
    )
    cell_aggs = to_aliased_columns(
        {"size": "sum(size)", "low": "min(low)", "high": "max(high)"}
    )
    cells = partials.groupBy(*SUMMARY_KEYS, "part").agg(*cell_aggs)
    return narrow_to_quantiles(
        cells, join_values, SUMMARY_KEYS, fractions, small_cell_rows
    )


def summarize_excluding_folds(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Mapping[str, Statistic],
    held_out_folds: Sequence[int],
    small_cell_rows: int = SMALL_CELL_ROWS,
) -> DataFrame:
    """For each held-out fold, compute the equivalent of `summarize_columns` over all other folds.

    `df` must have a non-null integer `fold` column. Each statistic is either a key of `POOLED_STATISTICS`
    or a fraction specifying an exact quantile.
    """
    fractions = {
        name: statistic
        for name, statistic in statistics.items()
        if not isinstance(statistic, str)
    }
    if unknown := sorted(
        set(statistics.values()) - {*POOLED_STATISTICS, *fractions.values()}
    ):
        raise ValueError(
            f"The statistics {unknown} cannot be pooled; choose from {sorted(POOLED_STATISTICS)}"
        )
    moment_exprs = {
        name: POOLED_STATISTICS[statistic]
        for name, statistic in statistics.items()
        if name not in fractions
    }
    values = finite_values(df, columns, ["fold"])
    summary = _pool_moments(values, held_out_folds, moment_exprs)
    if fractions:
        quantiles = _quantiles(values, held_out_folds, fractions, small_cell_rows)
        summary = (
            join_groups(summary, quantiles, SUMMARY_KEYS, "left")
            if moment_exprs
            else quantiles
        )
    return summary.selectExpr(
        "left_out", f"{feature_name_sql(columns)} AS feature", *map(quoted, statistics)
    )
