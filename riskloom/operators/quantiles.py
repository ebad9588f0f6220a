"""Exact quantiles for groups of any size, without shuffling or sorting their values.

Spark's `percentile` collects all distinct values of a group in one task. This module instead builds a
histogram with narrow log-scale bins (cells) and keeps only the cells that contain a target rank.
Each further scan splits those into equal-width subcells and filters them the same way.
A small cell is split into its distinct values, which ends the search. Counts are aggregated before
the shuffle. Millions of values take two scans, and a trillion take four.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.columns import with_sql_columns, to_aliased_columns
from riskloom.functions.literals import quoted
from riskloom.functions.numeric import finite
from riskloom.operators.rows import feature_name_sql, join_groups, to_long_form
from riskloom.runtime import broadcast_if_small, materialize

CELLS_PER_DOUBLING = 64
SUBCELLS_PER_CELL = 2048
SMALL_CELL_ROWS = 32_768

AGGREGATES = {
    "count": "count(value)",
    "rows": "count(*)",
    "total": "sum(value)",
    # Summation accumulates floating-point error, but the mean of a constant column must be exact.
    "mean": "IF(min(value) = max(value), min(value), avg(value))",
    "std": "stddev_samp(value)",
    "population_std": "stddev_pop(value)",
    "min": "min(value)",
    "max": "max(value)",
    "skewness": "skewness(value)",
    "kurtosis": "kurtosis(value)",
}

CELL_EXTENT = {"size": "count(*)", "low": "min(value)", "high": "max(value)"}

Statistic = str | float


def _quantile_rank_sql(probability: float) -> str:
    """Return SQL for a quantile's zero-based fractional rank, using decimals so that integer ranks stay exact."""
    return f"({probability:.15f}BD * (group_size - 1))"


def _contains_rank_sql(rank: str) -> str:
    return f"({rank} BETWEEN below AND below + size - 1)"


def _interpolation_sql(probability: float) -> str:
    rank = _quantile_rank_sql(probability)
    lower, upper = (
        f"max(IF({_contains_rank_sql(f'{round_fn}({rank})')}, low, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * double({rank} - floor({rank}))"


def _filter_quantile_cells(
    cells: DataFrame, probabilities: Iterable[float]
) -> DataFrame:
    """Keep the cells that contain the floor or ceiling of any requested quantile's rank."""
    return cells.filter(
        " OR ".join(
            f"{_quantile_rank_sql(q)} > below - 1 AND {_quantile_rank_sql(q)} < below + size"
            for q in probabilities
        )
    )


def initial_cells(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the `size` and range of each group's histogram cells. The cell ID, `part`, depends only on the value."""
    magnitude = f"floor(log2(abs(value)) * {CELLS_PER_DOUBLING})"
    binned = with_sql_columns(
        values.filter("value IS NOT NULL"), part=f"2 * {magnitude} + int(value < 0)"
    )
    return binned.groupBy(*by, "part").agg(*to_aliased_columns(CELL_EXTENT))


def _with_cumulative_counts(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `group_size` and `below`, the number of values in the group's preceding cells."""
    group_window = f"PARTITION BY {', '.join(map(quoted, by))}"
    return with_sql_columns(
        cells,
        group_size=f"sum(size) OVER ({group_window})",
        below=f"sum(size) OVER ({group_window} ORDER BY low) - size",
    )


def _split_cells(
    cells_with_values: DataFrame, by: Sequence[str], small_cell_rows: int
) -> DataFrame:
    relative_position = "try_divide(value - low, high - low)"
    in_range = cells_with_values.filter("value BETWEEN low AND high")
    binned = with_sql_columns(
        in_range,
        part=f"IF(size <= {small_cell_rows}, value, floor({relative_position} * {SUBCELLS_PER_CELL}))",
    )
    subcells = (
        binned.groupBy(*by, "group_size", "below", "part")
        .agg(*to_aliased_columns(CELL_EXTENT))
        .drop("part")
    )
    parent_cell_key = ", ".join([*map(quoted, by), "below"])
    return with_sql_columns(
        subcells,
        below=f"below + sum(size) OVER (PARTITION BY {parent_cell_key} ORDER BY low) - size",
    )


def narrow_to_quantiles(
    cells: DataFrame,
    join_values: Callable[[DataFrame], DataFrame],
    by: Sequence[str],
    probabilities: Mapping[str, float],
    small_cell_rows: int,
) -> DataFrame:
    """Compute each group's quantiles from its `initial_cells`. `join_values` joins cells to all their group's values."""
    cells = _filter_quantile_cells(
        _with_cumulative_counts(cells.drop("part"), by), probabilities.values()
    )
    max_cell_size = math.inf
    while max_cell_size > small_cell_rows:
        cells = materialize(cells)
        unresolved_cells = cells.filter("low < high")
        unresolved_count, max_cell_size = unresolved_cells.selectExpr(
            "count(*)", "coalesce(max(size), 0)"
        ).first()
        if unresolved_count:
            subcells = _split_cells(
                join_values(broadcast_if_small(unresolved_cells, unresolved_count)),
                by,
                small_cell_rows,
            )
            cells = cells.filter("low = high").unionByName(
                _filter_quantile_cells(subcells, probabilities.values())
            )
    return cells.groupBy(*by, "group_size").agg(
        *to_aliased_columns(
            {name: _interpolation_sql(q) for name, q in probabilities.items()}
        )
    )


def summarize(
    values: DataFrame,
    by: Sequence[str],
    statistics: Mapping[str, Statistic],
    small_cell_rows: int = SMALL_CELL_ROWS,
) -> DataFrame:
    """Return one row per group with `statistics` of the `value` column, which must be finite or null.

    A statistic is a name in `AGGREGATES`, or a probability for an exact, linearly interpolated
    quantile. If only quantiles are requested, all-null groups are omitted. `values` is
    scanned several times, so materialize it first if it is expensive to compute.
    """
    probabilities = {
        name: statistic
        for name, statistic in statistics.items()
        if not isinstance(statistic, str)
    }
    aggregates = {
        name: AGGREGATES[statistic]
        for name, statistic in statistics.items()
        if isinstance(statistic, str)
    }
    if not probabilities:
        return values.groupBy(*by).agg(*to_aliased_columns(aggregates))

    quantiles = narrow_to_quantiles(
        initial_cells(values, by),
        lambda cells: join_groups(values, cells, by),
        by,
        probabilities,
        small_cell_rows,
    )
    if aggregates:
        quantiles = join_groups(
            values.groupBy(*by).agg(*to_aliased_columns(aggregates)),
            quantiles,
            by,
            "left",
        )
    return quantiles.select(*by, *statistics)


def finite_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric `columns` with `to_long_form`, replacing NaN and infinities with null."""
    return with_sql_columns(
        to_long_form(df, columns, "double", by), value=finite("value")
    )


def summarize_columns(
    df: DataFrame, columns: Sequence[str], statistics: Mapping[str, Statistic]
) -> DataFrame:
    """Return one row per column, with its name in `feature` and `statistics` of its finite values."""
    summary = summarize(finite_values(df, columns), ["feature_no"], statistics)
    return summary.selectExpr(
        f"{feature_name_sql(columns)} AS feature", *map(quoted, statistics)
    )


def summarize_groups(
    df: DataFrame, by: Sequence[str], outputs: Mapping[str, tuple[Statistic, str]]
) -> DataFrame:
    """Return one row per group. Each output is a (statistic, column) pair, such as `(0.5, "pd")` for the median `pd`."""
    aliases = {
        statistic: f"_statistic_{index}"
        for index, (statistic, _) in enumerate(outputs.values())
    }
    columns = list(dict.fromkeys(column for _, column in outputs.values()))
    statistics = {alias: statistic for statistic, alias in aliases.items()}
    summary = summarize(finite_values(df, columns, by), [*by, "feature_no"], statistics)
    pivot_exprs = {
        name: f"max(IF(feature_no = {columns.index(column)}, {aliases[statistic]}, NULL))"
        for name, (statistic, column) in outputs.items()
    }
    return summary.groupBy(*by).agg(*to_aliased_columns(pivot_exprs))
