"""Threshold tuning: select the probability at or above which a loan is classified as a default."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from riskloom.columns import with_sql_columns, to_aliased_columns
from riskloom.functions.literals import double, quoted, text
from riskloom.operators.curves import CLASS_COUNTS, roc_corners
from riskloom.operators.metrics import DEFAULT_THRESHOLD, metric_sql, with_metrics
from riskloom.operators.rows import join_groups
from riskloom.runtime import materialize_lookup

NUM_THRESHOLDS = 100
LAST_THRESHOLD_INDEX = NUM_THRESHOLDS - 1
SWEEP_METRICS = ("precision", "recall", "f1", "accuracy")
RANGE_METRICS = ("f1", "precision", "recall", "tpr_fpr")


def _counts_by_threshold(
    scores: DataFrame, by: Sequence[str], build_threshold_sql: Callable[[str], str]
) -> DataFrame:
    """Compute confusion counts at each ascending threshold from one histogram, avoiding a pass per threshold."""
    strides = ", ".join(
        str(2**power) for power in reversed(range(NUM_THRESHOLDS.bit_length()))
    )
    meets_threshold_sql = f"passed + stride <= {NUM_THRESHOLDS} AND probability >= {build_threshold_sql('(passed + stride - 1)')}"
    binary_search_sql = f"aggregate(array({strides}), 0, (passed, stride) -> IF({meets_threshold_sql}, passed + stride, passed))"
    bin_counts_df = (
        with_sql_columns(scores, _passed=binary_search_sql)
        .groupBy(*by, "_passed")
        .agg(*to_aliased_columns(CLASS_COUNTS))
    )
    histograms_df = bin_counts_df.groupBy(*by).agg(
        *to_aliased_columns(
            {"cells": "collect_list(struct(_passed, positives, negatives))"}
        )
    )

    def build_count_sql(count_field: str, comparison: str) -> str:
        return f"aggregate(cells, 0L, (total, cell) -> total + IF(cell._passed {comparison} step, cell.{count_field}, 0))"

    output_exprs = {
        "threshold": build_threshold_sql("step"),
        "tp": build_count_sql("positives", ">"),
        "fp": build_count_sql("negatives", ">"),
        "tn": build_count_sql("negatives", "<="),
        "fn": build_count_sql("positives", "<="),
    }
    return with_sql_columns(
        histograms_df, step=f"explode(sequence(0, {LAST_THRESHOLD_INDEX}))"
    ).select(*by, "step", *to_aliased_columns(output_exprs))


def unit_grid_counts(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts at 100 evenly spaced thresholds from 0 to 1."""
    return _counts_by_threshold(
        scores, by, lambda step: f"{step} / {LAST_THRESHOLD_INDEX}D"
    )


def build_range_grid(
    scores: DataFrame, by: Sequence[str], decimals: int | None = None
) -> DataFrame:
    """Compute confusion counts at 100 optionally rounded thresholds from each group's min to max score."""

    def build_threshold_sql(step: str) -> str:
        unrounded_sql = f"least(_lowest + {step} * (_highest - _lowest) / {LAST_THRESHOLD_INDEX}, _highest)"
        return (
            unrounded_sql
            if decimals is None
            else f"rint({unrounded_sql} * 1e{decimals}) / 1e{decimals}"
        )

    ranges_df = materialize_lookup(
        scores.groupBy(*by).agg(
            *to_aliased_columns(
                {"_lowest": "min(probability)", "_highest": "max(probability)"}
            )
        )
    )
    counts_df = _counts_by_threshold(
        join_groups(scores, ranges_df, by),
        [*by, "_lowest", "_highest"],
        build_threshold_sql,
    )
    return counts_df.drop("_lowest", "_highest")


def roc_grid(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts at up to 100 evenly indexed ROC curve points, out of `point_count` in total.

    The origin counts as a point but is omitted, since it classifies no loan as a default.
    """
    first_step_sql = (
        f"((row_no * {LAST_THRESHOLD_INDEX} + group_size - 1) DIV group_size)"
    )
    sampled_df = roc_corners(scores, by).filter(
        f"({first_step_sql} * group_size) DIV {LAST_THRESHOLD_INDEX} = row_no"
    )
    return with_sql_columns(sampled_df, point_count="group_size + 1").drop(
        "row_no", "group_size"
    )


def best_thresholds(
    grid_df: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str],
    prefer_high: bool = False,
) -> DataFrame:
    """Return the row of `grid_df` with the highest `metric_value` per group and `metric`.

    Ties resolve to the lowest threshold unless `prefer_high` is set.
    """
    stack_args = ", ".join(
        f"{text(metric)}, {metric_sql(metric)}" for metric in metrics
    )
    metrics_df = grid_df.selectExpr(
        "*", f"stack({len(metrics)}, {stack_args}) AS (metric, metric_value)"
    )
    order_sql = f"metric_value DESC, threshold {'DESC' if prefer_high else 'ASC'}"
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, by))}, metric ORDER BY {order_sql})"
    return (
        with_sql_columns(metrics_df, _place=rank_sql)
        .filter("_place = 1")
        .drop("_place")
    )


def select_best_thresholds(
    grid_df: DataFrame, by: Sequence[str], metrics: Sequence[str] = SWEEP_METRICS
) -> DataFrame:
    """Return the best threshold per metric, falling back to `DEFAULT_THRESHOLD` if the metric is never positive."""
    threshold_sql = (
        f"IF(metric_value > 0, threshold, {double(DEFAULT_THRESHOLD)}) AS threshold"
    )
    return best_thresholds(grid_df, by, metrics).selectExpr(
        *map(quoted, by), "metric", threshold_sql, "metric_value"
    )


def sweep(
    grid_df: DataFrame, by: Sequence[str], metrics: Sequence[str] = SWEEP_METRICS
) -> DataFrame:
    """Add `metrics` to the grid, and list in `best_for` those that reach a positive maximum at each threshold."""
    partition_clause = f"PARTITION BY {', '.join(map(quoted, by))}"

    def build_best_for_sql(metric: str) -> str:
        sql = metric_sql(metric)
        return f"IF({sql} > 0 AND row_number() OVER ({partition_clause} ORDER BY {sql} DESC, step) = 1, {text(metric)}, NULL)"

    return with_sql_columns(
        with_metrics(grid_df, metrics),
        best_for=f"nullif(concat_ws(',', {', '.join(map(build_best_for_sql, metrics))}), '')",
    )


def tune_threshold(
    scores: DataFrame,
    grid_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    metric: str,
) -> float:
    """Return one model's best threshold on the unit, range or ROC grid, or `DEFAULT_THRESHOLD` if the grid is empty."""
    candidates_df = grid_fn(with_sql_columns(scores, _model="0"), ["_model"])
    best_row = best_thresholds(
        candidates_df, ["_model"], [metric], prefer_high=grid_fn is roc_grid
    ).first()
    return best_row.threshold if best_row else DEFAULT_THRESHOLD
