"""ROC and precision-recall curves and their AUC metrics.

In all evaluation operators, `scores` has a 0/1 `true_label` and a `probability`, and `by` lists the
grouping columns that identify a model or split. A probability at or above a threshold is predicted positive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.columns import with_sql_columns, to_aliased_columns
from riskloom.functions.literals import double, quoted
from riskloom.operators.ordering import with_row_numbers, with_running_totals
from riskloom.operators.rows import join_groups
from riskloom.runtime import broadcast_if_small, collect_bounded, materialize

MAX_MODELS = 1_000

CLASS_COUNTS = {
    "positives": "count_if(true_label = 1)",
    "negatives": "count_if(true_label = 0)",
}
CLASS_TOTALS = {"positives": "sum(positives)", "negatives": "sum(negatives)"}

_PAIRS = "(double(sum(positives)) * sum(negatives))"
_PREDICTED_POSITIVES = "(running_positives + running_negatives)"
_PRECISION = f"running_positives / {_PREDICTED_POSITIVES}"
_PREVIOUS_PRECISION = f"coalesce(try_divide(running_positives - positives, {_PREDICTED_POSITIVES} - positives - negatives), 1)"
_TRAPEZOID_SUM = f"sum(positives * ({_PRECISION} + {_PREVIOUS_PRECISION}) / 2)"

# Aggregate expressions over the output of `operating_points`.
ROC_AUC = f"try_divide(sum(negatives * (running_positives - positives / 2)), {_PAIRS})"
PR_AUC = f"IF({_PAIRS} > 0, try_divide({_TRAPEZOID_SUM}, sum(positives)), NULL)"


def valid_scores(df: DataFrame) -> DataFrame:
    """Return deduplicated predictions with a 0/1 label and a probability in [0, 1]."""
    return df.filter("true_label IN (0, 1) AND probability BETWEEN 0 AND 1").distinct()


def model_names(scores: DataFrame) -> list[str]:
    """Return the sorted, distinct model names in `scores`."""
    return sorted(
        row.model
        for row in collect_bounded(
            scores.select("model").distinct(), "models", MAX_MODELS
        )
    )


def score_counts(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the `positives` and `negatives` at each distinct probability."""
    return scores.groupBy(*by, "probability").agg(*to_aliased_columns(CLASS_COUNTS))


def operating_points(
    scores: DataFrame, by: Sequence[str], look_ahead: bool = False
) -> DataFrame:
    """Return `score_counts` with group totals and running totals in descending probability order."""
    return with_running_totals(
        score_counts(scores, by), by, ["-probability"], list(CLASS_COUNTS), look_ahead
    )


def roc_corners(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ROC points for groups with both classes, numbered by `row_no` up to `group_size`.

    An intermediate point is dropped when the next point has the same TP and FP increments.
    """
    corners = operating_points(scores, by, look_ahead=True).filter(
        """total_positives > 0 AND total_negatives > 0 AND (
               running_positives + running_negatives = positives + negatives
               OR NOT (next_positives <=> positives AND next_negatives <=> negatives))"""
    )
    confusion_exprs = {
        "threshold": "probability",
        "tp": "running_positives",
        "fp": "running_negatives",
        "tn": "total_negatives - running_negatives",
        "fn": "total_positives - running_positives",
    }
    return with_row_numbers(
        corners.select(*by, *to_aliased_columns(confusion_exprs)), by, ["-threshold"]
    )


def _with_origin(
    points: DataFrame, by: Sequence[str], curve_exprs: dict[str, tuple[str, str]]
) -> DataFrame:
    """Prepend point 0 to each curve. `curve_exprs` maps each column to its (curve SQL, origin SQL) pair."""
    numbered = with_sql_columns(
        points, point_no="explode(IF(row_no = 1, array(0L, 1L), array(row_no)))"
    )
    columns = {
        name: f"IF(point_no = 0, {origin_sql}, {curve_sql})"
        for name, (curve_sql, origin_sql) in curve_exprs.items()
    }
    return numbered.select(*by, "point_no", *to_aliased_columns(columns))


def roc_curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC curve from (0, 0) to (1, 1) for groups with both classes."""
    curve_exprs = {
        "threshold": ("threshold", "NULL"),
        "fpr": ("fp / (fp + tn)", "0"),
        "tpr": ("tp / (tp + fn)", "0"),
    }
    return _with_origin(roc_corners(scores, by), by, curve_exprs)


def precision_recall_curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision and recall at each distinct probability, starting at recall 0, for groups with positives."""
    counts = with_sql_columns(score_counts(scores, by), points="1L")
    points = with_running_totals(
        counts, by, ["-probability"], [*CLASS_COUNTS, "points"]
    ).filter("total_positives > 0")
    base_rate = "total_positives / (total_positives + total_negatives)"
    curve_exprs = {
        "threshold": ("probability", "NULL"),
        "precision_score": (_PRECISION, "1"),
        "recall_score": ("running_positives / total_positives", "0"),
        "base_rate": (base_rate, base_rate),
    }
    return _with_origin(
        points.withColumnRenamed("running_points", "row_no"), by, curve_exprs
    )


def roc_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC as the fraction of concordant (default, non-default) pairs; ties count as half."""
    return (
        operating_points(scores, by)
        .groupBy(*by)
        .agg(*to_aliased_columns({**CLASS_TOTALS, "roc_auc": ROC_AUC}))
    )


def binned_roc_auc(
    scores: DataFrame, by: Sequence[str], bins: int, binning_expr: str = "probability"
) -> DataFrame:
    """Estimate ROC AUC from a score histogram in one scan, without sorting the scores.

    `max_error` is a guaranteed bound: only pairs within a bin that holds multiple distinct scores contribute error.
    The bins are equal-width over `binning_expr` from 0 to 1; that expression must be non-decreasing in the probability.
    """
    histogram = with_sql_columns(scores, _bin=f"int({binning_expr} * {bins})").groupBy(
        *by, "_bin"
    )
    histogram = histogram.agg(
        *to_aliased_columns(
            {**CLASS_COUNTS, "mixed": "min(probability) < max(probability)"}
        )
    )
    running_total = f"sum(positives) OVER (PARTITION BY {', '.join(map(quoted, by))} ORDER BY _bin DESC)"
    error_bound = f"try_divide(sum(IF(mixed, positives / 2 * negatives, 0)), {_PAIRS})"
    agg_exprs = {**CLASS_TOTALS, "roc_auc": ROC_AUC, "max_error": error_bound}
    return (
        with_sql_columns(histogram, running_positives=running_total)
        .groupBy(*by)
        .agg(*to_aliased_columns(agg_exprs))
    )


def approx_roc_auc(
    scores: DataFrame, by: Sequence[str], tolerance: float = 0.001, bins: int = 8_192
) -> DataFrame:
    """Estimate ROC AUC within the relative `tolerance`, falling back to exact AUC where the bins are too coarse."""
    estimates = materialize(binned_roc_auc(scores, by, bins))
    exceeds_tolerance = f"max_error > {double(tolerance)} * (roc_auc - max_error)"
    accepted = estimates.filter(f"({exceeds_tolerance}) IS NOT TRUE").drop("max_error")
    fallback_groups = estimates.filter(exceeds_tolerance)
    if not (fallback_count := fallback_groups.count()):
        return accepted
    fallback_scores = join_groups(
        scores,
        broadcast_if_small(fallback_groups.select(*by), fallback_count),
        by,
        "left_semi",
    )
    return accepted.unionByName(roc_auc(fallback_scores, by))
