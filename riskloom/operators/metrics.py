"""Classification and regression metrics, and model comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.columns import with_sql_columns, to_aliased_columns
from riskloom.functions.literals import double, quoted, text
from riskloom.functions.numeric import clip, rate
from riskloom.operators.curves import PR_AUC, ROC_AUC, operating_points

DEFAULT_THRESHOLD = 0.5
EPSILON = 2.0**-52

# Metrics derived from the tp, fp, tn and fn counts. Each uses a single division, so equal fractions tie exactly.
COUNT_METRICS = {
    "accuracy": rate("tp + tn", "tp + fp + tn + fn"),
    "precision": rate("tp", "tp + fp"),
    "recall": rate("tp", "tp + fn"),
    "f1": rate("2 * tp", "2 * tp + fp + fn"),
    "specificity": rate("tn", "tn + fp"),
    "fpr": rate("fp", "fp + tn"),
    "fnr": rate("fn", "fn + tp"),
    "mcc": rate(
        "double(tp) * tn - double(fp) * fn",
        "sqrt(double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))",
    ),
    "kappa": rate(
        "2 * (double(tp) * tn - double(fp) * fn)",
        "double(tp + fp) * (fp + tn) + double(tp + fn) * (fn + tn)",
    ),
    "tpr_fpr": rate(
        "double(tp) * greatest(fp + tn, 1) - double(fp) * greatest(tp + fn, 1)",
        "double(greatest(tp + fn, 1)) * greatest(fp + tn, 1)",
    ),
}

# Sort order that ranks the best model first, for each comparison metric.
METRIC_ORDERINGS = {
    "auc": "roc_auc DESC",
    "precision": "precision_score DESC",
    "recall": "recall_score DESC",
    "f1": "f1_score DESC",
    "fpr": "fpr",
}
LIFT_METRICS = {
    "auc_lift_pct": "roc_auc",
    "recall_lift_pct": "recall_score",
    "f1_lift_pct": "f1_score",
}


def metric_sql(metric: str) -> str:
    """Return the SQL expression for a metric in `COUNT_METRICS`."""
    if metric not in COUNT_METRICS:
        raise ValueError(
            f"Unknown metric {metric!r}; choose from {sorted(COUNT_METRICS)}"
        )
    return COUNT_METRICS[metric]


def with_metrics(counts: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Add metric columns computed from confusion counts. Precision, recall and F1 get the suffix `_score`."""
    suffixed = {"precision", "recall", "f1"}
    return with_sql_columns(
        counts,
        **{
            f"{name}_score" if name in suffixed else name: metric_sql(name)
            for name in metrics
        },
    )


def surprise(probability: str) -> str:
    """Return the SQL expression for log loss, given the predicted `probability` of the true class."""
    return f"-ln({clip(probability, EPSILON, 1 - EPSILON)})"


def with_predicted_label(
    scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add `predicted_label`: 1 where `probability` is at or above the threshold."""
    return with_sql_columns(
        scores, predicted_label=f"int(probability >= {double(threshold)})"
    )


def outcome_counts(
    scores: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count true and false positives and negatives per group."""
    outcomes = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
    count_exprs = {
        name: "count_if(true_label = {} AND predicted_label = {})".format(*labels)
        for name, labels in outcomes.items()
    }
    return (
        with_predicted_label(scores, threshold)
        .groupBy(*by)
        .agg(*to_aliased_columns(count_exprs))
    )


def confusion_matrix(
    scores: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return all four confusion matrix cells per group, as counts and as fractions of the true class."""
    cells = outcome_counts(scores, by, threshold).selectExpr(
        *map(quoted, by),
        """stack(4, 0, 0, tn, tn + fp, 0, 1, fp, tn + fp, 1, 0, fn, fn + tp, 1, 1, tp, fn + tp)
           AS (true_label, predicted_label, row_count, class_count)""",
    )
    return with_sql_columns(cells, class_share=rate("row_count", "class_count")).drop(
        "class_count"
    )


def classification_report(
    scores: DataFrame, by: Sequence[str], threshold: float | str = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute confusion counts, rates, exact ROC and PR AUC, log loss and Brier score per group in one pass.

    `threshold` is a number, or the name of a column in `by` that holds a per-group threshold.
    """
    predicted_positive = f"probability >= {quoted(threshold) if isinstance(threshold, str) else double(threshold)}"
    loan_count = "sum(positives + negatives)"
    count_exprs = {
        "tp": f"sum(IF({predicted_positive}, positives, 0))",
        "fp": f"sum(IF({predicted_positive}, negatives, 0))",
        "tn": f"sum(IF({predicted_positive}, 0, negatives))",
        "fn": f"sum(IF({predicted_positive}, 0, positives))",
    }
    score_metrics = {
        "roc_auc": ROC_AUC,
        "pr_auc": PR_AUC,
        "log_loss": f"sum(positives * {surprise('probability')} + negatives * {surprise('1 - probability')}) / {loan_count}",
        "brier_score": f"sum(positives * pow(1 - probability, 2) + negatives * pow(probability, 2)) / {loan_count}",
    }
    totals = (
        operating_points(scores, by)
        .groupBy(*by)
        .agg(*to_aliased_columns(count_exprs | score_metrics))
    )
    report = with_metrics(totals, [name for name in COUNT_METRICS if name != "tpr_fpr"])
    return report.select(
        *(name for name in report.columns if name not in score_metrics), *score_metrics
    )


def rank_models(report: DataFrame, baseline: str) -> DataFrame:
    """Rank models within each split, given a `classification_report` grouped by `model` and `split`.

    Adds `tradeoff_rank` (by recall minus false-positive rate), `best_in` (the metrics on which the model
    ranks first) and percentage lifts over the `baseline` model. Ties are broken by ascending model name.
    """

    def rank_sql(order: str) -> str:
        return f"row_number() OVER (PARTITION BY split ORDER BY {order}, model)"

    def lift_sql(metric: str) -> str:
        baseline_value = f"max(IF(model = {text(baseline)}, {metric}, NULL)) OVER (PARTITION BY split)"
        return f"100 * (try_divide({metric}, {baseline_value}) - 1)"

    best_metrics = ", ".join(
        f"IF({rank_sql(order)} = 1, {text(name)}, NULL)"
        for name, order in METRIC_ORDERINGS.items()
    )
    return with_sql_columns(
        report,
        tradeoff_rank=rank_sql(f"{metric_sql('tpr_fpr')} DESC"),
        best_in=f"nullif(concat_ws(',', {best_metrics}), '')",
        **{name: lift_sql(metric) for name, metric in LIFT_METRICS.items()},
    )


def regression_report(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute regression metrics for `prediction` against `actual` per group and `model`.

    `is_best` marks the model with the highest R-squared in each group. `mape` is a percentage and
    excludes zero labels. `r2` is null when the label is constant.
    """
    error = "(prediction - actual)"
    metrics = {
        "loan_count": "count(*)",
        "mae": f"avg(abs({error}))",
        "rmse": f"sqrt(avg({error} * {error}))",
        "r2": f"1 - try_divide(avg({error} * {error}), var_pop(actual))",
        "mape": f"100 * avg(abs(try_divide({error}, actual)))",
    }
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, by))} ORDER BY round(r2, 12) DESC, model)"
    return with_sql_columns(
        predictions.groupBy(*by, "model").agg(*to_aliased_columns(metrics)),
        is_best=f"r2 IS NOT NULL AND {rank_expr} = 1",
    )
