"""Jobs for publishing stored predictions and evaluating model performance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import with_sql_columns, fractional_columns
from riskloom.operators.curves import valid_scores
from riskloom.operators.metrics import (
    DEFAULT_THRESHOLD,
    LIFT_METRICS,
    classification_report,
    rank_models,
    with_predicted_label,
)
from riskloom.operators.thresholds import (
    SWEEP_METRICS,
    best_thresholds,
    select_best_thresholds,
    sweep,
    unit_grid_counts,
)
from riskloom.runtime import materialize_lookup, run_concurrently, materialize
from riskloom.sources.stores import PredictionStore
from riskloom.sources.tables import read_table, write_table

REPORT_DECIMALS = 4
COMPARED_METRICS = (
    "threshold",
    "roc_auc",
    "precision_score",
    "recall_score",
    "f1_score",
    "fpr",
)
COMPARISON_COLUMNS = (
    "model",
    *COMPARED_METRICS,
    "tradeoff_rank",
    "best_in",
    *LIFT_METRICS,
)


def publish_scores(
    spark: SparkSession, scores: str, store: str, threshold: float = DEFAULT_THRESHOLD
) -> None:
    """Publish each model's valid scores and predicted labels to a prediction store."""
    valid_df = valid_scores(read_table(spark, scores))
    PredictionStore(spark, store).publish(with_predicted_label(valid_df, threshold))


def evaluate_models(
    spark: SparkSession, scores: str, output: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Evaluate every model on every split; `evaluation.csv` is rounded and sorted by descending ROC AUC."""
    valid_df = valid_scores(read_table(spark, scores))
    report_df = materialize(
        classification_report(valid_df, ["model", "split"], threshold)
    )
    sorted_df = report_df.coalesce(1).sortWithinPartitions(
        F.desc("roc_auc"), "model", "split"
    )
    rounded_df = with_sql_columns(
        sorted_df,
        **{
            name: f"bround({name}, {REPORT_DECIMALS})"
            for name in fractional_columns(report_df)
        },
    )
    write_table(rounded_df, f"{output}/evaluation.csv")
    return report_df


def compare_models(
    spark: SparkSession, scores: str, output: str, baseline: str = "logistic_regression"
) -> DataFrame:
    """Compare models on the test split at their best validation F1 thresholds; write wide and long reports."""
    valid_df = valid_scores(read_table(spark, scores))
    grid_df = unit_grid_counts(valid_df.filter("split = 'validation'"), ["model"])
    thresholds_df = (
        best_thresholds(grid_df, ["model"], ["f1"])
        .filter("tp + fn > 0 AND fp + tn > 0")
        .select("model", "threshold")
    )
    test_df = valid_df.filter("split = 'test'").join(
        materialize_lookup(thresholds_df), "model"
    )
    report_df = classification_report(
        test_df, ["model", "split", "threshold"], "threshold"
    ).filter("roc_auc IS NOT NULL")
    ranked_df = materialize(
        rank_models(report_df, baseline).select(*COMPARISON_COLUMNS)
    )
    long_df = ranked_df.unpivot("model", COMPARED_METRICS, "metric", "value")
    run_concurrently(
        spark,
        lambda: write_table(ranked_df, f"{output}/comparison.csv"),
        lambda: write_table(long_df, f"{output}/comparison_long.csv"),
    )
    return ranked_df


def sweep_thresholds(
    spark: SparkSession,
    scores: str,
    output: str,
    metrics: Sequence[str] = SWEEP_METRICS,
) -> DataFrame:
    """Compute `metrics` at 100 thresholds on the validation split, and write the best threshold for each."""
    validation_df = valid_scores(read_table(spark, scores)).filter(
        "split = 'validation'"
    )
    grid_df = materialize(unit_grid_counts(validation_df, ["model"]))
    write_table(
        select_best_thresholds(grid_df, ["model"], metrics),
        f"{output}/best_thresholds.csv",
    )
    return sweep(grid_df, ["model"], metrics)
