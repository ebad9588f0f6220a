"""Backtest production scorecards against observed losses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.literals import text
from riskloom.functions.numeric import clip, finite
from riskloom.models.scorecards import Scorecards, blend_sql, with_model_outputs
from riskloom.models.scorer import OUTPUT_RANGES
from riskloom.operators.metrics import regression_report


def compute_scorecard_errors(
    defaults_df: DataFrame, scorecards: Scorecards, targets: Sequence[str]
) -> DataFrame:
    """Compute error metrics for each target's models and their blended 'ensemble', on rows with a finite label."""
    models = scorecards.by_output_column(targets)
    predictions = [
        (m.predicts, m.name, clip(column, *OUTPUT_RANGES[m.predicts]))
        for column, m in models.items()
    ]
    predictions += [
        (target, "ensemble", blend_sql(models, target)) for target in targets
    ]
    structs_sql = ", ".join(
        f"struct({text(target)} AS predicts, {text(name)} AS model, {finite(target)} AS actual, {sql} AS prediction)"
        for target, name, sql in predictions
    )
    scored_df = with_model_outputs(defaults_df, models).selectExpr(
        f"inline(array({structs_sql}))"
    )
    return regression_report(scored_df.filter("actual IS NOT NULL"), ["predicts"])
