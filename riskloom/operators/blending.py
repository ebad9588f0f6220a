"""Pivot the scores of multiple models and combine them into a weighted blend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.columns import KEY_COLUMN, with_sql_columns, to_aliased_columns
from riskloom.functions.literals import double, text

Weights = tuple[float, ...]


def _model_score_sql(model: str) -> str:
    return f"max(IF(model = {text(model)}, probability, NULL))"


def prediction_matrix(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot scores to one row per loan and split, with one column per model. Missing scores are null."""
    agg_exprs = {
        "true_label": "max(true_label)",
        **{model: _model_score_sql(model) for model in models},
    }
    filtered_df = scores.filter(f"model IN ({', '.join(map(text, models))})")
    return filtered_df.groupBy(KEY_COLUMN, "split").agg(
        *to_aliased_columns({**agg_exprs, "model_count": "int(count(*))"})
    )


def complete_score_vectors(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return the loans scored by all `models`, with a `scores` array of probabilities in model order."""
    agg_exprs = {
        "scores": f"CAST(array({', '.join(map(_model_score_sql, models))}) AS array<double>)"
    }
    matrix = scores.groupBy(KEY_COLUMN, "split", "true_label").agg(
        *to_aliased_columns(agg_exprs)
    )
    return matrix.filter(f"size(array_compact(scores)) = {len(models)}")


def blend(matrix: DataFrame, weights: Weights) -> DataFrame:
    """Add the weighted `probability` column to the output of `complete_score_vectors`."""
    weighted_sum_sql = " + ".join(
        f"{double(weight)} * scores[{index}]" for index, weight in enumerate(weights)
    )
    return with_sql_columns(matrix, probability=weighted_sum_sql)
