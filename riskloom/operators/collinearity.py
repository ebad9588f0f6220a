"""Collinearity diagnostics for numeric columns: correlations and variance inflation factors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from riskloom.columns import LABEL_COLUMN, with_sql_columns, to_aliased_columns
from riskloom.functions.literals import quoted
from riskloom.functions.numeric import clip, finite, is_finite
from riskloom.kernels.moments import (
    PAIR_MOMENTS_SCHEMA,
    pair_moments,
    triangular_factor,
)
from riskloom.operators.ordering import top_ranked
from riskloom.operators.quantiles import finite_values
from riskloom.operators.rows import filter_settled
from riskloom.runtime import run_concurrently, create_small_dataframe

HIGH_VIF = 10.0
PERFECT_FIT_VIF = 1e10
FACTORS_PER_MERGE = 8
VIF_SCHEMA = "feature string, row_count bigint, vif double, high_vif boolean"


def _assemble_vectors(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    elements_sql = ", ".join(finite(quoted(name)) for name in columns)
    return table.selectExpr(f"CAST(array({elements_sql}) AS array<double>) AS vector")


def correlation_matrix(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for each column pair over rows where both are finite; null if either is constant.

    Each task computes partial moments with matrix products. Spark then pools them by adding the
    within-group and between-group sums of squares.
    """
    columns = sorted(columns)
    partial_moments = _assemble_vectors(table, columns).mapInArrow(
        pair_moments, PAIR_MOMENTS_SCHEMA
    )
    pair_window = "OVER (PARTITION BY a, b)"
    mean_deviations = {
        f"gap_{side}": f"mean_{side} - sum(n * mean_{side}) {pair_window} / sum(n) {pair_window}"
        for side in "ab"
    }
    denominator = " * ".join(
        f"sqrt(sum(spread_{side} + n * gap_{side} * gap_{side}))" for side in "ab"
    )
    correlation = clip(
        f"try_divide(sum(comoment + n * gap_a * gap_b), {denominator})", -1, 1
    )
    agg_exprs = {
        "pair_count": "sum(n)",
        "correlation": f"IF(min(min_a) < max(max_a) AND min(min_b) < max(max_b), {correlation}, NULL)",
    }
    pairs = [
        (a, b, columns[a], columns[b]) for b in range(len(columns)) for a in range(b)
    ]
    pairs_df = create_small_dataframe(
        table.sparkSession, pairs, "a int, b int, feature_a string, feature_b string"
    )
    correlations = (
        with_sql_columns(partial_moments, **mean_deviations)
        .groupBy("a", "b")
        .agg(*to_aliased_columns(agg_exprs))
    )
    return (
        pairs_df.join(correlations, ["a", "b"], "left")
        .drop("a", "b")
        .fillna(0, ["pair_count"])
    )


def target_correlations(
    loans: DataFrame, columns: Sequence[str], size: int = 10
) -> DataFrame:
    """Return the top `size` columns ranked by absolute correlation with the default label."""
    agg_exprs = {
        "pair_count": "count(*)",
        "correlation": f"try_divide(covar_pop(value, {LABEL_COLUMN}), stddev_pop(value) * stddev_pop({LABEL_COLUMN}))",
    }
    values = finite_values(filter_settled(loans), columns, [LABEL_COLUMN]).dropna()
    correlations = (
        values.groupBy("feature").agg(*to_aliased_columns(agg_exprs)).dropna()
    )
    # Columns that differ by a constant have equal correlations; round so floating-point error cannot break the tie.
    ranked = top_ranked(
        correlations,
        ["-round(abs(correlation), 12)", "feature"],
        size,
        "correlation_rank",
    )
    return ranked.select("feature", "correlation_rank", "pair_count", "correlation")


def _reduce_by_factorization(table: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Reduce `table` to a small matrix (a few rows per column) with the same least-squares solutions.

    Factorizing each partition and then the stacked factors avoids the precision loss that sums of
    squares suffer on nearly collinear columns.
    """
    factors = _assemble_vectors(table, columns).mapInArrow(
        triangular_factor, "vector array<double>"
    )
    merged_factors = factors.repartition(FACTORS_PER_MERGE).mapInArrow(
        triangular_factor, "vector array<double>"
    )
    return np.array([row.vector for row in merged_factors.collect()])


def _compute_vif(normalized_matrix: np.ndarray, index: int) -> float | None:
    target = normalized_matrix[:, index]
    predictors = np.delete(normalized_matrix, index, axis=1)
    residuals = (
        target - predictors @ np.linalg.lstsq(predictors, target, rcond=1e-12)[0]
    )
    residual_sum_squares = float(residuals @ residuals)
    return (
        max(1 / residual_sum_squares, 1.0)
        if residual_sum_squares * PERFECT_FIT_VIF >= 1
        else None
    )


def variance_inflation(
    table: DataFrame, columns: Sequence[str], threshold: float = HIGH_VIF
) -> DataFrame:
    """Compute each column's uncentered VIF by regressing it on the other columns without an intercept.

    Drops mostly missing columns, then incomplete rows, then constant columns. For a perfect fit,
    `vif` is null and `high_vif` is true.
    """
    spark = table.sparkSession
    total_rows, *finite_counts = table.selectExpr(
        "count(*)", *(f"count({finite(quoted(name))})" for name in columns)
    ).first()
    candidates = [
        name
        for name, count in zip(columns, finite_counts, strict=True)
        if 2 * count >= total_rows
    ]
    if not candidates:
        return create_small_dataframe(spark, [], VIF_SCHEMA)

    complete_df = table.filter(
        " AND ".join(is_finite(quoted(name)) for name in candidates)
    )
    variation_df = complete_df.selectExpr(
        "count(*)", *(f"min({x}) < max({x})" for x in map(quoted, candidates))
    )
    (row_count, *nonconstant_mask), reduced_matrix = run_concurrently(
        spark,
        variation_df.first,
        lambda: _reduce_by_factorization(complete_df, candidates),
    )
    if not any(nonconstant_mask):
        return create_small_dataframe(spark, [], VIF_SCHEMA)

    features = [
        name
        for name, is_nonconstant in zip(candidates, nonconstant_mask, strict=True)
        if is_nonconstant
    ]
    normalized_matrix = reduced_matrix[:, nonconstant_mask] / np.linalg.norm(
        reduced_matrix[:, nonconstant_mask], axis=0
    )
    vif_by_feature = {
        name: _compute_vif(normalized_matrix, index)
        for index, name in enumerate(features)
    }
    rows = [
        (name, row_count, vif, vif is None or vif > threshold)
        for name, vif in vif_by_feature.items()
    ]
    return create_small_dataframe(spark, rows, VIF_SCHEMA)
