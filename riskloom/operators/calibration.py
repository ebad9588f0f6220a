"""Evaluate and calibrate predicted probabilities against observed default rates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame

from riskloom.columns import with_sql_columns, to_aliased_columns
from riskloom.functions.literals import double, double_array_literal, quoted, text
from riskloom.functions.numeric import bucketize, clip, sigmoid
from riskloom.operators.curves import MAX_MODELS, model_names, score_counts
from riskloom.operators.logistic import MAX_STEPS, NewtonSearch, warn_unconverged
from riskloom.operators.metrics import surprise
from riskloom.operators.rows import union_all
from riskloom.runtime import collect_bounded, run_concurrently, materialize

_CALIBRATED_COLUMN = "_on_curve"

# Aggregates over score counts for sigmoid calibration, in order: log loss, gradient, Hessian.
_MARGIN = "(slope * probability + intercept)"
_LOAN_COUNT = "(positives + negatives)"
_INPUTS = ("probability", "1")
LOG_LOSS_SUMS = (
    f"sum({_LOAN_COUNT} * (log1p(exp(-abs({_MARGIN}))) + greatest({_MARGIN}, 0)) - positives * {_MARGIN})",
    *(f"sum(({_LOAN_COUNT} * calibrated - positives) * {x})" for x in _INPUTS),
    *(
        f"sum({_LOAN_COUNT} * calibrated * (1 - calibrated) * {x} * {y})"
        for x in _INPUTS
        for y in _INPUTS
    ),
)


def _bin(probability_col: str, bins: int) -> str:
    return bucketize(probability_col, [index / bins for index in range(bins + 1)])


def calibration_curve(
    scores: DataFrame, group_cols: Sequence[str], bins: int = 10
) -> DataFrame:
    """Return the mean probability and default rate per non-empty bin, using `bins` equal-width, right-closed bins."""
    agg_exprs = {
        "row_count": "count(*)",
        "mean_probability": "avg(probability)",
        "default_rate": "avg(true_label)",
    }
    return (
        with_sql_columns(scores, bin=_bin("probability", bins))
        .groupBy(*group_cols, "bin")
        .agg(*to_aliased_columns(agg_exprs))
    )


@dataclass(frozen=True)
class SigmoidCalibration:
    """Platt scaling: the slope and intercept, per `model`, of a logistic curve fitted on the raw probability."""

    curves: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, scores: DataFrame) -> SigmoidCalibration:
        """Fit every model that has both classes, using one shared aggregation per Newton step."""
        counts_df = materialize(score_counts(scores, ["model"]))
        rates_df = counts_df.groupBy("model").agg(
            *to_aliased_columns({"rate": f"sum(positives) / sum({_LOAN_COUNT})"})
        )
        two_class_rates = collect_bounded(
            rates_df.filter("rate > 0 AND rate < 1"), "models", MAX_MODELS
        )
        solvers = {model: NewtonSearch(1, rate) for model, rate in two_class_rates}
        agg_exprs = to_aliased_columns({"sums": f"array({', '.join(LOG_LOSS_SUMS)})"})
        for _ in range(MAX_STEPS):
            trial_params = {
                model: tuple(solver.trial)
                for model, solver in solvers.items()
                if not solver.converged
            }
            if not trial_params:
                break
            for model, sums in (
                cls(trial_params)
                .transform(counts_df)
                .groupBy("model")
                .agg(*agg_exprs)
                .collect()
            ):
                solvers[model].advance(sums)
        else:
            warn_unconverged("The sigmoid calibration", MAX_STEPS)
        return cls(
            {model: tuple(solver.trial.tolist()) for model, solver in solvers.items()}
        )

    def transform(self, scores: DataFrame) -> DataFrame:
        """Filter to the fitted models and add `slope`, `intercept` and the `calibrated` probability."""
        map_entries_sql = ", ".join(
            f"{text(model)}, {double_array_literal(params)}"
            for model, params in self.curves.items()
        )
        params_sql = (
            f"CAST(map({map_entries_sql}) AS map<string, array<double>>)[model]"
        )
        fitted_df = with_sql_columns(
            scores, slope=f"{params_sql}[0]", intercept=f"{params_sql}[1]"
        ).filter("slope IS NOT NULL")
        return with_sql_columns(fitted_df, calibrated=sigmoid(_MARGIN))


def calibrate(
    table: DataFrame, curve: IsotonicRegressionModel, input_col: str, output_col: str
) -> DataFrame:
    """Add or replace `output_col` with `curve` applied to `input_col`, which must not contain nulls."""
    calibrated_df = curve.transform(
        with_sql_columns(table, _raw=quoted(input_col)), {curve.featuresCol: "_raw"}
    )
    return with_sql_columns(
        calibrated_df, **{output_col: clip(_CALIBRATED_COLUMN, 0, 1)}
    ).drop("_raw", _CALIBRATED_COLUMN)


@dataclass(frozen=True)
class IsotonicCalibration:
    """Non-decreasing least-squares fit per `model`, linear between breakpoints and constant outside their range."""

    curves: Mapping[str, IsotonicRegressionModel]

    @classmethod
    def fit(cls, scores: DataFrame) -> IsotonicCalibration:
        """Fit one curve per model. Tied scores are aggregated before MLlib sorts them, to avoid hot keys."""
        counts_df = score_counts(scores, ["model"])
        rates_df = materialize(
            with_sql_columns(
                counts_df,
                loans="positives + negatives",
                rate="positives / (positives + negatives)",
            )
        )
        models = model_names(rates_df)

        def fit_model(model: str) -> IsotonicRegressionModel:
            column_params = {
                "featuresCol": "probability",
                "labelCol": "rate",
                "weightCol": "loans",
            }
            return IsotonicRegression(
                predictionCol=_CALIBRATED_COLUMN, **column_params
            ).fit(rates_df.filter(f"model = {text(model)}"))

        curves = run_concurrently(
            scores.sparkSession, *(partial(fit_model, model) for model in models)
        )
        return cls(dict(zip(models, curves, strict=True)))

    def transform(self, scores: DataFrame) -> DataFrame:
        """Filter to the fitted models and add the `calibrated` probability."""
        scores_by_model = {
            model: scores.filter(f"model = {text(model)}") for model in self.curves
        }
        calibrated_dfs = [
            calibrate(scores_by_model[model], curve, "probability", "calibrated")
            for model, curve in self.curves.items()
        ]
        return union_all(
            calibrated_dfs
            or [with_sql_columns(scores.limit(0), calibrated=double(None))]
        )


def calibration_report(
    calibrated_df: DataFrame, group_cols: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compare the Brier score, log loss and calibration error of `probability` (before) and `calibrated` (after).

    The calibration error 'ece' is the unweighted mean absolute gap over the non-empty bins. Calibrated values
    are rounded to nine decimals so that floating-point error cannot move a pooled rate such as 3/10 off a bin edge.
    """
    unpivot_sql = "stack(2, 'before', probability, 'after', rint(calibrated * 1e9) / 1e9) AS (stage, p)"
    long_df = calibrated_df.selectExpr(
        *map(quoted, group_cols), "true_label", unpivot_sql
    )
    bin_agg_exprs = {
        "loans": "count(*)",
        "squared_error": "sum(pow(p - true_label, 2))",
        "surprise": f"sum({surprise('IF(true_label = 1, p, 1 - p)')})",
        "gap": "abs(avg(p) - avg(true_label))",
    }
    metrics_sql = "map('brier', sum(squared_error) / sum(loans), 'log_loss', sum(surprise) / sum(loans), 'ece', avg(gap))"
    binned_df = (
        with_sql_columns(long_df, bin=_bin("p", bins))
        .groupBy(*group_cols, "stage", "bin")
        .agg(*to_aliased_columns(bin_agg_exprs))
    )
    metrics_df = binned_df.groupBy(*group_cols, "stage").agg(
        *to_aliased_columns({"metrics": metrics_sql})
    )
    pivot_exprs = {
        f"{stage}_value": f"max(IF(stage = '{stage}', value, NULL))"
        for stage in ("before", "after")
    }
    exploded_df = metrics_df.selectExpr("*", "explode(metrics) AS (metric, value)")
    return with_sql_columns(
        exploded_df.groupBy(*group_cols, "metric").agg(
            *to_aliased_columns(pivot_exprs)
        ),
        improvement="before_value - after_value",
    )
