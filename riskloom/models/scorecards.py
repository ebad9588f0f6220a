"""Additive models stored as two tables: one row per model, and one row per term.

A model's raw score is its intercept plus every term that matches the loan. The terms of all models split a
feature into segments with constant coefficients, so scoring finds the loan's segment once per
feature and looks up each model's coefficients in array literals. No join or shuffle is involved.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import (
    build_numeric_casts,
    with_sql_columns,
    with_sql_columns_no_pushdown,
)
from riskloom.functions.literals import double, double_array_literal, text, texts
from riskloom.functions.numeric import bucketize, clip, finite, sigmoid
from riskloom.models.scorer import TARGET_RANGES, TARGETS, Scorer, weighted_mean_sql
from riskloom.runtime import collect_bounded, run_concurrently
from riskloom.sources.tables import read_table

log = logging.getLogger(__name__)

NUMBER_INPUTS = (
    "loan_amnt",
    "annual_inc",
    "dti",
    "fico_range_low",
    "revol_util",
    "delinq_2yrs",
    "inq_last_6mths",
)
TEXT_INPUTS = ("home_ownership",)
FEATURES = (*NUMBER_INPUTS, "loan_to_income", *TEXT_INPUTS)

MODEL_SCHEMA = "model string, predicts string, weight double, intercept double"
TERM_SCHEMA = (
    "term_id bigint, model string, feature string, kind string, "
    "lower_bound double, upper_bound double, category string, base double, slope double"
)


@dataclass(frozen=True)
class Term:
    """Contributes `base + slope * x` for a 'range' (lower, upper], or `base` for a 'category' or a 'missing' x."""

    feature: str
    kind: str
    base: float
    slope: float = 0.0
    lower: float = -math.inf
    upper: float = math.inf
    category: str | None = None

    def covers_range(self, low: float, high: float) -> bool:
        return self.kind == "range" and self.lower <= low and high <= self.upper

    def covers_category(self, category: str) -> bool:
        return self.kind == "category" and self.category == category

    def covers_missing(self) -> bool:
        return self.kind == "missing"


@dataclass(frozen=True)
class Scorecard:
    """An additive model and its `weight` in the ensemble of models that predict the same target."""

    name: str
    predicts: str
    weight: float
    intercept: float
    terms: tuple[Term, ...]

    def terms_on(self, feature: str) -> list[Term]:
        return [term for term in self.terms if term.feature == feature]


def _build_segments(
    feature: str, terms: Sequence[Term]
) -> tuple[str, list[Callable[[Term], bool]]]:
    """Return SQL for a loan's segment index, and one predicate per segment that tests whether a term covers it."""
    value_col = f"_x_{feature}"
    if feature in TEXT_INPUTS:
        categories = sorted(
            {term.category for term in terms if term.category is not None}
        )
        predicates = [
            lambda term: False,
            *(partial(Term.covers_category, category=name) for name in categories),
        ]
        index_sql = f"int(array_position({texts(categories)}, {value_col}))"
    else:
        bounds = {
            bound
            for term in terms
            for bound in (term.lower, term.upper)
            if math.isfinite(bound)
        }
        edges = [-math.inf, *sorted(bounds), math.inf]
        predicates = [
            partial(Term.covers_range, low=low, high=high)
            for low, high in pairwise(edges)
        ]
        index_sql = bucketize(value_col, edges)
    return f"coalesce({index_sql}, {len(predicates)})", [
        *predicates,
        Term.covers_missing,
    ]


def _contribution_sql(
    feature: str, terms: Sequence[Term], segments: Sequence[Callable[[Term], bool]]
) -> str:
    """Return SQL for a feature's contribution to one model's score, given the loan's segment."""
    terms_by_segment = [
        [term for term in terms if predicate(term)] for predicate in segments
    ]
    bases = [
        sum(term.base for term in segment_terms) for segment_terms in terms_by_segment
    ]
    slopes = [
        sum(term.slope for term in segment_terms if term.kind == "range")
        for segment_terms in terms_by_segment
    ]
    linear_sql = (
        f" + get({double_array_literal(slopes)}, _segment_{feature}) * coalesce(_x_{feature}, 0D)"
        if any(slopes)
        else ""
    )
    return f"get({double_array_literal(bases)}, _segment_{feature}){linear_sql}"


def _feature_expressions(loans: DataFrame) -> dict[str, str]:
    """Return SQL for each `_x_<feature>` column. Input columns absent from `loans` are treated as null."""
    exprs = dict.fromkeys(NUMBER_INPUTS, double(None)) | build_numeric_casts(
        loans, NUMBER_INPUTS
    )
    exprs["loan_to_income"] = finite(
        f"try_divide({exprs['loan_amnt']}, {exprs['annual_inc']} + 1)"
    )
    exprs |= {
        name: name if name in loans.columns else text(None) for name in TEXT_INPUTS
    }
    return {f"_x_{name}": sql for name, sql in exprs.items()}


def with_model_outputs(loans: DataFrame, models: Mapping[str, Scorecard]) -> DataFrame:
    """Add each model's output under the given column name: a probability for pd, otherwise the raw score."""
    feature_exprs = _feature_expressions(loans)
    segment_exprs = {}
    score_exprs = {column: double(model.intercept) for column, model in models.items()}
    for feature in FEATURES:
        terms = {
            column: model_terms
            for column, model in models.items()
            if (model_terms := model.terms_on(feature))
        }
        segment_exprs[f"_segment_{feature}"], segments = _build_segments(
            feature, list(chain(*terms.values()))
        )
        for column, model_terms in terms.items():
            score_exprs[
                column
            ] += f" + {_contribution_sql(feature, model_terms, segments)}"
    output_exprs = {
        column: sigmoid(sql) if models[column].predicts == "pd" else sql
        for column, sql in score_exprs.items()
    }
    return with_sql_columns(
        with_sql_columns(with_sql_columns(loans, **feature_exprs), **segment_exprs),
        **output_exprs,
    ).drop(*feature_exprs, *segment_exprs)


def blend_sql(models: Mapping[str, Scorecard], target: str) -> str:
    """Return SQL for the weighted mean of the output columns that predict `target`, clipped to its range."""
    weights = {
        column: model.weight
        for column, model in models.items()
        if model.predicts == target
    }
    return clip(weighted_mean_sql(weights), *TARGET_RANGES[target])


@dataclass(frozen=True)
class Scorecards(Scorer):
    """The active scorecards. Models with no terms are `skipped`, and the remaining weights are renormalized."""

    models: tuple[Scorecard, ...]
    skipped: tuple[str, ...] = ()

    @classmethod
    def from_tables(cls, models_df: DataFrame, terms_df: DataFrame) -> Scorecards:
        """Collect the model definitions from DataFrames matching `MODEL_SCHEMA` and `TERM_SCHEMA`."""
        filled_terms_df = terms_df.fillna(
            {"lower_bound": -math.inf, "upper_bound": math.inf}
        )
        model_rows, term_rows = run_concurrently(
            models_df.sparkSession,
            lambda: collect_bounded(models_df, "saved models"),
            lambda: collect_bounded(filled_terms_df, "model terms"),
        )
        terms_by_model = defaultdict(list)
        for row in sorted(term_rows, key=lambda row: row.term_id):
            term = Term(
                row.feature,
                row.kind,
                row.base,
                row.slope,
                row.lower_bound,
                row.upper_bound,
                row.category,
            )
            terms_by_model[row.model].append(term)
        models = [
            Scorecard(
                row.model,
                row.predicts,
                row.weight,
                row.intercept,
                tuple(terms_by_model[row.model]),
            )
            for row in sorted(model_rows, key=lambda row: row.model)
        ]
        skipped = tuple(model.name for model in models if not model.terms)
        if skipped:
            log.warning(
                "Skipping saved models that have no terms: %s", ", ".join(skipped)
            )
        return cls(tuple(model for model in models if model.terms), skipped)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Scorecards:
        """Read `saved_models.parquet` and `model_terms.parquet` from `folder`."""
        return cls.from_tables(
            read_table(spark, f"{folder}/saved_models.parquet", MODEL_SCHEMA),
            read_table(spark, f"{folder}/model_terms.parquet", TERM_SCHEMA),
        )

    def by_output_column(self, targets: Sequence[str]) -> dict[str, Scorecard]:
        """Return the models for `targets`, keyed by a generated column name that is safe for any model name."""
        return {
            f"_output_{index}": model
            for index, model in enumerate(self.models)
            if model.predicts in targets
        }

    def score(self, loans: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
        """Add one column per target with the blended output of its models."""
        models = self.by_output_column(targets)
        blend_exprs = {target: blend_sql(models, target) for target in targets}
        return with_sql_columns_no_pushdown(
            with_model_outputs(loans, models), **blend_exprs
        ).drop(*models)
