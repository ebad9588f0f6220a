"""Derive the features in `feature_catalog` from the columns available in a loan table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import with_sql_columns, numeric_columns, string_columns
from riskloom.functions.literals import quoted, text
from riskloom.functions.numeric import bucketize, finite
from riskloom.functions.parsing import (
    employment_years,
    first_digits,
    loan_date,
    percent,
)
from riskloom.operators.feature_catalog import BUCKETS, FEATURE_GROUPS, Feature, value
from riskloom.operators.fold_statistics import summarize_excluding_folds
from riskloom.operators.quantiles import summarize_columns
from riskloom.sources.files import read_json, write_json

ALL_GROUPS = (*FEATURE_GROUPS, "buckets")
QUANTILE_COLUMNS = ("annual_inc", "loan_amnt")
CATEGORY_INPUTS = ("home_ownership", "purpose")

# Inputs parsed from string columns, as (source column, parser) pairs.
PARSED_INPUTS = {
    "utilization": ("revol_util", percent),
    "years_employed": ("emp_length", employment_years),
    "months": ("term", first_digits),
    "issued_on": ("issue_d", loan_date),
    "first_credit_on": ("earliest_cr_line", loan_date),
}


def _parsed_inputs(loans: DataFrame) -> dict[str, str]:
    """Return SQL for each parsed input whose source column exists. Numeric columns skip parsing."""
    numeric_names = set(numeric_columns(loans))
    return {
        name: finite(column) if column in numeric_names else parse(f"string({column})")
        for name, (column, parse) in PARSED_INPUTS.items()
        if column in loans.columns
    }


def _raw_inputs(loans: DataFrame) -> dict[str, str]:
    inputs = {
        name: finite(quoted(name))
        for name in numeric_columns(loans, exclude=CATEGORY_INPUTS)
    }
    inputs |= {name: name for name in string_columns(loans) if name in CATEGORY_INPUTS}
    fico = inputs.get("fico_range_high") or inputs.get("fico_range_low")
    return inputs | {"fico": fico} if fico else inputs


def _placeholders(template: str) -> set[str]:
    return {name for _, name, _, _ in Formatter().parse(template) if name}


def _resolve_feature_sql(feature: Feature, inputs: Mapping[str, str]) -> str | None:
    """Return the feature's SQL expression, or None if every term has a missing input."""
    resolvable_terms = [
        term for term in feature.terms if _placeholders(term) <= inputs.keys()
    ]
    return (
        f"({' + '.join(term.format_map(inputs) for term in resolvable_terms)})"
        if resolvable_terms
        else None
    )


@dataclass(frozen=True)
class FeatureEngineer:
    """Adds the features of the selected `groups` in one projection, without a shuffle.

    Credit age is measured up to `as_of`. Income and loan amount use fixed bin edges until `fit`
    replaces them with the edges of `bins` quantile buckets.
    """

    groups: Sequence[str] = ALL_GROUPS
    as_of: str = "2020-12-31"
    bins: int = 5
    edges: Mapping[str, Sequence[float]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = sorted(set(self.groups) - set(ALL_GROUPS))
        if unknown:
            raise ValueError(
                f"Unknown feature groups {unknown}; choose from {ALL_GROUPS}"
            )

    @property
    def _fractions(self) -> dict[str, float]:
        return {f"edge_{index}": index / self.bins for index in range(self.bins + 1)}

    @property
    def fitted_features(self) -> list[str]:
        """Names of the features whose values depend on the training data."""
        return [
            name
            for name, (source, _) in BUCKETS.items()
            if source in self.edges and "buckets" in self.groups
        ]

    def fit(self, loans: DataFrame) -> FeatureEngineer:
        """Return a copy with exact quantile edges fitted on `loans`; a column with no values gets no edges."""
        columns = [name for name in numeric_columns(loans) if name in QUANTILE_COLUMNS]
        quantile_rows = summarize_columns(loans, columns, self._fractions).collect()
        return replace(
            self,
            edges={name: [] for name in columns}
            | {name: edges for name, *edges in quantile_rows},
        )

    def fit_folds(
        self, loans: DataFrame, held_out_folds: Sequence[int]
    ) -> dict[int, FeatureEngineer]:
        """Return a fitted copy for each held-out fold, equivalent to calling `fit` on all other folds."""
        columns = [name for name in numeric_columns(loans) if name in QUANTILE_COLUMNS]
        edges_by_fold = {
            fold: {name: [] for name in columns} for fold in held_out_folds
        }
        for fold, name, *edges in summarize_excluding_folds(
            loans, columns, self._fractions, held_out_folds
        ).collect():
            edges_by_fold[fold][name] = edges
        return {
            fold: replace(self, edges=edges) for fold, edges in edges_by_fold.items()
        }

    def _catalog(self) -> dict[str, Feature]:
        groups = dict(FEATURE_GROUPS, buckets={})
        for name, (source, fixed_edges) in BUCKETS.items():
            edges = self.edges.get(source, fixed_edges)
            groups["buckets"][name] = value(
                bucketize(f"{{{source}}}", edges) if edges else "int(NULL)"
            )
        return {
            name: feature
            for group in groups
            if group in self.groups
            for name, feature in groups[group].items()
        }

    def transform(
        self, loans: DataFrame, feature_names: Sequence[str] | None = None
    ) -> DataFrame:
        """Add every feature whose inputs are available in `loans`, restricted to `feature_names` if given."""
        parsed_inputs = {
            name: (f"_{name}", sql) for name, sql in _parsed_inputs(loans).items()
        }
        inputs = _raw_inputs(loans) | {
            name: alias for name, (alias, _) in parsed_inputs.items()
        }
        inputs["as_of"] = f"date({text(self.as_of)})"
        feature_exprs = {}
        for name, feature in self._catalog().items():
            if sql := _resolve_feature_sql(feature, inputs):
                inputs[name] = sql
                if feature_names is None or name in feature_names:
                    feature_exprs[name] = (
                        f"coalesce({sql}, 0)" if feature.zero_filled else sql
                    )
        temp_columns = dict(parsed_inputs.values())
        return with_sql_columns(
            with_sql_columns(loans, **temp_columns), **feature_exprs
        ).drop(*temp_columns)

    def save(self, spark: SparkSession, directory: str) -> None:
        write_json(spark, asdict(self), f"{directory}/features.json")

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> FeatureEngineer:
        return cls(**read_json(spark, f"{directory}/features.json"))
