"""Cleaning steps fitted on one table and applied to others: imputation, outlier capping, scaling and encoding."""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from riskloom.columns import (
    KEY_COLUMN,
    LABEL_COLUMN,
    to_aliased_sql,
    with_sql_columns,
    to_aliased_columns,
    numeric_columns,
    string_columns,
)
from riskloom.functions.literals import double, quoted, text
from riskloom.functions.numeric import clip, finite, nan_to_null
from riskloom.operators.categories import Vocabulary, column_modes
from riskloom.operators.fold_statistics import (
    replicate_per_held_out_fold,
    summarize_excluding_folds,
)
from riskloom.operators.quantiles import Statistic, summarize_columns
from riskloom.operators.schema import MAX_MISSING_SHARE
from riskloom.runtime import run_concurrently
from riskloom.sources.files import read_json, write_json

OUTLIER_THRESHOLD = 3.0
OUTLIER_STATISTICS = {
    "iqr": {"q1": 0.25, "q3": 0.75},
    "zscore": {"mean": "mean", "std": "std"},
}
UNBOUNDED = (-math.inf, math.inf)

Bounds = tuple[float, float]
Scalings = Mapping[str, tuple[float, float]]


class NotFittedError(RuntimeError):
    """Raised when fitted state is accessed before fitting."""


def fit_fill_values(
    table: DataFrame, exclude: Sequence[str] = (KEY_COLUMN, LABEL_COLUMN)
) -> dict[str, float | str | None]:
    """Return the exact median of each numeric column and the mode of each string column, or None if undefined."""
    numeric_cols = numeric_columns(table, exclude)
    string_cols = string_columns(table, exclude)
    medians, modes = run_concurrently(
        table.sparkSession,
        lambda: dict(summarize_columns(table, numeric_cols, {"median": 0.5}).collect()),
        lambda: column_modes(table, string_cols),
    )
    return dict.fromkeys(numeric_cols + string_cols) | medians | modes


def fill_missing(
    table: DataFrame, fill_values: Mapping[str, float | str | None]
) -> DataFrame:
    """Replace nulls with each column's fill value. In numeric columns, also replace NaN and infinities."""
    string_cols = set(string_columns(table))

    def build_fill_sql(name: str) -> str:
        if name in string_cols:
            return f"coalesce({quoted(name)}, {text(fill_values[name])})"
        return f"coalesce({finite(quoted(name))}, {double(fill_values[name])})"

    return with_sql_columns(
        table, **{name: build_fill_sql(name) for name in fill_values}
    )


def repair_nonfinite(table: DataFrame) -> DataFrame:
    """Impute nulls, NaN and infinities with the table's own medians and modes, falling back to zero."""
    string_cols = set(string_columns(table))
    fill_values = fit_fill_values(table)
    fallback_values = {
        name: "0" if name in string_cols else 0.0
        for name, value in fill_values.items()
        if value is None
    }
    return fill_missing(table, fill_values | fallback_values)


def _outlier_statistics(method: str) -> dict[str, str | float]:
    if method not in OUTLIER_STATISTICS:
        raise ValueError(
            f"Unknown outlier method {method!r}; choose from {sorted(OUTLIER_STATISTICS)}"
        )
    return OUTLIER_STATISTICS[method]


def _outlier_bounds(
    stats: Mapping[str, float | None], method: str, threshold: float
) -> Bounds:
    if any(stats[name] is None for name in OUTLIER_STATISTICS[method]):
        return UNBOUNDED
    if method == "iqr":
        margin = threshold * (stats["q3"] - stats["q1"])
        return stats["q1"] - margin, stats["q3"] + margin
    return (
        stats["mean"] - threshold * stats["std"],
        stats["mean"] + threshold * stats["std"],
    )


def fit_bounds(
    table: DataFrame,
    columns: Sequence[str],
    method: str = "iqr",
    threshold: float = OUTLIER_THRESHOLD,
) -> dict[str, Bounds]:
    """Compute bounds at `threshold` IQRs beyond the quartiles, or that many sample standard deviations from the mean."""
    summary_rows = summarize_columns(
        table, columns, _outlier_statistics(method)
    ).collect()
    return dict.fromkeys(columns, UNBOUNDED) | {
        row.feature: _outlier_bounds(row, method, threshold) for row in summary_rows
    }


def cap_outliers(table: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Clip values, including infinities, to their column's bounds. NaN becomes null."""
    return with_sql_columns(
        table,
        **{
            name: clip(nan_to_null(quoted(name)), *limits)
            for name, limits in bounds.items()
        },
    )


@dataclass(frozen=True)
class CleaningSettings:
    """Settings for dropping, capping and scaling columns.

    `leakage` and `ignored` columns are both dropped, but a model may use features derived from ignored ones.
    `outlier_method=None` disables capping, and `uncapped` disables it for individual columns. If `cap_to_constant`
    is False, capping is also skipped when both bounds are equal, as for a rare flag. Category codes are
    standardized like numeric columns only if `standardize_codes` is True.
    """

    leakage: Sequence[str] = ()
    max_missing_share: float = MAX_MISSING_SHARE
    outlier_method: str | None = "iqr"
    outlier_threshold: float = OUTLIER_THRESHOLD
    uncapped: Sequence[str] = ()
    standardize: bool = True
    ignored: Sequence[str] = ()
    cap_to_constant: bool = True
    standardize_codes: bool = False


@dataclass(frozen=True)
class NumericRule:
    """Cleaning rule for one numeric column: impute with the median, cap, then center and scale."""

    median: float
    low: float
    high: float
    center: float = 0.0
    scale: float = 1.0

    def applied_to(self, value_sql: str) -> str:
        imputed_sql = f"coalesce({finite(value_sql)}, {double(self.median)})"
        capped_sql = (
            f"least(greatest({imputed_sql}, {double(self.low)}), {double(self.high)})"
        )
        return f"({capped_sql} - {double(self.center)}) / {double(self.scale)}"


def _imputed_moments(stats: Mapping[str, float]) -> tuple[float, float]:
    """Derive the mean and population standard deviation after median imputation from those of the observed values."""
    observed_fraction = stats["present"] / stats["rows"]
    shift = stats["median"] - stats["mean"]
    variance = (
        observed_fraction * stats["population_std"] ** 2
        + observed_fraction * (1 - observed_fraction) * shift**2
    )
    return stats["mean"] + (1 - observed_fraction) * shift, math.sqrt(variance) or 1.0


def _numeric_statistics(settings: CleaningSettings) -> dict[str, Statistic]:
    statistics = {
        "present": "count",
        "rows": "rows",
        "mean": "mean",
        "population_std": "population_std",
        "median": 0.5,
    }
    return statistics | (
        _outlier_statistics(settings.outlier_method) if settings.outlier_method else {}
    )


def _fit_numeric(
    table: DataFrame, columns: Sequence[str], settings: CleaningSettings
) -> dict[str, NumericRule]:
    summary_df = summarize_columns(table, columns, _numeric_statistics(settings))
    return _build_numeric_rules(
        {row.feature: row for row in summary_df.collect()}, settings
    )


def _build_numeric_rules(
    column_stats: Mapping[str, Row], settings: CleaningSettings
) -> dict[str, NumericRule]:
    method, rules = settings.outlier_method, {}
    for name, stats in sorted(column_stats.items()):
        if (
            stats.present
            and stats.rows - stats.present <= settings.max_missing_share * stats.rows
        ):
            should_cap = method and name not in settings.uncapped
            bounds = (
                _outlier_bounds(stats, method, settings.outlier_threshold)
                if should_cap
                else UNBOUNDED
            )
            if bounds[0] == bounds[1] and not settings.cap_to_constant:
                bounds = UNBOUNDED
            scaling = _imputed_moments(stats) if settings.standardize else ()
            rules[name] = NumericRule(stats.median, *bounds, *scaling)
    return rules


def _fit_numeric_by_fold(
    table: DataFrame,
    columns: Mapping[int, Mapping[str, str]],
    settings: CleaningSettings,
) -> dict[int, dict[str, NumericRule]]:
    """Fit numeric rules per held-out fold. `columns` maps each fold's features to their source columns in `table`."""
    source_cols = sorted(
        {
            source_col
            for column_map in columns.values()
            for source_col in column_map.values()
        }
    )
    summary_df = summarize_excluding_folds(
        table, source_cols, _numeric_statistics(settings), list(columns)
    )
    fold_stats = {(row.left_out, row.feature): row for row in summary_df.collect()}
    return {
        fold: _build_numeric_rules(
            {
                name: fold_stats[fold, source_col]
                for name, source_col in column_map.items()
                if (fold, source_col) in fold_stats
            },
            settings,
        )
        for fold, column_map in columns.items()
    }


def _count_expressions(columns: Sequence[str]) -> list[str]:
    return ["count(*)", *(f"count({quoted(name)})" for name in columns)]


def _filter_sparse_columns(
    columns: Sequence[str], settings: CleaningSettings, rows: int, *non_null_counts: int
) -> list[str]:
    max_missing = settings.max_missing_share * rows
    return [
        name
        for name, count in zip(columns, non_null_counts, strict=True)
        if rows - count <= max_missing
    ]


def _with_scalings(
    vocabulary: Vocabulary, rows: int, settings: CleaningSettings
) -> tuple[Vocabulary, Scalings]:
    return vocabulary, (
        vocabulary.moments(rows)
        if settings.standardize and settings.standardize_codes
        else {}
    )


def _fit_categorical(
    table: DataFrame, columns: Sequence[str], settings: CleaningSettings
) -> tuple[Vocabulary, Scalings]:
    """Fit the vocabulary and code scalings, dropping sparse columns first to avoid shuffling long, mostly null text."""
    counts = table.selectExpr(*_count_expressions(columns)).first()
    return _with_scalings(
        Vocabulary.fit(table, _filter_sparse_columns(columns, settings, *counts)),
        counts[0],
        settings,
    )


def _fit_categorical_by_fold(
    table: DataFrame,
    columns: Sequence[str],
    left_out: Sequence[int],
    settings: CleaningSettings,
) -> dict[int, tuple[Vocabulary, Scalings]]:
    count_exprs = {
        f"count_{index}": sql for index, sql in enumerate(_count_expressions(columns))
    }
    partial_counts_df = replicate_per_held_out_fold(
        table.groupBy("fold").agg(*to_aliased_columns(count_exprs)), left_out
    )
    counts = dict.fromkeys(left_out, [0] * len(count_exprs))
    counts |= {
        fold: fold_counts
        for fold, *fold_counts in partial_counts_df.groupBy("left_out")
        .sum(*count_exprs)
        .collect()
    }
    vocabularies = Vocabulary.fit_folds(
        table,
        {
            fold: _filter_sparse_columns(columns, settings, *counts[fold])
            for fold in counts
        },
    )
    scaling_tasks = (
        partial(_with_scalings, vocabularies[fold], counts[fold][0], settings)
        for fold in counts
    )
    return dict(
        zip(counts, run_concurrently(table.sparkSession, *scaling_tasks), strict=True)
    )


@dataclass(frozen=True)
class CleaningState:
    """Fitted state of a `Cleaner`. `features` lists the retained columns in their original order."""

    features: Sequence[str]
    dropped: Sequence[str]
    numbers: Mapping[str, NumericRule]
    vocabulary: Vocabulary
    code_scalings: Scalings
    codes_column: str = field(
        default_factory=lambda: f"_codes_{uuid.uuid4().hex}", compare=False
    )

    @property
    def vector_order(self) -> list[str]:
        """The feature order used by `Cleaner.vectorize`: numeric, then categorical."""
        return [*self.numbers, *self.vocabulary.columns]


@dataclass(frozen=True)
class Cleaner:
    """Transforms any loan table into the fitted feature columns, all numeric and without missing values.

    Leakage columns and mostly null columns are dropped. Numeric columns are cleaned by their `NumericRule`. String
    columns are imputed with the mode and ordinal-encoded. NaN and infinities are always treated as missing.
    """

    settings: CleaningSettings = field(default_factory=CleaningSettings)
    fitted: CleaningState | None = None

    @property
    def state(self) -> CleaningState:
        if self.fitted is None:
            raise NotFittedError("The cleaner has not been fitted")
        return self.fitted

    def fit(self, table: DataFrame, numeric_df: DataFrame | None = None) -> Cleaner:
        """Return a cleaner fitted on all rows of `table`.

        Numeric columns are scanned several times. If they are expensive, pass a materialized copy as `numeric_df`.
        """
        numeric_rules, categorical_state = run_concurrently(
            table.sparkSession,
            partial(
                _fit_numeric,
                numeric_df or table,
                numeric_columns(table, self._excluded),
                self.settings,
            ),
            partial(
                _fit_categorical,
                table,
                string_columns(table, self._excluded),
                self.settings,
            ),
        )
        return self._with_state(table, numeric_rules, *categorical_state)

    def fit_folds(
        self,
        table: DataFrame,
        numeric_df: DataFrame,
        overrides_by_fold: Mapping[int, Mapping[str, str]],
    ) -> dict[int, Cleaner]:
        """Fit a cleaner per fold in `overrides_by_fold`. Equivalent to `fit` on all other folds, but shares scans.

        Both DataFrames must have a `fold` column. If a feature's values depend on the held-out fold, that fold's
        overrides map the feature to its source column in `numeric_df`.
        """
        features_df = table.drop("fold")
        numeric_cols = numeric_columns(features_df, self._excluded)
        columns_by_fold = {
            fold: {name: overrides.get(name, name) for name in numeric_cols}
            for fold, overrides in overrides_by_fold.items()
        }
        numeric_rules, categorical_states = run_concurrently(
            table.sparkSession,
            partial(_fit_numeric_by_fold, numeric_df, columns_by_fold, self.settings),
            partial(
                _fit_categorical_by_fold,
                table,
                string_columns(table, self._excluded),
                list(overrides_by_fold),
                self.settings,
            ),
        )
        return {
            fold: self._with_state(
                features_df, numeric_rules[fold], *categorical_states[fold]
            )
            for fold in overrides_by_fold
        }

    @property
    def _excluded(self) -> list[str]:
        return [
            KEY_COLUMN,
            LABEL_COLUMN,
            *self.settings.leakage,
            *self.settings.ignored,
        ]

    def _with_state(
        self,
        table: DataFrame,
        numeric_rules: Mapping[str, NumericRule],
        vocabulary: Vocabulary,
        code_scalings: Scalings,
    ) -> Cleaner:
        feature_cols = [
            name
            for name in table.columns
            if name in numeric_rules or name in vocabulary.columns
        ]
        dropped_cols = [
            name
            for name in table.columns
            if name not in {KEY_COLUMN, LABEL_COLUMN, *feature_cols}
        ]
        return replace(
            self,
            fitted=CleaningState(
                feature_cols, dropped_cols, numeric_rules, vocabulary, code_scalings
            ),
        )

    def with_codes(self, table: DataFrame) -> DataFrame:
        """Add a struct column with the category codes that require a lookup join.

        Other methods reuse this column if it exists. Call this before replicating rows so that the join runs only
        once, provided their string values stay unchanged.
        """
        vocabulary = self.state.vocabulary
        high_cardinality_exprs = {
            name: sql
            for name, sql in self._filled(table)[1].items()
            if not vocabulary.columns[name].few
        }
        if not high_cardinality_exprs or self.state.codes_column in table.columns:
            return table
        joined_df, code_exprs = vocabulary.look_up(table, high_cardinality_exprs)
        struct_sql = f"struct({', '.join(to_aliased_sql(code_exprs))}) AS {self.state.codes_column}"
        return joined_df.selectExpr(*map(quoted, table.columns), struct_sql)

    def transform(
        self, table: DataFrame, passthrough_cols: Sequence[str] = (KEY_COLUMN,)
    ) -> DataFrame:
        """Select `passthrough_cols` and the cleaned features. Missing feature columns are treated as null."""
        feature_exprs = self._cleaned(table)
        ordered_exprs = {name: feature_exprs[name] for name in self.state.features}
        return self.with_codes(table).selectExpr(
            *map(quoted, passthrough_cols), *to_aliased_sql(ordered_exprs)
        )

    def vectorize(
        self, table: DataFrame, passthrough_cols: Sequence[str] = (KEY_COLUMN,)
    ) -> DataFrame:
        """Like `transform`, but assemble the features into a single array column, `vector`."""
        feature_exprs = self._cleaned(table)
        vector_sql = f"array({', '.join(f'double({feature_exprs[name]})' for name in self.state.vector_order)}) AS vector"
        return self.with_codes(table).selectExpr(
            *map(quoted, passthrough_cols), vector_sql
        )

    def _cleaned(self, table: DataFrame) -> dict[str, str]:
        """Build a SQL expression for each cleaned feature, to be evaluated on the output of `with_codes`."""
        state, (numeric_exprs, string_exprs) = self.state, self._filled(table)
        low_cardinality_exprs = {
            name: sql
            for name, sql in string_exprs.items()
            if state.vocabulary.columns[name].few
        }
        code_exprs = {
            name: f"{state.codes_column}.{quoted(name)}" for name in string_exprs
        }
        code_exprs |= state.vocabulary.look_up(table, low_cardinality_exprs)[1]
        for name, (center, scale) in state.code_scalings.items():
            code_exprs[name] = (
                f"({code_exprs[name]} - {double(center)}) / {double(scale)}"
            )
        return numeric_exprs | code_exprs

    def _filled(self, table: DataFrame) -> tuple[dict[str, str], dict[str, str]]:
        """Build SQL expressions for the fully cleaned numeric features and the imputed, unencoded string features."""
        source_exprs = {name: quoted(name) for name in table.columns} | dict.fromkeys(
            self.absent_columns(table), "NULL"
        )
        numeric_exprs = {
            name: rule.applied_to(source_exprs[name])
            for name, rule in self.state.numbers.items()
        }
        string_exprs = {
            name: f"coalesce(string({source_exprs[name]}), {text(stats.commonest)})"
            for name, stats in self.state.vocabulary.columns.items()
        }
        return numeric_exprs, string_exprs

    def absent_columns(self, table: DataFrame) -> list[str]:
        """Return the fitted feature columns that are missing from `table`."""
        return [name for name in self.state.features if name not in table.columns]

    def unseen_values(self, table: DataFrame) -> DataFrame:
        """Count, per categorical feature, the categories in `table` unseen during fitting and the rows that have them."""
        vocabulary = self.state.vocabulary
        agg_exprs = {
            "unseen_categories": "count_if(unseen)",
            "unseen_rows": "sum(IF(unseen, new_count, 0))",
        }
        return (
            vocabulary.coverage(table, list(vocabulary.columns))
            .groupBy("feature")
            .agg(*to_aliased_columns(agg_exprs))
        )

    def save(self, directory: str) -> None:
        state = self.state
        metadata = {
            "settings": asdict(self.settings),
            "features": state.features,
            "dropped": state.dropped,
            "numbers": {name: asdict(rule) for name, rule in state.numbers.items()},
            "code_scalings": state.code_scalings,
        }
        state.vocabulary.save(f"{directory}/vocabulary")
        write_json(
            state.vocabulary.codes.sparkSession, metadata, f"{directory}/cleaning.json"
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Cleaner:
        metadata = read_json(spark, f"{directory}/cleaning.json")
        numeric_rules = {
            name: NumericRule(**rule) for name, rule in metadata["numbers"].items()
        }
        vocabulary = Vocabulary.load(spark, f"{directory}/vocabulary")
        scalings = metadata.get("code_scalings", {})
        state = CleaningState(
            metadata["features"],
            metadata["dropped"],
            numeric_rules,
            vocabulary,
            scalings,
        )
        return cls(CleaningSettings(**metadata["settings"]), state)
