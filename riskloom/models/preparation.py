"""Preprocess raw loans into numeric feature vectors, with no missing values, for training and scoring."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import (
    KEY_COLUMN,
    LABEL_COLUMN,
    build_numeric_casts,
    with_sql_columns,
    numeric_columns,
    require_columns,
)
from riskloom.functions.draws import DEFAULT_SEED
from riskloom.functions.literals import double, quoted, text
from riskloom.operators.cleaning import Cleaner, CleaningSettings
from riskloom.operators.features import FeatureEngineer
from riskloom.operators.loss_labels import LOSS_LABELS
from riskloom.operators.resampling import (
    LoanSpace,
    Oversampling,
    smote,
    materialize_smote,
)
from riskloom.operators.rows import deduplicate_by_key, filter_settled, union_all
from riskloom.operators.splits import stratified_split
from riskloom.resident import coalesce_by_row_count
from riskloom.runtime import Workspace, materialize
from riskloom.session import SHUFFLE_CLEANUP_SETTINGS, CONCURRENT_WRITER_SETTINGS, tuned

# Identifiers, experiment assignments and columns that leak the outcome.
NON_FEATURE_COLUMNS = (
    KEY_COLUMN,
    LABEL_COLUMN,
    *LOSS_LABELS,
    "lgd_base",
    "utilization_base",
    "noise",
    "split",
    "fold",
    "row_no",
)

# Preserve rare flags, standardize category codes so they don't dominate distances, and ignore unparsed dates.
MODEL_CLEANING = CleaningSettings(
    ignored=("issue_d", "earliest_cr_line"),
    cap_to_constant=False,
    standardize_codes=True,
)
# Exact nearest-neighbor search over all features would be quadratic in the number of defaults.
TRAINING_OVERSAMPLING = Oversampling(ratio=0.4, recall=0.9)

SMALL_PARTITION_ROWS = 2_000
SMALL_PARTITIONS = 8
FULL_PARTITION_ROWS = 200_000
# Up to this many of an experiment's examples are copied into deterministic partitions; larger sets are read in place.
MAX_COPIED_ROWS = 200_000

Store = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Preprocessor:
    """Drops leakage columns, derives features from raw values, then cleans both raw and derived columns."""

    engineer: FeatureEngineer = field(default_factory=FeatureEngineer)
    cleaner: Cleaner = field(default_factory=Cleaner)

    @property
    def features(self) -> Sequence[str]:
        """The feature names, in vector order."""
        return self.cleaner.state.vector_order

    @staticmethod
    def _with_numeric_utilization(loans: DataFrame) -> DataFrame:
        """Cast `revol_util` to a number. It arrives as a string, but stress tests and recourse adjust it numerically."""
        return with_sql_columns(loans, **build_numeric_casts(loans, ["revol_util"]))

    def fit(self, train: DataFrame) -> Preprocessor:
        """Return a preprocessor with bin edges, statistics and category codes fitted on `train` only."""
        input_df = self._with_numeric_utilization(
            train.drop(*NON_FEATURE_COLUMNS, *self.cleaner.settings.leakage)
        )
        engineer = self.engineer.fit(input_df)
        features_df = engineer.transform(input_df)
        with tuned(train.sparkSession), Workspace(
            train.sparkSession, "features"
        ) as workspace:
            numeric_df = workspace.stage(
                features_df.selectExpr(*map(quoted, numeric_columns(features_df)))
            )
            return Preprocessor(engineer, self.cleaner.fit(features_df, numeric_df))

    def fit_folds(
        self, folds_df: DataFrame, left_out: Sequence[int]
    ) -> dict[int, Preprocessor]:
        """Fit one preprocessor per held-out fold in `left_out`, equivalent to calling `fit` on all other folds.

        Features are derived, staged and scanned once for all folds. Only the few that depend on fitted bin edges
        are staged once per fold.
        """
        drop_cols = {*NON_FEATURE_COLUMNS, *self.cleaner.settings.leakage} - {"fold"}
        input_df = self._with_numeric_utilization(folds_df.drop(*drop_cols))
        engineers = self.engineer.fit_folds(input_df, left_out)
        fold_aliases = {}
        wide_df = features_df = engineers[left_out[0]].transform(input_df)
        for fold, engineer in engineers.items():
            fold_aliases[fold] = {
                name: f"_{name}_without_{fold}" for name in engineer.fitted_features
            }
            wide_df = engineer.transform(
                wide_df, engineer.fitted_features
            ).withColumnsRenamed(fold_aliases[fold])
        with Workspace(folds_df.sparkSession, "features") as workspace:
            numeric_df = workspace.stage(
                wide_df.selectExpr(*map(quoted, numeric_columns(wide_df)))
            )
            cleaners = self.cleaner.fit_folds(features_df, numeric_df, fold_aliases)
        return {
            fold: Preprocessor(engineers[fold], cleaners[fold]) for fold in left_out
        }

    def transform(self, loans: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the `keep` columns and the preprocessed features as the array column `vector`."""
        input_df = self.cleaner.with_codes(
            loans.drop(*set(self.cleaner.settings.leakage) - set(keep))
        )
        return self.cleaner.vectorize(
            self.engineer.transform(self._with_numeric_utilization(input_df)), keep
        )

    def dropped_columns(self, loans: DataFrame) -> list[str]:
        """Return the columns of `loans` that were dropped for leakage or for being mostly null."""
        settings = self.cleaner.settings
        dropped = {
            *settings.leakage,
            *set(self.cleaner.state.dropped) - set(settings.ignored),
        }
        return [name for name in loans.columns if name in dropped]

    def unpack(self, rows: DataFrame) -> DataFrame:
        """Replace `vector` with one named column per feature."""
        feature_exprs = [
            f"vector[{index}] AS {quoted(name)}"
            for index, name in enumerate(self.features)
        ]
        return rows.selectExpr("* EXCEPT (vector)", *feature_exprs)

    def save(self, spark: SparkSession, folder: str) -> None:
        self.cleaner.save(folder)
        self.engineer.save(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Preprocessor:
        return cls(FeatureEngineer.load(spark, folder), Cleaner.load(spark, folder))


@dataclass(frozen=True)
class Examples:
    """Materialized (`example_id`, `vector`, `label`) rows. Sampling is by id, so partitioning only affects rounding."""

    rows: DataFrame
    count: int
    label_total: float

    @classmethod
    def arranged(
        cls, rows: DataFrame, count: int, label_total: float, store: Store
    ) -> Examples:
        """Repartition, sort and materialize `rows` based only on `example_id` and `count`, regardless of cluster."""
        if not count:
            raise ValueError("There are no rows to fit or tune a model on")
        num_partitions = max(
            min(math.ceil(count / SMALL_PARTITION_ROWS), SMALL_PARTITIONS),
            count // FULL_PARTITION_ROWS,
        )
        sorted_df = rows.repartition(num_partitions, "example_id").sortWithinPartitions(
            "example_id"
        )
        return cls(store(sorted_df), count, label_total)

    @classmethod
    def of(
        cls,
        prepared_df: DataFrame,
        label: str = LABEL_COLUMN,
        store: Store = materialize,
        is_stored: bool = False,
    ) -> Examples:
        """Build examples without resampling. A large, already materialized input (`is_stored`) is not copied."""
        rows = _to_examples(prepared_df, KEY_COLUMN, label)
        count, label_total = rows.selectExpr("count(*)", "sum(label)").first()
        if is_stored and count > MAX_COPIED_ROWS:
            return cls(rows, count, label_total)
        return cls.arranged(rows, count, label_total, store)

    @classmethod
    def oversampled(
        cls,
        prepared_df: DataFrame,
        settings: Oversampling,
        store: Store = materialize,
        is_stored: bool = False,
    ) -> Examples:
        """Build examples with SMOTE defaults added. A large, already materialized input (`is_stored`) is not copied."""
        space = LoanSpace.of_vectors(prepared_df)
        default_count = space.defaulted + space.shortfall(settings.ratio)
        real_df = _to_examples(prepared_df, KEY_COLUMN, LABEL_COLUMN)
        count = space.repaid + default_count
        if is_stored and count > MAX_COPIED_ROWS:
            synthetic_df = materialize_smote(
                space, settings, lambda rows: store(_to_synthetic_examples(rows))
            )
            return cls(real_df.unionByName(synthetic_df), count, default_count)
        return cls.arranged(
            real_df.unionByName(_to_synthetic_examples(smote(space, settings))),
            count,
            default_count,
            store,
        )

    @property
    def class_sizes(self) -> tuple[int, int]:
        """The counts of repaid and defaulted loans."""
        default_count = round(self.label_total)
        if default_count in (0, self.count):
            raise ValueError("A default model needs both repaid and defaulted loans")
        return self.count - default_count, default_count

    def weighted(self, balanced: bool) -> DataFrame:
        """Return the rows with a `weight` column. If `balanced`, both classes have the same total weight."""
        if not balanced:
            return with_sql_columns(self.rows, weight="1D")
        repaid_count, default_count = self.class_sizes
        return with_sql_columns(
            self.rows,
            weight=f"IF(label = 1, {double(repaid_count / default_count)}, 1D)",
        )


def _to_examples(rows: DataFrame, key_sql: str, label: str) -> DataFrame:
    return rows.selectExpr(
        f"xxhash64({key_sql}) AS example_id", "vector", f"double({label}) AS label"
    )


def _to_synthetic_examples(rows: DataFrame) -> DataFrame:
    return _to_examples(rows, "'synthetic', synthetic_no", "1")


def stack_fit_examples(
    train_sets: Sequence[Examples],
    validation_sets: Sequence[Examples] = (),
    balanced: bool = False,
) -> DataFrame:
    """Union the weighted examples of several fits, indexed from 0 in `fit`. Validation rows get zero weight."""
    dfs = [
        with_sql_columns(train.weighted(balanced), fit=str(index))
        for index, train in enumerate(train_sets)
    ]
    dfs += [
        with_sql_columns(validation.rows, weight="0D", fit=str(index))
        for index, validation in enumerate(validation_sets)
    ]
    return coalesce_by_row_count(
        union_all(dfs),
        sum(examples.count for examples in (*train_sets, *validation_sets)),
    )


def split_settled(
    loans: DataFrame, workspace: Workspace, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Deduplicate, split and stage settled loans, partitioned by `split` so that repeated scans can prune partitions."""
    require_columns(loans, [KEY_COLUMN, LABEL_COLUMN], "loan table")
    with tuned(
        loans.sparkSession, SHUFFLE_CLEANUP_SETTINGS | CONCURRENT_WRITER_SETTINGS
    ):
        return workspace.stage(
            stratified_split(deduplicate_by_key(filter_settled(loans)), seed=seed),
            ["split"],
        )


@dataclass(frozen=True)
class Experiment:
    """A preprocessor fitted on the train split, and the preprocessed loans of all splits.

    The loans, and any examples built from them, are only readable for the lifetime of `workspace`.
    """

    preparation: Preprocessor
    prepared: DataFrame
    label: str
    workspace: Workspace

    @classmethod
    def of(
        cls,
        splits_df: DataFrame,
        workspace: Workspace,
        cleaning: CleaningSettings = MODEL_CLEANING,
        label: str = LABEL_COLUMN,
    ) -> Experiment:
        """Build an experiment from staged loans with a `split` column, as returned by `split_settled`."""
        preprocessor = Preprocessor(cleaner=Cleaner(cleaning)).fit(
            splits_df.filter("split = 'train'")
        )
        return cls.prepared_by(preprocessor, splits_df, workspace, label)

    @classmethod
    def prepared_by(
        cls,
        preprocessor: Preprocessor,
        splits_df: DataFrame,
        workspace: Workspace,
        label: str = LABEL_COLUMN,
    ) -> Experiment:
        """Like `of`, but with a `preprocessor` that is already fitted on the train split."""
        with tuned(splits_df.sparkSession):
            vectors_df = preprocessor.transform(splits_df, [KEY_COLUMN, "split", label])
            prepared_df = workspace.stage_vectors(
                vectors_df, len(preprocessor.features)
            )
        return cls(preprocessor, prepared_df, label, workspace)

    def split(self, name: str) -> DataFrame:
        return self.prepared.filter(f"split = {text(name)}")

    def examples(self, split: str) -> Examples:
        """Return the examples of one split, without resampling."""
        return Examples.of(
            self.split(split), self.label, self.workspace.materialize, is_stored=True
        )

    def oversampled(self, settings: Oversampling = TRAINING_OVERSAMPLING) -> Examples:
        """Return the train split, oversampled with synthetic defaults."""
        with tuned(self.prepared.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            return Examples.oversampled(
                self.split("train"),
                settings,
                self.workspace.materialize,
                is_stored=True,
            )
