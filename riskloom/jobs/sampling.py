"""Jobs for splitting loans, rebalancing classes and building an audited training dataset."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import KEY_COLUMN, LABEL_COLUMN, with_sql_columns
from riskloom.functions.draws import DEFAULT_SEED
from riskloom.models.preparation import (
    TRAINING_OVERSAMPLING,
    Experiment,
    Preprocessor,
    split_settled,
)
from riskloom.operators import resampling
from riskloom.operators.audit import SplitCounts, audit_resampling, count_splits
from riskloom.operators.cleaning import CleaningSettings
from riskloom.operators.resampling import (
    LoanSpace,
    Oversampling,
    complete_loans,
    with_synthetic,
)
from riskloom.operators.rows import deduplicate_by_key, filter_settled
from riskloom.operators.splits import stratified_split
from riskloom.runtime import Workspace, run_concurrently, materialize
from riskloom.session import SHUFFLE_CLEANUP_SETTINGS, tuned
from riskloom.sources.files import write_json
from riskloom.sources.stores import write_splits
from riskloom.sources.tables import read_source, read_table, write_table

log = logging.getLogger(__name__)

SIMILARITY_FEATURES = (
    "loan_amnt",
    "annual_inc",
    "dti",
    "fico_range_low",
    "int_rate",
    "revol_bal",
)

# Metadata and label columns of a prepared table; all other columns are features.
ROW_COLUMNS = (
    "is_synthetic",
    "row_id",
    "split",
    LABEL_COLUMN,
    "seed_id",
    "neighbor_id",
)

OVERSAMPLERS = {
    "smote": resampling.smote,
    "mixed": resampling.smote_mixed,
    "borderline": resampling.borderline_smote,
    "svm": resampling.svm_smote,
    "adasyn": resampling.adasyn,
}
CLEANERS = {"tomek": resampling.mark_tomek_links, "enn": resampling.mark_disputed}


def _resolve_method(
    registry: Mapping[str, Callable[..., DataFrame]], method: str
) -> Callable[..., DataFrame]:
    if method not in registry:
        raise ValueError(f"Unknown method {method!r}; choose from {sorted(registry)}")
    return registry[method]


def split_loans(
    spark: SparkSession, loans: str, destination: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write settled loans as stratified train, validation and test splits."""
    settled_df = deduplicate_by_key(
        filter_settled(read_source(spark, loans, destination))
    )
    return write_splits(stratified_split(settled_df, seed=seed), destination)


def oversample(
    spark: SparkSession,
    loans: str,
    destination: str,
    method: str = "smote",
    features: Sequence[str] = SIMILARITY_FEATURES,
    categories: Sequence[str] = (),
    ratio: float = 0.6,
    neighbors: int = 5,
    recall: float = 1.0,
) -> DataFrame:
    """Write the complete loan records unchanged along with synthetic defaults, and return the synthetic rows.

    Synthetic loans have values for `features` and `categories` only. A `recall` below 1 uses a faster, approximate
    nearest-neighbor search.
    """
    oversampler = _resolve_method(OVERSAMPLERS, method)
    original_df = complete_loans(read_source(spark, loans, destination), features)
    settings = Oversampling(ratio, neighbors, recall=recall)
    synthetic_df = materialize(
        oversampler(LoanSpace.of(original_df, features, categories), settings)
    )
    write_table(with_synthetic(original_df, synthetic_df), destination)
    return synthetic_df


def oversample_and_clean(
    spark: SparkSession,
    loans: str,
    destination: str,
    method: str = "tomek",
    features: Sequence[str] = SIMILARITY_FEATURES,
    ratio: float = 0.6,
    neighbors: int = 5,
) -> DataFrame:
    """Apply SMOTE and Tomek link or ENN cleaning, write the retained rows, and return all rows with a `kept` flag."""
    mark_kept = _resolve_method(CLEANERS, method)
    original_df = complete_loans(read_source(spark, loans, destination), features)
    feature_space = LoanSpace.of(original_df, features)
    oversampled_df = with_synthetic(
        original_df, resampling.smote(feature_space, Oversampling(ratio, neighbors))
    )
    oversampled_df = materialize(
        oversampled_df.select(
            "is_synthetic", "row_id", LABEL_COLUMN, "seed_id", "neighbor_id", *features
        )
    )
    flagged_df = materialize(mark_kept(oversampled_df, feature_space))
    removed_ids_df = flagged_df.filter("NOT kept AND NOT is_synthetic").selectExpr(
        f"row_id AS {KEY_COLUMN}"
    )
    retained_synthetic_df = (
        flagged_df.filter("kept AND is_synthetic")
        .withColumnRenamed("row_id", "synthetic_no")
        .drop("kept")
    )
    write_table(
        with_synthetic(
            original_df.join(removed_ids_df, KEY_COLUMN, "left_anti"),
            retained_synthetic_df,
        ),
        destination,
    )
    return flagged_df


def _summarize_splits(split_counts: Mapping[str, SplitCounts]) -> dict[str, dict]:
    return {
        name: {"rows": counts.rows, **asdict(counts), "imbalance": counts.imbalance}
        for name, counts in split_counts.items()
    }


class ResampledSplits(NamedTuple):
    """Preprocessed loans with synthetic training defaults, and per-split counts before and after resampling."""

    preparation: Preprocessor
    rows: DataFrame
    before: Mapping[str, SplitCounts]
    after: Mapping[str, SplitCounts]


def resample_splits(
    loans: DataFrame,
    workspace: Workspace,
    settings: Oversampling = TRAINING_OVERSAMPLING,
    cleaning: CleaningSettings = CleaningSettings(),
) -> ResampledSplits:
    """Split all settled loans, apply preprocessing fitted on the train split, and oversample that split."""
    splits_df = split_settled(loans, workspace)
    experiment = Experiment.of(splits_df, workspace, cleaning)
    with tuned(loans.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        synthetic_df = workspace.materialize(
            resampling.smote(LoanSpace.of_vectors(experiment.split("train")), settings)
        )
    resampled_df = with_synthetic(
        experiment.prepared, with_sql_columns(synthetic_df, split="'train'")
    ).select(*ROW_COLUMNS, "vector")
    split_counts = run_concurrently(
        loans.sparkSession,
        lambda: count_splits(splits_df),
        lambda: count_splits(resampled_df),
    )
    return ResampledSplits(experiment.preparation, resampled_df, *split_counts)


def prepare_training_data(
    spark: SparkSession,
    loans: str,
    output: str,
    ratio: float = TRAINING_OVERSAMPLING.ratio,
    neighbors: int = 5,
    recall: float = TRAINING_OVERSAMPLING.recall,
    cleaning: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Split, derive features, clean and oversample; write `splits.parquet` only if the audit passes.

    The fitted preprocessor and `statistics.json` are written alongside it. If the audit fails, the result
    is empty and the failed checks are logged. `recall` is the fraction of SMOTE neighbors that are true nearest
    neighbors, regardless of dataset size. A `recall` of 1 is exact, but runtime is quadratic in the number of defaults.
    """
    settings = Oversampling(ratio, neighbors, recall=recall)
    with Workspace(spark, "training-data") as workspace:
        preprocessor, resampled_df, counts_before, counts_after = resample_splits(
            read_table(spark, loans), workspace, settings, cleaning
        )
        unpacked_df = preprocessor.unpack(resampled_df)
        checks = audit_resampling(counts_before, counts_after)
        failed_checks = [
            check.check_name for check in checks if check.required and not check.passed
        ]
        if failed_checks:
            log.error(
                "Nothing was written, because these checks failed: %s",
                "; ".join(failed_checks),
            )
            return spark.createDataFrame([], unpacked_df.schema)

        written_df, _ = run_concurrently(
            spark,
            lambda: write_splits(unpacked_df, f"{output}/splits.parquet"),
            lambda: preprocessor.save(spark, f"{output}/preparation"),
        )
    report = {
        "before": _summarize_splits(counts_before),
        "after": _summarize_splits(counts_after),
        "checks": [check._asdict() for check in checks],
    }
    write_json(spark, report, f"{output}/statistics.json")
    return written_df
