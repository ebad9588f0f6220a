"""Jobs for fitting cleaning and feature engineering state on labelled loans and applying it to new data."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import KEY_COLUMN, LABEL_COLUMN, require_columns, string_columns
from riskloom.functions.literals import quoted
from riskloom.operators.categories import Vocabulary
from riskloom.operators.cleaning import OUTLIER_THRESHOLD, Cleaner, CleaningSettings
from riskloom.operators.features import ALL_GROUPS, FeatureEngineer
from riskloom.operators.rows import binarize_target, filter_settled
from riskloom.operators.schema import column_roles, conform_to_schema
from riskloom.runtime import run_concurrently, create_small_dataframe
from riskloom.sources.files import write_json
from riskloom.sources.tables import (
    read_source,
    read_table,
    materialize_table,
    write_table,
)

log = logging.getLogger(__name__)

# Servicer statuses grouped by loan outcome.
UNCERTAIN_STATUSES = ("Current", "In Arrears", "Disputed")
REPAID_STATUSES = ("Fully Paid", "Paid Early")
DEFAULTED_STATUSES = ("Charged Off", "Default", "Disputed")

ROLE_SCHEMA = (
    "column_name string, column_role string, missing_count bigint, "
    "fit_rows bigint, excluded_rows bigint, absent_later boolean"
)


def label_loans(
    spark: SparkSession,
    loans: str,
    statuses: str,
    output: str,
    status: str = "loan_status",
    excluded: Sequence[str] = UNCERTAIN_STATUSES,
    repaid: Sequence[str] = REPAID_STATUSES,
    defaulted: Sequence[str] = DEFAULTED_STATUSES,
) -> DataFrame:
    """Label loans by joining servicer statuses on id, and write those with a known outcome.

    Statuses are matched exactly against `excluded`, `repaid` and `defaulted`, in that order of precedence. Loans
    without a listed status are dropped. `report.json` contains the dropped row count and the count per label.
    """
    destination = f"{output}/labelled.parquet"
    loans_df = read_source(spark, loans, destination)
    statuses_df = read_source(spark, statuses, destination)
    require_columns(statuses_df, [KEY_COLUMN, status], "status table")
    labels_df = binarize_target(
        statuses_df.selectExpr(KEY_COLUMN, quoted(status)),
        status,
        defaulted,
        repaid,
        excluded,
    ).distinct()
    joined_df = (
        loans_df.drop(LABEL_COLUMN)
        .join(labels_df, KEY_COLUMN)
        .selectExpr(*map(quoted, dict.fromkeys([*loans_df.columns, LABEL_COLUMN])))
    )
    labelled_df, total_rows = run_concurrently(
        spark, lambda: materialize_table(joined_df, destination), loans_df.count
    )
    label_counts = labelled_df.selectExpr(
        f"count_if({LABEL_COLUMN} = 0) AS repaid",
        f"count_if({LABEL_COLUMN} = 1) AS defaulted",
    ).first()
    report = {"dropped_rows": total_rows - sum(label_counts), **label_counts.asDict()}
    log.info("Labelled the loans: %s", report)
    write_json(spark, report, f"{output}/report.json")
    return labelled_df


def select_columns(
    spark: SparkSession,
    loans: str,
    new_loans: str,
    output: str,
    leakage: Sequence[str] = (),
) -> DataFrame:
    """Write settled loans without leakage or sparse columns, and new loans conformed to that schema minus the label."""
    labelled_df = read_table(spark, loans)
    new_loans_df = read_table(spark, new_loans)
    roles, total_rows = run_concurrently(
        spark,
        lambda: column_roles(filter_settled(labelled_df), leakage),
        labelled_df.count,
    )
    column_types = dict(labelled_df.dtypes)
    selected_roles = [
        role for role in roles if role.column_role not in ("leakage", "sparse")
    ]
    target_schema = {
        role.column_name: column_types[role.column_name]
        for role in selected_roles
        if role.column_role != "label"
    }
    selected_df = filter_settled(labelled_df).select(
        *(role.column_name for role in selected_roles)
    )
    run_concurrently(
        spark,
        lambda: write_table(selected_df, f"{output}/selected.parquet"),
        lambda: write_table(
            conform_to_schema(new_loans_df, target_schema),
            f"{output}/conformed.parquet",
        ),
    )
    report_rows = [
        (
            *role,
            total_rows - role.fit_rows,
            role.column_name not in new_loans_df.columns,
        )
        for role in roles
    ]
    return create_small_dataframe(spark, report_rows, ROLE_SCHEMA)


def encode_text(
    spark: SparkSession,
    loans: str,
    new_loans: str,
    output: str,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Save a vocabulary fitted on settled loans' string columns, write encoded new loans, and list all categories."""
    labelled_df = read_table(spark, loans)
    new_loans_df = read_table(spark, new_loans)
    categorical_columns = string_columns(labelled_df, exclude)
    vocabulary = Vocabulary.fit(filter_settled(labelled_df), categorical_columns)
    common_columns = [
        name for name in categorical_columns if name in new_loans_df.columns
    ]
    run_concurrently(
        spark,
        lambda: vocabulary.save(f"{output}/vocabulary"),
        lambda: write_table(
            vocabulary.encode(new_loans_df, common_columns), f"{output}/encoded.parquet"
        ),
    )
    return vocabulary.coverage(new_loans_df, categorical_columns)


def fit_cleaning(
    spark: SparkSession,
    loans: str,
    state: str,
    leakage: Sequence[str] = (),
    outlier_method: str = "iqr",
    outlier_threshold: float = OUTLIER_THRESHOLD,
) -> None:
    """Fit a cleaner on settled loans and save it to the `state` directory."""
    settings = CleaningSettings(
        leakage=leakage,
        outlier_method=outlier_method,
        outlier_threshold=outlier_threshold,
    )
    Cleaner(settings).fit(filter_settled(read_table(spark, loans))).save(state)


def apply_cleaning(
    spark: SparkSession, loans: str, state: str, output: str
) -> DataFrame:
    """Apply a saved cleaner to loans, and report missing columns and unseen values."""
    cleaner = Cleaner.load(spark, state)
    loans_df = read_table(spark, loans)
    missing_columns = cleaner.absent_columns(loans_df)
    if missing_columns:
        log.warning(
            "Filling columns that the loans lack: %s", ", ".join(missing_columns)
        )
    cleaned_df, unseen_values = run_concurrently(
        spark,
        lambda: materialize_table(
            cleaner.transform(loans_df), f"{output}/cleaned.parquet"
        ),
        lambda: cleaner.unseen_values(loans_df).collect(),
    )
    report = {
        "absent_columns": missing_columns,
        "dropped_columns": cleaner.state.dropped,
        "unseen_values": [row.asDict() for row in sorted(unseen_values)],
    }
    write_json(spark, report, f"{output}/report.json")
    return cleaned_df


def fit_features(
    spark: SparkSession,
    loans: str,
    state: str,
    groups: Sequence[str] = ALL_GROUPS,
    bins: int = 5,
) -> None:
    """Fit bucket edges on settled loans and save them to `state` with the selected feature groups."""
    FeatureEngineer(groups, bins=bins).fit(
        filter_settled(read_table(spark, loans))
    ).save(spark, state)


def apply_features(
    spark: SparkSession, loans: str, state: str, destination: str
) -> DataFrame:
    """Write loans with every feature from the saved state whose input columns are available."""
    feature_engineer = FeatureEngineer.load(spark, state)
    return materialize_table(
        feature_engineer.transform(read_source(spark, loans, destination)), destination
    )
