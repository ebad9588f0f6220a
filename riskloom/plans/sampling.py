"""Dataset splits, nearest-neighbor search over defaulted loans, and class rebalancing of training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import KEY_COLUMN, LABEL_COLUMN, fractional_columns
from riskloom.functions.parsing import loan_date
from riskloom.jobs import sampling
from riskloom.operators import splits
from riskloom.operators.audit import CHECK_SCHEMA, audit_resampling
from riskloom.operators.neighbors import nearest_neighbors, standardized_points
from riskloom.operators.resampling import LoanSpace, complete_loans
from riskloom.operators.rows import deduplicate_by_key, filter_settled
from riskloom.operators.schema import conform_to_schema
from riskloom.plans.folder import DataFolder
from riskloom.runtime import Workspace, create_small_dataframe

NUM_NEIGHBORS = 5
NEIGHBOR_RECALL = 0.92


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audited, model-ready splits with four prepared features, zero-filling any dropped as sparse."""
    data = DataFolder(spark, data_dir)
    prepared_df = sampling.prepare_training_data(spark, data.path("loans"), data.output)
    feature_schema = dict.fromkeys(
        ["loan_amnt", "annual_inc", "dti", "loan_to_income"], "double"
    )
    return conform_to_schema(
        prepared_df, feature_schema, keep=sampling.ROW_COLUMNS
    ).fillna(0.0, list(feature_schema))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split settled loans 65/15/20, stratified by label."""
    data = DataFolder(spark, data_dir)
    return sampling.split_loans(
        spark, data.path("loans"), f"{data.output}/splits.parquet"
    ).select(KEY_COLUMN, LABEL_COLUMN, "split")


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split loans by issue date, holding out the most recent 20% as the test set."""
    issue_dates_df = (
        DataFolder(spark, data_dir)
        .table("loans")
        .selectExpr(KEY_COLUMN, f"{loan_date('issue_d')} AS issue_date")
    )
    return splits.ordered_split(issue_dates_df.distinct(), ["issue_date"])


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each settled loan to one of five stratified cross-validation folds."""
    return splits.stratified_folds(
        filter_settled(DataFolder(spark, data_dir).table("loans"))
        .select(KEY_COLUMN, LABEL_COLUMN)
        .distinct()
    )


def _rename_neighbor_columns(neighbors_df: DataFrame) -> DataFrame:
    return neighbors_df.withColumnsRenamed(
        {"key": KEY_COLUMN, "neighbor": "neighbor_id"}
    )


def default_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each defaulted loan's exact five nearest neighbors among other defaults, using six standardized features."""
    loans_df = complete_loans(
        DataFolder(spark, data_dir).table("loans"), sampling.SIMILARITY_FEATURES
    )
    return _rename_neighbor_columns(
        LoanSpace.of(loans_df, sampling.SIMILARITY_FEATURES).default_neighbors(
            NUM_NEIGHBORS
        )
    )


def approx_default_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each defaulted loan's five approximate nearest neighbors among other defaults.

    Uses all fractional numeric columns. Recall against the exact five nearest neighbors is at least 90%.
    """
    loans_df = DataFolder(spark, data_dir).table("loans")
    points, metric = standardized_points(
        deduplicate_by_key(loans_df.filter(f"{LABEL_COLUMN} = 1")),
        fractional_columns(loans_df),
    )
    return _rename_neighbor_columns(
        nearest_neighbors(
            points, metric, NUM_NEIGHBORS, KEY_COLUMN, recall=NEIGHBOR_RECALL
        )
    )


def _oversample(
    spark: SparkSession,
    data_dir: str,
    method: str,
    categorical_columns: Sequence[str] = (),
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return sampling.oversample(
        spark,
        data.path("loans"),
        f"{data.output}/loans.parquet",
        method,
        categories=categorical_columns,
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic defaults with SMOTE, up to a ratio of 0.6 defaults per repaid loan."""
    return _oversample(spark, data_dir, "smote")


def smote_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic defaults that include the categorical features home ownership, purpose and term."""
    return _oversample(spark, data_dir, "mixed", ["home_ownership", "purpose", "term"])


def borderline_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic defaults from real defaults near the class boundary (Borderline-SMOTE)."""
    return _oversample(spark, data_dir, "borderline")


def svm_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic defaults from real defaults that are support vectors of a linear SVM (SVM-SMOTE)."""
    return _oversample(spark, data_dir, "svm")


def adasyn_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic defaults with ADASYN, creating more around real defaults with more repaid neighbors."""
    return _oversample(spark, data_dir, "adasyn")


def verify_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and preprocess all settled loans, oversample the train split, and return the audit results."""
    with Workspace(spark, "audit") as workspace:
        resampled = sampling.resample_splits(
            DataFolder(spark, data_dir).table("loans"), workspace
        )
    return create_small_dataframe(
        spark, audit_resampling(resampled.before, resampled.after), CHECK_SCHEMA
    )


def smote_tomek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return real and synthetic loans, with `kept` set to false for loans in Tomek links.

    A Tomek link is a pair of mutual nearest neighbors with different labels.
    """
    data = DataFolder(spark, data_dir)
    return sampling.oversample_and_clean(
        spark, data.path("loans"), f"{data.output}/loans.parquet", "tomek"
    )


def smote_enn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return real and synthetic loans, marking as `kept` only those whose three nearest neighbors share their label."""
    data = DataFolder(spark, data_dir)
    return sampling.oversample_and_clean(
        spark, data.path("loans"), f"{data.output}/loans.parquet", "enn"
    )
