"""Queries that ingest, export and combine loan tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import KEY_COLUMN, LABEL_COLUMN
from riskloom.jobs import intake
from riskloom.operators.loss_labels import LOSS_LABELS
from riskloom.operators.profiling import without_nan
from riskloom.operators.rows import align_by_key, union_with_origin
from riskloom.plans.folder import DataFolder


def ingest_loan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the CSV extracts into typed loan records, each with its source file name."""
    data = DataFolder(spark, data_dir)
    return intake.ingest_extracts(spark, [data.path("loan_csv")], data.output)


def export_loans_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the loans through CSV. NaN and empty strings become null; other values are preserved."""
    data = DataFolder(spark, data_dir)
    return intake.export_table(spark, data.path("loans"), f"{data.output}/loans.csv")


def reconcile_loan_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the loans with their CSV export read back in splits, grouped by the number of lines per record."""
    data = DataFolder(spark, data_dir)
    return intake.deliver_table(
        spark, data.path("loans"), f"{data.output}/loans.csv", task_bytes=0
    )


def narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loans with each numeric column downcast to its narrowest safe type, and return the chosen types."""
    data = DataFolder(spark, data_dir)
    return intake.compact_table(
        spark, data.path("loans"), f"{data.output}/loans.parquet"
    )


def union_loan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union closed and new loans by column name, keeping all columns from both tables."""
    data = DataFolder(spark, data_dir)
    return union_with_origin(
        {name: data.table(name) for name in ("loans", "new_loans")}
    )


def align_loss_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of loans and loss labels on the loan id."""
    data = DataFolder(spark, data_dir)
    loan_columns = [LABEL_COLUMN, "loan_amnt", "issue_d"]
    joined_df = align_by_key(
        {
            "loans": data.table("loans").select(KEY_COLUMN, *loan_columns),
            "losses": data.table("loan_losses"),
        }
    )
    return without_nan(joined_df).select(
        KEY_COLUMN, "in_loans", "in_losses", *loan_columns, *LOSS_LABELS
    )
