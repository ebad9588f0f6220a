"""Jobs for ingesting, exporting, downcasting and profiling loan tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import (
    KEY_COLUMN,
    LABEL_COLUMN,
    with_sql_columns,
    fractional_columns,
)
from riskloom.operators import collinearity, profiling
from riskloom.operators.reconciliation import reconcile_export
from riskloom.operators.schema import conform_to_schema, narrow_types
from riskloom.runtime import run_concurrently, materialize, create_small_dataframe
from riskloom.sources.extracts import parse_extracts, read_lines
from riskloom.sources.tables import (
    TASK_BYTES,
    read_source,
    read_table,
    materialize_table,
    write_table,
)


def ingest_extracts(
    spark: SparkSession, extracts: Sequence[str], output: str
) -> DataFrame:
    """Load CSV extracts into `ingested.parquet`, and their bad lines into `quarantine.parquet`."""
    parsed_df = parse_extracts(read_lines(spark, extracts))
    parsed_df = materialize(
        with_sql_columns(parsed_df, line="IF(problem IS NULL, NULL, line)")
    )
    valid_df = parsed_df.filter("problem IS NULL").drop("line", "problem")
    invalid_df = parsed_df.filter("problem IS NOT NULL").select(
        "file_name", "line", "problem"
    )
    ingested_df, _ = run_concurrently(
        spark,
        lambda: materialize_table(valid_df, f"{output}/ingested.parquet"),
        lambda: write_table(invalid_df, f"{output}/quarantine.parquet"),
    )
    return ingested_df


def export_table(spark: SparkSession, table: str, destination: str) -> DataFrame:
    """Export a table to a `.csv` or `.parquet` destination, then read it back and return it."""
    return materialize_table(read_source(spark, table, destination), destination)


def deliver_table(
    spark: SparkSession, table: str, destination: str, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Export a table as CSV, read it back as a consumer would, and reconcile the two by counts and checksums.

    The report is grouped by the number of lines a record spans, since multiline values are prone to loss or truncation.
    Files larger than `task_bytes` are read back by multiple tasks.
    """
    source_df = read_source(spark, table, destination)
    write_table(source_df, destination)
    return reconcile_export(
        source_df, read_table(spark, destination, source_df.schema, task_bytes)
    )


def compact_table(spark: SparkSession, table: str, destination: str) -> DataFrame:
    """Copy a table, downcasting each numeric column to its narrowest safe type, and return the selected types."""
    source_df = read_source(spark, table, destination)
    downcasts = narrow_types(source_df)
    target_schema = dict(source_df.dtypes) | {
        downcast.column_name: downcast.narrow_type for downcast in downcasts
    }
    write_table(conform_to_schema(source_df, target_schema), destination)
    return create_small_dataframe(
        spark,
        downcasts,
        "column_name string, min_value double, max_value double, narrow_type string",
    )


def profile_table(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Write a loan table's quality, distribution and collinearity reports as CSV, and return the validation report."""
    df = read_table(spark, table)
    measure_columns = fractional_columns(df)
    report_builders = {
        "validation": partial(profiling.validate, df),
        "missing": partial(profiling.missing_report, df),
        "statistics": partial(profiling.feature_statistics, df.drop(KEY_COLUMN)),
        "histograms": partial(profiling.histograms, df, measure_columns),
        "outliers": partial(profiling.outlier_report, df, measure_columns),
        "correlations": partial(collinearity.correlation_matrix, df, measure_columns),
        "variance_inflation": partial(
            collinearity.variance_inflation, df, measure_columns
        ),
    }
    if LABEL_COLUMN in df.columns:
        report_builders["class_balance"] = partial(profiling.class_balance, df)
        report_builders["target_correlations"] = partial(
            collinearity.target_correlations, df, measure_columns
        )

    def write_report(name: str) -> DataFrame:
        return materialize_table(report_builders[name](), f"{output}/{name}.csv")

    return run_concurrently(
        spark, *(partial(write_report, name) for name in report_builders)
    )[0]
