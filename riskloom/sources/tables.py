"""CSV and Parquet table I/O. The format is inferred from the file or directory suffix."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import PurePosixPath
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.columns import with_sql_columns, fractional_columns
from riskloom.functions.literals import quoted, text
from riskloom.functions.numeric import nan_to_null
from riskloom.sources.files import is_within
from riskloom.sources.records import CsvRecords, is_blank, strip_quoted_fields

FORMAT_BY_SUFFIX = {".csv": "csv", ".parquet": "parquet", ".pq": "parquet"}

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# These options imply non-standard line or quote handling, or that the caller has chosen how to read the file.
CUSTOM_DIALECT_OPTIONS = {
    "multiline",
    "quote",
    "escape",
    "comment",
    "linesep",
    "encoding",
    "charset",
}
CUSTOM_LAYOUT_OPTIONS = {"header", "mode"}
MAX_LISTED_FILES = 10_000
# Block-wise reading costs several times more, so it only pays off for files that would take one task minutes.
TASK_BYTES = 2 << 30
FILE_PATH = "_metadata.file_path"
FILE_SIZE = "_metadata.file_size"


def infer_table_format(path: str) -> str:
    """Infer the table format from the suffix of `path`."""
    suffix = PurePosixPath(path).suffix.lower()
    if suffix not in FORMAT_BY_SUFFIX:
        raise ValueError(
            f"Cannot tell the format of {path!r}; use one of the suffixes {sorted(FORMAT_BY_SUFFIX)}"
        )
    return FORMAT_BY_SUFFIX[suffix]


def load(spark: SparkSession, path: str, file_format: str, **options: Any) -> DataFrame:
    """Load `path` with a Spark data source, raising `FileNotFoundError` if it does not exist."""
    try:
        return spark.read.load(path, file_format, **options)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"There is no table at {path!r}") from error
        raise


def _may_span_lines(line: Column, separator: str) -> Column:
    """Return whether a line needs multiline parsing: it has unbalanced or misplaced quotes, or is whitespace-only."""
    return (
        line.contains('"') & strip_quoted_fields(line, separator).contains('"')
    ) | is_blank(line)


def _is_from_files(files: Sequence[str]) -> Column:
    return F.expr(f"{FILE_PATH} IN ({', '.join(map(text, files))})")


def _get_separator(options: Mapping[str, Any]) -> str:
    return options.get("sep") or options.get("delimiter") or ","


def _read_multiline_csv(
    spark: SparkSession, path: str, options: dict[str, Any]
) -> DataFrame:
    """Read regular multiline CSV files in parallel splits, falling back to whole-file reads for irregular ones."""
    parser_options = {
        name: value
        for name, value in options.items()
        if name not in ("schema", "multiline")
    }
    lines_df = load(spark, path, "text", **parser_options, lineSep="\n")
    schema = load(spark, path, "csv", **options | {"inferschema": False}).schema
    records = CsvRecords.scan(
        lines_df, schema.names, _get_separator(options), parser_options
    )
    irregular_files = [
        file for (file,) in records.irregular_files().take(MAX_LISTED_FILES + 1)
    ]
    if not irregular_files:
        return records.table(
            records.inferred_schema() if options["schema"] is None else schema
        )
    fallback_df = load(spark, path, "csv", **options)
    if len(irregular_files) > MAX_LISTED_FILES:
        return fallback_df
    return fallback_df.filter(_is_from_files(irregular_files)).union(
        records.table(fallback_df.schema)
    )


def _read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    task_bytes: int,
    user_options: Mapping[str, Any],
) -> DataFrame:
    """Read CSV files in parallel splits. Multiline files are split only if one of them exceeds `task_bytes`."""
    strict_options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "inferSchema": schema is None,
    }
    options = {
        name.lower(): value
        for name, value in {
            **CSV_DIALECT,
            **strict_options,
            **user_options,
            "schema": schema,
        }.items()
    }
    if not CUSTOM_DIALECT_OPTIONS.isdisjoint(map(str.lower, user_options)):
        return load(spark, path, "csv", **options)
    lines_df = load(spark, path, "text", **user_options)
    multiline_files_df = (
        lines_df.filter(_may_span_lines(F.col("value"), _get_separator(options)))
        .select(FILE_PATH, FILE_SIZE)
        .distinct()
    )
    multiline_sizes = dict(
        multiline_files_df.orderBy(F.desc("file_size")).take(MAX_LISTED_FILES + 1)
    )
    has_default_layout = lines_df.columns == [
        "value"
    ] and CUSTOM_LAYOUT_OPTIONS.isdisjoint(map(str.lower, user_options))
    if has_default_layout and max(multiline_sizes.values(), default=0) > task_bytes:
        return _read_multiline_csv(spark, path, options)
    table = load(spark, path, "csv", **options | {"multiline": bool(multiline_sizes)})
    if (
        not multiline_sizes
        or len(multiline_sizes) > MAX_LISTED_FILES
        or len(multiline_sizes) == len(table.inputFiles())
    ):
        return table
    single_line_df = load(
        spark, path, "csv", **options | {"multiline": False, "schema": table.schema}
    )
    is_multiline_file = _is_from_files(list(multiline_sizes))
    return table.filter(is_multiline_file).union(
        single_line_df.filter(~is_multiline_file)
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    task_bytes: int = TASK_BYTES,
    **options: Any,
) -> DataFrame:
    """Read a CSV or Parquet table, passing `options` to Spark's reader.

    Without `schema`, CSV types are inferred at the cost of an extra scan. Quoted fields may span lines, so all lines
    are first checked in parallel for unbalanced quotes. Files without any are split across tasks. Multiline files are
    also split, at the cost of two more scans, if any of them exceeds `task_bytes`; the result is the same either way.
    They are still read by one task each if they are irregular (see `CsvRecords`), are in partition directories, or a
    `header` or `mode` option is given. Pass `multiLine` explicitly to skip all checks.
    """
    if infer_table_format(path) == "csv":
        return _read_csv(spark, path, schema, task_bytes, options)
    return load(spark, path, "parquet", schema=schema, **options)


def read_source(spark: SparkSession, path: str, output_path: str) -> DataFrame:
    """Read a job's input, raising `ValueError` if writing to `output_path` would overwrite it."""
    if is_within(spark, path, output_path):
        raise ValueError(f"Writing {output_path!r} would overwrite the input {path!r}")
    return read_table(spark, path)


def write_table(table: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a table, overwriting existing data. In CSV, NaN and empty strings become empty fields."""
    file_format = infer_table_format(path)
    options = {"partitionOverwriteMode": "static"}
    if file_format == "csv":
        table = with_sql_columns(
            table,
            **{name: nan_to_null(quoted(name)) for name in fractional_columns(table)},
        )
        options |= {**CSV_DIALECT, "emptyValue": ""}
    table.write.save(
        path,
        file_format,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        **options,
    )


def materialize_table(
    table: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table and read it back, so downstream steps do not recompute it."""
    write_table(table, path, partition_by)
    return read_table(table.sparkSession, path, table.schema).selectExpr(
        *map(quoted, table.columns)
    )
