"""Parallel record boundary detection for large CSV files with multiline quoted fields.

If quotes only enclose whole fields, a line with an odd quote count starts a multiline record and the next such line
ends it. A task therefore only needs the number of odd-quote lines before its file block. One scan counts them per
block and speculatively validates the block as starting both inside and outside quotes (Ge et al., 2019). A prefix sum
over the blocks then resolves the actual state. Only lines of multiline records are shuffled; Spark parses the fields.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

MAX_BROADCAST_BLOCKS = 100_000

# Bit flags from line validation, ORed together per block.
IRREGULAR, RETURN_AT_END = 1, 2


def strip_quoted_fields(line: Column, separator: str) -> Column:
    """Remove fully quoted fields from the line."""
    separator_pattern = f"\\Q{separator}\\E"
    return F.regexp_replace(
        line,
        f'"(?<=^"|{separator_pattern}")(?:[^"]++|"")*+"(?={separator_pattern}|\\z)',
        "",
    )


def is_blank(line: Column) -> Column:
    """Return whether the line is whitespace-only. Spark keeps such lines only in `multiLine` mode."""
    return line.rlike(r"^[\x00-\x20]+\z")


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _freeze_partitioning(rows: DataFrame) -> DataFrame:
    """Pin the partitioning of `rows`. Replanning would recompute file splits from the cluster's current core count."""
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema()), spark
    )


def _add_line_positions(lines_df: DataFrame) -> DataFrame:
    """Add each line's `block`, `position` and count of preceding odd-quote lines in its partition (`seen`)."""

    @F.arrow_udf("long")
    def exclusive_prefix_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        running_total = 0
        for batch in batches:
            prefix_sums = np.append(running_total, batch.to_numpy()).cumsum()
            running_total = prefix_sums[-1]
            yield pa.array(prefix_sums[:-1])

    block_lines_df = lines_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value AS line",
    )
    quote_parity_expr = (
        """(octet_length(line) - octet_length(replace(line, '"'))) % 2 AS odd"""
    )
    indexed_df = _freeze_partitioning(block_lines_df).selectExpr(
        "*", quote_parity_expr, "monotonically_increasing_id() AS position"
    )
    return indexed_df.withColumn(
        "seen", exclusive_prefix_sum.asNondeterministic()("odd")
    )


def _inspect_line(starts_in_quotes: Column, separator: str) -> Column:
    """Return a line's validation flags, after balancing quotes that open or close on other lines."""
    line = _strip_carriage_return(F.col("line"))
    ends_in_quotes = starts_in_quotes != (F.col("odd") == 1)
    balanced_line = F.concat_ws(
        "", F.when(starts_in_quotes, '"'), line, F.when(ends_in_quotes, '"')
    )
    unquoted_text = (
        F.when(line.contains('"'), strip_quoted_fields(balanced_line, separator))
        .when(starts_in_quotes, "")
        .otherwise(line)
    )
    is_irregular = unquoted_text.rlike('["\r]') | (~starts_in_quotes & is_blank(line))
    return (
        F.when(is_irregular, IRREGULAR)
        .when(~ends_in_quotes & F.col("line").endswith("\r"), RETURN_AT_END)
        .otherwise(0)
    )


def _blocks(indexed_df: DataFrame, separator: str) -> DataFrame:
    """Return one row per block with its file's header and validation flags.

    `shift` is the offset from the partition-level count of odd-quote lines to the file-level count.
    """
    speculative_flags = [
        F.bit_or(_inspect_line((F.col("seen") + shift) % 2 == 1, separator))
        for shift in (0, 1)
    ]
    block_stats_df = indexed_df.groupBy("file", "block").agg(
        F.sum("odd").alias("odd"),
        F.min("seen").alias("seen"),
        F.min_by(F.when(F.col("block") == 0, F.col("line")), "position").alias(
            "header"
        ),
        F.min("position").alias("first_position"),
        F.array(*speculative_flags).alias("guesses"),
    )
    file_window = Window.partitionBy("file")
    offsets_df = block_stats_df.withColumn(
        "shift",
        F.sum("odd").over(file_window.orderBy("block")) - F.col("odd") - F.col("seen"),
    )
    file_flags = F.bit_or(F.expr("guesses[int(pmod(shift, 2))]")).over(file_window)
    unclosed_quote_flag = F.sum("odd").over(file_window) % 2 * IRREGULAR
    file_columns = {
        "header": F.max("header").over(file_window),
        "findings": file_flags.bitwiseOR(unclosed_quote_flag),
    }
    return offsets_df.withColumns(file_columns).drop("odd", "seen", "guesses")


def _parse_record(
    record: Column, schema: StructType, options: Mapping[str, Any]
) -> Column:
    return F.from_csv(
        record, schema.toDDL(), {name: str(value) for name, value in options.items()}
    )


@dataclass(frozen=True)
class CsvRecords:
    """Records from the regular files of a CSV input, meaning those that can be split across tasks.

    A file is regular if its header matches the expected columns, all quotes enclose whole fields or are escaped by
    doubling, no record is whitespace-only, and unquoted carriage returns occur only in line endings matching the header's.
    """

    lines: DataFrame
    blocks: DataFrame
    names: Sequence[str]
    options: Mapping[str, Any]

    @classmethod
    def scan(
        cls,
        lines_df: DataFrame,
        column_names: Sequence[str],
        separator: str,
        options: Mapping[str, Any],
    ) -> CsvRecords:
        """Index the lines and classify each file as regular or irregular.

        `lines_df` must come directly from the text reader, split on line feeds only. `options` are CSV reader options.
        """
        indexed_df = _add_line_positions(lines_df)
        string_schema = StructType(
            [StructField(name, StringType()) for name in column_names]
        )
        header = _parse_record(
            _strip_carriage_return(F.col("header")),
            string_schema,
            {**options, "mode": "PERMISSIVE"},
        )
        is_header_complete = ~strip_quoted_fields(
            _strip_carriage_return(F.col("header")), separator
        ).contains('"')
        is_header_valid = is_header_complete & header.eqNullSafe(
            F.struct(*map(F.lit, column_names)).cast(string_schema)
        )
        has_crlf = F.col("header").endswith("\r")
        is_regular = is_header_valid & (
            (F.col("findings") == 0) | (has_crlf & (F.col("findings") == RETURN_AT_END))
        )
        validation_columns = {
            "has_returns": has_crlf,
            "is_regular": F.coalesce(is_regular, F.lit(False)),
        }
        blocks_df = (
            _blocks(indexed_df, separator)
            .withColumns(validation_columns)
            .drop("header", "findings")
        )
        return cls(indexed_df, _freeze_partitioning(blocks_df), column_names, options)

    def irregular_files(self) -> DataFrame:
        """Return the distinct `file` paths that need a fallback reader."""
        return self.blocks.filter("NOT is_regular").select("file").distinct()

    def texts(self) -> DataFrame:
        """Return one raw `record` per row, excluding headers and empty lines. Order is not guaranteed."""
        join_hint = (
            "broadcast"
            if self.blocks.count() <= MAX_BROADCAST_BLOCKS
            else "shuffle_hash"
        )
        lines_df = self.lines.join(
            self.blocks.filter("is_regular").hint(join_hint), ["file", "block"]
        )
        line = F.when(
            F.col("has_returns"), _strip_carriage_return(F.col("line"))
        ).otherwise(F.col("line"))
        data_lines_df = lines_df.filter(
            "block > 0 OR position > first_position"
        ).withColumn("line", line)
        is_single_line = F.expr("odd = 0 AND (seen + shift) % 2 = 0")
        sorted_lines = F.sort_array(
            F.collect_list(F.struct("block", "position", "line"))
        )["line"]
        multiline_groups = data_lines_df.filter(~is_single_line).groupBy(
            "file", F.expr("(seen + shift) DIV 2")
        )
        multiline_df = multiline_groups.agg(
            F.array_join(sorted_lines, "\n").alias("record")
        )
        return multiline_df.select("record").union(
            data_lines_df.filter(is_single_line & (F.col("line") != "")).select("line")
        )

    def inferred_schema(self) -> StructType:
        """Infer the schema from all records using Spark's CSV reader."""
        spark = self.lines.sparkSession
        string_dataset = getattr(self.texts()._jdf, "as")(
            spark._jvm.org.apache.spark.sql.Encoders.STRING()
        )
        typed_df = DataFrame(
            spark.read.options(**{**self.options, "header": False})._jreader.csv(
                string_dataset
            ),
            spark,
        )
        return typed_df.toDF(*self.names).schema

    def table(self, schema: StructType) -> DataFrame:
        """Parse the records into a DataFrame with the given schema."""
        return self.texts().select(
            F.inline(F.array(_parse_record(F.col("record"), schema, self.options)))
        )
