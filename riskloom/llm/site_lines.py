"""Count the pages that contain each line per host, and remove frequent lines."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import (
    column,
    let,
    split_into_lines,
    null_to_empty,
    extract_words,
)
from riskloom.llm.near_copies import find_near_duplicate_pages
from riskloom.llm.workspace import Workspace
from riskloom.runtime import join_skewed, materialize


@dataclass(frozen=True)
class PageColumns:
    """Names of a page table's id, host and text columns. Pages with a null host are grouped under one host."""

    id: str = "doc_id"
    host: str = "source"
    text: str = "text"

    def body(self) -> Column:
        return null_to_empty(column(self.text))

    def key(self) -> Column:
        """Return a join key that only duplicate rows share, even if ids are null or not unique."""
        return F.struct(
            column(self.id).alias("id"),
            F.xxhash64(column(self.host), self.body()).alias("content"),
        )


@dataclass(frozen=True)
class FrequentLineFilter:
    """Detects lines that appear on too many of a host's pages.

    Lines are compared after applying `normalize`; blank lines are never counted. A line is frequent if it is on
    at least `min_pages` pages of a host and `exceeds` holds for that count and the host's total page count.
    With `copies_once`, a group of exact or near duplicates counts as one page in both counts.
    """

    normalize: Callable[[Column], Column]
    min_pages: int
    exceeds: Callable[[Column, Column], Column]
    copies_once: bool = False

    def _occurrences(self, keyed_pages: DataFrame) -> DataFrame:
        """Explode pages into one row per hashed line. The first line is kept even if blank, so every page counts."""
        lines = keyed_pages.select(
            "page",
            "host",
            F.posexplode(split_into_lines(F.col("text"))).alias("position", "line"),
        )
        has_word = F.col("line").rlike(r"\S")
        digest = F.when(has_word, _digest(self.normalize(F.col("line"))))
        return lines.filter(has_word | (F.col("position") == 0)).withColumn(
            "line", digest
        )

    def find(self, pages: DataFrame, columns: PageColumns) -> DataFrame:
        """Return the zero-based `positions` of frequent lines for each `page` that has any. Texts are not shuffled."""
        host_hash = _digest(F.to_json(F.struct(column(columns.host))))
        keyed_pages = pages.select(
            columns.key().alias("page"),
            host_hash.alias("host"),
            columns.body().alias("text"),
        )
        with Workspace(pages.sparkSession, "lines") as workspace:
            lines_to_count = lines = workspace.stage(self._occurrences(keyed_pages))
            if self.copies_once:
                lines_to_count = workspace.stage(
                    lines.join(
                        find_near_duplicate_pages(keyed_pages, workspace),
                        "page",
                        "left_anti",
                    )
                )
            n_pages = F.count_distinct("page")
            host_counts = workspace.stage(
                lines_to_count.filter("position = 0")
                .groupBy("host")
                .agg(n_pages.alias("host_pages"))
            )
            line_counts = (
                lines_to_count.filter("line IS NOT NULL")
                .groupBy("host", "line")
                .agg(n_pages.alias("pages"))
            )
            candidates = join_skewed(
                line_counts.filter(F.col("pages") >= self.min_pages),
                host_counts,
                ["host"],
                "host_pages",
            )
            frequent_lines = workspace.stage(
                candidates.filter(self.exceeds(F.col("pages"), F.col("host_pages")))
            )
            matches = join_skewed(lines, frequent_lines, ["host", "line"], "pages")
            return materialize(
                matches.groupBy("page").agg(
                    F.sort_array(F.collect_set("position")).alias("positions")
                )
            )

    def mark(
        self, pages: DataFrame, columns: PageColumns, df: DataFrame, key_col: str
    ) -> DataFrame:
        """Replace the page key in column `key_col` of `df` with the positions of that page's frequent lines."""
        left = df.alias("rows")
        right = self.find(pages, columns).alias("found")
        positions = F.coalesce(right["positions"], F.array().cast("array<int>"))
        joined = left.join(right, left[key_col] == right["page"], "left")
        return joined.withColumn(key_col, positions).drop(
            right["page"], right["positions"]
        )


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def remove_lines_at(text: Column, positions: Column) -> Column:
    """Remove the lines at `positions`, in time linear in the text length."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return F.when(F.size(positions) == 0, text).otherwise(
        let(split_into_lines(text), join_remaining_lines)
    )


def count_words_per_line(text: Column) -> Column:
    """Return an array with the word count of each line."""
    return F.transform(split_into_lines(text), lambda line: F.size(extract_words(line)))
