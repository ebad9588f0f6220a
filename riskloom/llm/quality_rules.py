"""Rule-based document filtering in built-in functions only: measures of the text itself, and of what it shares."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import (
    column,
    let,
    split_into_lines,
    unique_column_name,
    trimmed,
    with_struct_fields,
    extract_words,
)
from riskloom.llm.site_lines import (
    FrequentLineFilter,
    PageColumns,
    remove_lines_at,
    count_words_per_line,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """What a document must meet.

    By itself it needs `min_words` words, at most `max_repeat_percent` of them in repeated windows. A line is
    removed if more documents of the host contain it than its limit allows: `line_share` of them, but at least
    `lowest_line_limit` and at most `highest_line_limit`. A document is depleted if that leaves it fewer than
    `min_remaining_words` words, or less than `min_remaining_percent` of those it had.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    line_share: float = 0.05
    lowest_line_limit: int = 4
    highest_line_limit: int = 1000
    min_remaining_words: int = 25
    min_remaining_percent: int = 50

    def line_limit(self, host_documents: Column) -> Column:
        at_least = F.greatest(
            host_documents * self.line_share, F.lit(self.lowest_line_limit)
        )
        return F.least(at_least, F.lit(self.highest_line_limit))


def normalize_line(line: Column) -> Column:
    """The line's letters in lower case, with a 0 for each number, so that dates and spacing do not set it apart.

    A line without letters, as in code and tables, has nothing else to tell it apart and is only trimmed.
    """
    letters = F.lower(
        F.regexp_replace(
            F.regexp_replace(line, r"[^\p{L}\p{M}\p{N}]+", ""), r"\p{N}+", "0"
        )
    )
    return F.when(line.rlike(r"\p{L}"), letters).otherwise(trimmed(line))


def _count_duplicate_lines(text: Column) -> Column:
    worded = F.filter(split_into_lines(text), lambda line: line.rlike(r"\S"))
    return let(worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice. Sorting by a 64-bit hash makes equal windows neighbors."""

    def window_at(start: Column) -> Column:
        content = F.xxhash64(*(words[start + step] for step in range(WINDOW_WORDS)))
        return F.struct(content.alias("content"), start.alias("start"))

    def repeated_starts(windows: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            return window["content"].isin(
                F.get(windows, place - 1)["content"],
                F.get(windows, place + 1)["content"],
            )

        return F.sort_array(F.filter(windows, has_twin)["start"])

    def covered(starts: Column) -> Column:
        added = F.transform(
            starts,
            lambda at, place: F.least(
                at - F.get(starts, place - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return _array_sum(added)

    windows = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), window_at)
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, let(let(windows, repeated_starts), covered)
    ).otherwise(0)


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(
        numbers, F.lit(0).cast("long"), lambda total, number: total + number
    )


def compute_text_metrics(text: Column) -> Column:
    """A struct of counts for a text that is not null.

    They are its words, their code points, its symbols, its lines that hold a word and equal an earlier line, and
    its words in three-word windows that occur more than once.
    """

    def measures(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(extract_words(text), measures)


def apply_quality_rules(
    documents: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    columns: PageColumns = PageColumns(),
    copies_once: bool = False,
) -> DataFrame:
    """Remove the lines that too many documents of a host share, and judge what is left.

    Every row is returned with its remaining text, the `text_measures` of its whole text, `removed_lines`
    (their positions from 0), `removed_words` and three verdicts: `base_failed` by the measures, `depleted`
    by the removal, and `kept` if neither holds. A caller that does not select the text does not shuffle it. If the
    documents are yet to be deduplicated, set `copies_once`: a group of exact or near copies then counts as one
    document, and its members do not deplete one another.

    A null or empty text has no words and fails; null stays null. A value exactly at a limit passes. Repeated
    rows count as one document and get the same verdict. A very long text is measured whole, an empty table stays
    empty, and columns named like the added ones are replaced.
    """
    shared = FrequentLineFilter(
        normalize=normalize_line,
        min_pages=min(limits.lowest_line_limit, limits.highest_line_limit) + 1,
        exceeds=lambda line_documents, host_documents: line_documents
        > limits.line_limit(host_documents),
        copies_once=copies_once,
    )
    removed = unique_column_name(documents, "removed")
    line_words = unique_column_name(documents, "line_words")
    keyed = documents.withColumns(
        {removed: columns.key(), line_words: count_words_per_line(columns.body())}
    )
    marked = shared.mark(
        documents,
        columns,
        with_struct_fields(keyed, compute_text_metrics(columns.body())),
        removed,
    )

    words = F.col("n_words")
    lost = _array_sum(F.transform(column(removed), lambda at: column(line_words)[at]))
    failed = (words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * words
    )
    left = words - lost
    depleted = (lost > 0) & (
        (left < limits.min_remaining_words)
        | (100 * left < limits.min_remaining_percent * words)
    )
    verdicts = {
        columns.text: remove_lines_at(column(columns.text), column(removed)),
        "removed_lines": column(removed),
        "removed_words": lost,
        "base_failed": failed,
        "depleted": depleted,
        "kept": ~(failed | depleted),
    }
    return marked.withColumns(verdicts).drop(removed, line_words)
