"""Detect periodic word runs, which are common in generated and scraped text, and collapse each to a single period."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import column, let, map_texts, with_struct_fields
from riskloom.llm.kernels.runs import find_runs, is_repetition
from riskloom.llm.kernels.texts import sizes_to_offsets, split_words

MIN_RUN_WORDS = 12
RUN_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


def collapse_runs(
    documents: DataFrame, min_words: int = MIN_RUN_WORDS, text: str = "text"
) -> DataFrame:
    """Add `runs`, each text's periodic runs, and `collapsed`, its space-joined words with repetitions removed.

    A run is a maximal periodic span that is at least `min_words` words long and at least twice its smallest
    `period`. Each run has a zero-based word index `start` and a `length`. Runs may overlap and are sorted by
    start, then period. A word is removed if it falls after the first period of any run containing it.

    Each text is compressed into a Re-Pair grammar. Runs that cross a rule's split point are computed once, shifted
    to each occurrence of the rule and merged. Words are compared exactly, and no shuffle is required.

    Every row is returned, including duplicates, and empty input produces empty output. A null or blank text has no
    runs and collapses to an empty string. Long texts are not truncated, and memory use is roughly linear in text
    length. Existing `runs` and `collapsed` columns are overwritten.
    """
    if min_words < 2:
        raise ValueError("A run has at least two words")

    def collapse_batch(texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts)
        runs = find_runs(words.indices.to_numpy(), offsets, min_words)
        run_offsets = np.searchsorted(runs.start, offsets)
        fields = [
            runs.start - np.repeat(offsets[:-1], np.diff(run_offsets)),
            runs.stop - runs.start,
            runs.period,
        ]
        run_lists = pa.ListArray.from_arrays(
            run_offsets,
            pa.StructArray.from_arrays(fields, ["start", "length", "period"]),
        )
        keep_mask = ~is_repetition(runs, len(words))
        word_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(keep_mask)[offsets],
            words.filter(keep_mask).cast(pa.string()),
        )
        return pa.StructArray.from_arrays(
            [run_lists, pc.binary_join(word_lists, " ")], ["runs", "collapsed"]
        )

    return with_struct_fields(
        documents, map_texts(column(text), lambda: collapse_batch, RUN_RESULT_SCHEMA)
    )


def strip_repetitions(text: Column, runs: Column) -> Column:
    """Remove the repeated words in `runs` from `text`, along with the whitespace before each one.

    Keeps the same words as `collapsed` but preserves line breaks, indentation and paragraphs, which training text
    needs. Texts without runs, including nulls, are unchanged.
    """

    def get_repeated_indices(run: Column) -> Column:
        return F.sequence(
            run["start"] + run["period"], run["start"] + run["length"] - 1
        ).cast("array<int>")

    def drop_repeated_words(words: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(words) - 1),
            F.flatten(F.transform(runs, get_repeated_indices)),
        )
        return F.array_join(F.transform(keep_indices, lambda index: words[index]), "")

    words_with_whitespace = F.regexp_extract_all(text, F.lit(r"\s*+\S*+"), 0)
    return F.when(F.size(runs) == 0, text).otherwise(
        let(words_with_whitespace, drop_repeated_words)
    )
