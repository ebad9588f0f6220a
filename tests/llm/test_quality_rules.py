"""Tests for text quality metrics against brute force, and for per-host boilerplate line removal."""

import random
import re
import string
import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from riskloom.llm.quality_rules import QualityThresholds, apply_quality_rules
from riskloom.llm.queries import read_corpus_table
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    reference_remove_frequent_lines,
    split_words,
)
from tests.support import collect_column, rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_brute_force(corpus):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a", "B", "é#", " ", " ", "\n", "\t", "<😀"], k=n))
        for n in range(0, 400, 9)
    ]
    boundary_texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        *(
            f"{generate_text(2, 15)} {generate_text(3, n)} {generate_text(2, 15)}"
            for n in (29, 30)
        ),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *boundary_texts,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        f"{generate_text(4, 60_000)} {generate_text(4, 999)}",
    ]
    result_df = apply_quality_rules(corpus(*texts)).orderBy("doc_id")
    assert rows(result_df.select(METRIC_COLUMNS)) == list(
        map(brute_force_measures, texts)
    )
    assert (
        result_df.where("kept AND base_failed").isEmpty()
        and result_df.first().text is None
    )


def test_removes_boilerplate_after_normalization_and_rejects_depleted_documents(table):
    notice = generate_text("notice", 57)
    body_word_counts = [200, 60, 59, 20, 0]
    documents = [
        (n, "s", f"{generate_text(n, size)}\n{notice} Posted {n}:0{n}  AM")
        for n, size in enumerate(body_word_counts)
    ]
    documents[0] = (0, "s", documents[0][2].upper())
    documents += [(9, "elsewhere", documents[4][2])]
    result_df = apply_quality_rules(table(DOCUMENT_SCHEMA, *documents)).orderBy(
        "doc_id"
    )
    assert rows(result_df.select("removed_words", "depleted", "kept")) == [
        *[(60, False, True)] * 2,
        *[(60, True, False)] * 3,
        (0, False, True),
    ]
    assert collect_column(result_df, "text", "doc_id")[1] == generate_text(1, 60)


def test_sample_document_texts_and_kept_flags_match_reference(spark, dirty_data):
    def normalize(line):
        categories = [unicodedata.category(character)[0] for character in line]
        chars = "".join(
            "0" if category == "N" else c
            for c, category in zip(line, categories, strict=True)
            if category in "LMN"
        )
        return (
            re.sub("0+", "0", chars).lower()
            if "L" in categories
            else line.strip(string.whitespace)
        )

    def is_kept(text, cleaned_text):
        words_before = len(split_words(text))
        words_after = len(split_words(cleaned_text))
        return not brute_force_measures(text)[-1] and words_after >= max(
            25, words_before / 2
        )

    documents_df = read_corpus_table(spark, dirty_data, "documents").select(
        "doc_id", "source", "text"
    )
    input_rows = rows(documents_df, "doc_id")
    cleaned_texts = reference_remove_frequent_lines(
        input_rows,
        normalize,
        lambda doc_freq, total: doc_freq > min(max(0.05 * total, 4), 1_000),
    )
    expected = [
        (cleaned_text, is_kept(text, cleaned_text))
        for (*_, text), cleaned_text in zip(input_rows, cleaned_texts, strict=True)
    ]
    assert (
        rows(apply_quality_rules(documents_df).orderBy("doc_id").select("text", "kept"))
        == expected
    )


def test_lines_without_letters_are_removed_only_if_identical_after_trimming(corpus):
    bodies = [
        f"{symbols}\n{n} | {7 * n}.5"
        for n, symbols in enumerate(["}", "---", "😀", "]);", "* * *", "=="])
    ]
    result_df = apply_quality_rules(
        corpus(*(f"{text}\n{' ' * n}© 2020" for n, text in enumerate(bodies)))
    )
    assert collect_column(result_df, "text", "doc_id") == bodies


def test_line_frequency_threshold_scales_with_host_size_within_bounds(table):
    thresholds = QualityThresholds(
        line_share=0.25, lowest_line_limit=2, highest_line_limit=6
    )
    cases = {
        (4, 2): False,
        (4, 3): True,
        (16, 4): False,
        (16, 5): True,
        (40, 6): False,
        (40, 7): True,
    }
    documents = [
        (n, f"{size}/{doc_freq}", "menu" * (n < doc_freq))
        for size, doc_freq in cases
        for n in range(size)
    ]
    result_df = apply_quality_rules(table(DOCUMENT_SCHEMA, *documents), thresholds)
    affected_hosts = {
        row.source for row in result_df.where("removed_words > 0").collect()
    }
    assert affected_hosts == {
        f"{size}/{doc_freq}"
        for (size, doc_freq), is_removed in cases.items()
        if is_removed
    }


def test_counts_duplicate_rows_once_and_handles_null_ids_and_hosts(table):
    documents_df = table(
        DOCUMENT_SCHEMA,
        *[(1, None, generate_text(1, 60))] * 9,
        (None, None, generate_text(2, 60)),
    )
    assert (
        collect_column(apply_quality_rules(documents_df), "kept", "doc_id")
        == [True] * 10
    )


def test_overwrites_colliding_output_columns_and_preserves_others(corpus):
    extra_columns = {
        name: F.lit("mine")
        for name in ("removed", "line_words", "page", "positions", "KEPT", "n_words")
    }
    row = apply_quality_rules(
        corpus(generate_text(1, 60)).withColumns(extra_columns)
    ).first()
    assert (
        row.removed,
        row.line_words,
        row.page,
        row.positions,
        row.kept,
        row.n_words,
    ) == (*["mine"] * 4, True, 60)


def test_handles_empty_input_and_uses_no_python_udfs(corpus):
    assert apply_quality_rules(corpus()).isEmpty()
    assert not re.search(
        "Python|Pandas|InArrow", get_physical_plan(apply_quality_rules(corpus("a")))
    )
