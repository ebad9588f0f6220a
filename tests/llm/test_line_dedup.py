"""Tests for boilerplate removal, with thresholds relative to each host's page count."""

import string

import pytest

from riskloom import runtime
from riskloom.llm.line_dedup import drop_boilerplate
from riskloom.llm.queries import read_corpus_table
from riskloom.llm.site_lines import PageColumns
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    generate_text,
    reference_remove_frequent_lines,
)
from tests.support import collect_column, rows


@pytest.mark.parametrize("broadcast_rows", [100_000, 2])
def test_boilerplate_threshold_scales_with_host_page_count(
    table, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(runtime, "SMALL_TABLE_ROWS", broadcast_rows)
    page_counts = {"small": 5, "tied": 6, "large": 20, None: 4, "other": 3}
    pages = [
        (host, n) for host, page_count in page_counts.items() for n in range(page_count)
    ]
    documents = [
        (i, host, f"own {i}" + "\n Home\r" * (n < 3))
        for i, (host, n) in enumerate(pages)
    ]
    cleaned_df = drop_boilerplate(table(DOCUMENT_SCHEMA, *documents), max_ratio=0.5)
    expected = [
        text if host in ("tied", "large") else f"own {i}" for i, host, text in documents
    ]
    assert collect_column(cleaned_df, "text", "doc_id") == expected


def test_cleaned_sample_documents_match_reference(spark, dirty_data):
    pages_df = read_corpus_table(spark, dirty_data, "documents").select(
        "doc_id", "source", "text"
    )
    input_rows = rows(pages_df, "doc_id")
    expected = reference_remove_frequent_lines(
        input_rows,
        lambda line: line.strip(string.whitespace),
        lambda doc_freq, total: doc_freq >= 3 and 100 * doc_freq > total,
    )
    assert (
        collect_column(drop_boilerplate(pages_df), "text", "doc_id")
        == expected
        != [text for *_, text in input_rows]
    )


def test_copies_once_keeps_near_duplicate_content_and_removes_boilerplate(corpus):
    article = "\n".join(generate_text(f"line {n}", 40) for n in range(5))
    notice = generate_text("notice", 60)
    bodies = (
        [make_near_duplicate(article, n) for n in range(300)]
        + ["Two words"] * 3
        + [generate_text(n, 200) for n in range(5)]
    )
    pages_df = corpus(
        *(text if len(text) < 10 else f"{text}\n{notice}" for text in bodies),
        *EDGE_CASE_TEXTS,
    )
    assert (
        collect_column(drop_boilerplate(pages_df, copies_once=True), "text", "doc_id")
        == bodies + EDGE_CASE_TEXTS
    )
    assert not set(collect_column(drop_boilerplate(pages_df), "text", "doc_id")) & set(
        bodies[:300]
    )


def test_preserves_blank_lines_and_nulls_and_empties_boilerplate_only_pages(corpus):
    cleaned_df = drop_boilerplate(
        corpus("menu\n\na\nmenu", "\nmenu\n\nb", "menu", None, "", "\n\n"),
        max_ratio=0.4,
    )
    assert rows(cleaned_df.drop("source"), "doc_id") == [
        (0, "\na", [0, 3]),
        (1, "\n\nb", [1]),
        (2, "", [0]),
        (3, None, []),
        (4, "", []),
        (5, "\n\n", []),
    ]


def test_pages_without_text_count_towards_the_total(corpus):
    assert (
        drop_boilerplate(corpus("x", "x", "x", None, "", " "), max_ratio=0.5)
        .filter("text = 'x'")
        .count()
        == 3
    )


def test_document_frequency_ignores_duplicate_lines_and_rows(table):
    pages_df = table(DOCUMENT_SCHEMA, *[(1, "s", "x\nx\nx")] * 3, (2, "s", "x"))
    assert rows(drop_boilerplate(pages_df).select("doc_id", "text"), "doc_id") == [
        *[(1, "x\nx\nx")] * 3,
        (2, "x"),
    ]


def test_pages_with_null_or_duplicate_ids_are_cleaned_independently(table):
    pages_df = table(
        DOCUMENT_SCHEMA,
        (None, "s", "a\nmenu"),
        (None, "s", "menu\nb"),
        (7, "s", "c\nmenu"),
        (7, "s", "menu\nd"),
    )
    assert collect_column(drop_boilerplate(pages_df), "text", "text") == [
        "a",
        "b",
        "c",
        "d",
    ]


def test_removes_boilerplate_from_very_long_page(corpus):
    cleaned_df = drop_boilerplate(
        corpus("menu", "menu", "\n".join(f"{n}\nmenu" for n in range(40_000)))
    )
    assert collect_column(cleaned_df, "text", "doc_id")[2] == "\n".join(
        map(str, range(40_000))
    )


def test_preserves_extra_columns_that_collide_with_internal_names(table):
    schema = "page int, `a.b` string, line string, positions string, removed int, host int, Removed_Lines string"
    pages_df = table(
        schema, *((n, "s", f"{n}\nmenu", "p", 5, 6, "old") for n in range(3))
    )
    cleaned_df = drop_boilerplate(pages_df, columns=PageColumns("page", "a.b", "line"))
    assert cleaned_df.columns == [*pages_df.columns[:-1], "removed_lines"]
    assert rows(cleaned_df, "page") == [
        (n, "s", str(n), "p", 5, 6, [1]) for n in range(3)
    ]


def test_handles_empty_input_and_rejects_invalid_ratio(corpus):
    assert drop_boilerplate(corpus()).isEmpty()
    with pytest.raises(ValueError, match="between 0 and 1"):
        drop_boilerplate(corpus(), max_ratio=5)
