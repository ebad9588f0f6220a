"""Tests for periodic run detection against a brute-force search over all periods and start positions."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.kernels import runs as kernel
from riskloom.llm.kernels.grammar import re_pair
from riskloom.llm.kernels.texts import sizes_to_offsets
from riskloom.llm.periodic_runs import collapse_runs, strip_repetitions
from riskloom.llm.queries import run_digests
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collapsed,
    digest,
    reference_periodic_runs,
    get_physical_plan,
    generate_text,
    split_words,
)
from tests.support import rows

PERIODIC_RUN_STRATEGY = st.builds(
    lambda unit, size: (unit * size)[:size],
    st.lists(st.integers(0, 3), max_size=9),
    st.integers(0, 40),
)
PERIODIC_TEXT_STRATEGY = st.lists(PERIODIC_RUN_STRATEGY, max_size=5).map(
    lambda runs: [word for run in runs for word in run]
)


def detect_runs(texts, min_words):
    offsets = sizes_to_offsets(np.array([len(text) for text in texts]))
    runs = kernel.find_runs(
        np.array([word for text in texts for word in text], np.int32),
        offsets,
        min_words,
    )
    return (
        list(zip(runs.start, runs.stop - runs.start, runs.period, strict=True)),
        offsets,
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(PERIODIC_TEXT_STRATEGY, min_size=1, max_size=3),
    st.integers(1, 2),
    st.sampled_from([2, 3, 5, 12, 30]),
)
def test_finds_all_runs_without_crossing_text_boundaries(texts, repeats, min_words):
    texts = [text * repeats for text in texts] + texts[-1:]
    actual, offsets = detect_runs(texts, min_words)
    expected_by_text = zip(
        offsets,
        (reference_periodic_runs(text, min_words) for text in texts),
        strict=False,
    )
    assert actual == [
        (offset + start, *rest)
        for offset, runs in expected_by_text
        for start, *rest in runs
    ]


def test_finds_runs_in_fibonacci_and_thue_morse_sequences(monkeypatch):
    monkeypatch.setattr(kernel, "TRIALS_PER_STEP", 50)
    fibonacci = [
        int((i + 2) * 0.6180339887) - int((i + 1) * 0.6180339887) for i in range(1_500)
    ]
    for text in (fibonacci, [i.bit_count() % 2 for i in range(4_096)]):
        assert detect_runs([text], 12)[0] == reference_periodic_runs(text)


@settings(max_examples=200, deadline=None, database=None)
@given(PERIODIC_TEXT_STRATEGY.filter(lambda text: len(text) > 3))
def test_grammar_derives_text_and_each_rule_has_one_expansion(text):
    nodes = list(zip(*re_pair(np.array(text), np.array([0, len(text)])), strict=True))
    spans = {(start, stop) for _, start, _, stop in nodes} | {
        (i, i + 1) for i in range(len(text))
    }
    assert len(nodes) == len(text) - 1 and (0, len(text)) in spans
    assert all(
        {(start, middle), (middle, stop)} <= spans for _, start, middle, stop in nodes
    )
    expansions = {
        (rule, middle - start, *text[start:stop]) for rule, start, middle, stop in nodes
    }
    assert sorted(rule for rule, *_ in expansions) == list(range(len(expansions)))


def test_re_pair_replaces_most_frequent_pair_first_and_compresses_periodic_text():
    nodes = re_pair(np.array([0, 1, 2, 3, 1, 2, 4, 0, 1, 2]), np.array([0, 10]))
    assert nodes.start[nodes.rule == 0].tolist() == [1, 4, 8] and nodes.start[
        nodes.rule == 1
    ].tolist() == [0, 7]
    assert len(Counter(re_pair(np.arange(70_000) % 7, np.array([0, 70_000])).rule)) < 30


def test_collapse_runs_matches_reference_on_edge_case_and_repetitive_documents(corpus):
    # Synthetic runs: exactly the minimum length, one word short, nested, overlapping, and differing only in case.
    repetitive_texts = [
        "a " * 12,
        "a " * 11,
        ("go " * 13 + "stop\n") * 3,
        "a b " * 7 + "a c b " * 5,
        "a A " * 3 + "a a " * 3,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        f"{generate_text(1, 30)} {generate_text(2, 20)}\t{generate_text(2, 20)} {generate_text(3, 5)}",
    ]
    result_df = collapse_runs(corpus(*texts))
    expected = [
        (
            runs := reference_periodic_runs(split_words(text)),
            collapsed(split_words(text), runs),
        )
        for text in texts
    ]
    assert [
        (list(map(tuple, row.runs)), row.collapsed)
        for row in result_df.orderBy("doc_id").collect()
    ] == expected
    assert [len(runs) for runs, _ in expected[-6:]] == [1, 0, 4, 2, 0, 1]


def test_very_long_text_is_scanned_without_truncation(corpus):
    prefix = generate_text(1, 150_000)
    unit = generate_text(2, 50_000)
    (row,) = collapse_runs(
        corpus(f"{prefix} {unit} {unit} {unit}" + " ha" * 200_000)
    ).collect()
    assert row.runs == [(150_000, 150_000, 50_000), (300_000, 200_000, 1)]
    assert row.collapsed == f"{prefix} {unit} ha"


def test_handles_duplicate_rows_column_collisions_and_empty_input(table):
    documents_df = table(
        "doc_id long, body string, RUNS int, collapsed int",
        *[(None, "x y x y", 1, 2)] * 2,
    )
    result_df = collapse_runs(documents_df, min_words=4, text="body")
    assert rows(result_df) == [
        (None, "x y x y", [(0, 4, 2)], "x y")
    ] * 2 and "Exchange" not in get_physical_plan(result_df)
    assert collapse_runs(table(DOCUMENT_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="two words"):
        collapse_runs(documents_df, min_words=1)


def test_run_digests_breaks_longest_run_ties_by_earliest_start(corpus):
    assert rows(
        run_digests(corpus(None, "z " + "a b c " * 4 + "a " + "q " * 13)), "doc_id"
    ) == [
        (0, 0, None, None, None, None, digest(""), digest("")),
        (1, 2, 1, 13, 3, 4333, digest("1,13,3\n14,13,1\n"), digest("z a b c q")),
    ]


def test_strip_repetitions_preserves_surrounding_whitespace(corpus):
    # Synthetic runs, between lines whose whitespace must be preserved.
    repetitive_texts = [
        "\tTitle\n\n" + "  buy now\n" * 7 + "End. \n",
        ("go " * 13 + "stop\n") * 3,
        "a" + " ha" * 100_000,
    ]
    runs_df = collapse_runs(corpus(*EDGE_CASE_TEXTS, *repetitive_texts))
    stripped_rows = rows(
        runs_df.orderBy("doc_id").select(
            strip_repetitions(runs_df.text, runs_df.runs), "collapsed", "runs"
        )
    )
    assert [text for text, *_ in stripped_rows[-3:]] == [
        "\tTitle\n\n  buy now\nEnd. \n",
        "go stop\n",
        "a ha",
    ]
    for input_text, (text, collapsed_text, runs) in zip(
        [*EDGE_CASE_TEXTS, *repetitive_texts], stripped_rows, strict=True
    ):
        assert " ".join(split_words(text)) == collapsed_text and (
            runs or text == input_text
        )
