"""Test that each pipeline stage applies its filters and that clean documents pass through unchanged."""

import re
from itertools import batched, product

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from riskloom.llm.queries import read_corpus_table
from riskloom.runtime import materialize
from tests.llm.support import make_near_duplicate, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def clean_texts(spark, dirty_data):
    """Return sample texts that are labelled high quality, pass basic checks and overlap little, one line each."""
    labelled_df = read_corpus_table(spark, dirty_data, "documents").join(
        read_corpus_table(spark, dirty_data, "labels"), "doc_id"
    )
    texts = [
        row.text
        for row in labelled_df.filter("quality = 1 AND length(text) > 1500")
        .orderBy("doc_id")
        .collect()
    ]
    selected_texts, seen_shingles = [], set()
    for words in map(str.split, texts):
        shingles = set(zip(*(words[offset:] for offset in range(5)), strict=False))
        if len(shingles - seen_shingles) > 0.9 * len(words) and sum(
            map(str.islower, words)
        ) > 0.8 * len(words):
            selected_texts.append(" ".join(words))
        seen_shingles |= shingles
    return [text for text in selected_texts if not set(text) & set("#|")][:30]


def test_each_stage_removes_only_expected_content(
    spark, table, dirty_data, clean_texts
):
    expected = dict(enumerate(clean_texts[:20]))
    expected[20] = "\n".join(clean_texts[21:])
    texts = expected | {
        n: f"{expected[n]}\nSubscribe to the weekly letter." for n in range(8)
    }
    texts |= {n: f"Share this with a friend.\n{expected[n]}" for n in range(8, 11)}
    # Deliberately corrupted, repetitive and duplicated texts.
    texts |= {100: None, 101: "", 102: "Too short.", 103: "spam and eggs " * 99}
    texts |= {
        200: clean_texts[20].replace(" ", "### "),
        400: expected[12].upper()[:9] + expected[12][9:] + " End.",
    }
    rows = [
        (n, text, None, None if n == 19 else "site", None) for n, text in texts.items()
    ]
    docs_df = table(SCHEMA, *rows, rows[15]).withColumns(
        dict.fromkeys(["kept", "score", "document"], F.lit("mine"))
    )

    removed_ids, columns = [], docs_df.columns
    for _, stage in pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, dirty_data))
        assert docs_df.columns == columns
        removed_ids.append(
            sorted(
                row.doc_id
                for row in input_df.select("doc_id")
                .exceptAll(docs_df.select("doc_id"))
                .collect()
            )
        )
    assert removed_ids == [[100, 101, 102, 103], [200], [], [15, 400]]
    actual = {
        row.doc_id: (row.text, row.n_chars, row.kept, row.score, row.document)
        for row in docs_df.collect()
    }
    assert actual == {
        n: (text, len(text), "mine", "mine", "mine") for n, text in expected.items()
    }
    assert {
        row.doc_id for row in pipeline.pack(spark, docs_df, dirty_data).collect()
    } == set(expected)


def test_keeps_one_intact_document_per_duplicate_group_on_same_host(
    spark, table, dirty_data, clean_texts
):
    sentence_lists = (re.split(r"(?<=\.) ", text)[:24] for text in clean_texts[:20])
    articles = [
        "\n".join(map(" ".join, batched(sentences, 4))) for sentences in sentence_lists
    ]
    texts = dict(enumerate(articles))
    for original_id, (group_size, is_exact) in enumerate(
        product([3, 8, 1_500], [True, False])
    ):
        ids = range(
            10_000 * (original_id + 1) + 1, 10_000 * (original_id + 1) + group_size
        )
        texts |= {
            n: (
                articles[original_id]
                if is_exact
                else make_near_duplicate(articles[original_id], n)
            )
            for n in ids
        }
    docs_df = table(
        SCHEMA,
        *(
            (n, f"{text}\nSubscribe to the letter.", "en", "site", None)
            for n, text in texts.items()
        ),
    )
    for _, stage in pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, dirty_data))
    assert dict(docs_df.select("doc_id", "text").collect()) == dict(enumerate(articles))


def test_drops_boilerplate_only_documents(spark, table, small_data):
    texts = [
        "Home\n \nContact",
        *(f"Home\n{generate_text(n, 80)}\nContact" for n in range(3)),
    ]
    docs_df = table(
        SCHEMA, *((n, text, "en", "site", None) for n, text in enumerate(texts))
    )
    assert sorted(
        row.doc_id
        for row in pipeline.remove_boilerplate(spark, docs_df, small_data).collect()
    ) == [1, 2, 3]


@pytest.mark.parametrize(
    ("stage", "survivors"),
    list(zip(dict(pipeline.STAGES).values(), [1, None, 1, 4, 4], strict=True)),
)
def test_each_stage_handles_nulls_long_texts_and_empty_input(
    spark, table, small_data, stage, survivors
):
    edge_case_rows = [
        (None, None, None, None, None),
        (1, None, "en", "s", 3),
        (2, "", None, "s", 0),
    ]
    result_df = stage(
        spark,
        table(
            SCHEMA, *edge_case_rows, (None, generate_text(1, 40_000), "en", None, None)
        ),
        small_data,
    )
    if survivors is None:
        assert all(row.text for row in result_df.collect())
    else:
        assert (
            result_df.filter("start = 0") if stage is pipeline.pack else result_df
        ).count() == survivors
    assert stage(spark, table(SCHEMA), small_data).isEmpty()


def test_run_packs_most_sample_documents(spark, small_data):
    packed_df = (
        pipeline.run(spark, small_data)
        .groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length").alias("length"))
    )
    assert packed_df.filter("length != doc_tokens").isEmpty()
    assert (
        0.6
        < packed_df.count() / read_corpus_table(spark, small_data, "documents").count()
        < 0.95
    )
