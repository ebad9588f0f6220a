"""Tests for the line-level CRF: inference against brute-force enumeration, and predictions on held-out documents."""

import string
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import quality_classifier, queries
from riskloom.llm.kernels.chains import forward_backward, add_neighbor_features
from riskloom.llm.kernels.line_features import BYTE_CLASSES
from riskloom.llm.quality_classifier import LineCrf, fit_line_crf
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    split_words,
)
from tests.support import to_pandas, collect_column, pairwise_auc, read_pandas

LABEL_SCHEMA = "doc_id long, quality int"


def good(seed, lines=4):
    return "\n".join(
        generate_text(f"{seed}/{n}", 8 + 5 * n).capitalize() + "." for n in range(lines)
    )


def bad(seed, lines=4):
    """Generate deliberately corrupted text."""
    return good(seed, lines).upper().replace(" ", "### ")


@pytest.fixture(scope="module")
def labelled(corpus, table):
    documents_df = corpus(*((good if n % 3 else bad)(n) for n in range(60)))
    return documents_df, table(LABEL_SCHEMA, *((n, int(n % 3 > 0)) for n in range(60)))


@pytest.fixture(scope="module")
def model(labelled):
    return fit_line_crf(*labelled)


def reference_line_features(line, lines):
    encoded, words = line.encode(), split_words(line)
    byte_ratios = [
        sum(byte in byte_class for byte in encoded) / len(encoded)
        for byte_class in BYTE_CLASSES.values()
    ]
    short_ratio = sum(len(word.encode()) <= 3 for word in words) / len(words)
    repeat_ratio = 1 - len(set(words)) / len(words)
    log_lengths = np.log([len(encoded), len(encoded) / len(words)])
    return [
        *np.sqrt(byte_ratios),
        *log_lengths,
        short_ratio,
        repeat_ratio**2,
        line[-1] in '.?"',
        lines.count(line) > 1,
    ]


def test_scores_match_reference_features_and_brute_force_inference(corpus, model):
    texts = [*EDGE_CASE_TEXTS[3:], f"{good(1, 3)}\n\n{bad(2, 2)}\nso so so\n so so so"]
    expected = []
    for text in texts:
        lines = [
            line.strip(string.whitespace)
            for line in text.split("\n")
            if split_words(line)
        ]
        features = np.array([reference_line_features(line, lines) for line in lines])
        emissions = (
            add_neighbor_features(features, np.array([0, len(lines)])) @ model.weights
        )
        label_sequences = np.array(list(product([0, 1], repeat=len(lines))))
        weights = np.exp(
            label_sequences @ emissions
            + model.coupling * (np.diff(label_sequences) == 0).sum(axis=1)
        )
        expected.append(
            np.average(
                weights @ label_sequences / weights.sum(), weights=list(map(len, lines))
            )
        )
    assert collect_column(
        model.score(corpus(*texts)), "score", "doc_id"
    ) == pytest.approx(expected)


@pytest.mark.parametrize("coupling", [-0.7, 2.0])
def test_forward_backward_matches_brute_force_inference(coupling):
    offsets = np.array([0, 0, 1, 6, 6, 8])
    emissions = np.random.default_rng(1).normal(0, 2, 8)
    marginals = []
    agreements = 0.0
    log_partition = 0.0
    for start, end in pairwise(np.unique(offsets)):
        label_sequences = np.array(list(product([0, 1], repeat=end - start)))
        agreement_counts = (np.diff(label_sequences) == 0).sum(axis=1)
        weights = np.exp(
            label_sequences @ emissions[start:end] + coupling * agreement_counts
        )
        marginals += list(weights @ label_sequences / weights.sum())
        agreements += weights @ agreement_counts / weights.sum()
        log_partition += np.log(weights.sum())
    actual = forward_backward(emissions, coupling, offsets)
    assert [*actual.marginals, *actual[1:]] == pytest.approx(
        [*marginals, agreements, log_partition]
    )


def test_neighbor_features_do_not_cross_document_boundaries():
    design_matrix = add_neighbor_features(
        np.array([[1.0], [2.0], [3.0], [4.0]]), np.array([0, 3, 3, 4])
    )
    assert design_matrix.tolist() == [
        [1, 1, 1, 2],
        [1, 2, 1, 3],
        [1, 3, 2, 3],
        [1, 4, 4, 4],
    ]


def test_mixed_document_is_scored_per_line_and_weighted_by_length(corpus, model):
    text = f"{good('a', 3)}\n\n{bad('b', 2)}"
    row = model.score(corpus(text)).first()
    assert row.line_numbers == [0, 1, 2, 4, 5]
    assert min(row.line_scores[:3]) > 0.7 and max(row.line_scores[3:]) < 0.3
    lengths = [len(line) for line in text.split("\n") if line]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_line_score_depends_on_neighboring_lines(corpus, model):
    texts = [
        f"{make_text('a', 2)}\nSee ALSO\n{make_text('b', 2)}"
        for make_text in (good, bad)
    ]
    score_in_good, score_in_bad = (
        scores[2]
        for scores in collect_column(
            model.score(corpus(*texts)), "line_scores", "doc_id"
        )
    )
    assert model.coupling > 0 and score_in_good / (
        1 - score_in_good
    ) > 10 * score_in_bad / (1 - score_in_bad)


def test_edge_case_and_very_long_texts_are_scored_independently(corpus, model):
    texts = [*EDGE_CASE_TEXTS, "\n".join([good("long")] * 10_000), good("last")]
    scores = collect_column(model.score(corpus(*texts)), "score", "doc_id")
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert collect_column(model.score(corpus(None)), "score", "doc_id") == [0]
    assert model.score(corpus(texts[-1])).first().score == pytest.approx(scores[-1])


def test_fit_ignores_row_order_duplicates_and_invalid_labels_and_model_round_trips(
    spark, table, labelled, model, tmp_path
):
    documents_df, labels_df = labelled
    noisy_df = documents_df.union(documents_df).union(
        table(DOCUMENT_SCHEMA, (None, None, "x"), (70, None, "y"), (71, "s", "z"))
    )
    invalid_labels_df = table(
        LABEL_SCHEMA, (None, 0), (70, None), (71, 2), (99, 0), (0, 1)
    )
    assert (
        fit_line_crf(
            noisy_df.repartition(5).withColumn("label", F.lit(1)),
            invalid_labels_df.union(labels_df),
        )
        == model
    )
    model.save(spark, f"{tmp_path}/crf.json")
    assert LineCrf.load(spark, f"{tmp_path}/crf.json") == model


@pytest.mark.parametrize(
    ("max_documents", "max_lines", "expected"), [(7, 1_000, 7), (1_000, 22, 5)]
)
def test_training_sample_respects_document_and_line_limits(
    labelled, max_documents, max_lines, expected
):
    texts_df = labelled[0].withColumnRenamed("doc_id", "id")
    labels_df = labelled[1].toDF("id", "label")
    assert (
        len(
            quality_classifier._collect_training_sample(
                texts_df, labels_df, max_documents, max_lines
            )
        )
        == expected
    )


def test_handles_empty_input_single_class_and_column_collisions(corpus, table, model):
    assert (
        fit_line_crf(corpus(), table(LABEL_SCHEMA)).score(corpus("a")).first().score
        == 0.5
    )
    assert (
        fit_line_crf(corpus(good(1), None), table(LABEL_SCHEMA, (0, 1), (1, 1)))
        .score(corpus(good(1)))
        .first()
        .score
        > 0.5
    )
    assert model.score(corpus()).isEmpty()
    scored_df = model.score(table("Score string, text string", ("old", good(1))))
    assert (
        scored_df.columns == ["score", "text", "line_numbers", "line_scores"]
        and scored_df.first().score > 0.9
    )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_query_predicts_held_out_labels(spark, dirty_data):
    scores = to_pandas(queries.quality_scores(spark, dirty_data))
    assert (
        len(scores) == len(read_pandas(dirty_data, "documents"))
        and scores.score.between(0, 1).all()
    )
    assert scores.predicted.tolist() == (scores.score >= 0.7).tolist()
    held_out = scores[scores.held_out].merge(
        read_pandas(dirty_data, "labels").dropna(subset="quality")
    )
    assert (held_out.predicted == held_out.quality).mean() > 0.9
    assert pairwise_auc(held_out.quality, held_out.score) > 0.85
