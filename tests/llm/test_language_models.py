"""Test prediction by partial matching (PPM) against a per-symbol reference, and unigram scores against word counts."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.llm import jobs, queries, tallies
from riskloom.llm.language_models import PartialMatchModel
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_text,
    split_words,
)
from tests.support import collect_column, read_pandas, rows

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS[:7],
    "abracadabra",
    "abracadabra",
    *(generate_text(seed, 40) for seed in range(6)),
]


def steps(text, order):
    padded = b"\xff" * order + (text or "").encode() + b"\xff"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def build_reference_scorer(texts, order):
    counts_by_context = defaultdict(Counter)
    for (context, symbol), count in Counter(
        ngram for text in texts for ngram in steps(text, order)
    ).items():
        for backoff in range(order + 1):
            counts_by_context[context[backoff:]][symbol] += count

    def compute_probability(context, symbol):
        escape_probability, excluded = 1.0, set()
        for counts in filter(
            None,
            (counts_by_context.get(context[backoff:]) for backoff in range(order + 1)),
        ):
            total = sum(
                count for other, count in counts.items() if other not in excluded
            ) + len(counts)
            if symbol in counts:
                return escape_probability * counts[symbol] / total
            escape_probability *= len(counts) / total
            excluded |= counts.keys()
        return escape_probability / (256 - len(excluded))

    return lambda text: sum(
        n * math.log10(compute_probability(*ngram))
        for ngram, n in Counter(steps(text, order)).items()
    )


@pytest.mark.parametrize("order", [0, 2, 6])
def test_scores_match_reference_ppm_with_exclusion(corpus, monkeypatch, order):
    monkeypatch.setattr(tallies, "BLOCK_BYTES", 100_000)
    texts = [
        *TRAINING_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text("unseen", 50),
        "cadabrax " * 300_000,
    ]
    scores = (
        PartialMatchModel.fit(corpus(*TRAINING_TEXTS), order)
        .score(corpus(*texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        list(map(build_reference_scorer(TRAINING_TEXTS, order), texts))
    )
    assert 2 ** -scores[0].code_bits == pytest.approx(10 ** scores[0].score)


@pytest.fixture(scope="module")
def model(corpus):
    return PartialMatchModel.fit(corpus(*TRAINING_TEXTS), 2)


def test_probabilities_sum_to_one_for_each_context(table, model):
    contexts = [
        int.from_bytes(context) for context in (b"ab", b"?b", b"\x01\x02", b"\xff\xff")
    ]
    ngrams_df = table(
        "key long",
        *((context << 8 | symbol,) for context in contexts for symbol in range(256)),
    )
    totals_df = (
        model._log_probabilities(ngrams_df, 2)
        .groupBy(F.shiftright("key", 8))
        .agg(F.sum(F.pow(10, "score")))
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx([1] * 4)


def test_scores_rows_with_null_ids_duplicate_ids_and_column_collisions(table, model):
    documents_df = table(
        DOCUMENT_SCHEMA, (None, None, "abra"), (1, "s", "abra"), (1, "s", "abra")
    )
    scores = rows(
        model.score(
            documents_df.withColumns(dict.fromkeys(["score", "block", "id"], F.lit(1)))
        ),
        "doc_id",
    )
    assert [row[0] for row in scores] == [None, 1, 1] and len(
        {row[1:] for row in scores}
    ) == 1


def test_untrained_model_uses_eight_bits_per_byte(corpus):
    untrained_model = PartialMatchModel.fit(corpus(), 1)
    assert collect_column(
        untrained_model.score(corpus("é", None)), "code_bits", "doc_id"
    ) == pytest.approx([24, 8])
    assert untrained_model.score(corpus()).isEmpty()
    with pytest.raises(ValueError, match="order"):
        PartialMatchModel.fit(corpus(), 7)


@pytest.mark.parametrize(
    "training", [TRAINING_TEXTS, []], ids=["some texts", "no texts"]
)
def test_saved_model_scores_new_documents(spark, corpus, tmp_path, training):
    train_path, eval_path, model_path = (
        f"{tmp_path}/{name}" for name in ("earlier.parquet", "later.parquet", "model")
    )
    corpus(*training).write.parquet(train_path)
    corpus(*EDGE_CASE_TEXTS).write.parquet(eval_path)
    jobs.train_language_model(spark, train_path, model_path, order=1)
    scores_df = jobs.score_language(
        spark, eval_path, model_path, f"{tmp_path}/scores.parquet"
    )
    assert collect_column(scores_df, "score", "doc_id") == pytest.approx(
        list(map(build_reference_scorer(training, 1), EDGE_CASE_TEXTS))
    )


def test_query_trains_on_ninety_percent_split_and_scores_all_documents(
    spark, small_data
):
    texts = dict(read_pandas(small_data, "documents")[["doc_id", "text"]].values)
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts}
    tokens = {
        doc_id: [*split_words(ascii_lower(text)), None]
        for doc_id, text in texts.items()
    }
    counts = Counter(
        token for doc_id in texts if not held_out[doc_id] for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    ppm_scorer = build_reference_scorer(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], 4
    )

    result = queries.language_model_scores(spark, small_data).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for doc_id, *actual in result:
        doc_tokens = tokens[doc_id]
        unigram_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens
        )
        assert actual[:4] == [
            held_out[doc_id],
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        ]
        assert actual[4:] == pytest.approx([unigram_score, ppm_scorer(texts[doc_id])])
