"""Test the trie-based BPE encoder and text chunking against the tokenizers library."""

import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.bpe import BytePairTokenizer
from riskloom.llm.kernels import chunks
from riskloom.llm.kernels.chunks import ChunkEncoder, build_library_encoder
from riskloom.llm.kernels.word_trie import Codec, MergeRules
from riskloom.llm.queries import PACKING_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from riskloom.llm.tokenizer_files import read_tokenizer_definition, tokenizer_path
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, digest, generate_text
from tests.support import read_pandas, rows

TOKENIZER_FILES = [WORD_TOKENIZER, PACKING_TOKENIZER]
FRAGMENTS = [*" \n\t.,'aeshA1é́ \u0085    　", "'ll", "ing", "<|endoftext|>"]
TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
    ).map("".join)
)


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoders(name):
    definition = read_tokenizer_definition(tokenizer_path(name))
    return ChunkEncoder(Codec(definition).encode), build_library_encoder(definition)


def expected(name, text):
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return ids, library(name).decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(texts=TEXTS_STRATEGY)
def test_chunked_encoding_matches_library_encoding_of_full_text(name, texts):
    for encode in encoders(name):
        assert encode(pa.array(texts, pa.string())).to_pylist() == [
            expected(name, text)[0] for text in texts
        ]


def test_cache_evicts_newest_chunks_when_over_byte_limit(monkeypatch):
    monkeypatch.setattr(chunks, "MAX_REMEMBERED_BYTES", 10_000)
    cache_misses, oversized_chunk = [], "x" * 20_000

    def encode_as_lengths(uncached_chunks):
        cache_misses.extend(uncached_chunks)
        return ([len(chunk)] for chunk in uncached_chunks)

    encode = ChunkEncoder(encode_as_lengths)
    for _ in range(3):
        assert encode(pa.array(["the end", oversized_chunk])).to_pylist() == [
            [3, 4],
            [20_000],
        ]
    assert cache_misses == [
        "the",
        " end",
        oversized_chunk,
        oversized_chunk,
        oversized_chunk,
    ]


def test_shared_prefix_is_encoded_once(monkeypatch):
    merges = MergeRules(
        {"vocab": {"a": 0, "b": 1, "aa": 2, "ab": 3}, "merges": ["a a", "a b"]}
    )
    symbols = []
    extend = merges._extend
    monkeypatch.setattr(
        merges,
        "_extend",
        lambda states, symbol: (symbols.append(symbol), extend(states, symbol)),
    )
    assert merges.encode(["aaab", "aaaa", "aaaab"]) == {
        "aaab": (2, 3),
        "aaaa": (2, 2),
        "aaaab": (2, 2, 1),
    }
    assert len(symbols) == 7


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_round_trip_matches_library_for_edge_case_and_long_texts(corpus, name):
    texts = [*EDGE_CASE_TEXTS, f"{generate_text(1, 500)}\n" * 700]
    tokenizer = BytePairTokenizer.from_file(tokenizer_path(name))
    expected_rows = [expected(name, text) for text in texts]
    for result_df in (
        tokenizer.round_trip(corpus(*texts)),
        tokenizer.decode(tokenizer.encode(corpus(*texts))),
    ):
        assert [row[-2:] for row in sorted(rows(result_df))] == expected_rows


def test_handles_nulls_duplicates_unknown_token_ids_column_collisions_and_empty_input(
    table, corpus
):
    tokenizer = BytePairTokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    documents_df = table(DOCUMENT_SCHEMA, *[(None, None, "Hi")] * 2).withColumn(
        "IDS", F.lit("old")
    )
    ids, decoded = expected(WORD_TOKENIZER, "Hi")
    assert (
        rows(tokenizer.round_trip(documents_df))
        == [(None, None, "Hi", ids, decoded)] * 2
    )
    token_ids_df = table(
        "n int, ids array<int>", (0, None), (1, []), (2, [-1, *ids, None, 10**6])
    )
    assert [row[2] for row in sorted(rows(tokenizer.decode(token_ids_df)))] == [
        "",
        "",
        decoded,
    ]
    assert tokenizer.round_trip(corpus()).isEmpty()


@pytest.mark.parametrize(
    ("part", "change", "message"),
    [
        ("model", {"ignore_merges": True}, "ignore_merges"),
        ("pre_tokenizer", {"add_prefix_space": True}, "neighbors"),
    ],
)
def test_rejects_unsupported_tokenizer_options(tmp_path, part, change, message):
    definition = json.loads(Path(tokenizer_path(PACKING_TOKENIZER)).read_text())
    (tmp_path / "changed.json").write_text(
        json.dumps(definition | {part: definition[part] | change})
    )
    with pytest.raises(ValueError, match=message):
        BytePairTokenizer.from_file(f"{tmp_path}/changed.json")


def test_query_returns_digests_of_token_ids_and_decoded_text(spark, small_data):
    expected_rows = []
    for doc_id, text in sorted(
        read_pandas(small_data, "documents")[["doc_id", "text"]].values.tolist()
    ):
        ids, decoded = expected(WORD_TOKENIZER, text)
        expected_rows.append(
            (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(decoded))
        )
    assert sorted(rows(bpe_round_trip(spark, small_data))) == expected_rows
