"""Tests that sequence packing is lossless and follows the sum-of-squares bin packing heuristic."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.kernels.levels import LevelPacker, Piece
from riskloom.llm.packing import assemble_sequences, pack_documents
from riskloom.llm.queries import PACKING_TOKENIZER, packed_pieces
from riskloom.llm.tokenizer_files import tokenizer_path
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
)
from tests.support import read_pandas, rows


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def get_contiguous_group_lengths(pieces, group_col, offset_col):
    """Return the total length per group, asserting that its pieces are non-empty and contiguous from offset 0."""
    totals = Counter()
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == totals[piece[group_col]] and piece.length > 0
        totals[piece[group_col]] += piece.length
    return totals


def test_every_placement_minimizes_the_sum_of_squared_level_counts():
    rng, packer, levels = random.Random(5), LevelPacker(12), []

    def simulate_placement(level, size):
        level_counts = Counter(levels) - Counter([level]) + Counter([level + size])
        return sorted(
            fill_level for fill_level in level_counts.elements() if fill_level < 12
        )

    for size in rng.choices(range(1, 13), k=500):
        candidates = [
            level for level in sorted({0, *levels}, reverse=True) if level + size <= 12
        ]
        best_level = min(
            candidates,
            key=lambda level: sum(
                count**2 for count in Counter(simulate_placement(level, size)).values()
            ),
        )
        levels = simulate_placement(best_level, size)
        assert len(list(packer.add(Piece(0, size, 0, np.zeros(size))))) == (
            best_level + size == 12
        )
        assert packer.open_windows == len(levels)
    assert (
        sorted(
            sum(len(piece.ids) for piece in window)
            for window in packer.close(top_up=False)
        )
        == levels
    )


@pytest.mark.parametrize(
    ("top_up", "open_tokens"), [(True, 1 << 24), (False, 1 << 24), (True, 256)]
)
def test_pieces_reconstruct_documents_and_fill_windows(
    corpus, vocabulary, encode, top_up, open_tokens
):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        generate_text("long", 30_000),
        *(generate_text(n, n % 23) for n in range(300)),
    ]
    pieces = pack_documents(
        corpus(*texts),
        vocabulary,
        window=64,
        top_up=top_up,
        max_open_tokens=open_tokens,
    ).collect()
    reconstructed = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        reconstructed[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert reconstructed == dict(enumerate(map(encode, texts)))
    assert get_contiguous_group_lengths(pieces, "doc_id", "start") == {
        piece.doc_id: piece.doc_tokens for piece in pieces
    }
    sequence_lengths = get_contiguous_group_lengths(
        pieces, "sequence_id", "offset"
    ).values()
    assert max(sequence_lengths) == 64
    if not top_up:
        assert all(piece.start % 64 == 0 for piece in pieces)
    elif open_tokens > 256:
        assert sum(length < 64 for length in sequence_lengths) <= 3


def test_packing_is_independent_of_row_order_and_avoids_shuffle(table, vocabulary):
    documents = [(n % 20, "s", generate_text(n, n % 9)) for n in range(50)] + [
        (None, None, None)
    ] * 2
    input_dfs = (
        table(DOCUMENT_SCHEMA, *input_rows).coalesce(1)
        for input_rows in (documents, documents[::-1])
    )
    forward_df, reversed_df = (
        pack_documents(df.withColumn("partition", F.lit("x")), vocabulary, window=32)
        for df in input_dfs
    )
    assert (
        rows(forward_df) == rows(reversed_df)
        and forward_df.where("start = 0").count() == 52
    )
    assert "Exchange" not in get_physical_plan(forward_df)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    corpus, vocabulary, encode
):
    for text, expected_length in ((" a" * 4, 16), (" a" * 7, 8)):
        (row,) = assemble_sequences(
            pack_documents(corpus(text), vocabulary, 16), 16, pad_id=300
        ).collect()
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == (encode(text) + [300] * 16)[:expected_length]
        )
        assert (row.n_tokens, row.doc_ids, row.offsets) == (len(encode(text)), [0], [0])


def test_handles_empty_input_and_rejects_invalid_window(corpus, vocabulary):
    assert pack_documents(corpus(), vocabulary).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        pack_documents(corpus(), vocabulary, window=0)


def test_query_checksums_every_piece_and_keeps_padding_under_one_percent(
    spark, small_data, encode
):
    ids_by_doc = {
        doc_id: encode(text)
        for doc_id, text in read_pandas(small_data, "documents")[
            ["doc_id", "text"]
        ].values
    }
    pieces = packed_pieces(spark, small_data).collect()
    assert get_contiguous_group_lengths(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    sequence_lengths = get_contiguous_group_lengths(pieces, "sequence_id", "offset")
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.99 * 1024 * len(sequence_lengths)
