"""Test distributed best-fit packing against sequential best-fit decreasing, and chunking against `tokenizers`."""

from bisect import bisect_left, insort
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskloom.llm import best_fit
from riskloom.llm.best_fit import chunk_documents, place_pieces
from riskloom.llm.queries import WORD_TOKENIZER, best_fit_pieces
from riskloom.llm.tokenizer_files import tokenizer_path
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import to_pandas, losing_shuffles, read_pandas, rows

RNG = np.random.default_rng(3)
LENGTH_DISTRIBUTIONS = {
    "like documents": RNG.lognormal(3.5, 1, 3_000).astype(int) % 256 + 1,
    "even": RNG.integers(1, 257, 2_000),
    "two to five in a sequence": RNG.integers(45, 95, 2_000),
    "a third are equal": np.append(np.full(1_000, 130), RNG.integers(1, 120, 2_000)),
    "mostly single tokens": np.append(np.ones(3_000, int), [255, 256, 129]),
}


def sequential_best_fit(lengths, window):
    gaps = []
    for length in sorted(lengths, reverse=True):
        best_index = bisect_left(gaps, length)
        insort(
            gaps, (gaps.pop(best_index) if best_index < len(gaps) else window) - length
        )
    return len(gaps)


def assert_contiguous(placements, window):
    for _, sequence in placements.sort_values("offset").groupby("sequence_id"):
        *offsets, total = accumulate(sequence.length, initial=0)
        assert sequence.offset.tolist() == offsets and total <= window


def expected_pieces(documents, window):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    pieces = []
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = np.split(ids, range(window, len(ids), window))
        pieces += [
            (doc_id, index, index * window, len(chunk), chunk.tobytes())
            for index, chunk in enumerate(chunks)
        ]
    return sorted(pieces)


@pytest.mark.parametrize("name", LENGTH_DISTRIBUTIONS)
def test_sequence_count_is_within_one_percent_of_sequential_best_fit(
    table, monkeypatch, name
):
    monkeypatch.setattr(best_fit, "MIN_RANGE_ROWS", 100)
    lengths = LENGTH_DISTRIBUTIONS[name].tolist()
    placements = to_pandas(
        place_pieces(table("number int, length int", *enumerate(lengths)), 256)
    ).sort_values("number")
    assert placements.length.tolist() == lengths
    assert_contiguous(placements, 256)
    assert placements.sequence_id.nunique() <= 1.01 * sequential_best_fit(lengths, 256)


def test_matches_each_piece_to_smallest_fitting_gap_across_ranges(table, monkeypatch):
    monkeypatch.setattr(best_fit, "MIN_RANGE_ROWS", 1)
    pieces, gaps = (
        np.random.default_rng(seed).integers(20, 40, 300).tolist() for seed in (1, 2)
    )
    records = [(n, None, size) for n, size in enumerate(pieces)] + [
        (None, n, size) for n, size in enumerate(gaps)
    ]
    entries_df = table("key long, sequence_id long, size long", *records)
    ranged_df = best_fit._assign_ranges(
        entries_df, best_fit._SizeHistogram.of(entries_df, 64).layout(new_sequences=0)
    )
    matches = (
        best_fit._match_pieces_to_gaps(ranged_df).where(best_fit.IS_PLACED).collect()
    )

    free_gaps, expected = sorted(gaps), []
    for size in sorted(pieces, reverse=True):
        if (best_index := bisect_left(free_gaps, size)) < len(free_gaps):
            expected.append((size, free_gaps.pop(best_index)))
    assert sorted((row.size, gaps[row.sequence_id]) for row in matches) == sorted(
        expected
    )
    assert (
        len({row.sequence_id for row in matches}) == len(matches)
        and ranged_df.select("range").distinct().count() == 4
    )


def test_slots_in_large_gaps_are_limited_by_piece_count():
    histogram = best_fit._SizeHistogram(
        np.bincount([1] * 10, minlength=4_097),
        np.bincount([2_000] * 500, minlength=4_097),
    )
    assert histogram.sequences_needed() == 0 and histogram.layout(0) == [
        (2_000, True, 1, 0, 500),
        (1, False, 1, 500, 10),
    ]


def test_splits_only_documents_longer_than_window(corpus):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(1, 30_000)]
    pieces_df = chunk_documents(
        corpus(*texts), tokenizer_path(WORD_TOKENIZER), window=64
    )
    assert rows(pieces_df, "doc_id", "piece") == expected_pieces(enumerate(texts), 64)


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(table):
    pieces_df = table(
        "doc_id long, length int, key string, size int, OFFSET int",
        *[(None, 3, "mine", 9, 9)] * 3,
    )
    placed_df = place_pieces(pieces_df, window=6)
    assert placed_df.columns == [
        "doc_id",
        "length",
        "key",
        "size",
        "sequence_id",
        "offset",
    ]
    assert rows(placed_df.drop("sequence_id"), "offset") == [
        (None, 3, "mine", 9, offset) for offset in (0, 0, 3)
    ]
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    assert (
        chunk_documents(
            table(DOCUMENT_SCHEMA, *[(None, None, None)] * 2), tokenizer_file
        ).count()
        == 2
    )
    assert place_pieces(
        chunk_documents(table(DOCUMENT_SCHEMA), tokenizer_file)
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 7])
def test_rejects_invalid_piece_length(table, length):
    with pytest.raises(ValueError, match="between 1 and 6"):
        place_pieces(table("length int", (2,), (length,)), window=6)


def test_packs_sample_documents_into_nearly_full_sequences(spark, dirty_data):
    placements = to_pandas(best_fit_pieces(spark, dirty_data))
    documents = read_pandas(dirty_data, "documents").fillna({"text": ""})
    expected = expected_pieces(
        zip(documents.doc_id, documents.text, strict=True), 4_096
    )
    actual = placements[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(
        index=False, name=None
    )
    assert sorted(actual) == sorted((*piece, crc32(ids)) for *piece, ids in expected)
    assert_contiguous(placements, 4_096)
    assert placements.sequence_id.nunique() <= placements.length.sum() // 4_096 + 2


def test_shuffle_output_loss_does_not_drop_pieces_or_overflow_sequences(
    spark, table, monkeypatch
):
    monkeypatch.setattr(best_fit, "MIN_RANGE_ROWS", 100)
    lengths = LENGTH_DISTRIBUTIONS["a third are equal"].tolist()
    with losing_shuffles(spark, every=5) as shuffle_losses:
        placements = to_pandas(
            place_pieces(table("number int, length int", *enumerate(lengths)), 256)
        )
    assert (
        len(shuffle_losses) >= 5
        and placements.sort_values("number").length.tolist() == lengths
    )
    assert_contiguous(placements, 256)
