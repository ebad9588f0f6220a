"""Cached, chunk-level tokenization. Words repeat across a corpus, so a task encodes each distinct one only once."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from riskloom.llm.kernels.texts import raw_bytes

MAX_REMEMBERED_BYTES = 128 << 20
CACHE_RETAIN_FRACTION = 0.75
# Python's memory overhead per cache entry, excluding the chunk's characters and token ids.
CACHE_ENTRY_BYTES = 130

LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe token boundaries: where whitespace starts, and between a letter and a period or comma."""
    data, offsets = raw_bytes(texts)
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    follows_word = (data[spaces - 1] > ord(" ")) & ~np.isin(
        data.take(spaces - 2, mode="clip"), WIDE_SPACE_BYTES
    )
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_lower = data[punctuation - 1] | 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    for positions in (
        offsets,
        spaces[follows_word],
        punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))],
    ):
        is_boundary[positions] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, offsets)


class ChunkEncoder:
    """Encodes texts as lists of token ids, calling `encode` only for uncached chunks.

    The cache is bounded in bytes, since a text without whitespace is a single chunk. Frequent chunks tend to
    appear early, so the newest entries are evicted first when the cache is full.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]]):
        self._encode = encode
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def _learn(self, chunks: list[str]) -> None:
        encodings = [
            array("i", token_ids).tobytes() for token_ids in self._encode(chunks)
        ]
        self._known.update(zip(chunks, encodings, strict=True))
        self._known_bytes += (
            CACHE_ENTRY_BYTES * len(chunks)
            + sum(map(len, chunks))
            + sum(map(len, encodings))
        )

    def _forget_latest(self) -> None:
        while self._known_bytes > CACHE_RETAIN_FRACTION * MAX_REMEMBERED_BYTES:
            chunk, encoding = self._known.popitem()
            self._known_bytes -= CACHE_ENTRY_BYTES + len(chunk) + len(encoding)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._known_bytes > MAX_REMEMBERED_BYTES:
            self._forget_latest()
        chunks, text_offsets = split_chunks(texts)
        chunks = chunks.dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        self._learn([chunk for chunk in distinct_chunks if chunk not in self._known])
        encodings = pa.array(
            [self._known[chunk] for chunk in distinct_chunks], pa.large_binary()
        )
        data, byte_offsets = raw_bytes(encodings.take(chunks.indices))
        token_ids = data.view(np.int32)
        return pa.ListArray.from_arrays(
            byte_offsets[text_offsets] // token_ids.itemsize, token_ids
        )


def build_latin_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a `str.translate` table that maps a `LATIN_WORD_PATTERN` match to its single pre-tokenized piece.

    Translating skips the offset tracking that dominates the library's runtime. The table is empty if
    the tokenizer does not process such words character by character.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    letters = "".join(filter(LATIN_WORD_PATTERN.fullmatch, map(chr, range(256))))
    table = {
        ord(character): "".join(pre_tokenize(character)) for character in f" {letters}"
    }
    matches_tokenizer = all(
        pre_tokenize(word) == [word.translate(table)]
        for word in (letters, f" {letters[::-1]}")
    )
    has_added_words = any(
        LATIN_WORD_PATTERN.fullmatch(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return table if matches_tokenizer and not has_added_words else {}


def build_library_encoder(definition: str) -> ChunkEncoder:
    """Build a `ChunkEncoder` that encodes uncached chunks with the `tokenizers` library."""
    tokenizer = Tokenizer.from_str(definition)
    tokenize = tokenizer.model.tokenize
    translation_table = build_latin_translation_table(tokenizer)

    def encode(chunk: str) -> list[int]:
        if translation_table and LATIN_WORD_PATTERN.fullmatch(chunk):
            return [token.id for token in tokenize(chunk.translate(translation_table))]
        return tokenizer.encode(chunk, add_special_tokens=False).ids

    return ChunkEncoder(partial(map, encode))
