"""Convert Arrow text columns to flat NumPy arrays. Row `i` of a column spans `offsets[i]:offsets[i + 1]`."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 1 << 21

# This byte never occurs in UTF-8, so it is a safe sentinel for the start and end of a text.
BOUNDARY = 0xFF


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `SLICE_BYTES` each to bound task memory. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into smaller batches by applying `iter_text_slices` to its `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive items with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent row index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words, in order, with their row offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        words.dictionary_encode().filter(is_word),
        sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of each ASCII-lowercased word, and the row offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    distinct_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return hashes[words.indices.to_numpy()], offsets


def word_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and row offsets, appending the empty string's hash to each text as an end-of-text token."""
    hashes, offsets = word_hashes(texts)
    tokens = np.insert(hashes, offsets[1:], xxh3_64_intdigest(b""))
    return tokens.view(np.int64), offsets + np.arange(len(offsets))


def byte_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return byte n-grams packed as big-endian integers, and the row offsets.

    Each n-gram is one byte, or a text's trailing `BOUNDARY`, preceded by `order` bytes of context.
    """
    data, offsets = raw_bytes(texts)
    padded = np.insert(
        data, np.concatenate([np.zeros(7, np.int64), offsets[1:]]), BOUNDARY
    )
    offsets = offsets + np.arange(len(offsets))
    mask = 256 ** (order + 1) - 1
    ngrams = np.ndarray(offsets[-1], ">i8", padded, strides=(1,)) & mask
    for position in range(order):
        indices = offsets[:-1] + position
        ngrams[indices[indices < offsets[1:]]] |= mask ^ (256 ** (position + 1) - 1)
    return ngrams, offsets
