"""Language-independent feature extraction for lines of text."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.kernels.texts import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    raw_bytes,
    split_words,
)

BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": b".,;:'\"()-",
    "emphasis": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
FEATURES = (
    *BYTE_CLASSES,
    "length",
    "word_length",
    "short_words",
    "repeated_words",
    "ends_sentence",
    "repeated_line",
)
SHORT_WORD_BYTES = 3
SENTENCE_ENDS = b'.?"'


class LineFeatures(NamedTuple):
    """Features of non-blank lines. `numbers` holds 0-based line numbers within each text, counting blank lines."""

    offsets: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


def _count_byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    num_classes = len(BYTE_CLASSES) + 1
    class_by_byte = np.zeros(256, np.uint8)
    for class_id, byte_values in enumerate(BYTE_CLASSES.values(), 1):
        class_by_byte[list(byte_values)] = class_id
    flat_indices = (
        offsets_to_parent_indices(offsets) * num_classes + class_by_byte[data]
    )
    return np.bincount(
        flat_indices, minlength=(len(offsets) - 1) * num_classes
    ).reshape(-1, num_classes)[:, 1:]


def _compute_word_features(
    lines: pa.Array, byte_lengths: np.ndarray
) -> list[np.ndarray]:
    words, offsets = split_words(lines)
    word_counts = np.diff(offsets)
    line_indices = offsets_to_parent_indices(offsets)
    word_ids = words.indices.to_numpy()
    is_short = (pc.binary_length(words.dictionary).to_numpy() <= SHORT_WORD_BYTES)[
        word_ids
    ]
    is_repeat = np.diff(np.sort(line_indices << 32 | word_ids), prepend=-1) == 0
    num_short, num_repeated = (
        np.bincount(line_indices[mask], minlength=len(lines))
        for mask in (is_short, is_repeat)
    )
    return [
        np.log(byte_lengths / word_counts),
        num_short / word_counts,
        np.square(num_repeated / word_counts),
    ]


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute the `FEATURES` and the length in code points of every non-blank line."""
    line_lists = pc.split_pattern(texts, "\n")
    all_offsets = line_lists.offsets.to_numpy()
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    is_non_blank = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(is_non_blank)
    offsets = sizes_to_offsets(is_non_blank)[all_offsets]
    text_indices = offsets_to_parent_indices(offsets)
    data, byte_offsets = raw_bytes(lines)
    byte_lengths = np.diff(byte_offsets)
    line_keys = text_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    _, inverse, counts = np.unique(line_keys, return_inverse=True, return_counts=True)
    features = [
        np.sqrt(_count_byte_classes(data, byte_offsets) / byte_lengths[:, None]),
        np.log(byte_lengths),
        *_compute_word_features(lines, byte_lengths),
        np.isin(data[byte_offsets[1:] - 1], list(SENTENCE_ENDS)),
        counts[inverse] > 1,
    ]
    line_numbers = np.flatnonzero(is_non_blank) - all_offsets[text_indices]
    return LineFeatures(
        offsets,
        line_numbers,
        pc.utf8_length(lines).to_numpy(),
        np.column_stack(features),
    )
