"""64-bit word shingle hashes, range-partitioned into fragments and then regrouped by document."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from riskloom.llm.kernels.texts import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    word_hashes,
)

# 2^64 divided by the golden ratio, the usual odd multiplier for mixing bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SIGNATURE_WORDS = 4


def _mix(values: np.ndarray) -> np.ndarray:
    values = values.view(np.uint64)
    return (values ^ values >> 32) * HASH_MULTIPLIER


def assign_fragments(hashes: np.ndarray, num_fragments: int) -> np.ndarray:
    """Assign each hash to one of `num_fragments` equal ranges of the unsigned hash space."""
    return ((hashes.view(np.uint64) >> 32) * np.uint64(num_fragments) >> 32).astype(
        np.int32
    )


def hash_document_ids(ids: np.ndarray) -> np.ndarray:
    """Hash document ids so that they partition evenly regardless of their distribution."""
    return (_mix(ids) >> 33).astype(np.int32)


def _is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in the sorted key columns."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and their offsets.

    A non-empty text with fewer than `width` words produces a single shingle.
    """
    words, offsets = word_hashes(texts)
    text_indices = offsets_to_parent_indices(offsets)
    words_left = offsets[1:][text_indices] - np.arange(len(words))
    hashes = np.zeros_like(words)
    for shift in range(width):
        hashes = _mix(hashes + np.roll(words, -shift) * (words_left > shift))
    is_shingle = words_left >= np.minimum(np.diff(offsets), width)[text_indices]
    hashes = hashes[is_shingle]
    text_indices = text_indices[is_shingle]
    offsets = sizes_to_offsets(is_shingle)[offsets]
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_first = _is_run_start(text_indices, hashes)
    return hashes[is_first].view(np.int64), sizes_to_offsets(is_first)[offsets]


def summarize_shingle_sets(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return each document's set size, set digest, and the shingles it shares with at least two others in the batch."""
    shingles, offsets = build_shingle_sets(batch["text"], width)
    sorted_hashes = np.sort(shingles)
    is_common = np.asarray(
        pc.is_in(
            shingles,
            pa.array(sorted_hashes[2:][sorted_hashes[2:] == sorted_hashes[:-2]]),
        )
    )
    digests = [
        xxh3_128_digest(shingles[start:end]) if end > start else None
        for start, end in pairwise(offsets)
    ]
    columns = {
        "id": batch["id"],
        "lot": hash_document_ids(batch["id"].to_numpy()),
        "size": np.diff(offsets),
        "digest": pa.array(digests, pa.binary()),
        "common": pa.ListArray.from_arrays(
            sizes_to_offsets(is_common)[offsets], shingles[is_common]
        ),
    }
    return pa.record_batch(columns)


def _pack_by_destination(
    destinations: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Group entries into one row of lists per destination, which is far cheaper to shuffle than one row per entry."""
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    destinations = destinations[order]
    starts = np.flatnonzero(_is_run_start(destinations))
    offsets = np.append(starts, len(order))
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch({"destination": destinations[starts], **list_columns})


def _flatten_list_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(table[name]).to_numpy() for name in names]


def _find_indices(values: np.ndarray, value_set: pa.ChunkedArray) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing."""
    return pc.index_in(values, value_set.combine_chunks()).fill_null(-1).to_numpy()


def partition_by_fragment(
    batch: pa.RecordBatch, width: int, hot_keys: pa.Table, num_fragments: int
) -> pa.RecordBatch:
    """Route each (document, shingle) to the shingle's fragment, partitioning `hot_keys` by document to avoid skew."""
    shingles, offsets = build_shingle_sets(batch["text"], width)
    ids = np.repeat(batch["id"].to_numpy(), np.diff(offsets))
    destinations = assign_fragments(shingles, num_fragments)
    is_hot = _find_indices(shingles, hot_keys["shingle"]) >= 0
    destinations[is_hot] = hash_document_ids(ids[is_hot]) % num_fragments
    return _pack_by_destination(destinations, ids=ids, shingles=shingles)


def route_shared_shingles(
    packed_rows: pa.Table, hot_keys: pa.Table, num_buckets: int
) -> pa.Table:
    """Count a fragment's shingles and route those that occur more than once to their documents' buckets."""
    ids, shingles = _flatten_list_columns(packed_rows, "ids", "shingles")
    distinct, counts = np.unique(shingles, return_counts=True)
    repeated = pa.table({"shingle": distinct[counts > 1], "count": counts[counts > 1]})
    # Lookups return the first match, so listing hot shingles first gives them the same count in every fragment.
    shared = pa.concat_tables([hot_keys.cast(repeated.schema), repeated])
    rows = _find_indices(shingles, shared["shingle"])
    ids = ids[rows >= 0]
    shingles = shingles[rows >= 0]
    counts = shared["count"].to_numpy()[rows[rows >= 0]]
    return pa.table(
        _pack_by_destination(
            hash_document_ids(ids) % num_buckets,
            ids=ids,
            shingles=shingles,
            counts=counts,
        )
    )


def _compute_bitmap_signature(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    num_bits = 64 * SIGNATURE_WORDS
    return np.packbits(np.bincount(shingles % num_bits, minlength=num_bits) % 2).view(
        np.int64
    )


def build_records(
    packed_rows: pa.Table, documents: pa.Table, threshold: Fraction, num_fragments: int
) -> pa.Table:
    """Build similarity join records for the `documents` (id, size) with enough shared shingles to reach `threshold`.

    `segments` holds the shared shingles grouped by fragment. `prefix` holds enough of the rarest ones that the
    prefixes of two similar documents must overlap, and `signature` is a bitmap of all the shared shingles.
    """
    ids, shingles, counts = _flatten_list_columns(
        packed_rows, "ids", "shingles", "counts"
    )
    doc_rows = _find_indices(ids, documents["id"])
    order = np.argsort(doc_rows, kind="stable")
    offsets = np.searchsorted(doc_rows[order], np.arange(len(documents) + 1))
    min_overlap = -(
        -documents["size"].to_numpy() * threshold.numerator // threshold.denominator
    )
    selected_rows = []
    shared_counts = []
    signatures = []
    prefixes = []
    segments = []
    for row in np.flatnonzero(np.diff(offsets) >= min_overlap):
        entries = order[offsets[row] : offsets[row + 1]]
        hashes, first_indices = np.unique(
            shingles[entries].view(np.uint64), return_index=True
        )
        if len(hashes) >= min_overlap[row]:
            hashes = hashes.view(np.int64)
            selected_rows.append(row)
            shared_counts.append(len(hashes))
            signatures.append(_compute_bitmap_signature(hashes))
            prefixes.append(
                hashes[
                    np.argsort(counts[entries[first_indices]], kind="stable")[
                        : len(hashes) - min_overlap[row] + 1
                    ]
                ]
            )
            segments.append(
                np.split(
                    hashes,
                    np.searchsorted(
                        assign_fragments(hashes, num_fragments),
                        np.arange(1, num_fragments),
                    ),
                )
            )
    records = documents.select(["id", "size"]).take(pa.array(selected_rows, pa.int64()))
    return (
        records.append_column("shared", pa.array(shared_counts, pa.int64()))
        .append_column("signature", pa.array(signatures, pa.list_(pa.int64())))
        .append_column("prefix", pa.array(prefixes, pa.list_(pa.int64())))
        .append_column("segments", pa.array(segments, pa.list_(pa.list_(pa.int64()))))
    )
