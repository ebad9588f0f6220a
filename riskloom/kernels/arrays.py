"""Utilities for regrouping Arrow batches and converting between list columns and NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix. Null elements become NaN."""
    return (
        pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def groups(labels: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct label to the indices where it occurs."""
    order = np.argsort(labels, kind="stable")
    index_groups = np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)
    return {
        labels[indices[0]].item(): indices for indices in index_groups if len(indices)
    }


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables of between `min_rows` and `2 * min_rows` rows. The last table may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), min_rows):
            buffer.append(batch.slice(start, min_rows))
            if (num_rows := num_rows + len(buffer[-1])) >= min_rows:
                yield pa.Table.from_batches(buffer)
                buffer, num_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def split_batches_by_fit(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch by its `fit` column, which identifies a row's model when several are fitted together."""
    for batch in batches:
        fits = pc.unique(batch["fit"]).to_pylist()
        yield from (
            (fit, batch.filter(pc.equal(batch["fit"], fit)) if len(fits) > 1 else batch)
            for fit in fits
        )
