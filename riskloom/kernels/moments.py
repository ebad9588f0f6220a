"""Partial aggregates over column pairs. Their size depends on the number of columns, not the number of rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa

from riskloom.kernels.arrays import split_batches_by_fit, to_list_array, to_matrix

PAIR_MOMENTS_SCHEMA = (
    "a int, b int, n bigint, comoment double, mean_a double, mean_b double, spread_a double, spread_b double, "
    "min_a double, min_b double, max_a double, max_b double"
)


def _first_pairwise_complete_values(
    values: np.ndarray, not_null: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return a matrix whose [i, j] entry is column i's first value, sorted by `order`, where column j is non-null."""
    return np.array(
        [
            values[rows[not_null[rows].argmax(axis=0)], i]
            for i, rows in enumerate(order.T)
        ]
    )


def _compute_batch_moments(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Compute central moments, min and max. Entry [i, j] describes column i over rows where i and j are non-null."""
    values = to_matrix(batch["vector"])
    not_null = ~np.isnan(values)
    ascending = np.argsort(values, axis=0)
    columns = np.arange(values.shape[1])
    # Center on the median so that a large common offset does not cause catastrophic cancellation.
    medians = np.nan_to_num(
        values[ascending[not_null.sum(axis=0) // 2, columns], columns]
    )
    centered = np.where(not_null, values - medians, 0.0)
    weights = not_null.astype(np.float64)

    counts = weights.T @ weights
    sums = centered.T @ weights
    offsets = sums / np.maximum(counts, 1)
    return {
        "n": counts,
        "comoment": centered.T @ centered - sums * offsets.T,
        "mean": medians[:, None] + offsets,
        "spread": np.square(centered).T @ weights - sums * offsets,
        "min": np.where(
            counts, _first_pairwise_complete_values(values, not_null, ascending), np.inf
        ),
        "max": np.where(
            counts,
            _first_pairwise_complete_values(
                values, not_null, np.argsort(-values, axis=0)
            ),
            -np.inf,
        ),
    }


def _merge_moments(
    one: dict[str, np.ndarray], other: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque 1979)."""
    counts = one["n"] + other["n"]
    delta = other["mean"] - one["mean"]
    other_fraction = other["n"] / np.maximum(counts, 1)
    return {
        "n": counts,
        "comoment": one["comoment"]
        + other["comoment"]
        + one["n"] * other_fraction * delta * delta.T,
        "mean": np.where(one["n"], one["mean"] + other_fraction * delta, other["mean"]),
        "spread": one["spread"]
        + other["spread"]
        + one["n"] * other_fraction * delta * delta,
        "min": np.minimum(one["min"], other["min"]),
        "max": np.maximum(one["max"], other["max"]),
    }


def pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per column pair with its moments, min and max over the partition's pairwise-complete rows."""
    batch_moments = map(_compute_batch_moments, filter(len, batches))
    if first := next(batch_moments, None):
        moments = reduce(_merge_moments, batch_moments, first)
        a, b = np.nonzero(np.triu(moments["n"], 1))
        result = {
            "a": a.astype(np.int32),
            "b": b.astype(np.int32),
            "n": moments.pop("n")[a, b].astype(np.int64),
        }
        result["comoment"] = moments.pop("comoment")[a, b]
        for name, matrix in moments.items():
            result |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
        yield pa.record_batch(result)


def triangular_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce rows to the R factor of their QR decomposition, which has the same least-squares solutions."""
    factor = None
    for batch in filter(len, batches):
        rows = to_matrix(batch["vector"])
        factor = np.linalg.qr(
            rows if factor is None else np.vstack([factor, rows]), mode="r"
        )
    if factor is not None:
        yield pa.record_batch({"vector": to_list_array(factor)})


def log_loss_sums(
    models: Mapping[int, tuple[np.ndarray, np.ndarray]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's weighted log loss, gradient and Hessian per `fit`, flattened into indexed entries.

    `models` maps each fit to the offset used to center its inputs and its parameters (coefficients, then intercept).
    """
    totals = {}
    for fit, batch in split_batches_by_fit(batches):
        offset, parameters = models[fit]
        inputs = np.column_stack(
            [to_matrix(batch["vector"]) - offset, np.ones(len(batch))]
        )
        labels = batch["label"].to_numpy()
        weights = batch["weight"].to_numpy()
        margins = inputs @ parameters
        normalizers = np.logaddexp(0, margins)
        probabilities = np.exp(margins - normalizers)
        loss = weights @ (normalizers - labels * margins)
        gradient = (weights * (probabilities - labels)) @ inputs
        scaled_inputs = (
            inputs * np.sqrt(weights * probabilities * (1 - probabilities))[:, None]
        )
        totals[fit] = totals.get(fit, 0) + np.concatenate(
            [[loss], gradient, (scaled_inputs.T @ scaled_inputs).ravel()]
        )
    for fit, sums in totals.items():
        yield pa.record_batch(
            {
                "fit": np.full(len(sums), fit),
                "entry": np.arange(len(sums)),
                "part": sums,
            }
        )
