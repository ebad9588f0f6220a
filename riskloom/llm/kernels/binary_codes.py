"""Binary quantization of randomly rotated unit vectors, based on RaBitQ (Gao and Long, 2024).

Each unit vector is stored as its quantized direction from a center and its distance from that center (`radius`).
`code` holds the sign bits of the rotated direction, and the correction `factor` is the inner product of the
direction with the unit vector those bits represent. The inner product of that unit vector with a query
direction, divided by the factor, is an unbiased estimate of the cosine between the two directions. The query
is represented by its `sketch`: its coordinates, stochastically rounded to 16 levels spaced `step` apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from riskloom.kernels.arrays import to_list_array, to_matrix
from riskloom.llm.kernels.texts import raw_bytes

# Bucket keys use a subset of a code's first BUCKET_BITS bits; shorter vectors are padded to that many dimensions.
BUCKET_WORDS = 4
BUCKET_BITS = 64 * BUCKET_WORDS
MIDDLE_LEVEL = 7.5


class Rotation:
    """The center, random rotation and rounding dither shared by all vectors of the same dimension."""

    def __init__(self, dimension: int, seed: int, center: np.ndarray | float = 0.0):
        self._center = center
        num_bits = max(BUCKET_BITS, -(-dimension // 64) * 64)
        rng = np.random.default_rng([seed, dimension])
        basis, upper_triangular = np.linalg.qr(
            rng.standard_normal((num_bits, dimension))
        )
        self._matrix = (basis * np.sign(np.diag(upper_triangular))).T
        self._dither = rng.random(num_bits)

    def encode(self, vectors: np.ndarray) -> dict[str, pa.Array]:
        """Quantize finite, nonzero vectors for storage. Vectors with the same direction share a `digest`."""
        unit_vectors = normalize_vectors(vectors)
        radii = np.linalg.norm(unit_vectors - self._center, axis=1)
        rotated = (unit_vectors - self._center) / radii[:, None] @ self._matrix
        steps = np.abs(rotated).max(axis=1) / MIDDLE_LEVEL
        levels = (rotated / steps[:, None] + MIDDLE_LEVEL + self._dither).astype(
            np.uint8
        )
        return {
            "digest": pa.array(
                [xxh3_128_digest(vector) for vector in unit_vectors + 0.0], pa.binary()
            ),
            "code": to_list_array(np.packbits(rotated > 0, axis=1).view(np.int64)),
            "factor": pa.array(
                np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1]), pa.float32()
            ),
            "sketch": pa.array(
                [row.tobytes() for row in levels[:, ::2] << 4 | levels[:, 1::2]],
                pa.binary(),
            ),
            "step": pa.array(steps, pa.float32()),
            "radius": pa.array(radii, pa.float32()),
        }


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, rescaling first to avoid overflow and underflow."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def estimate_cosines(
    codes: pa.Table, sketches: pa.Table, min_cosine: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise cosine estimates and standard error bounds that hold if the true cosine is >= `min_cosine`."""
    signs = (
        np.unpackbits(to_matrix(codes["code"]).view(np.uint8), axis=1).astype(
            np.float32
        )
        * 2
        - 1
    )
    num_bits = signs.shape[1]
    factors = codes["factor"].to_numpy()[:, None]
    steps = sketches["step"].to_numpy()
    packed = raw_bytes(sketches["sketch"].combine_chunks())[0]
    levels = (
        np.column_stack([packed >> 4, packed & 15])
        .reshape(-1, num_bits)
        .astype(np.float32)
        - MIDDLE_LEVEL
    )
    estimates = (signs / factors / num_bits**0.5) @ (levels * steps[:, None]).T
    variances = (1 - factors**2) * (1 - min_cosine**2) / (num_bits - 1) + steps**2 / 4
    return estimates, np.sqrt(variances) / factors


def find_candidate_pairs(
    tile: pa.Table, band_masks: np.ndarray, threshold: float, z_score: float
) -> np.ndarray:
    """Return a (2, n) array of row indices for the pairs whose upper confidence bound reaches `threshold`.

    A tile holds either one block of a bucket (a self-join) or two blocks (a cross join). Each pair is
    emitted only for the first band in which it shares a bucket, which avoids duplicates.
    """
    left_block, right_block, band = (
        tile[name][0].as_py() for name in ("first_block", "second_block", "band")
    )
    blocks = tile["block"].to_numpy()
    ids = tile["id"].to_numpy()
    left = np.flatnonzero(blocks == left_block)
    right = np.flatnonzero(blocks == right_block)
    if not len(left) or not len(right):
        return np.empty((2, 0), np.int64)
    left_radii = tile["radius"].to_numpy()[left, None]
    right_radii = tile["radius"].to_numpy()[right]
    # Use the law of cosines to convert the threshold to a cosine between the centered directions.
    min_cosines = (left_radii**2 + right_radii**2 - 2 * (1 - threshold)) / (
        2 * left_radii * right_radii
    )
    estimates, std_errors = estimate_cosines(
        tile.take(left), tile.take(right), min_cosines.clip(0, 1)
    )
    is_candidate = estimates + z_score * std_errors >= min_cosines
    if left_block == right_block:
        is_candidate &= ids[left, None] < ids[right]
    rows, columns = np.nonzero(is_candidate)
    pairs = np.stack([left[rows], right[columns]])
    code_words = to_matrix(tile["code"])[:, :BUCKET_WORDS].T
    bit_diffs = code_words[:, pairs[0]] ^ code_words[:, pairs[1]]
    for mask in band_masks[:band]:
        buckets_differ = (bit_diffs & mask[:, None]).any(axis=0)
        pairs = pairs[:, buckets_differ]
        bit_diffs = bit_diffs[:, buckets_differ]
    return pairs


def verify_pairs(tile: pa.Table, pairs: np.ndarray, threshold: float) -> np.ndarray:
    """Return the `pairs` whose exact cosine similarity is at least `threshold`."""
    unit_vectors = normalize_vectors(to_matrix(tile["vector"]))
    (left, rows), (right, columns) = (
        np.unique(side, return_inverse=True) for side in pairs
    )
    return pairs[
        :, (unit_vectors[left] @ unit_vectors[right].T)[rows, columns] >= threshold
    ]


def find_component_roots(edges: np.ndarray, num_rows: int) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.arange(num_rows)
    while not np.array_equal(*(edge_roots := roots[edges])):
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
