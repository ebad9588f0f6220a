"""Find near-duplicate vectors using binary codes of their random rotations.

LSH bands of code bits assign the vectors to buckets. Within a bucket, the codes give an unbiased estimate of each
cosine similarity with a confidence bound. Full vectors are fetched and compared exactly only for pairs whose bound
reaches the threshold. An oversized bucket is split into tiles, and a tile returns one row per vector, never per pair.

Embeddings often share a dominant direction, which would give them the same bits and skew the buckets. In that
case they are centered on their centroid before encoding, so the bits split them evenly.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.draws import DEFAULT_SEED
from riskloom.kernels.arrays import to_matrix
from riskloom.llm.columns import column
from riskloom.llm.groups import connected_components, find_exact_duplicates
from riskloom.llm.kernels.binary_codes import (
    BUCKET_BITS,
    BUCKET_WORDS,
    Rotation,
    verify_pairs,
    find_candidate_pairs,
    find_component_roots,
    normalize_vectors,
)
from riskloom.llm.workspace import Workspace
from riskloom.runtime import materialize_lookup, join_skewed, materialize

BUCKET_VECTORS = 256
BLOCK_VECTORS = 768
MIN_BAND_BITS = 5
MAX_BANDS = 1 << 30
# The core (the vectors nearest the center) is sized to yield about as many pairs as the buckets of this many bands.
CORE_BANDS = 4
# Vectors whose dimension differs from the center's are encoded uncentered, at radius 1, and must stay outside the core.
MAX_CORE_RADIUS = 0.99
CODE_SCHEMA = "digest binary, code array<long>, factor float, sketch binary, step float, radius float"
CODE_COLUMNS = ["code", "factor", "sketch", "step", "radius"]
BUCKET_KEY_COLUMNS = [
    "dimension",
    "band",
    *(f"bits_{word}" for word in range(BUCKET_WORDS)),
]
TILE_KEY_COLUMNS = [*BUCKET_KEY_COLUMNS, "first_block", "second_block"]


@dataclass(frozen=True)
class CosineSearch:
    """Search settings. Vectors are linked if their double-precision cosine similarity is at least `threshold`.

    A pair exactly at the threshold shares a bucket with probability `recall`, and closer pairs are more likely to.
    A pair is pruned only if its estimate is more than `confidence` standard errors too low. The centroid is fitted on
    at most `center_sample` vectors; it affects the cost of the search but not these probabilities.
    """

    threshold: float = 0.95
    recall: float = 0.999
    confidence: float = 4.5
    seed: int = DEFAULT_SEED
    center_sample: int = 4_096

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie above 0 and at most at 1, and the recall between 0 and 1"
            )

    def widest_angle(self, radius: float | None = None) -> float:
        """Return a threshold pair's angle, or its upper bound around a center at least `radius` from one vector."""
        if radius is None:
            return math.acos(self.threshold)
        distance = math.sqrt(2 * (1 - self.threshold))
        return math.asin(distance / radius) if distance < radius else math.pi

    def bands(self, n_vectors: int, angle: float) -> tuple[int, int]:
        """Return the bits per band that keep buckets small and the number of bands that meets `recall` at `angle`."""
        bits = max(
            MIN_BAND_BITS, math.ceil(math.log2(max(n_vectors, 1) / BUCKET_VECTORS))
        )
        p_flip = angle / math.pi
        flips = range(BUCKET_BITS + 1)
        flip_pmf = np.array(
            [
                math.comb(BUCKET_BITS, n)
                * p_flip**n
                * (1 - p_flip) ** (BUCKET_BITS - n)
                for n in flips
            ]
        )
        p_miss = np.array(
            [
                1 - math.comb(BUCKET_BITS - n, bits) / math.comb(BUCKET_BITS, bits)
                for n in flips
            ]
        )
        return bits, bisect_left(
            range(MAX_BANDS),
            True,
            key=lambda n: flip_pmf @ p_miss**n <= 1 - self.recall,
        )

    def band_masks(self, n_vectors: int, angle: float) -> np.ndarray:
        """Return one row of bit masks per band."""
        bits, bands = self.bands(n_vectors, angle)
        selected_bits = (
            np.random.default_rng(self.seed)
            .random((bands, BUCKET_BITS))
            .argsort(axis=1)
            < bits
        )
        return np.packbits(selected_bits, axis=1).view(np.int64)

    def effort(self, n_vectors: int, angle: float, mean_cosine: float) -> float:
        """Estimate the cost per vector: its replicas plus its expected collisions at `mean_cosine`, in bucket units."""
        bits, bands = self.bands(n_vectors, angle)
        return bands * (
            1
            + n_vectors
            / BUCKET_VECTORS
            * (1 - math.acos(min(mean_cosine, 1)) / math.pi) ** bits
        )


@dataclass(frozen=True)
class CenteringParams:
    """The `center` used to encode vectors of the same dimension, and the maximum `angle` of a link after centering.

    The angle bound does not hold between two of the few vectors within `core_radius`, so they get a dedicated bucket.
    """

    center: np.ndarray
    angle: float
    core_radius: float = 0.0

    @classmethod
    def fit(cls, vectors: DataFrame, search: CosineSearch) -> CenteringParams:
        """Fit the centroid for the most common dimension, falling back to the origin unless centering is cheaper."""
        valid = vectors.filter(_is_valid_vector(F.col("vector")))
        uncentered = cls(np.zeros(0), search.widest_angle())
        sample = (
            valid.orderBy(F.xxhash64("vector"))
            .limit(search.center_sample)
            .toArrow()["vector"]
            .combine_chunks()
        )
        if not len(sample):
            return uncentered
        dims = sample.value_lengths().to_numpy()
        normalized = np.unique(
            normalize_vectors(
                to_matrix(sample.filter(dims == np.bincount(dims).argmax()))
            ),
            axis=0,
        )
        center = normalized.mean(axis=0)
        count = vectors.count()
        core_fraction = math.sqrt(min(CORE_BANDS * BUCKET_VECTORS / count, 1))
        radius = min(
            float(
                np.quantile(np.linalg.norm(normalized - center, axis=1), core_fraction)
            ),
            MAX_CORE_RADIUS,
        )
        centered = cls(center, search.widest_angle(radius), radius)
        is_cheaper = search.effort(count, centered.angle, 0) < search.effort(
            count, uncentered.angle, center @ center
        )
        return centered if is_cheaper else uncentered


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def encode_vectors(
    vectors: DataFrame, center: np.ndarray, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the valid rows of `vectors` (id, vector), one per id, with `dimension` and the `CODE_SCHEMA` columns."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations: dict[int, Rotation] = {}
        for batch in batches:
            dimensions = batch["dimension"].to_numpy()
            for dimension in np.unique(dimensions).tolist():
                if dimension not in rotations:
                    rotations[dimension] = Rotation(
                        dimension, seed, center if len(center) == dimension else 0.0
                    )
                rows = batch.filter(dimensions == dimension)
                codes = rotations[dimension].encode(to_matrix(rows["vector"]))
                yield pa.record_batch(
                    [*rows.columns, *codes.values()], [*rows.column_names, *codes]
                )

    valid = (
        vectors.filter(_is_valid_vector(F.col("vector")))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    with_dimension = valid.withColumn("dimension", F.size("vector"))
    return with_dimension.mapInArrow(
        encode, f"{with_dimension.schema.toNullable().toDDL()}, {CODE_SCHEMA}"
    )


def _assign_tiles(
    encoded: DataFrame, masks: np.ndarray, core_radius: float
) -> DataFrame:
    """Replicate each code once per band or, in an oversized bucket, once per block that its own block is paired with.

    The last band has an empty mask and is reserved for the core.
    """
    bands = F.posexplode(
        F.from_json(F.lit(str(masks.tolist())), "array<array<long>>")
    ).alias("band", "mask")
    bits = {
        f"bits_{word}": F.col("code")[word].bitwiseAND(F.col("mask")[word])
        for word in range(BUCKET_WORDS)
    }
    bucketed = (
        encoded.select("id", "dimension", *CODE_COLUMNS, bands)
        .withColumns(bits)
        .drop("mask")
    )
    bucketed = bucketed.filter(
        (F.col("band") < len(masks) - 1) | (F.col("radius") < core_radius)
    )
    with_counts = join_skewed(
        bucketed,
        materialize(bucketed.groupBy(BUCKET_KEY_COLUMNS).count().filter("count > 1")),
        BUCKET_KEY_COLUMNS,
        "count",
    )
    n_blocks = F.ceil(F.col("count") / BLOCK_VECTORS)
    replicated = with_counts.select(
        "*", F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("met")
    )
    with_blocks = replicated.withColumn("block", F.pmod(F.xxhash64("id"), n_blocks))
    tile_keys = {
        "first_block": F.least("block", "met"),
        "second_block": F.greatest("block", "met"),
    }
    return with_blocks.withColumns(tile_keys).select(
        *TILE_KEY_COLUMNS, "block", "id", *CODE_COLUMNS
    )


def _find_links_per_tile(
    encoded: DataFrame, search: CosineSearch, centering: CenteringParams
) -> DataFrame:
    """Return one row per tile and linked `id`, with its link count in that tile and a `root` it is connected to."""
    masks = np.pad(
        search.band_masks(encoded.count(), centering.angle), [(0, 1), (0, 0)]
    )
    threshold = search.threshold
    confidence = search.confidence

    def select_candidates(tile: pa.Table) -> pa.Table:
        return tile.drop_columns(CODE_COLUMNS).take(
            np.unique(find_candidate_pairs(tile, masks, threshold, confidence))
        )

    def verify_candidates(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        pairs = verify_pairs(
            tile, find_candidate_pairs(tile, masks, threshold, confidence), threshold
        )
        n_links = np.bincount(
            pairs.ravel(), tile["copies"].to_numpy()[pairs[::-1].ravel()], len(tile)
        ).astype(np.int64)
        roots = tile["id"].take(find_component_roots(pairs, len(tile)))
        return pa.table({"id": tile["id"], "root": roots, "links": n_links}).filter(
            n_links > 0
        )

    tiles = _assign_tiles(encoded, masks, centering.core_radius)
    candidates = tiles.groupBy(TILE_KEY_COLUMNS).applyInArrow(
        select_candidates, tiles.drop(*CODE_COLUMNS).schema
    )
    with_vectors = candidates.join(
        encoded.select("id", "vector", "copies", *CODE_COLUMNS), "id"
    )
    return with_vectors.groupBy(TILE_KEY_COLUMNS).applyInArrow(
        verify_candidates, "id long, root long, links long"
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    search: CosineSearch = CosineSearch(),
    id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return one row per integer id with `n_links`, `component_id` (the smallest connected id) and a `kept` flag.

    No link falls below the threshold. Exact duplicates are searched once and are all linked to each other. A vector
    that is null, empty or zero, or has a null or non-finite element, has no links, and vectors of different
    dimensions are never linked. Rows with a null id are dropped, and a duplicate id counts once. Vectors are never
    truncated, empty input returns no rows, and other columns are ignored.
    """
    vectors = embeddings.select(
        column(id).cast("long").alias("id"), column(vector).alias("vector")
    ).dropna(subset="id")
    with Workspace(embeddings.sparkSession, "vector-codes") as workspace:
        centering = CenteringParams.fit(vectors, search)
        encoded = workspace.stage(
            encode_vectors(vectors, centering.center, search.seed)
        )
        duplicates = materialize_lookup(find_exact_duplicates(encoded))

        def join_duplicates(df: DataFrame) -> DataFrame:
            filled_columns = {
                "original": F.coalesce("original", "id"),
                "copies": F.coalesce("copies", F.lit(1)),
            }
            return df.join(duplicates, "id", "left").withColumns(filled_columns)

        links = workspace.stage(
            _find_links_per_tile(
                join_duplicates(encoded).filter("id = original"), search, centering
            )
        )
        components = connected_components(links.select("id", "root")).toDF(
            "original", "component"
        )
        link_counts = links.groupBy(F.col("id").alias("original")).agg(
            F.sum("links").alias("links")
        )
        link_summary = materialize_lookup(
            link_counts.join(components, "original", "left")
        )
        labeled = join_duplicates(vectors.select("id").distinct()).join(
            link_summary, "original", "left"
        )
        component = F.coalesce("component", "original")
        result = labeled.select(
            F.col("id").alias(id),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            component.alias("component_id"),
            (F.col("id") == component).alias("kept"),
        )
        return materialize(result)
