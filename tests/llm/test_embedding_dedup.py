"""Test cosine estimates from binary codes, and check the resulting links against brute-force all-pairs search."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom import runtime
from riskloom.kernels.arrays import to_list_array, to_matrix
from riskloom.llm import embedding_dedup
from riskloom.llm.embedding_dedup import (
    CosineSearch,
    CenteringParams,
    find_near_duplicate_vectors,
)
from riskloom.llm.kernels.binary_codes import Rotation, estimate_cosines
from riskloom.llm.queries import embedding_components
from tests.llm.support import reference_connected_components
from tests.support import INF, NAN, read_pandas, rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, sample a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [(n, adjacency[n].sum() - 1, root, n == root) for n, root in roots.items()]


def run_vector_dedup(table, vectors, search=CosineSearch()):
    return rows(
        find_near_duplicate_vectors(
            table(VECTOR_SCHEMA, *enumerate(vectors.tolist())), search
        ),
        "vec_id",
    )


@pytest.mark.parametrize("cosine", [0.0, 0.95])
def test_estimates_are_unbiased_and_within_error_bound(cosine):
    base = np.eye(1, 24)
    neighbor = sample_vectors_at_cosine(np.random.default_rng(1), base, cosine)
    estimates = []
    errors = []
    for seed in range(400):
        encoded = pa.table(Rotation(24, seed).encode(np.vstack([base, neighbor])))
        estimate, error = estimate_cosines(encoded[:1], encoded[1:], cosine)
        estimates.append(estimate.item())
        errors.append(error.item())
    assert abs(np.mean(estimates) - cosine) < 3 * np.std(estimates) / 20
    assert 0.75 * np.mean(errors) < np.std(estimates) < 1.1 * np.mean(errors)


def test_tiling_skewed_buckets_counts_each_link_once(table, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(runtime, "SMALL_TABLE_ROWS", 100)
    rng = np.random.default_rng(2)
    background = l2_normalize(rng.normal(size=(200, 32)))
    cluster = sample_vectors_at_cosine(
        rng, background[[0] * 150], rng.uniform(0.96, 0.999, (150, 1))
    )
    vectors = rng.permutation(
        np.vstack(
            [background, cluster, cluster[:20], 2 * cluster[:5], 3 * background[:9]]
        )
    )
    assert run_vector_dedup(
        table, vectors, CosineSearch(recall=1 - 1e-9, confidence=6)
    ) == brute_force_duplicates(vectors)


def sample_anisotropic_vectors(rng, size, mean_cosine, dimension=64):
    """Sample unit vectors around a common direction, with pairwise cosine similarity of about `mean_cosine`."""
    return l2_normalize(
        mean_cosine**0.5 + (1 - mean_cosine) ** 0.5 * rng.normal(size=(size, dimension))
    )


def create_vector_df(spark, vectors):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(vectors)), "vector": to_list_array(vectors)})
    )


def test_centering_preserves_recall_even_near_centroid(spark):
    rng = np.random.default_rng(4)
    bases = sample_anisotropic_vectors(rng, 5_000, 0.7)
    orthogonal = np.linalg.svd(np.ones((1, 64))).Vh[1:21]
    core_vectors = [
        0.9751**0.5 / 8 + sign * 0.0249**0.5 * orthogonal for sign in (1, -1)
    ]
    vectors = np.vstack(
        [bases, sample_vectors_at_cosine(rng, bases[:1_000], 0.950001), *core_vectors]
    )
    assert (
        CenteringParams.fit(
            create_vector_df(spark, vectors), CosineSearch()
        ).core_radius
        > 0.4
    )
    actual = rows(
        find_near_duplicate_vectors(
            create_vector_df(spark, vectors), id="id", vector="vector"
        ),
        "id",
    )
    degrees, true_degrees = (
        np.array(result)[:, 1] for result in (actual, brute_force_duplicates(vectors))
    )
    assert (degrees <= true_degrees).all() and degrees[
        :-40
    ].sum() >= 0.99 * true_degrees[:-40].sum() >= 0.99 * 2_000
    assert degrees[-40:].tolist() == true_degrees[-40:].tolist()


def test_comparisons_per_vector_grow_sublinearly_for_anisotropic_vectors(spark):
    search = CosineSearch()
    comparisons_per_vector = []
    for size in (20_000, 160_000):
        vectors = sample_anisotropic_vectors(
            np.random.default_rng(size), size, 0.7, dimension=128
        ).astype(np.float32)
        centering = CenteringParams.fit(create_vector_df(spark, vectors), search)
        encoded = Rotation(128, search.seed, centering.center).encode(vectors)
        codes, core_size = (
            to_matrix(encoded["code"]),
            (encoded["radius"].to_numpy() < centering.core_radius).sum(),
        )
        bucket_sizes = [
            pd.DataFrame(codes & mask).value_counts()
            for mask in search.band_masks(size, centering.angle)
        ]
        comparisons_per_vector.append(
            sum(np.sum(counts * (counts - 1)) for counts in [core_size, *bucket_sizes])
            / size
        )
    assert (
        comparisons_per_vector[1] <= 3 * comparisons_per_vector[0]
        and comparisons_per_vector[0] < 20_000 / 2
    )


def test_high_recall_just_above_threshold_and_no_links_just_below(table):
    rng = np.random.default_rng(3)
    bases = l2_normalize(rng.normal(size=(1_200, 64)))
    vectors = np.vstack(
        [
            bases,
            sample_vectors_at_cosine(rng, bases[:1_000], 0.950001),
            sample_vectors_at_cosine(rng, bases[1_000:], 0.949999),
        ]
    )
    degrees, true_degrees = (
        np.array(result)[:, 1]
        for result in (
            run_vector_dedup(table, vectors),
            brute_force_duplicates(vectors),
        )
    )
    assert (
        degrees <= true_degrees
    ).all() and degrees.sum() >= 0.99 * true_degrees.sum() == 0.99 * 2_000


def test_bucket_size_stays_bounded_as_table_grows():
    for num_vectors in (10**5, 10**10):
        masks = CosineSearch().band_masks(num_vectors, CosineSearch().widest_angle())
        (bits_per_band,) = set(
            np.unpackbits(masks.view(np.uint8), axis=1).sum(axis=1).tolist()
        )
        assert (
            num_vectors / 2**bits_per_band <= embedding_dedup.BUCKET_VECTORS
            and len(masks) < 1_000
        )


def test_handles_edge_case_vectors_null_and_duplicate_ids_and_column_collisions(table):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [NAN, 1.0], [INF, 1.0]] * 2
    valid = [
        [1e300, 1e300],
        [1e-300, 1.01e-300],
        [1.0, 1.0, 0.0],
        [-1.0, -1.0],
        [1.0] * 2_000,
        [1.0] * 1_999 + [2.0],
    ]
    vectors_df = table(
        VECTOR_SCHEMA, *enumerate(valid + invalid), (0, valid[0]), (None, [1.0, 1.0])
    )
    result_df = find_near_duplicate_vectors(
        vectors_df.withColumns(dict.fromkeys(["id", "vector", "kept"], F.lit("x")))
    )
    roots = {0: 0, 1: 0, 4: 4, 5: 4}
    assert rows(result_df, "vec_id") == [
        (n, int(n in roots), roots.get(n, n), roots.get(n, n) == n) for n in range(18)
    ]


def test_handles_empty_input_and_rejects_invalid_recall(table):
    assert find_near_duplicate_vectors(table(VECTOR_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="recall"):
        CosineSearch(recall=1)


def test_query_matches_brute_force_on_sample_with_injected_near_duplicates(
    spark, small_data, tmp_path
):
    originals = l2_normalize(
        np.stack(
            read_pandas(small_data, "embeddings").sort_values("vec_id").embedding
        ).astype(float)
    )
    vectors = np.vstack(
        [
            originals,
            sample_vectors_at_cosine(
                np.random.default_rng(5), originals[[0, 0, 0, 1, 2]], 0.98
            ),
        ]
    )
    pd.DataFrame(enumerate(vectors), columns=["vec_id", "embedding"]).to_parquet(
        tmp_path / "embeddings.parquet"
    )
    expected = brute_force_duplicates(vectors)
    assert (
        rows(embedding_components(spark, str(tmp_path)), "vec_id") == expected
        and expected[0][1] == 3
    )
