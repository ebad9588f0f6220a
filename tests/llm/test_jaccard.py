"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from riskloom import runtime
from riskloom.llm import jaccard
from riskloom.llm.jaccard import (
    JaccardConfig,
    find_jaccard_components,
    find_jaccard_links,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    reference_connected_components,
    generate_text,
    split_words,
)
from tests.support import rows


def shingles(text, width):
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    )


def brute_force_jaccard(texts, config):
    shingle_sets = [shingles(text, config.width) for text in texts]
    pairs = combinations(
        [(n, shingle_set) for n, shingle_set in enumerate(shingle_sets) if shingle_set],
        2,
    )
    overlaps = (
        (a, b, len(set_a & set_b), len(set_a) + len(set_b))
        for (a, set_a), (b, set_b) in pairs
    )
    scores = {
        (a, b): Fraction(overlap, total_size - overlap)
        for a, b, overlap, total_size in overlaps
    }
    return shingle_sets, {
        pair: float(score)
        for pair, score in scores.items()
        if score >= Fraction(str(config.threshold))
    }


def expected_groups(texts, config=JaccardConfig()):
    shingle_sets, links = brute_force_jaccard(texts, config)
    return [
        (n, len(shingle_sets[n]), root)
        for n, root in reference_connected_components(range(len(texts)), links).items()
    ]


def generate_near_threshold_texts():
    """Generate near-duplicate clusters from a small set of edits, with many pairs on either side of the threshold."""
    rng, texts = random.Random(7), []
    for cluster_id in range(5):
        base_words = generate_text(cluster_id, 40 + 20 * cluster_id).split()
        for _ in range(40):
            variant = base_words[rng.randrange(4) :]
            for position in rng.sample(range(0, len(variant), 6), rng.randrange(4)):
                variant[position] = rng.choice(["x", "Y", "y"])
            texts.append(
                " ".join(variant)
                + rng.choice(["", "", f"\n{generate_text('footer', 9)}"])
            )
    chain_words = generate_text("chain", 200).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 100, 5)]
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force_with_hot_shingles_small_lanes_and_no_broadcast(
    corpus, monkeypatch
):
    monkeypatch.setattr(jaccard, "MIN_HOT_COUNT", 25)
    monkeypatch.setattr(jaccard, "LANE_DOCUMENTS", 7)
    monkeypatch.setattr(jaccard, "SHINGLES_PER_FRAGMENT", 1_000)
    monkeypatch.setattr(runtime, "SMALL_TABLE_ROWS", 60)
    texts = generate_near_threshold_texts()
    assert rows(find_jaccard_components(corpus(*texts)), "doc_id") == expected_groups(
        texts
    )


@pytest.mark.parametrize(
    "similarity", [JaccardConfig(), JaccardConfig(0.35, width=2, fragments=3)]
)
def test_finds_all_links_between_distinct_shingle_sets(corpus, similarity):
    texts = generate_near_threshold_texts()
    shingle_sets, all_links = brute_force_jaccard(texts, similarity)
    links_df, members_df = find_jaccard_links(corpus(*texts), similarity)
    assert rows(members_df, "doc_id") == [
        (n, len(shingle_set), shingle_sets.index(shingle_set))
        for n, shingle_set in enumerate(shingle_sets)
    ]
    expected = [
        (*pair, score)
        for pair, score in all_links.items()
        if all(shingle_sets.index(shingle_sets[n]) == n for n in pair)
    ]
    assert sorted(rows(links_df)) == sorted(expected)


def test_handles_edge_case_short_at_threshold_and_long_texts(corpus):
    boundary_words = generate_text("tie", 14).split()
    long_text = generate_text("long", 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "ONE\ttwo ",
        "two one",
        "É",
        "é",
    ]
    texts += ["a a a a a", "a a a a a a", "a a a a"]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:12]),
        " ".join(boundary_words[3:]),
        long_text,
        long_text[9_000:],
    ]
    assert rows(find_jaccard_components(corpus(*texts)), "doc_id") == expected_groups(
        texts
    )


@pytest.mark.parametrize(
    ("places", "per_document"),
    [(1, 1), (60, 25)],
    ids=["all linked", "linked by nearby edits"],
)
def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    corpus, monkeypatch, places, per_document
):
    candidate_counts = []
    original_links = jaccard._FragmentJoin.links

    def links_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_links(join, candidates)

    monkeypatch.setattr(jaccard._FragmentJoin, "links", links_spy)
    base_words = generate_text("base", 70).split()
    variants = (
        [*base_words[: n % places + 5], str(n), *base_words[n % places + 6 :]]
        for n in range(3_000)
    )
    components_df = find_jaccard_components(corpus(*map(" ".join, variants)))
    assert (
        rows(components_df.groupBy("component_id").count()) == [(0, 3_000)]
        and sum(candidate_counts) < per_document * 3_000
    )


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(
    table, corpus
):
    text = generate_text(1, 30)
    documents_df = table(
        DOCUMENT_SCHEMA,
        *[(5, None, text)] * 3,
        (None, "s", text),
        (-2, "s", f"{text} more"),
    )
    colliding_df = documents_df.withColumns(
        dict.fromkeys(["id", "size", "component_id"], F.lit("x"))
    )
    assert rows(find_jaccard_components(colliding_df), "doc_id") == [
        (-2, 27, -2),
        (5, 26, -2),
    ]
    assert find_jaccard_components(corpus()).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        JaccardConfig(0)
