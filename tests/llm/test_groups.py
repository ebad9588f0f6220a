"""Test connected components against a union-find reference implementation."""

import random
from itertools import pairwise

import pytest

from riskloom import runtime
from riskloom.llm.groups import connected_components, find_exact_duplicates
from tests.llm.support import reference_connected_components
from tests.support import rows


@pytest.mark.parametrize(("length", "broadcast_rows"), [(100, 100_000), (4, 10)])
def test_handles_chains_hubs_self_loops_and_duplicate_edges(
    table, monkeypatch, length, broadcast_rows
):
    monkeypatch.setattr(runtime, "SMALL_TABLE_ROWS", broadcast_rows)
    edges = [
        *pairwise(range(-length, 0)),
        *pairwise(random.Random(1).sample(range(length), length)),
    ]
    edges += [(900, spoke) for spoke in range(800, 1_000)] + [
        (2_000, 2_000),
        (3_001, 3_000),
        (3_000, 3_001),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = rows(connected_components(table("a long, b long", *edges)), "id")
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_handles_empty_graph_and_finds_exact_duplicates(table):
    assert connected_components(table("a long, b long")).isEmpty()
    digests_df = table(
        "id long, digest string", (5, "x"), (2, "x"), (3, "y"), (7, None), (8, None)
    )
    assert rows(find_exact_duplicates(digests_df), "id") == [(2, 2, 2), (5, 2, 2)]
