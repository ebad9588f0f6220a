"""Tests for the conversation prefix trie against brute-force prefix enumeration. All turns are synthetic."""

import random
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm import prefix_trie, queries
from riskloom.llm.kernels.fat_trie import Conversation, CompactedTrie, two_fattest
from riskloom.llm.prefix_trie import build_prefix_trie
from tests.llm.support import digest, reference_trie_nodes
from tests.support import losing_shuffles, rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
LETTERS_STRATEGY = st.lists(
    st.sampled_from(["a", "b", "aaaaa", "abababab"]), max_size=5
).map("".join)


def conversation_from_letters(conv_id, letters):
    return Conversation.of(
        conv_id, [letter.encode() for letter in letters], [1] * len(letters)
    )


def create_turns_df(table, conversations):
    turn_rows = [
        (conv_id, 2 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return table(TURN_SCHEMA, *reversed(turn_rows)).repartition(3)


def test_two_fattest_returns_number_with_most_trailing_zeros():
    for high in range(1, 70):
        for low in range(high):
            assert two_fattest(low, high) == max(
                range(low + 1, high + 1), key=lambda number: number & -number
            )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(LETTERS_STRATEGY, min_size=1, max_size=25), LETTERS_STRATEGY)
def test_compacted_trie_expands_all_prefixes_and_finds_longest_common_prefix(
    keys, query
):
    trie = CompactedTrie(
        [conversation_from_letters(*entry) for entry in enumerate(keys)]
    )
    actual = [
        (n.conv_id, n.depth, *n[6:-1], digest(",".join(map(str, n.ends))))
        for n in trie.nodes()
    ]
    assert sorted(actual) == reference_trie_nodes(
        {n: [("", letter) for letter in letters] for n, letters in enumerate(keys)}
    )
    prefix_length = max(
        depth
        for depth in range(len(query) + 1)
        for key in keys
        if key.startswith(query[:depth])
    )
    assert trie.exit_of(conversation_from_letters(-1, query))[1] == prefix_length


def test_search_uses_logarithmic_number_of_lookups():
    class LookupCountingDict(dict):
        lookups = 0

        def get(self, handle):
            self.lookups += 1
            return super().get(handle)

    trie = CompactedTrie(
        [conversation_from_letters(depth, "a" * depth + "b") for depth in range(500)]
    )
    trie._handles = LookupCountingDict(trie._handles)
    assert (
        trie.exit_of(conversation_from_letters(-1, "a" * 333 + "c" * 178))[1] == 333
        and trie._handles.lookups <= 9
    )


@pytest.mark.parametrize("shard_nodes", [1, 25, 100_000])
def test_trie_matches_reference_for_any_shard_size(table, monkeypatch, shard_nodes):
    rng = random.Random(shard_nodes)
    messages = [("user", "hi"), ("user", "héé👩"), ("assistant", "hi"), ("", "")]
    conversations = {
        n: rng.choices(messages, [9, 3, 1, 1], k=rng.randint(0, 7))
        for n in range(-20, 180)
    }
    conversations |= dict.fromkeys(range(1_000, 1_100), messages[:2])
    monkeypatch.setattr(
        queries,
        "build_prefix_trie",
        lambda *args: build_prefix_trie(*args, shard_nodes=shard_nodes),
    )
    result_df = queries.prefix_digests(
        create_turns_df(table, conversations),
        table("conv_id long", *zip(conversations)),
    )
    assert rows(result_df, "conv_id", "depth") == reference_trie_nodes(conversations)


@pytest.mark.parametrize(("section_turns", "shard_nodes"), [(1, 100_000), (3, 20)])
def test_trie_matches_reference_for_any_section_length(
    table, monkeypatch, section_turns, shard_nodes
):
    rng = random.Random(section_turns)
    messages = [("user", "hi"), ("user", "héé👩"), ("", "")]
    conversations = {
        n: rng.choices(messages, [12, 2, 1], k=rng.randint(0, 13))
        for n in range(-20, 150)
    }
    conversations |= {1_000 + n: (messages * 20)[: 50 + n] for n in range(8)}
    build_with_limits = partial(
        build_prefix_trie, shard_nodes=shard_nodes, section_turns=section_turns
    )
    monkeypatch.setattr(queries, "build_prefix_trie", build_with_limits)
    result_df = queries.prefix_digests(
        create_turns_df(table, conversations),
        table("conv_id long", *zip(conversations)),
    )
    assert rows(result_df, "conv_id", "depth") == reference_trie_nodes(conversations)


def test_identical_turns_with_null_turn_numbers_are_split_into_bounded_sections(
    table, workspace
):
    steps_df = prefix_trie._steps(
        table(TURN_SCHEMA, *[(1, None, "user", "hi")] * 300).repartition(3), F.length
    )
    sections_df = prefix_trie._split_into_sections(steps_df, 100, workspace).selectExpr(
        "top", "size(turns)"
    )
    assert rows(sections_df, "top") == [(0, 100), (100, 100), (200, 100), (300, 0)]


def test_heavily_duplicated_conversations_are_distributed_across_shards(table):
    ends_df = build_prefix_trie(
        create_turns_df(table, dict.fromkeys(range(300), [("user", "hi")])),
        shard_nodes=40,
    ).ends
    id_chunks = sorted(row.conv_ids for row in ends_df.collect())
    assert max(map(len, id_chunks)) == 20 and [
        conv_id for chunk in id_chunks for conv_id in chunk
    ] == list(range(300))


def test_handles_nulls_duplicate_rows_long_texts_and_column_collisions(table):
    long_text = "word " * 400_000
    turns = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (2, 1, "user", long_text),
    ]
    turns += [(None, 0, "user", "lost"), (3, 0, "a:", "b"), (4, 0, "a", ":b")]
    turns_df = table(TURN_SCHEMA, *turns).withColumns(
        dict.fromkeys(["node", "step", "size", "turn_digest"], F.lit(7))
    )
    prefix = [("", ""), ("user", long_text)]
    expected = {
        1: prefix,
        2: [*prefix, ("user", long_text)],
        3: [("a:", "b")],
        4: [("a", ":b")],
    }
    assert rows(
        queries.prefix_digests(turns_df), "conv_id", "depth"
    ) == reference_trie_nodes(expected)
    assert queries.prefix_digests(table(TURN_SCHEMA)).isEmpty()


def test_tied_turn_numbers_are_ordered_consistently_across_conversations(table):
    tied_df = table(
        TURN_SCHEMA,
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
        (2, 3, "user", "y"),
        (2, 3, "user", "x"),
    )
    assert rows(
        build_prefix_trie(tied_df).nodes.select("depth", "n_convs"), "depth"
    ) == [(0, 2), (1, 2), (2, 2)]


@pytest.mark.parametrize("section_turns", [2, 10_000])
def test_conversations_can_be_reconstructed_from_stored_turns(table, section_turns):
    messages = [("user", "two words"), ("assistant", "and three more"), ("user", "one")]
    conversations = {
        1: messages,
        2: messages[:2],
        3: [messages[0], messages[2]],
        4: messages * 700,
    }
    turns_df = create_turns_df(table, conversations)
    trie = build_prefix_trie(
        turns_df,
        size_of=lambda text: F.size(F.split(text, " ")),
        section_turns=section_turns,
    )
    nodes = {bytes(row.node): row for row in trie.with_turns(turns_df).collect()}
    for end_node_id, (conv_id,) in trie.ends.collect():
        node = nodes[bytes(end_node_id)]
        reconstructed = []
        while node.depth:
            node, reconstructed = nodes[bytes(node.parent)], [
                (node.role, node.text),
                *reconstructed,
            ]
        assert (
            reconstructed == conversations.pop(conv_id)
            and node.saved == 3 * 2 + 2 * 3 + 1
        )
    assert not conversations


def test_trie_is_correct_after_shuffle_output_loss(spark, table):
    rng = random.Random(4)
    messages = [("user", "hi"), ("assistant", "hello"), ("", "")]
    conversations = {
        n: rng.choices(messages, [6, 2, 1], k=rng.randint(1, 8)) for n in range(400)
    }
    with losing_shuffles(spark, every=3) as affected_jobs:
        nodes_df = build_prefix_trie(
            create_turns_df(table, conversations), shard_nodes=50
        ).nodes
    counts_df = nodes_df.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved",
    )
    assert len(affected_jobs) >= 3 and rows(counts_df, "conv_id", "depth") == [
        node[:-1] for node in reference_trie_nodes(conversations)
    ]
