"""A z-fast trie (Belazzougui, Boldi and Vigna, 2010) over the conversations of one shard.

Non-branching paths are compacted to one edge. Each edge is indexed by the hash of its prefix at the depth
with the most trailing zero bits (its handle), so a longest prefix match takes a logarithmic number of lookups.
"""

from __future__ import annotations

import random
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh3_128_digest

ROOT_HASH = bytes(16)


class Conversation(NamedTuple):
    """The digests and sizes of a conversation's turns. `prefixes[d]` is the hash of the first `d` turns.

    For a section of a longer conversation, `skipped` is the offset from local to absolute depth. A section may
    also carry the leaf counts and savings of the sections that follow it.
    """

    id: int
    turns: Sequence[bytes]
    sizes: Sequence[int]
    prefixes: Sequence[bytes]
    skipped: int = 0
    leaves_beyond: int = 0
    saved_beyond: int = 0

    @classmethod
    def of(
        cls, id: int, turns: Sequence[bytes], sizes: Sequence[int], *section_fields: int
    ) -> Conversation:
        prefixes = accumulate(
            turns,
            lambda prefix, turn: xxh3_128_digest(prefix + turn),
            initial=ROOT_HASH,
        )
        return cls(id, turns, sizes, list(prefixes), *section_fields)


@dataclass(eq=False, slots=True)
class Edge:
    """A compacted edge covering the prefixes of `witness` with more than `top` and at most `depth` turns.

    `children` maps each next turn to its child edge, and `ends` lists the conversations that terminate here.
    """

    witness: Conversation
    top: int
    depth: int
    children: dict[bytes, Edge] = field(default_factory=dict)
    ends: list[Conversation] = field(default_factory=list)


class Node(NamedTuple):
    """A prefix, with aggregates over the shard's conversations that start with it."""

    node: bytes
    parent: bytes | None
    turn_digest: bytes | None
    depth: int
    size: int
    conv_id: int
    parent_conv_id: int | None
    n_convs: int
    n_children: int
    n_leaves: int
    saved: int
    ends: Sequence[int]


def two_fattest(low: int, high: int) -> int:
    """Return the 2-fattest number in (`low`, `high`]: the one with the most trailing zero bits."""
    return high & -1 << (low ^ high).bit_length() - 1


class CompactedTrie:
    """A compacted trie over one or more conversations."""

    def __init__(self, conversations: Sequence[Conversation]):
        """Insert in random order and in batches of doubling size, so that conflicts over a new edge are rare."""
        self._root = Edge(conversations[0], -1, 0)
        self._handles: dict[bytes, Edge] = {}
        pending = random.Random(0).sample(conversations, len(conversations))
        deferred = []
        batch_size = 1
        while pending or deferred:
            deferred = self._insert(deferred + pending[:batch_size])
            pending = pending[batch_size:]
            batch_size = 2 * batch_size

    def exit_of(self, conversation: Conversation) -> tuple[Edge, int]:
        """Return the edge containing the longest matching prefix of `conversation`, and that prefix's depth."""
        prefixes = conversation.prefixes
        edge = self._root
        high = len(conversation.turns)
        while edge.depth < high:
            probe_depth = two_fattest(edge.depth, high)
            if matched_edge := self._handles.get(prefixes[probe_depth]):
                edge = matched_edge
            else:
                high = probe_depth - 1
        # If the conversation exits an edge above its handle, the search stops at that edge's parent.
        if (
            edge.depth < len(conversation.turns)
            and prefixes[edge.depth] == edge.witness.prefixes[edge.depth]
        ):
            edge = edge.children.get(conversation.turns[edge.depth], edge)
        depths = range(edge.top + 1, min(edge.depth + 1, len(prefixes)))
        edge_prefixes = edge.witness.prefixes
        return edge, edge.top + bisect_left(
            depths, True, key=lambda depth: prefixes[depth] != edge_prefixes[depth]
        )

    def _file(self, edge: Edge) -> None:
        self._handles[edge.witness.prefixes[two_fattest(edge.top, edge.depth)]] = edge

    def _shorten(self, edge: Edge, depth: int) -> None:
        """Split `edge` at `depth`, making the remainder its only child."""
        if depth < edge.depth:
            child = Edge(edge.witness, depth, edge.depth, edge.children, edge.ends)
            edge.depth, edge.children, edge.ends = (
                depth,
                {edge.witness.turns[depth]: child},
                [],
            )
            self._file(edge)
            self._file(child)

    def _insert(self, batch: Sequence[Conversation]) -> list[Conversation]:
        """Look up the whole batch, then insert it. Return the conversations deferred by a conflict over a new edge."""
        by_exit, deferred = defaultdict(list), []
        for conversation in batch:
            by_exit[self.exit_of(conversation)].append(conversation)
        for (edge, depth), conversations in sorted(
            by_exit.items(), key=lambda entry: -entry[0][1]
        ):
            self._shorten(edge, depth)
            for conversation in conversations:
                if depth == len(conversation.turns):
                    edge.ends.append(conversation)
                elif (turn := conversation.turns[depth]) in edge.children:
                    deferred.append(conversation)
                else:
                    edge.children[turn] = Edge(
                        conversation,
                        depth,
                        len(conversation.turns),
                        ends=[conversation],
                    )
                    self._file(edge.children[turn])
        return deferred

    def nodes(self) -> Iterator[Node]:
        """Expand every edge into one node per turn, bottom-up."""
        edges = [self._root]
        for edge in edges:
            edges += edge.children.values()
        top_nodes: dict[Edge, Node] = {}
        for edge in reversed(edges):
            children = [top_nodes.pop(child) for child in edge.children.values()]
            *lower_nodes, top_nodes[edge] = _expand_edge(edge, children)
            yield from (
                child._replace(parent_conv_id=top_nodes[edge].conv_id)
                for child in children
            )
            yield from lower_nodes
        yield top_nodes[self._root]._replace(parent_conv_id=None)


def _expand_edge(edge: Edge, children: Sequence[Node]) -> Iterator[Node]:
    """Yield an edge's nodes bottom-up, given the children of its deepest node."""
    _, turns, sizes, prefixes, depth_offset, *_ = edge.witness
    n_children = len(children)
    ends = sorted(conv.id for conv in edge.ends)
    min_id = min([*ends, *(child.conv_id for child in children)])
    n_convs = len(ends) + sum(child.n_convs for child in children)
    n_leaves = (sum(child.n_leaves for child in children) or 1) + sum(
        conv.leaves_beyond for conv in edge.ends
    )
    saved = sum(child.saved for child in children) + sum(
        conv.saved_beyond for conv in edge.ends
    )
    for index in range(edge.depth, edge.top, -1):
        parent, turn, size = (
            (prefixes[index - 1], turns[index - 1], sizes[index - 1])
            if index
            else (None, None, 0)
        )
        depth = depth_offset + index if index else 0
        saved = saved + (n_convs - 1) * size
        yield Node(
            prefixes[index],
            parent,
            turn,
            depth,
            size,
            min_id,
            min_id,
            n_convs,
            n_children,
            n_leaves,
            saved,
            ends,
        )
        n_children, ends = 1, []
