"""Build a trie of conversations to find shared prefixes and the savings from storing or encoding each only once.

Conversations are shuffled as turn digests and range-partitioned into shards of bounded size, so a common prefix
or a large group of duplicates spans several shards. Each shard builds a z-fast trie and expands its edges.
Only its boundary nodes (`on_seam`), those on the paths to its first and last conversation, can also occur in other
shards, so only those are shuffled again for aggregation.

A conversation that is too long for one row is split into sections at fixed depths. The first section is processed
with the other conversations. Each later section starts with a synthetic prefix turn (`anchor`), a digest of all
preceding turns, and these sections form a second trie. An anchor's node (`joint`) covers the same conversations as
the node where the previous section ends, and is merged with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.columns import with_sql_columns
from riskloom.llm.columns import null_to_empty
from riskloom.llm.kernels.fat_trie import ROOT_HASH, Conversation, CompactedTrie, Node
from riskloom.llm.workspace import Workspace
from riskloom.operators.ordering import with_row_numbers
from riskloom.runtime import materialize_lookup, join_skewed, materialize

DIGEST_BYTES = 16
SHARD_NODES = 100_000
SECTION_TURNS = 10_000
SECTION_COLUMNS = ["skipped", "leaves_beyond", "saved_beyond"]
_NODE_TYPES = {
    "node": pa.binary(),
    "parent": pa.binary(),
    "turn_digest": pa.binary(),
    "ends": pa.list_(pa.int64()),
}
SHARD_SCHEMA = pa.schema(
    {name: _NODE_TYPES.get(name, pa.int64()) for name in Node._fields}
    | {"shard": pa.int64(), "on_seam": pa.bool_(), "below_seam": pa.bool_()}
)
NODE_COLUMNS = [name for name in Node._fields if name != "ends"]


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation trie. `nodes` has one row per distinct prefix of turns, starting with the root at `depth` 0.

    `node` and `parent` are prefix hashes. `n_convs` counts the conversations that start with the prefix; `conv_id`
    is their minimum ID, and `parent_conv_id` is the parent's. `n_leaves` counts the leaves in the node's subtree,
    and `saved` is the sum of `size * (n_convs - 1)` over that subtree.

    `ends` lists the `conv_ids` that end at each `node`, in ascending order. Long lists are split across several
    rows with non-overlapping ranges.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Join each node to the `role` and `text` of its last turn, so all conversations can be reconstructed."""
        contents = turns.select(
            *_turn_key_columns(), *_turn_content_columns()
        ).dropDuplicates(["conv_id", "turn_digest"])
        return self.nodes.join(contents, ["conv_id", "turn_digest"], "left").select(
            *NODE_COLUMNS, "role", "text"
        )


def _turn_content_columns() -> list[Column]:
    return [null_to_empty(F.col(name)).alias(name) for name in ("role", "text")]


def _turn_key_columns() -> list[Column]:
    role, text = _turn_content_columns()
    digest = F.substring(
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)),
        1,
        DIGEST_BYTES,
    )
    return [F.col("conv_id").cast("long").alias("conv_id"), digest.alias("turn_digest")]


def _steps(turns: DataFrame, size_of: Callable[[Column], Column]) -> DataFrame:
    """Project each turn to a `step` struct that omits the text and sorts in conversation order."""
    (conv_id, digest), (_, text) = _turn_key_columns(), _turn_content_columns()
    return turns.select(
        conv_id,
        F.struct("turn", digest, size_of(text).cast("long").alias("size")).alias(
            "step"
        ),
    )


def _collect_paths(steps: DataFrame, *keys: str) -> DataFrame:
    """Aggregate steps into one row per conversation or section, with the digests of its `turns` and their `sizes`."""
    paths = (
        steps.dropna(subset="conv_id")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
    )
    return paths.selectExpr(*keys, "steps.turn_digest AS turns", "steps.size AS sizes")


def find_long_conversations(
    turns: DataFrame, section_turns: int = SECTION_TURNS
) -> DataFrame:
    """Return a materialized lookup of the `conv_id`s that have too many turns to fit in one row."""
    return materialize_lookup(
        turns.groupBy("conv_id")
        .count()
        .where(f"count >= {section_turns}")
        .select("conv_id")
        .dropna()
    )


def _split_into_sections(
    steps: DataFrame, section_turns: int, workspace: Workspace
) -> DataFrame:
    """Split conversations into sections of at most `section_turns` turns, each starting at depth `top`.

    The last section is always shorter than the limit and may be empty.
    """
    steps_with_id = workspace.stage(
        steps.selectExpr("conv_id", "step.*", "monotonically_increasing_id() AS copy")
    )
    numbered = with_row_numbers(
        steps_with_id, ["conv_id"], ["turn", "turn_digest", "copy"]
    )
    start_depth_expr = f"(row_no - 1) DIV {section_turns} * {section_turns} AS top"
    section_steps = numbered.selectExpr(
        "conv_id", start_depth_expr, "struct(row_no, turn_digest, size) AS step"
    )
    section_starts = numbered.where(f"row_no % {section_turns} = 0").selectExpr(
        "conv_id", "row_no AS top"
    )
    return workspace.stage(
        _collect_paths(
            section_steps.unionByName(section_starts, allowMissingColumns=True),
            "conv_id",
            "top",
        )
    )


def _prepend_prefix_turns(sections: DataFrame) -> DataFrame:
    """Return the sections after the first, each prefixed with a zero-size turn representing all preceding turns."""
    digests = sections.selectExpr(
        "conv_id",
        "top",
        "xxhash64(0, top, turns) AS high",
        "xxhash64(1, top, turns) AS low",
    )
    over_earlier = "OVER (PARTITION BY conv_id ORDER BY top ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    anchors = with_sql_columns(
        digests,
        anchor=f"binary(concat(top, ':', bit_xor(high) {over_earlier}, ':', bit_xor(low) {over_earlier}))",
    )
    later_sections = sections.where("top > 0").join(anchors, ["conv_id", "top"])
    return with_sql_columns(
        later_sections,
        turns="array(anchor) || turns",
        sizes="array(0L) || sizes",
        skipped="top - 1",
    )


def _compute_descendant_totals(
    sections: DataFrame, anchor_nodes: DataFrame
) -> DataFrame:
    """Sum the leaf counts and savings below each section.

    Each anchor node's totals are attributed to its minimum `conv_id`, so every ancestor counts them once.
    """
    anchor_totals = anchor_nodes.selectExpr(
        "conv_id", "depth AS top", "n_leaves - 1 AS leaves", "saved"
    )
    over_later = "OVER (PARTITION BY conv_id ORDER BY top DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    total_exprs = (
        f"sum({name}) {over_later} AS {name}_beyond" for name in ("leaves", "saved")
    )
    return sections.join(anchor_totals, ["conv_id", "top"], "left").selectExpr(
        "conv_id", "top", *total_exprs
    )


def _build_shard_nodes(paths: DataFrame, shard_nodes: int) -> DataFrame:
    def iter_shards(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, list[Conversation]]]:
        conversations, n_nodes = [], 0
        for batch in batches:
            for *path, row_id in zip(*batch.to_pydict().values(), strict=True):
                conversations.append(Conversation.of(*path))
                n_nodes += len(conversations[-1].prefixes)
                if n_nodes >= shard_nodes:
                    yield row_id, conversations
                    conversations, n_nodes = [], 0
        if conversations:
            yield row_id, conversations

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, conversations in iter_shards(batches):
            boundary = {*conversations[0].prefixes, *conversations[-1].prefixes}
            rows = (
                (*node, shard_id, node.node in boundary, node.parent in boundary)
                for node in CompactedTrie(conversations).nodes()
            )
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=SHARD_SCHEMA
            )

    defaults = {name: "0L" for name in SECTION_COLUMNS if name not in paths.columns}
    paths = (
        with_sql_columns(paths, **defaults)
        .select("conv_id", "turns", "sizes", *SECTION_COLUMNS)
        .fillna(0, SECTION_COLUMNS)
    )
    sorted_paths = paths.repartitionByRange("turns", "conv_id").sortWithinPartitions(
        "turns", "conv_id"
    )
    return sorted_paths.withColumn("place", F.monotonically_increasing_id()).mapInArrow(
        build_partition, from_arrow_schema(SHARD_SCHEMA)
    )


def _merge_boundary_nodes(boundary_nodes: DataFrame) -> DataFrame:
    """Merge the per-shard aggregates of each boundary node.

    A node that also occurs in the previous shard adds its size to `saved` once more and is not counted as a new
    child. If it was a leaf there, that leaf is subtracted: it is either counted again here or has children.
    """
    prev_n_children = F.lag("n_children").over(
        Window.partitionBy("node").orderBy("shard")
    )
    flagged = boundary_nodes.withColumns(
        {
            "is_known": prev_n_children.isNotNull(),
            "was_leaf": prev_n_children.eqNullSafe(0),
        }
    )
    bottom_up_window = Window.partitionBy("shard", "is_known").orderBy(F.desc("depth"))
    corrections = {
        "n_children": -(F.row_number().over(bottom_up_window) > 1).cast("long"),
        "n_leaves": -F.max("was_leaf").over(bottom_up_window).cast("long"),
        "saved": F.sum("size").over(bottom_up_window),
    }
    corrected = {
        name: F.col(name) + F.when(F.col("is_known"), delta).otherwise(0)
        for name, delta in corrections.items()
    }
    agg_exprs = [
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in ("n_convs", *corrections)),
    ]
    return (
        flagged.withColumns(corrected)
        .groupBy("node", "parent", "turn_digest", "depth", "size")
        .agg(*agg_exprs)
    )


def _build_trie_from_paths(
    paths: DataFrame, shard_nodes: int, workspace: Workspace
) -> PrefixTrie:
    """Build a trie from `paths`. The result is only readable until `workspace` is cleaned up."""
    partial_nodes = workspace.stage(_build_shard_nodes(paths, shard_nodes))
    boundary_nodes = workspace.stage(
        _merge_boundary_nodes(partial_nodes.where("on_seam"))
    )
    parents = boundary_nodes.selectExpr(
        "node AS parent", "conv_id AS parent_conv_id", "n_children AS siblings"
    )
    children = (
        partial_nodes.where("below_seam AND NOT on_seam")
        .select(boundary_nodes.columns)
        .union(boundary_nodes)
    )
    nodes = (
        partial_nodes.where("NOT below_seam AND NOT on_seam")
        .unionByName(
            join_skewed(children, parents, ["parent"], "siblings"),
            allowMissingColumns=True,
        )
        .unionByName(boundary_nodes.where("depth = 0"), allowMissingColumns=True)
    )
    return PrefixTrie(
        nodes.select(NODE_COLUMNS),
        partial_nodes.where("size(ends) > 0").selectExpr("node", "ends AS conv_ids"),
    )


def _build_trie_with_sections(
    short_paths: DataFrame, sections: DataFrame, shard_nodes: int, workspace: Workspace
) -> PrefixTrie:
    """Build a trie from short conversations and the `sections` of long ones, in three passes regardless of depth."""
    later_sections = workspace.stage(_prepend_prefix_turns(sections))
    is_anchor = F.col("parent") == ROOT_HASH
    anchor_nodes = workspace.stage(
        _build_trie_from_paths(later_sections, shard_nodes, workspace).nodes.where(
            is_anchor
        )
    )
    descendant_totals = workspace.stage(
        _compute_descendant_totals(sections, anchor_nodes)
    )
    first_sections = sections.where("top = 0").join(
        descendant_totals, ["conv_id", "top"]
    )
    upper_trie = _build_trie_from_paths(
        short_paths.unionByName(first_sections, allowMissingColumns=True),
        shard_nodes,
        workspace,
    )
    lower_trie = _build_trie_from_paths(
        later_sections.join(descendant_totals, ["conv_id", "top"]),
        shard_nodes,
        workspace,
    )

    anchor_lookup = anchor_nodes.selectExpr(
        "conv_id", "depth", "node AS joint", "n_children AS branches"
    )
    nodes = upper_trie.nodes.union(lower_trie.nodes.where(~is_anchor)).join(
        anchor_lookup, ["conv_id", "depth"], "left"
    )
    nodes = workspace.stage(nodes)
    ends = upper_trie.ends.union(lower_trie.ends).join(
        nodes.where("joint IS NOT NULL"), "node", "left_anti"
    )
    merged_nodes = with_sql_columns(
        nodes, node="coalesce(joint, node)", n_children="coalesce(branches, n_children)"
    )
    return PrefixTrie(merged_nodes.select(NODE_COLUMNS), ends)


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size_of: Callable[[Column], Column] = F.length,
    shard_nodes: int = SHARD_NODES,
    section_turns: int = SECTION_TURNS,
) -> PrefixTrie:
    """Build a prefix trie from (conv_id, turn, role, text) rows. Two turns are equal if their role and text match.

    `conversations` may supply additional integer `conv_id`s; those without turns end at the root. `size_of` measures
    a text, in code points by default. Turns and prefixes are compared by 128-bit hash. Each row holds at most
    `section_turns` turns, and each task roughly `shard_nodes` nodes at a time; neither limit affects the trie's shape.

    A null role or text is treated as empty, a null `turn` sorts first, and rows with a null `conv_id` are dropped.
    Duplicate rows are separate turns, and ties on turn number are broken by digest. Texts of any length are hashed
    before the shuffle, and the input may be arbitrarily skewed by conversation. If there are no conversations, the
    trie has no nodes, not even a root. Other columns are ignored regardless of name.
    """
    if min(shard_nodes, section_turns) < 1:
        raise ValueError(
            "A shard must hold at least one node, and a section at least one turn"
        )
    all_steps = steps = _steps(turns, size_of)
    long_conv_ids = find_long_conversations(steps, section_turns)
    if conversations is not None:
        all_steps = steps.unionByName(
            conversations.select(_turn_key_columns()[0]), allowMissingColumns=True
        )
    with Workspace(turns.sparkSession, "prefix-trie") as workspace:
        if long_conv_ids.isEmpty():
            trie = _build_trie_from_paths(
                _collect_paths(all_steps, "conv_id"), shard_nodes, workspace
            )
        else:
            short_paths = _collect_paths(
                all_steps.join(long_conv_ids, "conv_id", "left_anti"), "conv_id"
            )
            sections = _split_into_sections(
                steps.join(long_conv_ids, "conv_id", "left_semi"),
                section_turns,
                workspace,
            )
            trie = _build_trie_with_sections(
                short_paths, sections, shard_nodes, workspace
            )
        return PrefixTrie(materialize(trie.nodes), materialize(trie.ends))
