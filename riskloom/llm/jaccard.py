"""Exact Jaccard self-join on word shingles using vertical partitioning, based on FS-Join (Rong et al., 2017).

Shingle hashes define a global order, which is partitioned into equal fragments. Documents are split along the
same boundaries and are never shuffled whole:

1. Each fragment counts its shingles. Shingles that occur once cannot contribute to any overlap and are pruned,
   as are documents that have too many of them.
2. Two similar documents must share one of their rarest shingles, so only such pairs are candidates (prefix filter),
   and only if their shingle bitmaps allow enough overlap (bitmap filter; Sandes et al., 2020).
3. Each fragment computes a candidate pair's partial overlap, and the partial overlaps are summed per pair.

Documents with identical shingle sets are processed once. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from riskloom.llm.columns import column, null_to_empty
from riskloom.llm.groups import connected_components, find_exact_duplicates
from riskloom.llm.kernels import shingles
from riskloom.llm.kernels.texts import slice_batches
from riskloom.llm.workspace import Workspace
from riskloom.runtime import (
    SMALL_TABLE_ROWS,
    materialize_lookup,
    join_skewed,
    materialize,
    get_shuffle_partitions,
    create_small_dataframe,
)

SHINGLES_PER_FRAGMENT = 1_500_000
MIN_HOT_COUNT = 1000
LANE_DOCUMENTS = 1024
# A document is first compared with a shingle's most representative document, then with growing samples of the
# posting list until all of it is covered. Each pass skips the pairs that earlier passes have already connected.
FIRST_REACH = 8
REACH_GROWTH = 32
POSTING_COLUMNS = ("id", "size", "shared", "signature", "rest")


@dataclass(frozen=True)
class JaccardConfig:
    """Two documents are linked if the Jaccard index of their `width`-word shingle sets is at least `threshold`.

    ASCII letters are lowercased. A text with fewer than `width` words is a single shingle, and a text with no words
    has no links. Overlaps are computed in `fragments` parts.
    """

    threshold: float = 0.8
    width: int = 5
    fragments: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.width, self.fragments) < 1:
            raise ValueError(
                "The threshold must lie above 0 and at most at 1; width and fragments must be positive"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap * self.ratio.denominator
            >= (size + other_size - overlap) * self.ratio.numerator
        )


class _FragmentJoin:
    """Intermediate tables of one join. `members` (id, size) lists all documents, `copies` those with identical sets."""

    def __init__(
        self,
        documents: DataFrame,
        id: str,
        text: str,
        similarity: JaccardConfig,
        workspace: Workspace,
    ):
        self._similarity = similarity
        self._workspace = workspace
        width = similarity.width
        texts = documents.select(
            column(id).cast("long").alias("id"),
            null_to_empty(column(text)).alias("text"),
        ).dropna()

        def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                shingles.summarize_shingle_sets(batch, width)
                for batch in slice_batches(batches)
            )

        schema = "id long, lot int, size long, digest binary, common array<long>"
        summaries = workspace.stage(texts.mapInArrow(summarize, schema))
        deduplicated = summaries.groupBy("id").agg(
            F.max(F.struct("size", "digest", "lot")).alias("set")
        )
        self.members = workspace.stage(deduplicated.select("id", "set.*"))
        self.copies = materialize_lookup(find_exact_duplicates(self.members))
        self._records = workspace.stage(self._cut(texts, self._hot_shingles(summaries)))

    @staticmethod
    def _hot_shingles(summaries: DataFrame) -> pa.Table:
        """Find shingles too frequent for one task. The count cutoff bounds the result to `SMALL_TABLE_ROWS` rows."""
        total = summaries.agg(F.sum(F.size("common"))).first()[0] or 0
        counts = (
            summaries.select(F.explode("common").alias("shingle"))
            .groupBy("shingle")
            .count()
        )
        return counts.filter(
            F.col("count") > max(MIN_HOT_COUNT, total / SMALL_TABLE_ROWS)
        ).toArrow()

    def _cut(self, texts: DataFrame, hot_shingles: pa.Table) -> DataFrame:
        """Return the prefix and the per-fragment shared shingles of every distinct set that may have a link."""
        width = self._similarity.width
        ratio = self._similarity.ratio
        fragments = self._similarity.fragments
        total = self.members.agg(F.sum("size")).first()[0] or 0
        n_partitions = get_shuffle_partitions(texts.sparkSession)
        n_groups = n_partitions * (total // (n_partitions * SHINGLES_PER_FRAGMENT) + 1)

        def partition_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                shingles.partition_by_fragment(batch, width, hot_shingles, n_groups)
                for batch in slice_batches(batches)
            )

        def group_by_destination(df: DataFrame) -> GroupedData:
            return df.repartitionById(n_partitions, "destination").groupBy(
                "destination"
            )

        schema = "destination int, ids array<long>, shingles array<long>"
        shared = group_by_destination(
            texts.mapInArrow(partition_shingles, schema)
        ).applyInArrow(
            lambda group: shingles.route_shared_shingles(group, hot_shingles, n_groups),
            f"{schema}, counts array<long>",
        )
        originals = self.members.filter("size > 0").join(
            self.copies.filter("id != original"), "id", "left_anti"
        )
        originals = originals.select(
            "id", "size", (F.col("lot") % n_groups).alias("destination")
        )
        return (
            group_by_destination(shared)
            .cogroup(group_by_destination(originals))
            .applyInArrow(
                lambda group, documents: shingles.build_records(
                    group, documents, ratio, fragments
                ),
                "id long, size long, shared long, signature array<long>, prefix array<long>, segments array<array<long>>",
            )
        )

    def postings(self) -> DataFrame:
        """Return one row per document and prefix `shingle`; `rest` counts its shingles no rarer than that one."""
        postings = self._records.select(
            "*", F.posexplode("prefix").alias("place", "shingle")
        )
        return postings.withColumn("rest", F.col("shared") - F.col("place")).select(
            "shingle", *POSTING_COLUMNS
        )

    def contested(self, postings: DataFrame, components: DataFrame) -> DataFrame:
        """Return the postings of shingles that still span multiple components.

        A shingle's `hub` is the most representative document of its largest component. Every cross-component link has
        an endpoint outside that component. `asks` flags those postings as probes if enough shingles remain to match.
        """
        labeled = postings.select("shingle", *POSTING_COLUMNS).join(
            materialize_lookup(components), "id", "left"
        )
        labeled = labeled.withColumn("component", F.coalesce("component", "id"))
        component_stats = labeled.groupBy("shingle", "component").agg(
            F.count("*").alias("holders"),
            F.min("size").alias("size"),
            F.min(F.struct(-F.col("shared") / F.col("size"), "size", "id")).alias(
                "typical"
            ),
        )
        stats = component_stats.groupBy("shingle").agg(
            F.sum("holders").alias("holders"),
            F.min("size").alias("smallest"),
            F.min(F.struct(-F.col("holders"), "typical", "component", "holders")).alias(
                "main"
            ),
        )
        n_outside_expr = "holders - main.holders AS outsiders"
        hub_expr = "main.typical.id AS hub"
        stats = stats.selectExpr(
            "shingle",
            "holders",
            "smallest",
            n_outside_expr,
            hub_expr,
            "main.component AS main",
        )
        joined = join_skewed(
            labeled,
            self._workspace.stage(stats.filter("outsiders > 0")),
            ["shingle"],
            "holders",
        )
        may_match = self._similarity.is_met(
            F.col("rest"), F.col("size"), F.col("smallest")
        )
        return self._workspace.stage(
            joined.withColumn("asks", (F.col("component") != F.col("main")) & may_match)
        )

    def candidates(self, postings: DataFrame, reach: int | None) -> DataFrame:
        """Pair each probe posting with its shingle's hub and about `reach` sampled postings, or all of them if None.

        Both sides are salted into lanes of bounded size per shingle, and each pair of lanes gets its own join key.
        """
        sample_size = (
            F.col("holders") if reach is None else F.least("holders", F.lit(reach))
        )
        is_sampled = (
            F.pmod(F.xxhash64("id"), 1 << 52) / (1 << 52) * F.col("holders")
            < sample_size
        )
        left_lanes, right_lanes = (
            F.floor(n_rows / LANE_DOCUMENTS) + 1
            for n_rows in (F.col("outsiders"), sample_size)
        )

        def add_salt(
            df: DataFrame,
            side: str,
            lanes: Column,
            other_side: str,
            other_lanes: Column,
        ) -> DataFrame:
            salt = F.pmod(F.xxhash64("id"), lanes).alias(f"{side}_lane")
            other_salts = F.explode(F.sequence(F.lit(0), other_lanes - 1)).alias(
                f"{other_side}_lane"
            )
            return df.select(
                "shingle",
                salt,
                other_salts,
                F.struct(*POSTING_COLUMNS, "component").alias(side),
            )

        left = add_salt(
            postings.filter("asks"), "one", left_lanes, "other", right_lanes
        )
        right = add_salt(
            postings.filter(is_sampled | (F.col("id") == F.col("hub"))),
            "other",
            right_lanes,
            "one",
            left_lanes,
        )
        pairs = left.join(right, ["shingle", "one_lane", "other_lane"]).filter(
            "one.component != other.component"
        )
        words = range(shingles.SIGNATURE_WORDS)
        hamming_distance = " + ".join(
            f"bit_count(one.signature[{word}] ^ other.signature[{word}])"
            for word in words
        )
        max_overlap = F.expr(
            f"least(one.rest, other.rest, (one.shared + other.shared - ({hamming_distance})) DIV 2)"
        )
        pairs = pairs.filter(
            self._similarity.is_met(max_overlap, F.col("one.size"), F.col("other.size"))
        )
        return self._workspace.stage(
            pairs.selectExpr("one.id AS one", "other.id AS other").distinct()
        )

    def links(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs (one, other) that meet the threshold, with their `jaccard` index.

        A hub's segments are replicated across salted lanes so that its pairs do not all land in one task.
        """

        def join_segments(pairs: DataFrame, side: str) -> DataFrame:
            records = self._records.select(
                F.col("id").alias(side), F.col("size").alias(f"{side}_size"), "segments"
            )
            exploded_segments = F.posexplode("segments").alias(
                "fragment", f"{side}_shingles"
            )
            return (
                records.join(materialize_lookup(pairs), side)
                .select("*", exploded_segments)
                .drop("segments")
            )

        pairs = candidates.withColumn(
            "lane",
            F.pmod(F.xxhash64("one"), get_shuffle_partitions(candidates.sparkSession)),
        )
        other_segments = join_segments(
            pairs.select("other", "lane").distinct(), "other"
        )
        joined = join_segments(pairs, "one").join(
            other_segments, ["fragment", "other", "lane"]
        )
        partial_overlap = F.size(F.array_intersect("one_shingles", "other_shingles"))
        overlaps = joined.groupBy("one", "other", "one_size", "other_size").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        linked = overlaps.filter(
            self._similarity.is_met(
                F.col("overlap"), F.col("one_size"), F.col("other_size")
            )
        )
        jaccard_expr = "overlap / (one_size + other_size - overlap) AS jaccard"
        return self._workspace.stage(linked.selectExpr("one", "other", jaccard_expr))

    def membership(self) -> DataFrame:
        """Return each document's `id`, `n_shingles` and `original` (the smallest id with an identical shingle set)."""
        joined = self.members.join(self.copies, "id", "left")
        return joined.selectExpr(
            "id", "size AS n_shingles", "coalesce(original, id) AS original"
        )


def _empty_components(documents: DataFrame) -> DataFrame:
    return create_small_dataframe(documents.sparkSession, [], "id long, component long")


def find_jaccard_components(
    documents: DataFrame,
    similarity: JaccardConfig = JaccardConfig(),
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its integer id, `n_shingles` and `component_id` (the smallest connected id).

    The result matches an all-pairs comparison. Pairs that are already connected are skipped, so a large cluster
    of near duplicates takes time linear in its size. Rows with a null id are dropped, and rows with the same id
    are assumed to be duplicates. Long texts are not truncated, empty input returns no rows, and other columns
    are ignored.
    """
    with Workspace(documents.sparkSession, "jaccard") as workspace:
        join = _FragmentJoin(documents, id, text, similarity, workspace)
        postings, components = join.postings(), _empty_components(documents)
        for sample_size in chain(
            [0], (FIRST_REACH * REACH_GROWTH**power for power in count(1))
        ):
            postings = join.contested(postings, components)
            max_postings = postings.filter("asks").agg(F.max("holders")).first()[0]
            if not max_postings:
                break
            is_last_pass = max_postings <= sample_size
            candidates = join.candidates(
                postings, None if is_last_pass else sample_size
            )
            if not (
                candidates.isEmpty() or (links := join.links(candidates)).isEmpty()
            ):
                components = connected_components(
                    components.union(links.select("one", "other"))
                )
            if is_last_pass:
                break
        labeled = join.membership().join(
            materialize_lookup(components.toDF("original", "component")),
            "original",
            "left",
        )
        component = F.coalesce("component", "original")
        return materialize(
            labeled.select(
                F.col("id").alias(id), "n_shingles", component.alias("component_id")
            )
        )


def find_jaccard_links(
    documents: DataFrame,
    similarity: JaccardConfig = JaccardConfig(),
    id: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct sets, and each document's set. Edge cases match `find_jaccard_components`.

    The first DataFrame has `first_id` < `second_id` and their `jaccard` index, where each id is the smallest among
    the documents with that shingle set. The second maps each document's id to that `original` and its `n_shingles`.
    """
    with Workspace(documents.sparkSession, "jaccard") as workspace:
        join = _FragmentJoin(documents, id, text, similarity, workspace)
        links = join.links(
            join.candidates(
                join.contested(join.postings(), _empty_components(documents)), None
            )
        )
        ordered = links.selectExpr(
            "least(one, other) AS first_id",
            "greatest(one, other) AS second_id",
            "jaccard",
        )
        return materialize(ordered.distinct()), materialize(
            join.membership().withColumnRenamed("id", id)
        )
