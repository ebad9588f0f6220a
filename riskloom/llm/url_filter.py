"""Allow or block URLs using host and path rules, scaling to very large rule lists."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path, PurePosixPath

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.columns import (
    ascii_lower,
    column,
    null_to_empty,
    unique_column_name,
    with_struct_fields,
)
from riskloom.llm.kernels.digests import DigestArray, serialize_shard
from riskloom.llm.kernels.texts import sizes_to_offsets
from riskloom.runtime import collect_bounded, materialize, new_scratch_path
from riskloom.sources.files import read_json, write_json

ALLOW, BLOCK = "allow", "block"
SHARD_BYTES = 64 << 20
ENTRY_BYTES = 13
# Every executor keeps a copy of the index on local disk.
MAX_INDEX_BYTES = 64 << 30


def split_url(url: Column) -> Column:
    """Parse a URL into a struct of ASCII-lowercased `host` and `path`. Both are empty if the URL has no '://'."""
    host, path = (
        F.regexp_extract(null_to_empty(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.struct(ascii_lower(host).alias("host"), path.alias("path"))


def _key(rule: Column) -> Column:
    return F.xxhash64(rule)


def _count_host_labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def _build_index_entries(rules: DataFrame) -> DataFrame:
    host = ascii_lower(F.col("host"))
    path = null_to_empty(F.col("path"))
    verdict = F.col("verdict")
    is_well_formed = host.rlike(r"\A[^/?#]+\z") & path.rlike(r"\A(/[^?#]*)?\z")
    shape = F.struct(
        _count_host_labels(host).alias("labels"), F.length(path).alias("path_length")
    )
    valid_df = rules.filter(is_well_formed & verdict.isin(ALLOW, BLOCK))
    by_rule = valid_df.groupBy(F.concat(host, path).alias("rule"), shape.alias("shape"))
    return by_rule.agg(F.bool_or(verdict == BLOCK).alias("blocked")).withColumn(
        "key", _key(F.col("rule"))
    )


@dataclass(frozen=True)
class UrlIndex:
    """A sharded index of URL rules, stored as sorted arrays of xxhash keys alongside the full rule strings.

    `shapes` lists the distinct (host label count, path length) pairs among the rules. A URL is looked up
    once per shape, truncated to that shape.
    """

    folder: str
    shard_count: int
    shapes: list[list[int]]

    @classmethod
    def build(cls, rules: DataFrame, folder: str | None = None) -> UrlIndex:
        """Write an index of `rules` (host, path, verdict) to a new folder, by default in shared scratch storage.

        A null path matches all paths. If a rule appears with both verdicts, 'block' takes precedence. Rules that cannot
        match any URL, such as those without a host, are dropped, as are verdicts other than 'allow' and 'block'.
        """
        spark = rules.sparkSession
        entries_df = materialize(_build_index_entries(rules))
        sizes_df = entries_df.groupBy("shape").agg(
            F.sum(F.octet_length("rule") + ENTRY_BYTES)
        )
        bytes_by_shape = dict(collect_bounded(sizes_df, "shapes of URL rules"))
        total_bytes = sum(bytes_by_shape.values())
        if total_bytes > MAX_INDEX_BYTES:
            raise ValueError(
                f"The rules take {total_bytes:,} bytes; an index holds at most {MAX_INDEX_BYTES:,}"
            )
        layout = {
            "shard_count": total_bytes // SHARD_BYTES + 1,
            "shapes": sorted(map(list, bytes_by_shape)),
        }
        index = cls(folder or new_scratch_path(spark, "url-index"), **layout)

        sharded_df = entries_df.select(
            "key",
            "rule",
            "blocked",
            F.pmod("key", index.shard_count).cast("int").alias("shard"),
        )
        by_shard = sharded_df.repartitionById(index.shard_count, "shard").groupBy(
            "shard"
        )
        serialized_df = by_shard.applyInArrow(
            lambda table: serialize_shard(table), "content binary"
        )
        # The text format writes bytes verbatim, so each task's shard becomes one plain file.
        serialized_df.select(F.col("content").cast("string")).write.text(
            f"{index.folder}/shards", compression="none"
        )
        write_json(spark, layout, f"{index.folder}/layout.json")
        return index

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> UrlIndex:
        """Load an index written by `build`."""
        return cls(folder, **read_json(spark, f"{folder}/layout.json"))

    def _distribute(self, spark: SparkSession) -> list[str]:
        """Distribute the shards to all current and future executors and return their file names."""
        shard_paths = (
            spark.read.format("binaryFile").load(f"{self.folder}/shards").inputFiles()
        )
        for path in shard_paths:
            spark.sparkContext.addFile(path)
        return [PurePosixPath(path).name for path in shard_paths]

    def _candidates(self, host: Column, path: Column) -> Column:
        """Generate the candidate rule strings for this host and path, with their hash keys."""
        shapes = F.from_json(F.lit(str(self.shapes)), "array<array<int>>")
        applicable_shapes = F.filter(
            shapes,
            lambda shape: (shape[0] <= _count_host_labels(host))
            & (shape[1] <= F.length(path)),
        )

        def truncate_to_shape(shape: Column) -> Column:
            return F.concat(
                F.call_function("substring_index", host, F.lit("."), -shape[0]),
                F.left(path, shape[1]),
            )

        rules = F.transform(applicable_shapes, truncate_to_shape)
        return F.transform(
            rules, lambda rule: F.struct(_key(rule).alias("key"), rule.alias("rule"))
        )

    def _matches(self, spark: SparkSession, candidates: Column) -> Column:
        shard_names = self._distribute(spark)
        shard_count = self.shard_count

        @F.arrow_udf("array<struct<rule: string, blocked: boolean>>")
        def probe_index(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            shard_paths = [
                path
                for path in map(SparkFiles.get, shard_names)
                if Path(path).stat().st_size
            ]
            digests = DigestArray(shard_paths, shard_count)
            for batch in batches:
                keys, rules = batch.flatten().flatten()
                found, blocked = digests.probe(keys.to_numpy(), rules)
                matches = pa.StructArray.from_arrays(
                    [rules.filter(found), blocked[found]], ["rule", "blocked"]
                )
                yield pa.ListArray.from_arrays(
                    sizes_to_offsets(found)[
                        sizes_to_offsets(batch.value_lengths().to_numpy())
                    ],
                    matches,
                )

        return probe_index(candidates)

    def judge(
        self, pages: DataFrame, url_col: str = "url", default: str = ALLOW
    ) -> DataFrame:
        """Add each URL's `host`, `path`, best-matching `rule` and `verdict`, row by row and without a shuffle.

        A rule matches its host and all subdomains if its path is a prefix of the URL's. The longest rule wins,
        with ties going to the longer host. An unmatched URL, including a null or malformed one, gets a null rule
        and the `default` verdict. Duplicate rows get the same verdict, long URLs are not truncated, empty input
        gives empty output, and existing columns with any of the four output names are overwritten.
        """
        if default not in (ALLOW, BLOCK):
            raise ValueError(f"The default verdict must be {ALLOW!r} or {BLOCK!r}")

        def rank_match(match: Column) -> Column:
            rank = F.struct(
                F.length(match["rule"]),
                F.length(F.substring_index(match["rule"], "/", 1)),
            )
            verdict = F.when(match["blocked"], BLOCK).otherwise(ALLOW)
            return F.struct(
                rank.alias("rank"),
                match["rule"].alias("rule"),
                verdict.alias("verdict"),
            )

        parsed_df = with_struct_fields(pages, split_url(column(url_col)))
        matches_col = unique_column_name(pages, "matches")
        matches = self._matches(
            pages.sparkSession, self._candidates(F.col("host"), F.col("path"))
        )
        best_match = F.array_max(F.transform(column(matches_col), rank_match))
        decision_cols = {
            "rule": best_match["rule"],
            "verdict": F.coalesce(best_match["verdict"], F.lit(default)),
        }
        return (
            parsed_df.withColumn(matches_col, matches)
            .withColumns(decision_cols)
            .drop(matches_col)
        )
