"""Telling cheaply, in built-in functions, which pages repeat another page of their host.

The hashes of a page's shingles are dealt out to bands, and the few smallest of a band make its key (Li, Owen and
Zhang, 2012). Near copies share many of their keys, and pages with a paragraph in common hardly any. This is an
estimate, good enough to count a group of copies once; `jaccard` finds the groups exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import let, extract_words
from riskloom.llm.workspace import Workspace
from riskloom.runtime import join_skewed

SHINGLE_WORDS = 5
BANDS = 16
HASHES_PER_KEY = 3
# So many of the smallest hashes fill nearly all bands.
SKETCH_HASHES = 128
# A page is a copy if one in so many of its keys belongs to a page that comes before it.
KEYS_PER_MATCH = 6


def band_keys(text: Column) -> Column:
    """The keys of the bands that the text fills. A text too short for any has the one key of its words."""

    def smallest_hashes(words: Column) -> Column:
        def shingle_at(start: Column) -> Column:
            return F.xxhash64(
                *(F.get(words, start + step) for step in range(SHINGLE_WORDS))
            )

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
        )
        return F.array_distinct(
            F.slice(F.sort_array(F.transform(starts, shingle_at)), 1, SKETCH_HASHES)
        )

    def keys(hashes: Column) -> Column:
        def smallest_of(band: Column) -> Column:
            return F.slice(
                F.filter(hashes, lambda value: value.bitwiseAND(BANDS - 1) == band),
                1,
                HASHES_PER_KEY,
            )

        bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), smallest_of)
        full = F.filter(bands, lambda band: F.size(band) == HASHES_PER_KEY)
        chosen = let(
            full,
            lambda found: F.when(F.size(found) > 0, found).otherwise(F.array(hashes)),
        )
        return F.transform(chosen, lambda band: F.xxhash64(band))

    return let(let(extract_words(F.lower(text)), smallest_hashes), keys)


def find_near_duplicate_pages(pages: DataFrame, workspace: Workspace) -> DataFrame:
    """Of the rows (page, host, text), each `page` that repeats another of its host.

    Pages come in the order of a hash, so of every group of copies the first is not returned. Texts are not shuffled.
    """
    sketches = workspace.stage(
        pages.select("page", "host", band_keys(F.col("text")).alias("keys"))
    )
    keys = sketches.selectExpr(
        "page",
        "xxhash64(page) AS place",
        "size(keys) AS n_keys",
        "host",
        "explode(keys)",
    )
    keys = keys.withColumn("key", F.xxhash64("host", "col")).drop("host", "col")
    holders = keys.groupBy("key").agg(
        F.min("place").alias("first_place"), F.count("*").alias("holders")
    )
    shared = join_skewed(
        keys, workspace.stage(holders.filter("holders > 1")), ["key"], "holders"
    )
    matches = (
        shared.filter("first_place < place")
        .groupBy("page", "n_keys")
        .agg(F.collect_set("key").alias("matches"))
    )
    return workspace.stage(
        matches.filter(f"{KEYS_PER_MATCH} * size(matches) >= n_keys").select("page")
    )
