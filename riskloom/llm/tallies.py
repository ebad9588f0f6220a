"""Count keys across a corpus, and sum their values per document from lookup tables of any size.

A model that grows with the corpus is too large to broadcast or to join with every token. Instead,
documents are grouped into blocks, and only each block's distinct keys are joined with the lookup
table. This limits skew: a key is looked up at most once per block, however frequent it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import column, null_to_empty
from riskloom.llm.kernels.texts import slice_batches
from riskloom.operators.rows import union_all
from riskloom.runtime import get_shuffle_partitions

BLOCK_BYTES = 24 << 20
MAX_PENDING_COUNTS = 2_000_000

# Maps a batch of texts to their 64-bit keys (at least one per text) and the per-text offsets.
KeyFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Lookup:
    """A lookup `table` with one row per `key`. `defaults` maps each value column to its default for missing keys."""

    keys: KeyFunction
    table: DataFrame
    defaults: Mapping[str, float]


def count_keys(
    documents: DataFrame, keys: KeyFunction, text: str = "text"
) -> DataFrame:
    """Return the `count` of each `key` across all texts, with map-side aggregation before the shuffle."""

    def merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(counts)
            .group_by("key", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns({"count_sum": "count"}).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for batch in slice_batches(batches):
            pending.append(
                pa.table(
                    np.unique(keys(batch["text"])[0], return_counts=True),
                    ["key", "count"],
                )
            )
            if sum(map(len, pending)) > MAX_PENDING_COUNTS:
                yield from merge_counts(pending)
                pending.clear()
        if pending:
            yield from merge_counts(pending)

    partial_counts = documents.select(
        null_to_empty(column(text)).alias("text")
    ).mapInArrow(count_partition, "key long, count long")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _partition_into_blocks(texts: DataFrame) -> tuple[DataFrame, int]:
    """Hash-partition texts into blocks of about `BLOCK_BYTES`. Return the DataFrame and its partition count."""
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    n_blocks = max(
        total_bytes // BLOCK_BYTES + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    n_partitions = min(n_blocks, get_shuffle_partitions(texts.sparkSession))
    block_id = F.pmod(F.xxhash64("id", "text"), n_blocks).cast("int")
    return (
        texts.withColumn("block", block_id).repartitionById(n_partitions, "block"),
        n_partitions,
    )


def sum_by_document(
    documents: DataFrame, *lookups: Lookup, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's id and the sum of each lookup's values over the keys of its text."""
    key_functions = [lookup.keys for lookup in lookups]
    defaults = [dict(lookup.defaults) for lookup in lookups]

    def build_key_requests(block: pa.Table) -> pa.Table:
        requests = []
        for lookup_id, keys in enumerate(key_functions):
            keys_per_batch = [
                pd.unique(keys(batch["text"])[0])
                for batch in slice_batches(block.to_batches())
            ]
            distinct_keys = pd.unique(np.concatenate(keys_per_batch))
            constants = (
                pa.repeat(value, len(distinct_keys))
                for value in (block["block"][0], pa.scalar(lookup_id, pa.int32()))
            )
            requests.append(
                pa.table([*constants, distinct_keys], ["block", "lookup", "key"])
            )
        return pa.concat_tables(requests)

    def sum_block(block: pa.Table, matches: pa.Table) -> pa.Table:
        result = {"id": block["id"]}
        for lookup_id, (keys, lookup_defaults) in enumerate(
            zip(key_functions, defaults, strict=True)
        ):
            lookup_rows = matches.select(["key", *lookup_defaults]).filter(
                matches["lookup"].to_numpy() == lookup_id
            )
            index = pd.Index(lookup_rows["key"].to_numpy())
            sums = []
            values = [
                np.append(lookup_rows[name].to_numpy(), default)
                for name, default in lookup_defaults.items()
            ]
            for batch in slice_batches(block.to_batches()):
                batch_keys, offsets = keys(batch["text"])
                positions = index.get_indexer(batch_keys)
                sums.append(
                    [
                        np.add.reduceat(value[positions], offsets[:-1])
                        for value in values
                    ]
                )
            result |= dict(
                zip(lookup_defaults, np.concatenate(sums, axis=1), strict=True)
            )
        return pa.table(result)

    blocks, n_partitions = _partition_into_blocks(
        documents.select(
            column(id).alias("id"), null_to_empty(column(text)).alias("text")
        )
    )
    tables = [
        lookup.table.select(
            F.lit(lookup_id).alias("lookup"),
            "key",
            *(F.col(n).cast("double") for n in lookup.defaults),
        )
        for lookup_id, lookup in enumerate(lookups)
    ]
    requests = blocks.groupBy("block").applyInArrow(
        build_key_requests, "block int, lookup int, key long"
    )
    matches = requests.join(union_all(tables), ["lookup", "key"]).repartitionById(
        n_partitions, "block"
    )
    fields = [
        f"id {blocks.schema['id'].dataType.simpleString()}",
        *(f"{n} double" for lookup_defaults in defaults for n in lookup_defaults),
    ]
    sums = (
        blocks.groupBy("block")
        .cogroup(matches.groupBy("block"))
        .applyInArrow(sum_block, ", ".join(fields))
    )
    return sums.withColumnRenamed("id", id)
