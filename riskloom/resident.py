"""Cache rows on the executors as NumPy blocks for iterative training that scans them hundreds of times.

A DataFrame job would be replanned and would convert every row to Arrow on each iteration. Here the rows are converted
once, and each iteration is one short RDD job that returns sums. Blocks are keyed by fit ID (`fit`), so a single job
serves all cross-validation folds.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import CPickleSerializer
from pyspark.sql import DataFrame, SparkSession

from riskloom.kernels.arrays import split_batches_by_fit, groups
from riskloom.runtime import get_shared_dir
from riskloom.sources.files import resolve_hadoop_path

MIN_TASK_ROWS = 25_000
MAX_BLOCK_ROWS = 200_000
MAX_TASK_ROWS = 2_000_000
MAX_COALESCED_PARTITIONS = 16
STEPS_PER_CHECKPOINT = 12

# Maximum number of values that one iteration may return to the driver.
MAX_PASS_SUMS = 1 << 22

# Cache the pickled bytes as is. With PySpark's default storage level, every iteration would decompress and copy them.
DESERIALIZED_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

SumsByKey = dict[Hashable, np.ndarray]


def coalesce_by_row_count(rows: DataFrame, count: int) -> DataFrame:
    """Coalesce a DataFrame of `count` rows so each partition is large enough to justify a task on every iteration."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(
        max(
            min(math.ceil(count / MIN_TASK_ROWS), parallelism),
            math.ceil(count / MAX_BLOCK_ROWS),
            1,
        )
    )


def to_blocks(
    rows: DataFrame,
    convert_batch: Callable[[int, pa.RecordBatch], Sequence[np.ndarray]],
) -> RDD:
    """Convert `rows` to an RDD of `(fit_id, *arrays)` blocks using `convert_batch`.

    Each block holds up to roughly `MAX_BLOCK_ROWS` rows from a single fit.
    """
    max_block_rows = MAX_BLOCK_ROWS

    def serialize_block(
        fit_id: int, parts: list[Sequence[np.ndarray]]
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "block": [
                    pickle.dumps(
                        (fit_id, *map(np.concatenate, zip(*parts, strict=True)))
                    )
                ]
            }
        )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        for fit_id, batch in split_batches_by_fit(batches):
            buffers[fit_id].append(convert_batch(fit_id, batch))
            if sum(len(arrays[0]) for arrays in buffers[fit_id]) >= max_block_rows:
                yield serialize_block(fit_id, buffers.pop(fit_id))
        yield from (serialize_block(*entry) for entry in buffers.items())

    return rows.mapInArrow(build_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def rebalance_blocks(blocks: RDD, sizes: Sequence[int]) -> RDD:
    """Repartition the output of `to_blocks` into equal-sized partitions that fill complete task waves.

    `sizes` holds the row count of each fit. An iteration takes as long as its largest task, and each task returns
    partial sums for every fit it holds. The output therefore has few partitions, each with several blocks, and each
    fit spans as few partitions as possible.
    """
    total_rows = sum(sizes)
    parallelism = blocks.context.defaultParallelism
    max_block_rows = MAX_BLOCK_ROWS
    num_partitions = min(
        math.ceil(total_rows / MIN_TASK_ROWS),
        parallelism * math.ceil(total_rows / (parallelism * MAX_TASK_ROWS)),
    )

    def split_block(fit_id: int, *arrays: np.ndarray) -> Iterator[tuple[int, tuple]]:
        positions = sum(sizes[:fit_id]) + np.arange(len(arrays[0])) * sizes[
            fit_id
        ] // len(arrays[0])
        for partition_id, row_indices in groups(
            positions * num_partitions // total_rows
        ).items():
            yield partition_id, (fit_id, [values[row_indices] for values in arrays])

    def merge_slices(slices: Iterable[tuple[int, tuple]]) -> Iterator[tuple]:
        buffers = defaultdict(list)
        for _, (fit_id, arrays) in slices:
            buffers[fit_id].append(arrays)
            if sum(len(part[0]) for part in buffers[fit_id]) >= max_block_rows:
                yield fit_id, *map(
                    np.concatenate, zip(*buffers.pop(fit_id), strict=True)
                )
        yield from (
            (fit_id, *map(np.concatenate, zip(*parts, strict=True)))
            for fit_id, parts in buffers.items()
        )

    if num_partitions == blocks.getNumPartitions() == 1:
        return blocks
    return (
        blocks.flatMap(lambda block: split_block(*block))
        .partitionBy(num_partitions, int)
        .mapPartitions(merge_slices)
    )


@contextmanager
def cached(blocks: RDD) -> Iterator[RDD]:
    """Persist `blocks` for the duration of the context. Lost partitions are recomputed from lineage."""
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def sum_by_key(parts: RDD) -> SumsByKey:
    """Sum dictionaries of arrays by key, using a tree reduction deep enough to limit each task's fan-in."""

    def merge_sums(left: SumsByKey, right: SumsByKey) -> SumsByKey:
        return left | {
            key: left[key] + value if key in left else value
            for key, value in right.items()
        }

    return parts.treeReduce(
        merge_sums,
        max(math.ceil(math.log(parts.getNumPartitions(), MAX_COALESCED_PARTITIONS)), 1),
    )


def _cache_unbatched(rdd: RDD) -> RDD:
    """Cache `rdd` without batching. Spark can zip RDDs with matching batch sizes without reserializing in Python."""
    return rdd._reserialize(CPickleSerializer()).persist(DESERIALIZED_STORAGE_LEVEL)


class StatefulBlockCache:
    """Cache blocks once and pair each with a small state that is updated on every iteration.

    States are periodically checkpointed to the shared directory, so losing an executor only requires recomputing the
    iterations since the last checkpoint.
    """

    def __init__(self, spark: SparkSession, blocks: RDD):
        get_shared_dir(spark)
        self._spark = spark
        self._blocks = _cache_unbatched(blocks)
        self._states: RDD | None = None
        self._steps, self._checkpoint = 0, None

    @property
    def pairs(self) -> RDD:
        """Return an RDD of `(block, state)` pairs. The state is None before the first iteration."""
        if self._states is None:
            return self._blocks.map(lambda block: (block, None))
        return self._blocks.zip(self._states).map(lambda pair: (pair[0], pair[1][0]))

    def step(
        self, update_state: Callable[[Any, Any], tuple[Any, SumsByKey]]
    ) -> SumsByKey:
        """Run one iteration and return the sums aggregated across all blocks.

        `update_state` takes a block and its current state, and returns the next state and the block's partial sums.
        """
        previous_states, self._states = self._states, _cache_unbatched(
            self.pairs.map(lambda pair: update_state(*pair))
        )
        self._steps += 1
        if should_checkpoint := self._steps % STEPS_PER_CHECKPOINT == 0:
            self._states.checkpoint()
        try:
            sums = sum_by_key(self._states.values())
        finally:
            if previous_states is not None:
                previous_states.unpersist()
        if should_checkpoint:
            self._replace_checkpoint(self._states.getCheckpointFile())
        return sums

    def _replace_checkpoint(self, new_path: str | None) -> None:
        if self._checkpoint:
            file_system, old_path = resolve_hadoop_path(self._spark, self._checkpoint)
            file_system.delete(old_path, True)
        self._checkpoint = new_path

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for rdd in (self._blocks, self._states):
            if rdd is not None:
                rdd.unpersist()
        self._replace_checkpoint(None)
