"""Corpus-wide best-fit sequence packing, which only splits documents that are longer than a sequence.

Best-fit decreasing (Ding et al., 2024) is sequential: each document chunk (piece) takes the smallest gap that still
fits it once the longer pieces are placed. A gap is the remaining capacity of a sequence. This implementation matches
all pieces to gaps in parallel, in bulk-synchronous rounds:

1. New sequences are opened, but only as many as the longest unassigned pieces provably need.
2. Pieces and gaps are range-partitioned and sorted together by descending size, with gaps first on ties.
3. A prefix sum (the balance) adds 1 per gap and subtracts 1 per piece, as in parenthesis matching. Each range
   partition is scanned independently, starting from the total of the preceding partitions.
4. A piece's best fit, the smallest fitting gap not taken by an earlier piece, is the previous entry with the same
   balance. When pieces compete for a gap, the first in sort order gets it and the others get the next smallest.
5. Gaps shrink by the size of their assigned pieces, and unmatched pieces carry over to the next round.

About a dozen rounds suffice at any scale, and only counts per length are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import with_sql_columns
from riskloom.llm.columns import column, null_to_empty, unique_column_name
from riskloom.llm.kernels.chunks import build_library_encoder
from riskloom.llm.kernels.texts import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    slice_batches,
)
from riskloom.llm.tokenizer_files import read_tokenizer_definition
from riskloom.llm.workspace import Workspace
from riskloom.operators.rows import union_all
from riskloom.runtime import materialize, get_shuffle_partitions, create_small_dataframe

WINDOW = 4096
MAX_WINDOW = 1 << 20
MIN_RANGE_ROWS = 2_000
# Below this many pieces per sequence, a single piece more or less determines how much capacity is wasted.
FEW_PIECES = 4

# An entry with a `key` is a piece; otherwise it is its sequence's gap. A piece with a `sequence_id` has been placed.
IS_PLACED = "(key IS NOT NULL AND sequence_id IS NOT NULL)"


def chunk_documents(
    documents: DataFrame,
    tokenizer_file: str,
    window: int = WINDOW,
    end_id: int = 1,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces of at most `window` tokens, without a shuffle.

    Returns one row per piece: `doc_id`, the zero-based index `piece`, its `start` and `length` in the document, and
    its `ids` as little-endian 32-bit integers. Null or empty text yields only the end id, and long text is not
    truncated. Rows with a null or duplicate integer id are still processed; other columns are ignored.
    """
    _validate_window(window)
    # Python workers reuse a broadcast value across the job's tasks, which also preserves the encoder's word cache.
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": read_tokenizer_definition(tokenizer_file)}
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            if "encoder" not in tokenizer_broadcast.value:
                tokenizer_broadcast.value["encoder"] = build_library_encoder(
                    tokenizer_broadcast.value["definition"]
                )
            encoded = tokenizer_broadcast.value["encoder"](batch["text"])
            ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
            ).astype("<u4")
            doc_offsets = encoded.offsets.to_numpy() + np.arange(len(batch) + 1)
            doc_piece_offsets = sizes_to_offsets(-(-np.diff(doc_offsets) // window))
            doc_indices = offsets_to_parent_indices(doc_piece_offsets)
            piece_indices = np.arange(len(doc_indices)) - doc_piece_offsets[doc_indices]
            token_offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * window, len(ids)
            )
            buffers = [
                None,
                pa.py_buffer(token_offsets * ids.itemsize),
                pa.py_buffer(ids),
            ]
            token_bytes = pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary())
            columns = [
                batch["id"].take(doc_indices),
                piece_indices.astype(np.int32),
                piece_indices * window,
                np.diff(token_offsets),
                token_bytes,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    texts_df = documents.select(
        column(id).cast("long").alias("id"), null_to_empty(column(text)).alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _validate_window(window: int) -> None:
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"A sequence must hold between 1 and {MAX_WINDOW:,} tokens")


@dataclass(frozen=True)
class _SizeHistogram:
    """Counts of unassigned `pieces` and of `gaps`, indexed by size."""

    pieces: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, entries_df: DataFrame, window: int) -> _SizeHistogram:
        size_expr = F.expr(f"IF(size BETWEEN 1 AND {window}, size, 0)")
        counts = np.zeros((2, window + 1), np.int64)
        for is_gap, size, count in (
            entries_df.groupBy(F.isnull("key"), size_expr).count().collect()
        ):
            counts[int(is_gap), size] = count
        if counts[0, 0]:
            raise ValueError(f"Every piece must have a length between 1 and {window}")
        return cls(*counts)

    def sequences_needed(self) -> int:
        """Return a lower bound on the new sequences needed for the longest pieces, from piece and token counts."""
        window = len(self.pieces) - 1
        sizes = np.flatnonzero(self.pieces)[::-1]
        gap_sizes = np.flatnonzero(self.gaps)
        pieces_per_sequence = window // sizes[0]
        longest_sizes = sizes[
            sizes
            > (
                window / (pieces_per_sequence + 1)
                if pieces_per_sequence < FEW_PIECES
                else sizes[0] / pieces_per_sequence
            )
        ]
        available_slots = np.array(
            [self.gaps[gap_sizes] @ (gap_sizes // size) for size in longest_sizes]
        )
        excess_pieces = np.cumsum(self.pieces[longest_sizes]) - available_slots
        excess_tokens = np.cumsum(
            ((self.pieces - self.gaps) * np.arange(window + 1))[::-1]
        )[window - longest_sizes]
        return int(
            max(
                0,
                *-(-excess_pieces // (window // longest_sizes)),
                *-(-excess_tokens // window),
            )
        )

    def layout(self, new_sequences: int) -> list[tuple[int, bool, int, int, int]]:
        """Return (size, is_gap, slots per entry, start position, total slots) for each size bucket, in scan order.

        A gap gets one slot for each time the longest piece fits into it, or fewer if there are already enough slots.
        Gaps too small for any piece are considered closed and are excluded.
        """
        sizes, remaining_pieces, buckets = (
            np.flatnonzero(self.pieces).tolist(),
            int(self.pieces.sum()),
            [],
        )
        gap_counts = np.append(self.gaps[:-1], self.gaps[-1] + new_sequences).tolist()
        for size, count in enumerate(gap_counts[sizes[0] :], sizes[0]):
            if count:
                slots = min(size // sizes[-1], -(-remaining_pieces // count))
                remaining_pieces = max(remaining_pieces - slots * count, 0)
                buckets.append((size, True, max(slots, 1), max(slots, 1) * count))
        buckets = sorted(
            buckets + [(size, False, 1, int(self.pieces[size])) for size in sizes],
            reverse=True,
        )
        starts = accumulate((total for *_, total in buckets), initial=0)
        return [
            (*bucket, start, total)
            for (*bucket, total), start in zip(buckets, starts, strict=False)
        ]


def _assign_ranges(
    entries_df: DataFrame, layout: list[tuple[int, bool, int, int, int]]
) -> DataFrame:
    """Return one row per piece and per gap slot, with its sort `position` and its `range` partition.

    Partition boundaries come from the size counts, so no sampling is needed and a frequent size spans many partitions.
    The slots of a gap are adjacent, so it receives consecutively ranked pieces, as in the sequential algorithm.
    """
    spark = entries_df.sparkSession
    layout_df = create_small_dataframe(
        spark, layout, "size long, is_gap boolean, places int, first long, total long"
    )
    rows_per_range = max(
        MIN_RANGE_ROWS,
        sum(total for *_, total in layout) // get_shuffle_partitions(spark) + 1,
    )
    joined_df = with_sql_columns(entries_df, is_gap="key IS NULL").join(
        layout_df.hint("broadcast"), ["size", "is_gap"]
    )
    position_expr = "first + pmod(xxhash64(key, sequence_id), total)"
    slots_df = with_sql_columns(
        with_sql_columns(joined_df, place="explode(sequence(1, places))"),
        position=position_expr,
    )
    step_expr = "IF(is_gap, 1, -1) AS step"
    range_expr = f"int(position DIV {rows_per_range}) AS range"
    return slots_df.selectExpr(
        *entries_df.columns, "place", "position", step_expr, range_expr
    )


def _match_pieces_to_gaps(ranged_df: DataFrame) -> DataFrame:
    """Assign each piece the `sequence_id` of its best-fit gap, if any. A balance occurs at most twice per size."""
    range_sums = dict(ranged_df.groupBy("range").sum("step").collect())
    range_offsets = list(
        accumulate(
            (range_sums.get(range_id, 0) for range_id in range(max(range_sums))),
            initial=0,
        )
    )
    running_sum_expr = "sum(step) OVER (PARTITION BY range ORDER BY position, key, sequence_id, place ROWS UNBOUNDED PRECEDING)"
    balance_expr = f"from_json('{range_offsets}', 'array<long>')[range] + {running_sum_expr} + IF(step < 0, 1, 0)"
    balances_df = with_sql_columns(
        ranged_df.repartitionById(len(range_offsets), "range"), balance=balance_expr
    )
    best_fit_expr = "lag(sequence_id) OVER (PARTITION BY balance ORDER BY position)"
    return with_sql_columns(
        balances_df, sequence_id=f"coalesce(sequence_id, {best_fit_expr})"
    ).filter("place = 1")


def _apply_matches(matched_df: DataFrame) -> DataFrame:
    """Subtract the sizes of placed pieces from their gaps, and return all pieces along with the remaining gaps."""
    deltas_df = with_sql_columns(
        matched_df, debit=f"explode(IF({IS_PLACED}, array(false, true), array(false)))"
    )
    deltas_df = deltas_df.selectExpr(
        "IF(debit, NULL, key) AS key", "sequence_id", "IF(debit, -size, size) AS size"
    )
    return (
        deltas_df.groupBy("key", "sequence_id")
        .agg(F.sum("size").alias("size"))
        .filter("size > 0")
    )


def place_pieces(
    pieces_df: DataFrame, window: int = WINDOW, length: str = "length"
) -> DataFrame:
    """Pack pieces into sequences of at most `window` tokens, adding `sequence_id` and `offset` columns.

    Pieces are contiguous within a sequence. Equal-length pieces and duplicate rows are placed individually, and
    empty input yields empty output. Raises ValueError if a `length` is null or not between 1 and `window`. Existing
    `sequence_id` and `offset` columns are overwritten; other columns are shuffled once, after placement is computed.
    """
    _validate_window(window)
    spark = pieces_df.sparkSession
    key_col = unique_column_name(pieces_df, "key")
    with Workspace(spark, "best-fit") as workspace:
        staged_df = workspace.stage(
            pieces_df.drop("sequence_id", "offset").withColumn(
                key_col, F.monotonically_increasing_id()
            )
        )
        unassigned_df = staged_df.select(
            key_col, F.lit(None).cast("long"), column(length).cast("long")
        )
        round_dfs, num_sequences = [unassigned_df.toDF("key", "sequence_id", "size")], 0
        while (
            histogram := _SizeHistogram.of(
                entries_df := round_dfs[-1].filter(f"NOT {IS_PLACED}"), window
            )
        ).pieces.any():
            new_sequences = histogram.sequences_needed()
            num_partitions = min(
                new_sequences // MIN_RANGE_ROWS + 1, get_shuffle_partitions(spark)
            )
            new_sequences_df = spark.range(
                num_sequences,
                num_sequences + new_sequences,
                numPartitions=num_partitions,
            )
            candidates_df = entries_df.union(
                new_sequences_df.selectExpr("bigint(NULL)", "id", f"{window}L")
            )
            round_dfs.append(
                workspace.stage(
                    _apply_matches(
                        _match_pieces_to_gaps(
                            _assign_ranges(
                                candidates_df, histogram.layout(new_sequences)
                            )
                        )
                    )
                )
            )
            num_sequences += new_sequences
        end_offset_expr = "sum(size) OVER (PARTITION BY sequence_id ORDER BY size DESC, key ROWS UNBOUNDED PRECEDING)"
        placements_df = with_sql_columns(
            union_all(round_dfs).filter(IS_PLACED), offset=f"{end_offset_expr} - size"
        ).drop("size")
        return materialize(
            staged_df.join(
                placements_df.withColumnRenamed("key", key_col), key_col
            ).drop(key_col)
        )
