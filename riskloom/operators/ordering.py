"""Ranks and running totals over groups of any size.

A window partitioned by label or model sorts the whole group in one task. To avoid that, each group
is range-partitioned into slices and the window runs within each slice. The totals of the preceding
slices are then added as offsets, from a lookup table with one row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.columns import KEY_COLUMN, with_sql_columns, to_aliased_columns
from riskloom.functions.draws import DEFAULT_SEED, pick, uniform
from riskloom.functions.literals import quoted
from riskloom.operators.rows import join_groups
from riskloom.runtime import materialize_lookup, materialize, get_shuffle_partitions

RANDOM_SLICES_PER_PARTITION = 16


def _assign_range_slices(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the range partition ID as `_slice`. Boundaries are sampled, so materialize the result to keep them stable."""
    sort_keys = {f"_order_{index}": sql for index, sql in enumerate(order)}
    partitioned = (
        with_sql_columns(rows, **sort_keys)
        .repartitionByRange(*by, *sort_keys)
        .drop(*sort_keys)
    )
    return materialize(with_sql_columns(partitioned, _slice="spark_partition_id()"))


def _compute_running_totals(
    sliced: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, str],
    look_ahead: bool = False,
) -> DataFrame:
    group_columns = [quoted(name) for name in by]
    order_sql = ", ".join(order)
    slice_window = (
        f"PARTITION BY {', '.join([*group_columns, '_slice'])} ORDER BY {order_sql}"
    )
    group_window = f"PARTITION BY {', '.join(group_columns)}" if by else ""
    offset_window = f"{group_window} ORDER BY _slice"

    slice_aggs = {}
    offset_exprs = {}
    local_exprs = {}
    output_exprs = {}
    for name, amount in amounts.items():
        slice_aggs[f"_sum_{name}"] = f"sum({amount})"
        offset_exprs[f"_before_{name}"] = (
            f"sum(_sum_{name}) OVER ({offset_window}) - _sum_{name}"
        )
        offset_exprs[f"_total_{name}"] = f"sum(_sum_{name}) OVER ({group_window})"
        local_exprs[f"_running_{name}"] = (
            f"sum({amount}) OVER ({slice_window} ROWS UNBOUNDED PRECEDING)"
        )
        output_exprs[f"running_{name}"] = f"_before_{name} + _running_{name}"
        output_exprs[f"total_{name}"] = f"_total_{name}"
        if look_ahead:
            slice_aggs[f"_first_{name}"] = f"min_by({amount}, struct({order_sql}))"
            offset_exprs[f"_beyond_{name}"] = (
                f"lead(_first_{name}) OVER ({offset_window})"
            )
            local_exprs[f"_next_{name}"] = f"lead({amount}) OVER ({slice_window})"
            output_exprs[f"next_{name}"] = f"coalesce(_next_{name}, _beyond_{name})"

    slice_offsets = with_sql_columns(
        sliced.groupBy(*by, "_slice").agg(*to_aliased_columns(slice_aggs)),
        **offset_exprs,
    )
    joined = join_groups(
        with_sql_columns(sliced, **local_exprs),
        materialize_lookup(slice_offsets),
        [*by, "_slice"],
    )
    input_columns = [quoted(name) for name in sliced.columns if name != "_slice"]
    return joined.selectExpr(
        *input_columns, *(f"{sql} AS {name}" for name, sql in output_exprs.items())
    )


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    amounts: Sequence[str],
    look_ahead: bool = False,
) -> DataFrame:
    """Add `running_<amount>` and the group's `total_<amount>` for each column in `amounts`, which must be non-null.

    `order` lists SQL expressions that together are unique within a group, sorted ascending with nulls first.
    `look_ahead` also adds `next_<amount>`, the amount in the next row of the group.
    """
    amount_exprs = {name: quoted(name) for name in amounts}
    return _compute_running_totals(
        _assign_range_slices(rows, by, order), by, order, amount_exprs, look_ahead
    )


def _number_rows(
    sliced: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    running_counts = _compute_running_totals(sliced, by, order, {"rows": "1L"})
    return running_counts.withColumnsRenamed(
        {"running_rows": "row_no", "total_rows": "group_size"}
    )


def with_row_numbers(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `group_size` and a 1-based `row_no` within each group, in ascending `order`."""
    return _number_rows(_assign_range_slices(rows, by, order), by, order)


def random_order(
    salt: str, seed: int = DEFAULT_SEED, key: str = KEY_COLUMN
) -> list[str]:
    """Return sort expressions for a deterministic random order derived from the unique `key`."""
    return [uniform(quoted(key), salt, seed), quoted(key)]


def with_random_row_numbers(
    rows: DataFrame,
    by: Sequence[str],
    salt: str,
    seed: int = DEFAULT_SEED,
    key: str = KEY_COLUMN,
) -> DataFrame:
    """Add `row_no` and `group_size`, numbering rows in `random_order`.

    The random values are uniform, so equal-width ranges give balanced slices without sampling boundaries.
    """
    slice_count = RANDOM_SLICES_PER_PARTITION * get_shuffle_partitions(
        rows.sparkSession
    )
    sliced = with_sql_columns(
        rows, _slice=pick(str(slice_count), quoted(key), salt, seed)
    )
    return _number_rows(sliced, by, random_order(salt, seed, key))


def top_ranked(
    rows: DataFrame, order: Sequence[str], size: int, rank_column: str
) -> DataFrame:
    """Return the first `size` rows in ascending `order`, with a 1-based rank in `rank_column`."""
    keyed = rows.selectExpr(
        f"struct({', '.join(order)}) AS sort_key", "struct(*) AS content"
    )
    ranked = (
        keyed.orderBy("sort_key")
        .limit(size)
        .selectExpr("posexplode(sort_array(collect_list(struct(*))))")
    )
    return ranked.selectExpr(f"pos + 1 AS {quoted(rank_column)}", "col.content.*")
