"""Exact-size dataset splits and cross-validation folds, independent of row order and partitioning.

Input DataFrames must have one row per loan.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from riskloom.columns import (
    KEY_COLUMN,
    LABEL_COLUMN,
    with_sql_columns,
    to_aliased_columns,
)
from riskloom.functions.draws import DEFAULT_SEED
from riskloom.functions.parsing import loan_date
from riskloom.operators.ordering import (
    random_order,
    with_random_row_numbers,
    with_row_numbers,
)
from riskloom.operators.rows import join_groups, filter_settled
from riskloom.runtime import broadcast_if_small


def exact_fraction(share: float) -> Fraction:
    """Convert `share` to a fraction without floating-point error, so that 0.2 of 15 rows is exactly 3."""
    return Fraction(share).limit_denominator(10_000)


def _ceil_share_sql(count_sql: str, share: Fraction) -> str:
    return f"((({count_sql}) * {share.numerator} + {share.denominator - 1}) DIV {share.denominator})"


def stratified_split(
    loans: DataFrame,
    test_share: float = 0.2,
    validation_share: float = 0.15,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the settled loans with a random `split`, stratified by label. Holdout sizes are rounded up.

    Only the keys are ranked. Full rows are compared against two cutoffs per label, so they are not shuffled.
    """
    test_fraction = exact_fraction(test_share)
    validation_fraction = exact_fraction(validation_share)
    if (
        min(test_fraction, validation_fraction) < 0
        or test_fraction + validation_fraction >= 1
    ):
        raise ValueError(
            "The test and validation shares must be non-negative and leave rows to train on"
        )
    test_size_sql = _ceil_share_sql("group_size", test_fraction)
    validation_size_sql = _ceil_share_sql(
        f"group_size - {test_size_sql}", validation_fraction / (1 - test_fraction)
    )
    sort_key = f"struct({', '.join(random_order('split', seed))})"
    cutoff_exprs = {
        "_last_tested": f"max(IF(row_no <= {test_size_sql}, {sort_key}, NULL))",
        "_last_validated": f"max(IF(row_no <= {test_size_sql} + {validation_size_sql}, {sort_key}, NULL))",
    }
    ranked_df = with_random_row_numbers(
        filter_settled(loans).select(KEY_COLUMN, LABEL_COLUMN),
        [LABEL_COLUMN],
        "split",
        seed,
    )
    cutoffs_df = broadcast_if_small(
        ranked_df.groupBy(LABEL_COLUMN).agg(*to_aliased_columns(cutoff_exprs)),
        row_count=2,
    )
    split_sql = f"""CASE WHEN {sort_key} <= _last_tested THEN 'test'
                     WHEN {sort_key} <= _last_validated THEN 'validation' ELSE 'train' END"""
    return with_sql_columns(
        join_groups(loans, cutoffs_df, [LABEL_COLUMN]), split=split_sql
    ).drop(*cutoff_exprs)


def stratified_folds(
    loans: DataFrame, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random zero-based `fold`. Fold sizes differ by at most one, per label and overall.

    Repaid loans are assigned round-robin from the first fold up, and defaults from the last fold down,
    so the two labels' remainders overlap as little as possible.
    """
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    fold_sql = f"int(pmod(IF({LABEL_COLUMN} = 0, row_no - 1, -row_no), {folds}))"
    return with_sql_columns(
        with_random_row_numbers(loans, [LABEL_COLUMN], "fold", seed), fold=fold_sql
    ).drop("row_no", "group_size")


def ordered_split(
    loans: DataFrame, order: Sequence[str] | None = None, test_share: float = 0.2
) -> DataFrame:
    """Add `row_no` in ascending `order`, and a `split` that assigns the last rows to the test set.

    The default order is by issue date, with unparseable dates first. The loan id breaks ties.
    """
    numbered_df = with_row_numbers(
        loans, [], [*(order or [loan_date("string(issue_d)")]), KEY_COLUMN]
    )
    train_size_sql = (
        f"group_size - {_ceil_share_sql('group_size', exact_fraction(test_share))}"
    )
    return with_sql_columns(
        numbered_df, split=f"IF(row_no <= {train_size_sql}, 'train', 'test')"
    ).drop("group_size")


def split_by_date(loans: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Add the same `split` as `ordered_split` by issue date, without adding row numbers.

    Only the keys are ranked. Full rows are compared against the earliest test loan, so they are not shuffled.
    """
    sort_key = f"struct({loan_date('string(issue_d)')} AS issued, {KEY_COLUMN})"
    test_df = ordered_split(
        loans.select(KEY_COLUMN, "issue_d"), test_share=test_share
    ).filter("split = 'test'")
    cutoff_df = broadcast_if_small(
        test_df.selectExpr(f"min({sort_key}) AS _first_tested"), row_count=1
    )
    return with_sql_columns(
        loans.crossJoin(cutoff_df),
        split=f"IF({sort_key} >= _first_tested, 'test', 'train')",
    ).drop("_first_tested")
