"""What-if search for recourse and advice: adjust a loan's features stepwise to bring its PD below a target."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.columns import (
    build_numeric_casts,
    with_sql_columns,
    with_sql_columns_no_pushdown,
)
from riskloom.functions.literals import double, quoted, text
from riskloom.models.scorer import Scorer


@dataclass(frozen=True, kw_only=True)
class FeatureAdjustment:
    """A change to a loan's features, defined as SQL expressions over its columns.

    `steps` is an array of integers in evaluation order, and `new_values` defines each changed
    column in terms of `step`. The adjustment is evaluated only for loans matching the `applies` predicate.
    """

    name: str
    steps: str
    new_values: Mapping[str, str]
    applies: str = "true"


def adjustment_case_sql(expressions: Iterable[str]) -> str:
    """Build a SQL CASE on `lever_no` from one expression per adjustment."""
    return f"CASE lever_no {' '.join(f'WHEN {index} THEN {sql}' for index, sql in enumerate(expressions))} END"


def find_first_passing_steps(
    loans: DataFrame, scorer: Scorer, adjustments: Sequence[FeatureAdjustment], key: str
) -> DataFrame:
    """Find the first step that brings `pd` strictly below `target_pd`, for each loan and adjustment.

    `loans` must also include the current `pd`. Scores are not necessarily monotonic in the step, so every
    step is scored. The result has `lever`, `lever_no`, `step`, `original_pd`, `target_pd` and `new_pd`, the
    changed columns, and their original values in the `before` struct.
    """
    changed_columns = list(
        dict.fromkeys(
            name for adjustment in adjustments for name in adjustment.new_values
        )
    )
    cast_exprs = dict.fromkeys(changed_columns, double(None)) | build_numeric_casts(
        loans, changed_columns
    )
    options_df = with_sql_columns(
        with_sql_columns(scorer.with_codes(loans), **cast_exprs, original_pd="pd"),
        before=f"struct({', '.join(changed_columns)})",
        lever_no=f"explode(sequence(0, {len(adjustments) - 1}))",
    )
    steps_sql = adjustment_case_sql(
        f"IF({adjustment.applies}, {adjustment.steps}, NULL)"
        for adjustment in adjustments
    )
    candidates_df = with_sql_columns_no_pushdown(
        options_df.selectExpr("*", f"posexplode({steps_sql}) AS (attempt, step)"),
        **{
            name: adjustment_case_sql(
                adjustment.new_values.get(name, name) for adjustment in adjustments
            )
            for name in changed_columns
        },
    )
    passing_df = with_sql_columns(
        scorer.score(candidates_df, ["pd"]).filter("pd < target_pd"),
        success_no=f"row_number() OVER (PARTITION BY {quoted(key)}, lever_no ORDER BY attempt)",
        lever=adjustment_case_sql(text(adjustment.name) for adjustment in adjustments),
        new_pd="pd",
    )
    return passing_df.filter("success_no = 1").select(
        key,
        "lever",
        "lever_no",
        "step",
        "original_pd",
        "target_pd",
        "new_pd",
        "before",
        *changed_columns,
    )
