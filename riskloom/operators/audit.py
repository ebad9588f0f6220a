"""Checks that oversampling added defaults to the training split and changed nothing else."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.columns import LABEL_COLUMN, SPLITS, to_aliased_columns

NATURAL_IMBALANCE = 2.0
CHECK_SCHEMA = "check_name string, passed boolean, required boolean"


@dataclass(frozen=True)
class SplitCounts:
    """Row counts per class for one split, and the number of rows with missing features."""

    repaid: int = 0
    defaulted: int = 0
    incomplete: int = 0

    @property
    def rows(self) -> int:
        return self.repaid + self.defaulted

    @property
    def imbalance(self) -> float | None:
        """The ratio of repaid to defaulted loans."""
        return self.repaid / self.defaulted if self.defaulted else None


class Check(NamedTuple):
    """The result of one audit check. A check that is not `required` is advisory and does not fail the job."""

    check_name: str
    passed: bool
    required: bool = True


def count_splits(df: DataFrame) -> dict[str, SplitCounts]:
    """Return the row counts for each split. A row is incomplete if it has a `vector` containing a null or NaN."""
    incomplete_sql = (
        "array_contains(vector, double('nan')) IS NOT FALSE"
        if "vector" in df.columns
        else "false"
    )
    agg_exprs = {
        "repaid": f"count_if({LABEL_COLUMN} = 0)",
        "defaulted": f"count_if({LABEL_COLUMN} = 1)",
        "incomplete": f"count_if({incomplete_sql})",
    }
    counts = {
        split: SplitCounts(*values)
        for split, *values in df.groupBy("split")
        .agg(*to_aliased_columns(agg_exprs))
        .collect()
    }
    return {split: counts.get(split, SplitCounts()) for split in SPLITS}


def audit_resampling(
    before: Mapping[str, SplitCounts], after: Mapping[str, SplitCounts]
) -> list[Check]:
    """Compare the splits before and after oversampling."""
    old_train = before["train"]
    new_train = after["train"]

    def is_unchanged(split: str) -> bool:
        return (before[split].repaid, before[split].defaulted) == (
            after[split].repaid,
            after[split].defaulted,
        )

    holdouts_imbalanced = all(
        (after[split].imbalance or 0) > NATURAL_IMBALANCE
        for split in ("validation", "test")
    )
    return [
        Check("train grew", new_train.rows > old_train.rows),
        Check("train defaults grew", new_train.defaulted > old_train.defaulted),
        Check("train non-defaults are unchanged", new_train.repaid == old_train.repaid),
        Check(
            "train imbalance fell",
            new_train.repaid * old_train.defaulted
            < old_train.repaid * new_train.defaulted,
        ),
        Check("validation is unchanged", is_unchanged("validation")),
        Check("test is unchanged", is_unchanged("test")),
        Check(
            "validation and test keep their imbalance",
            holdouts_imbalanced,
            required=False,
        ),
        Check(
            "no value is missing",
            not any(counts.incomplete for counts in after.values()),
        ),
    ]
