"""The common scoring interface for expected loss, stress tests, recourse and decisions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from riskloom.functions.literals import double

TARGETS = ("pd", "lgd", "ead")
MAX_EXPOSURE = 35_000.0
TARGET_RANGES = {"pd": (0.0, 1.0), "lgd": (0.0, 1.0), "ead": (0.0, MAX_EXPOSURE)}

# Clipping bounds for individual model outputs. EAD is capped only after blending.
OUTPUT_RANGES = {**TARGET_RANGES, "ead": (0.0, math.inf)}


class Scorer(Protocol):
    """Scores raw loans. Features are derived at scoring time, so they reflect any change to the inputs."""

    def with_codes(self, loans: DataFrame) -> DataFrame:
        """Precompute category codes so `score` can skip its joins on copies of `loans` with the same string values."""
        return loans

    def score(self, loans: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
        """Add or replace one column per target, leaving the rest of `loans` unchanged."""


def weighted_mean_sql(weights: Mapping[str, float]) -> str:
    """Return SQL for the weighted mean of the given expressions, or null if the weights sum to 0."""
    total = sum(weights.values())
    if total == 0:
        return double(None)
    return f"(({' + '.join(f'{double(weight)} * {sql}' for sql, weight in weights.items())}) / {double(total)})"
