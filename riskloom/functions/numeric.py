"""Numeric SQL expressions for data that may contain nulls, NaNs, infinities or zero denominators."""

from __future__ import annotations

from collections.abc import Sequence

from riskloom.functions.literals import double


def is_finite(x: str) -> str:
    """Check whether `x` is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"(abs(double({x})) < double('inf'))"


def finite(x: str) -> str:
    """Cast `x` to double, replacing NaN and infinite values with null."""
    return f"IF({is_finite(x)}, double({x}), NULL)"


def nan_to_null(x: str) -> str:
    """Replace NaN with null, preserving infinite values."""
    return f"IF(isnan({x}), NULL, {x})"


def clip_lower(x: str, low: float) -> str:
    """Clip `x` to a minimum of `low`. Unlike `greatest`, this preserves nulls."""
    return f"IF({x} < {double(low)}, {double(low)}, {x})"


def clip_upper(x: str, high: float) -> str:
    """Clip `x` to a maximum of `high`. Unlike `least`, this preserves nulls."""
    return f"IF({x} > {double(high)}, {double(high)}, {x})"


def clip(x: str, low: float, high: float) -> str:
    """Clip `x` to `[low, high]`, preserving nulls."""
    return f"IF({x} < {double(low)}, {double(low)}, {clip_upper(x, high)})"


def rate(numerator: str, denominator: str) -> str:
    """Compute `numerator / denominator`, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def sigmoid(x: str) -> str:
    """Convert the log-odds `x` to a probability."""
    return f"(1D / (1D + exp(-({x}))))"


def bucketize(x: str, edges: Sequence[float]) -> str:
    """Compute the zero-based bucket index of `x`, or null if it is outside the range of `edges`.

    Buckets are right-closed, and the first also includes the lowest edge. If edges are
    duplicated, the value is assigned to the first matching bucket.
    """
    when_clauses = " ".join(
        f"WHEN {x} <= {double(edge)} THEN {index}"
        for index, edge in enumerate(edges[1:])
    )
    return f"CASE WHEN {x} < {double(edges[0])} THEN NULL {when_clauses} END"
