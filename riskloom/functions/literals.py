"""Safe quoting and formatting of SQL identifiers and literals."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

_PLAIN_TEXT = re.compile(r"[^'\\$\x00-\x1f]*")


def quoted(name: str) -> str:
    """Quote a column name, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Return a full-precision double literal; a bare `0.1` would be parsed as a decimal."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def double_array_literal(values: Iterable[float]) -> str:
    """Return an array literal of doubles."""
    return f"array({', '.join(map(double, values))})"


def text(value: str | None) -> str:
    """Return a string literal, hex-encoding values that the SQL parser could reinterpret."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return (
        f"'{value}'"
        if _PLAIN_TEXT.fullmatch(value)
        else f"CAST(X'{value.encode().hex()}' AS STRING)"
    )


def texts(values: Iterable[str]) -> str:
    """Return an array literal typed as `array<string>`, even when empty."""
    return f"CAST(array({', '.join(map(text, values))}) AS array<string>)"
