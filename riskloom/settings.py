"""Helpers for applying partial overrides to default configs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import fields, replace
from typing import Any

Overrides = Mapping[str, Any]


def _validate_known_names(
    names: Iterable[str], known_names: Iterable[str], description: str
) -> None:
    if unknown_names := sorted(set(names) - set(known_names)):
        raise ValueError(
            f"Unknown {description} {unknown_names}; choose from {sorted(known_names)}"
        )


def apply_overrides[Settings](
    defaults: Settings, overrides: Overrides | None
) -> Settings:
    """Return a copy of the `defaults` dataclass with `overrides` applied."""
    _validate_known_names(
        overrides or {}, [field.name for field in fields(defaults)], "settings"
    )
    return replace(defaults, **(overrides or {}))


def apply_overrides_by_name[Settings](
    defaults: Mapping[str, Settings], overrides: Overrides | None
) -> dict[str, Settings]:
    """Return each config in `defaults` with the overrides listed under its name applied."""
    _validate_known_names(overrides or {}, defaults, "models")
    return {
        name: apply_overrides(config, (overrides or {}).get(name))
        for name, config in defaults.items()
    }
