"""Deterministic random sampling based on a hash of the row key.

`rand(seed)` depends on partitioning and row order, so a retried task can produce different values. Hashing
the key gives each row the same value on every run. Samples with different salts are independent.
"""

from __future__ import annotations

from riskloom.functions.literals import text

DEFAULT_SEED = 42


def uniform(key: str, salt: str, seed: int = DEFAULT_SEED) -> str:
    """A uniform draw strictly between 0 and 1. `key` may list several columns."""
    return f"((shiftrightunsigned(xxhash64({text(salt)}, {seed}L, {key}), 12) + 0.5D) / {2**52}D)"


def pick(upper_bound: str, key: str, salt: str, seed: int = DEFAULT_SEED) -> str:
    """Sample an integer uniformly from 1 to `upper_bound`, inclusive."""
    return f"ceil({uniform(key, salt, seed)} * {upper_bound})"


def normal(key: str, salt: str, seed: int = DEFAULT_SEED) -> str:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = uniform(key, f"{salt}:radius", seed)
    angle = uniform(key, f"{salt}:angle", seed)
    return f"(sqrt(-2D * ln({radius})) * cos(2D * pi() * {angle}))"


def auditable_uniform(key: str, salt: str) -> str:
    """Derive a uniform sample from the MD5 of '<key>:<salt>', so an auditor can reproduce it in any database."""
    digest = f"md5(concat(string({key}), {text(':' + salt)}))"
    return f"((bigint(conv(substr({digest}, 1, 8), 16, 10)) + 0.5D) / {2**32}D)"
