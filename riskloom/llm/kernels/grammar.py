"""Batched Re-Pair grammar compression (Larsson and Moffat, 2000).

Re-Pair replaces the most frequent pair of adjacent symbols with a new symbol until no pair occurs twice. A
replacement can only lower the frequency of overlapping pairs. A pair that outranks all overlapping pairs
therefore keeps its occurrences until it is selected, so all such pairs can be replaced in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from riskloom.llm.kernels.texts import offsets_to_parent_indices

# 2^32 divided by the golden ratio. Its multiples break ties so that adjacent pairs tend to alternate in rank.
HASH_MULTIPLIER = 0x9E3779B1


class Derivation(NamedTuple):
    """The internal nodes of the derivation trees, sorted by `rule`. Rule ids are consecutive from 0.

    A node spans the words in [`start`, `stop`), and its right child begins at `middle`.
    """

    rule: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    stop: np.ndarray


def _select_pairs_to_replace(
    pair_ids: np.ndarray, overlaps_previous: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the occurrences to replace in this pass and of those whose pair repeats without overlap."""
    positions = np.arange(len(pair_ids))
    continues_run = overlaps_previous & (pair_ids == np.roll(pair_ids, 1))
    is_counted = (
        positions - np.maximum.accumulate(np.where(continues_run, 0, positions))
    ) & 1 == 0
    frequencies = np.bincount(pair_ids[is_counted])
    ranks = (
        frequencies << 32 | np.arange(len(frequencies)) * HASH_MULTIPLIER & 0xFFFFFFFF
    )[pair_ids]
    conflicts = np.flatnonzero(overlaps_previous & ~continues_run)
    is_selected = frequencies > 1
    is_repeated = is_selected[pair_ids]
    is_selected[pair_ids[conflicts - (ranks[conflicts] > ranks[conflicts - 1])]] = False
    return is_counted & is_selected[pair_ids], is_repeated


def _iter_replacement_passes(
    words: np.ndarray, splits: np.ndarray
) -> Iterator[Derivation]:
    """Yield the nodes created by each pass. A split point between two symbols is dropped once its pair is unique."""
    symbols, num_rules = words.astype(np.int64), 0
    stop_by_start = np.arange(1, len(words) + 1)
    start_by_stop = np.arange(-1, len(words))
    while len(splits):
        starts = start_by_stop[splits]
        pair_ids = pd.factorize(symbols[starts] << 32 | symbols[splits])[0]
        is_replaced, is_repeated = _select_pairs_to_replace(
            pair_ids, starts == np.roll(splits, 1)
        )
        rule_indices, new_rules = pd.factorize(pair_ids[is_replaced])
        order = np.argsort(rule_indices, kind="stable")
        middles = splits[is_replaced][order]
        nodes = Derivation(
            num_rules + rule_indices[order],
            start_by_stop[middles],
            middles,
            stop_by_start[middles],
        )
        symbols[nodes.start], stop_by_start[nodes.start] = (
            len(words) + nodes.rule,
            nodes.stop,
        )
        start_by_stop[nodes.stop] = nodes.start
        splits = splits[is_repeated & ~is_replaced]
        num_rules = num_rules + len(new_rules)
        yield nodes


def _build_start_rules(
    bounds: np.ndarray, offsets: np.ndarray, first_rule: int
) -> Derivation:
    """Build a balanced tree over each text's remaining symbols, given the symbol boundaries."""
    symbol_offsets = np.searchsorted(bounds, offsets)
    text_indices = offsets_to_parent_indices(symbol_offsets)
    local_indices = np.arange(len(text_indices)) - symbol_offsets[text_indices]
    splits = np.flatnonzero(local_indices)
    half_spans = local_indices[splits] & -local_indices[splits]
    stops = bounds[
        np.minimum(splits + half_spans, symbol_offsets[text_indices[splits] + 1])
    ]
    return Derivation(
        first_rule + np.arange(len(splits)),
        bounds[splits - half_spans],
        bounds[splits],
        stops,
    )


def re_pair(words: np.ndarray, offsets: np.ndarray) -> Derivation:
    """Build one binary grammar per text. Word ids must be less than `len(words)` and not shared between texts."""
    is_split = np.ones(len(words) + 1, bool)
    is_split[offsets] = False
    passes = list(_iter_replacement_passes(words, np.flatnonzero(is_split)))
    is_boundary = np.ones_like(is_split)
    num_rules = 0
    for nodes in passes:
        is_boundary[nodes.middle], num_rules = (
            False,
            nodes.rule.max(initial=num_rules - 1) + 1,
        )
    passes.append(_build_start_rules(np.flatnonzero(is_boundary), offsets, num_rules))
    return Derivation(*map(np.concatenate, zip(*passes, strict=True)))
