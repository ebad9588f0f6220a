"""Periodic run detection. Runs are found once per grammar rule, then mapped to every occurrence of that rule.

A run crosses the split point between the two children of the lowest derivation tree node that contains it. The
words next to the split point recur one period earlier or later, so only those distances are candidate periods.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from riskloom.llm.kernels.grammar import Derivation, re_pair
from riskloom.llm.kernels.texts import sizes_to_offsets, offsets_to_parent_indices

UNIQUE = -1
TRIALS_PER_STEP = 1 << 20


class Runs(NamedTuple):
    """Intervals [`start`, `stop`) in which words `period` positions apart are equal."""

    start: np.ndarray
    stop: np.ndarray
    period: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[Runs]) -> Runs:
        return cls(
            *map(np.concatenate, zip(np.empty((3, 0), np.int64), *parts, strict=True))
        )

    def take(self, rows: np.ndarray) -> Runs:
        return Runs(*(values[rows] for values in self))


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Explode [start, stop) ranges into parallel arrays of range indices and values."""
    offsets = sizes_to_offsets(stops - starts)
    range_indices = offsets_to_parent_indices(offsets)
    return (
        range_indices,
        np.arange(offsets[-1]) + (starts - offsets[:-1])[range_indices],
    )


class RepeatedWindowIndex:
    """Collision-free ids for repeated windows of 1, 2, 4, ... words (Karp, Miller and Rosenberg, 1972)."""

    def __init__(self, words: np.ndarray):
        self._levels = [words.astype(np.int32)]
        while (self._levels[-1] != UNIQUE).any():
            self._levels.append(
                self._widened(self._levels[-1], 1 << len(self._levels) - 1)
            )

    @staticmethod
    def _widened(window_ids: np.ndarray, shift: int) -> np.ndarray:
        positions = np.flatnonzero(
            np.minimum(window_ids[:-shift], window_ids[shift:]) != UNIQUE
        )
        pair_ids = pd.factorize(
            window_ids[positions].astype(np.int64) << 32 | window_ids[positions + shift]
        )[0]
        widened_ids = np.full_like(window_ids, UNIQUE)
        widened_ids[positions] = np.where(
            np.bincount(pair_ids)[pair_ids] > 1, pair_ids, UNIQUE
        )
        return widened_ids

    def names(self, width: int) -> np.ndarray:
        """Return the id of the `width`-word window starting at each position."""
        level = min(width.bit_length(), len(self._levels)) - 1
        return (
            self._widened(self._levels[level], width - (1 << level))
            if width > 1 << level
            else self._levels[level]
        )

    def agreement(
        self,
        positions: np.ndarray,
        other: np.ndarray,
        limits: np.ndarray,
        backward: bool,
    ) -> np.ndarray:
        """Return the longest common extension of each pair of positions, in words, capped at `limits`.

        With `backward`, compare the words just before the positions instead of those starting at them.
        """
        lengths = np.zeros_like(limits)
        for level, window_ids in reversed(list(enumerate(self._levels))):
            rows = np.flatnonzero(lengths + (1 << level) <= limits)
            shifts = -lengths[rows] - (1 << level) if backward else lengths[rows]
            probe_ids = window_ids[positions[rows] + shifts]
            lengths[
                rows[
                    (probe_ids != UNIQUE)
                    & (probe_ids == window_ids[other[rows] + shifts])
                ]
            ] += (1 << level)
        return lengths


def _iter_candidate_matches(
    window_ids: np.ndarray, width: int, rules: Derivation
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (rule, earlier, later) batches locating two equal windows in a rule, one adjacent to its split point."""
    repeated_positions = np.flatnonzero(window_ids != UNIQUE)
    index = np.sort(
        window_ids[repeated_positions].astype(np.int64) << 32 | repeated_positions
    )
    for anchors in (rules.middle - width, rules.middle):
        candidate_rules = np.flatnonzero(
            (anchors >= rules.start) & (anchors + width <= rules.stop)
        )
        candidate_rules = candidate_rules[
            window_ids[anchors[candidate_rules]] != UNIQUE
        ]
        search_keys = window_ids[anchors[candidate_rules]].astype(np.int64) << 32
        lower = np.searchsorted(index, search_keys | rules.start[candidate_rules])
        upper = np.searchsorted(
            index, search_keys | rules.stop[candidate_rules] - width, side="right"
        )
        batch_bounds = (
            np.flatnonzero(np.diff(np.cumsum(upper - lower) // TRIALS_PER_STEP)) + 1
        )
        for batch in np.split(np.arange(len(candidate_rules)), batch_bounds):
            range_indices, entries = _expand_ranges(lower[batch], upper[batch])
            rule_ids = candidate_rules[batch][range_indices]
            matches = index[entries] & 0xFFFFFFFF
            rule_ids, matches = (
                rule_ids[matches != anchors[rule_ids]],
                matches[matches != anchors[rule_ids]],
            )
            yield rule_ids, np.minimum(anchors[rule_ids], matches), np.maximum(
                anchors[rule_ids], matches
            )


def _find_crossing_runs(
    words: np.ndarray, rules: Derivation, min_length: int
) -> Iterator[tuple[np.ndarray, Runs]]:
    """Given one node per rule, yield runs crossing its split point, clipped to the node and relative to its start."""
    # A run repeats at least `min_length` / 2 words, and at least half of those are on one side of the split point.
    index = RepeatedWindowIndex(words)
    width = -(-min_length // 4)
    for rule_ids, earlier, later in _iter_candidate_matches(
        index.names(width), width, rules
    ):
        node_start = rules.start[rule_ids]
        middle = rules.middle[rule_ids]
        period = later - earlier
        start = earlier - index.agreement(
            earlier, later, earlier - node_start, backward=True
        )
        stop = later + index.agreement(
            earlier, later, rules.stop[rule_ids] - later, backward=False
        )
        rows = np.flatnonzero(
            (stop - start >= np.maximum(2 * period, min_length))
            & (start < middle)
            & (middle < stop)
        )
        rows = rows[np.argsort(period[rows], kind="stable")]
        min_period_rows = rows[
            np.unique(start[rows] << 32 | stop[rows], return_index=True)[1]
        ]
        yield rule_ids[min_period_rows], Runs(
            start - node_start, stop - node_start, period
        ).take(min_period_rows)


def _merged(runs: Runs) -> Runs:
    """Merge runs of equal period that overlap by at least one period, then sort by start and period."""
    runs = runs.take(np.lexsort((runs.start, runs.period)))
    max_stop_keys = np.maximum.accumulate(runs.period << 32 | runs.stop)
    group_starts = np.flatnonzero(
        (runs.period << 32 | runs.start + runs.period)
        > np.append(0, max_stop_keys)[:-1]
    )
    merged = runs.take(group_starts)._replace(
        stop=np.maximum.reduceat(runs.stop, group_starts)
    )
    return merged.take(np.lexsort((merged.period, merged.start)))


def find_runs(word_ids: np.ndarray, offsets: np.ndarray, min_length: int) -> Runs:
    """Find the maximal runs spanning at least two periods and `min_length` words, each with its smallest period."""
    words = pd.factorize(offsets_to_parent_indices(offsets) << 32 | word_ids)[0]
    nodes = re_pair(words, offsets)
    rule_offsets = sizes_to_offsets(np.bincount(nodes.rule))

    def map_to_nodes(rule_ids: np.ndarray, runs: Runs) -> Runs:
        rows, node_ids = _expand_ranges(
            rule_offsets[rule_ids], rule_offsets[rule_ids + 1]
        )
        return Runs(
            runs.start[rows] + nodes.start[node_ids],
            runs.stop[rows] + nodes.start[node_ids],
            runs.period[rows],
        )

    first_nodes = Derivation(*(values[rule_offsets[:-1]] for values in nodes))
    return _merged(
        Runs.joined(
            map_to_nodes(*batch)
            for batch in _find_crossing_runs(words, first_nodes, min_length)
        )
    )


def is_repetition(runs: Runs, size: int) -> np.ndarray:
    """Return a mask over `size` words marking those that fall in a run after its first period."""
    opened, closed = (
        np.bincount(bounds, minlength=size + 1)
        for bounds in (runs.start + runs.period, runs.stop)
    )
    return np.cumsum(opened - closed)[:size] > 0
