"""Online bin packing of token ids into windows with the sum-of-squares algorithm (Csirik et al., 2006)."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> Piece:
        return self._replace(start=self.start + start, ids=self.ids[start:end].copy())


def iter_document_pieces(
    doc_ids: pa.Array, tokens: pa.ListArray, eos_id: int
) -> Iterator[Piece]:
    """Yield each document as a single piece with `eos_id` appended."""
    token_ids = tokens.values.to_numpy()
    for doc_id, (start, end) in zip(
        doc_ids.to_pylist(), pairwise(tokens.offsets.to_pylist()), strict=True
    ):
        yield Piece(
            doc_id,
            end - start + 1,
            0,
            np.append(token_ids[start:end], np.int32(eos_id)),
        )


class LevelPacker:
    """Assigns each piece to the window that minimizes the sum of squared open-window counts per fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open_windows = 0
        self._at_level: list[list[list[Piece]]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a window leaves or reaches each level. Empty and full windows are excluded.
        self._leaving = np.concatenate([[0], np.full(capacity, np.inf)])
        self._reaching = np.concatenate([np.ones(capacity), [0]])

    def _recount(self, level: int) -> None:
        count = len(self._at_level[level])
        self._leaving[level] = 1 - 2 * count if count else np.inf
        self._reaching[level] = 1 + 2 * count

    def _take(self, level: int) -> list[Piece]:
        window = self._at_level[level].pop()
        self.open_windows -= 1
        self._recount(level)
        return window

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Pack a document, splitting it every `capacity` tokens, and yield full windows. Ties favor fuller windows."""
        for start in range(0, len(document.ids), self.capacity):
            piece = document.part(start, start + self.capacity)
            size = len(piece.ids)
            cost_deltas = self._leaving[:-size] + self._reaching[size:]
            level = self.capacity - size - int(cost_deltas[::-1].argmin())
            window = self._take(level) if level else []
            window.append(piece)
            if level + size == self.capacity:
                yield window
            else:
                self._at_level[level + size].append(window)
                self.open_windows += 1
                self._recount(level + size)

    def close(self, top_up: bool) -> Iterator[list[Piece]]:
        """Flush all open windows. With `top_up`, split the emptiest windows to fill the fullest."""
        windows = deque(
            self._take(level)
            for level, bucket in enumerate(self._at_level)
            for _ in range(len(bucket))
        )
        while windows:
            window = windows.pop()
            free_space = self.capacity - sum(len(piece.ids) for piece in window)
            while top_up and free_space and windows:
                piece = windows[0].pop()
                if len(piece.ids) > free_space:
                    windows[0].append(piece.part(free_space))
                elif not windows[0]:
                    windows.popleft()
                window.append(piece.part(0, free_space))
                free_space -= len(window[-1].ids)
            yield window
