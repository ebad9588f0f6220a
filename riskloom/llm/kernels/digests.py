"""Sorted arrays of 64-bit keys and their full strings, memory-mapped so that lookups do not load whole files."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def serialize_shard(entries: pa.Table) -> pa.Table:
    """Serialize (key, rule, blocked) entries as an uncompressed Arrow IPC stream, sorted by key."""
    entries = entries.select(["key", "rule", "blocked"]).sort_by("key").combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, entries.schema) as writer:
        writer.write_table(entries)
    return pa.table({"content": [sink.getvalue().to_pybytes()]})


class DigestArray:
    """An index of memory-mapped shards, partitioned by `key % shard_count`."""

    def __init__(self, paths: Iterable[str], shard_count: int):
        self._shards = [
            pa.ipc.open_stream(pa.memory_map(path)).read_next_batch() for path in paths
        ]
        self._shard_count = shard_count

    def probe(
        self, keys: np.ndarray, strings: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each string by its key and return the `found` and `blocked` masks."""
        found, blocked = np.zeros((2, len(keys)), bool)
        shard_ids = keys % self._shard_count
        for shard in self._shards:
            shard_keys = shard["key"].to_numpy()
            pending = np.flatnonzero(shard_ids == shard_keys[0] % self._shard_count)
            positions = np.searchsorted(shard_keys, keys[pending])
            while len(pending):
                key_matches = (positions < len(shard_keys)) & (
                    shard_keys.take(positions, mode="clip") == keys[pending]
                )
                pending = pending[key_matches]
                positions = positions[key_matches]
                string_matches = np.asarray(
                    pc.equal(shard["rule"].take(positions), strings.take(pending))
                )
                found[pending[string_matches]] = True
                blocked[pending[string_matches]] = np.asarray(
                    shard["blocked"].take(positions[string_matches])
                )
                pending = pending[~string_matches]
                positions = positions[~string_matches] + 1
        return found, blocked
