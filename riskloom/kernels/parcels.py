"""Array serialization for shuffles. Values repeat within a column, so a columnar layout compresses far better."""

from __future__ import annotations

import pickle
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

CODEC = "zstd"
SIZE_BYTES = 8


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into one compressed payload, prefixed with its uncompressed size."""
    pickled = pickle.dumps(
        list(map(np.ascontiguousarray, arrays)), pickle.HIGHEST_PROTOCOL
    )
    return len(pickled).to_bytes(SIZE_BYTES) + pa.compress(pickled, CODEC, asbytes=True)


def unpack(parcel: bytes) -> Sequence[np.ndarray]:
    """Deserialize a payload from `serialize_arrays`. The round trip is lossless."""
    return pickle.loads(
        pa.decompress(parcel[SIZE_BYTES:], int.from_bytes(parcel[:SIZE_BYTES]), CODEC)
    )


def _deserialize_single_array(parcel: bytes) -> np.ndarray:
    return unpack(parcel)[0]


class CompressedArray:
    """Wraps an array for broadcasting. It is stored and pickled compressed, and unpickles as a plain array."""

    def __init__(self, array: np.ndarray):
        self._parcel = serialize_arrays(array)

    def __reduce__(self) -> tuple:
        return _deserialize_single_array, (self._parcel,)
