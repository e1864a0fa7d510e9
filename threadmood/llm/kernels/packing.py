"""Serialize numeric sequences as binary values, which are much smaller than rows or Spark arrays.

Signed integers are ids and counts. They are non-negative and usually small, so they are encoded as
varints (seven bits per byte). Hashes (unsigned) and doubles are stored as raw bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from threadmood.llm.kernels.arrays import sizes_to_offsets


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | 128
        has_more = np.flatnonzero(values > 127)
        positions = positions[has_more] + 1
        values = values[has_more] >> 7
    data[offsets[1:] - 1] &= 127
    return data, offsets


def _decode_varints(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.arange(len(values))
    while len(pending):
        has_more = np.flatnonzero(data[positions - 1] > 127)
        positions = positions[has_more] - 1
        pending = pending[has_more]
        values[pending] = values[pending] << 7 | data[positions] & 127
    return values


def pack(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Encode each segment between ``bounds`` as one binary value (by default, the whole array)."""
    bounds = np.array([0, len(values)]) if bounds is None else bounds
    if values.dtype == np.int64:
        data, offsets = _encode_varints(values)
        offsets = offsets[bounds]
    else:
        data = np.ascontiguousarray(values)
        offsets = bounds * values.itemsize
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a column of binary values into a single flat array."""
    data = b"".join(packed.to_numpy(zero_copy_only=False))
    if dtype == np.int64:
        return _decode_varints(np.frombuffer(data, np.uint8))
    return np.frombuffer(data, dtype)
