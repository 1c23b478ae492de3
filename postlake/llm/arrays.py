"""Numeric arrays as compact binary values, for exchange between tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """Compress an array.  Bytes of equal weight lie together, so that small
    numbers in wide types take little room."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + (pa.compress(planes, codec="zstd", asbytes=True) if len(values) else b"")


def unpack(data: bytes, kind) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    if not n:
        return np.zeros(0, dtype=kind)
    planes = np.frombuffer(pa.decompress(data[8:], n * size, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def unpack_rows(table: pa.Table, name: str, kind) -> tuple[np.ndarray, np.ndarray]:
    """All arrays of a column, end to end, and where each row's begins and the last ends."""
    rows = [unpack(x, kind) for x in table.column(name).to_pylist()]
    return np.concatenate([np.zeros(0, dtype=kind), *rows]), np.cumsum([0, *map(len, rows)])
