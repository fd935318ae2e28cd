"""Arrays of numbers as Spark rows: many fingerprints travel in one row for each target, not one row each."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from launchpulse.llm.text_arrays import U64


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Even spread of 64-bit hashes over buckets."""
    return ((keys >> U64(32)) * U64(buckets) >> U64(32)).astype(np.int64)


def pack(target: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each value of ``target``, with the bytes of the entries that belong to it."""
    order = np.argsort(target, kind="stable")
    target = target[order]
    first = np.flatnonzero(np.diff(target, prepend=-1)) if len(target) else np.zeros(0, np.int64)
    cuts = np.append(first, len(target))
    rows = {"target": pa.array(target[first].astype(np.int64))}
    for name, values in columns.items():
        data = np.ascontiguousarray(values[order])
        offsets = (cuts * data.itemsize).astype(np.int32)
        rows[name] = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pa.record_batch(rows)


def unpack(rows: pa.Table, name: str, kind) -> np.ndarray:
    """All entries of a packed column, row after row."""
    parts = [np.frombuffer(x.as_buffer(), kind) for x in rows[name]]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def lengths(rows: pa.Table, name: str, size: int) -> np.ndarray:
    """Number of entries in each row."""
    return np.array([len(x.as_buffer()) // size for x in rows[name]], np.int64)
