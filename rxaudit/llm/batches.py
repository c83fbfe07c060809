"""Texts of an Arrow batch in bounded parts, and as one run of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute


def chunks(batch: pa.RecordBatch, column: int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of a bounded amount of text; a longer text is a slice of its own."""
    lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    parts = np.cumsum(lengths.astype(np.int64)) // most_bytes
    edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(batch)]
    return (batch.slice(i, j - i) for i, j in zip(edges, edges[1:]) if j > i)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as UTF-8 bytes, and where each one stops; a null is empty."""
    lengths = pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    whole = b"".join(t for t in texts.cast(pa.large_binary()).to_pylist() if t)
    return np.frombuffer(whole, dtype=np.uint8), np.cumsum(lengths.astype(np.int64))
