"""Helpers for processing Arrow batches with bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20


def find_equal_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each maximal run of equal values."""
    bounds = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return [slice(start, end) for start, end in pairwise(bounds) if start < end]


def slice_by_bytes(texts: pa.Array, target_bytes: int = MEGABYTE) -> list[slice]:
    """Return consecutive slices of about ``target_bytes`` each, without splitting any text."""
    return find_equal_runs(
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // target_bytes
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by a numeric key so that no key spans two batches. Group sizes must be bounded."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        keys = table[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield table[:last_group_start]
        buffered = table[last_group_start:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each string to UTF-8 bytes, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def as_matrix(lists: pa.Array | pa.ChunkedArray, n_columns: int) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists), np.float64).reshape(len(lists), n_columns)
