"""Helpers for processing Arrow batches and NumPy arrays within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task needs roughly 20 times this much memory while processing a batch.
TEXT_BYTES_PER_BATCH = 5 << 20


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def run_slices(*columns: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal rows."""
    bounds = [*run_starts(*columns).tolist(), len(columns[0])]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def split_batch_by_size(
    batch: pa.RecordBatch, sizes: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch evenly into slices whose ``sizes`` sum to at most ``limit`` plus one row."""
    cumulative_sizes = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    total_size = int(cumulative_sizes.max(initial=0))
    target_size = total_size // (total_size // limit + 1) + 1
    for row_slice in run_slices(cumulative_sizes // target_size):
        yield batch[row_slice]
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches of bounded ``text`` size, regardless of Spark's batch size."""
    for batch in batches:
        yield from split_batch_by_size(
            batch, pc.binary_length(batch["text"]), TEXT_BYTES_PER_BATCH
        )


def lookup_indices(values: pa.Array | pa.ChunkedArray, keys: pa.Array) -> np.ndarray:
    """Return an index into ``values`` for each of the distinct ``keys``, or -1 if not found.

    The hash table is built from ``keys`` only, so ``values`` can be much larger.
    """
    key_indices = pc.index_in(values, keys).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(key_indices >= 0)
    indices = np.full(len(keys), -1)
    indices[key_indices[matched_indices]] = matched_indices
    return indices


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()
