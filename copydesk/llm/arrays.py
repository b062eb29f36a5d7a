"""Executor-side NumPy and Arrow helpers for 64-bit hashes, ragged arrays and record batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Columns = Sequence[pa.Array | np.ndarray | list]

CHUNK_BYTES = 3 * 2**20

# The two multipliers of the SplitMix64 finalizer.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, length: int, seed: int = 1
) -> np.ndarray:
    """Combine ``length`` consecutive hashes into one hash for each offset in ``starts``."""
    combined = np.repeat(mix64(np.array([seed])), len(starts))
    for offset in range(length):
        combined ^= hashes[offset:][starts]
        combined *= _FIRST
        combined ^= combined >> 29
    return combined


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, plus the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def enumerate_lists(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and position in that list."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - counts_to_offsets(counts)[parent_indices],
    )


def sum_by(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum values by group, preserving their dtype so that hashes wrap around on overflow."""
    sums = np.zeros(n_groups, values.dtype)
    np.add.at(sums, groups, values)
    return sums


def copy_numbers(values: np.ndarray) -> np.ndarray:
    """Number the occurrences of each duplicated value starting at 1. Unique values get 0."""
    order = np.argsort(values)
    sorted_values = values[order]
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = sorted_values[1:] != sorted_values[:-1]
    duplicate_indices = np.flatnonzero(~(is_run_start[:-1] & is_run_start[1:]))
    run_starts = np.maximum.accumulate(
        np.where(is_run_start[duplicate_indices], duplicate_indices, 0)
    )
    occurrence_numbers = np.zeros(len(values), np.int32)
    occurrence_numbers[order[duplicate_indices]] = duplicate_indices - run_starts + 1
    return occurrence_numbers


def range_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions in any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_lists(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_binary(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes between consecutive offsets, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into row indices and elements, treating null lists as empty."""
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), counts), lists.flatten()


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    typed_columns = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(typed_columns, schema=schema)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of about ``CHUNK_BYTES`` of ``text`` to bound memory. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        _, starts = np.unique(np.cumsum(sizes) // CHUNK_BYTES, return_index=True)
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)
