"""Word shingle sets and partition signatures for finding candidate pairs of similar sets.

Each set's shingles are hash-partitioned. Two sets that differ in d shingles differ in at most d
partitions, so under any global ordering, their first d + 1 partitions have one in common. A
partition contains several shingles from across a text, so unrelated texts rarely share one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from copydesk.llm import arrays
from copydesk.llm.words import Words

# Minimum ratio of partition count to prefix length, so the smallest partitions can be skipped.
_PARTS_PER_PREFIX_PART = 1.25


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each text's distinct ``length``-word shingles.

    ASCII letters are lowercased. A shorter text yields one shingle, or none if it has no words.
    """
    words = Words(pc.ascii_lower(texts))
    offsets = arrays.counts_to_offsets(np.maximum(words.counts, length))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[np.arange(len(words)) + (offsets - words.offsets)[words.rows]] = (
        words.hashes()
    )

    rows, positions = arrays.enumerate_lists(
        np.maximum(words.counts - length + 1, words.counts > 0)
    )
    hashes = arrays.mix64(
        arrays.window_hashes(padded, offsets[rows] + positions, length)
    )
    is_first = (
        arrays.copy_numbers(hashes ^ arrays.mix64(np.arange(len(texts)))[rows]) <= 1
    )
    return rows[is_first], hashes[is_first]


@dataclass(frozen=True)
class SetPartitions:
    """One entry per partition. Sets near a size boundary are partitioned at multiple scales."""

    rows: np.ndarray
    scales: np.ndarray
    signatures: np.ndarray
    needed: np.ndarray
    is_among_fullest: np.ndarray


def partition_sets(
    rows: np.ndarray, shingles: np.ndarray, percent: int
) -> SetPartitions:
    """Partition sets so any two with ``percent`` similarity share one of ``needed`` partitions.

    A pair is matched at the scale of its smaller set, which has ``2 ** scale`` partitions.
    """
    sizes = np.bincount(rows)
    min_scale = _scale(-(-sizes * percent // 100), percent)
    max_scale = _scale(sizes, percent)
    set_ids, scale_offsets = arrays.enumerate_lists(
        np.where(sizes > 0, max_scale - min_scale + 1, 0)
    )
    scales = min_scale[set_ids] + scale_offsets
    n_partitions = 1 << scales
    max_prefix_lengths = (n_partitions / _PARTS_PER_PREFIX_PART).astype(np.int64)
    prefix_lengths = np.minimum(
        _prefix_length(sizes[set_ids], percent), max_prefix_lengths
    )

    set_scale_ids, positions = arrays.enumerate_lists(sizes[set_ids])
    hashes = shingles[
        arrays.counts_to_offsets(sizes)[set_ids][set_scale_ids] + positions
    ]
    low_bits = hashes.view(np.int64) & (n_partitions - 1)[set_scale_ids]
    partition_ids = arrays.counts_to_offsets(n_partitions)[set_scale_ids] + low_bits

    set_scale_ids, local_ids = arrays.enumerate_lists(n_partitions)
    hash_sums = arrays.sum_by(partition_ids, hashes, len(local_ids))
    signatures = hash_sums + arrays.mix64(n_partitions[set_scale_ids] + local_ids)
    is_among_fullest = np.empty(len(local_ids), bool)
    size_order = np.lexsort(
        (-np.bincount(partition_ids, minlength=len(local_ids)), set_scale_ids)
    )
    is_among_fullest[size_order] = local_ids < prefix_lengths[set_scale_ids]
    return SetPartitions(
        set_ids[set_scale_ids],
        scales[set_scale_ids],
        signatures.view(np.int64),
        prefix_lengths[set_scale_ids],
        is_among_fullest,
    )


def _prefix_length(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return one more than the maximum number of shingles by which a similar set can differ."""
    return sizes * (100 - percent) // percent + 1


def _scale(sizes: np.ndarray, percent: int) -> np.ndarray:
    return np.ceil(
        np.log2(_PARTS_PER_PREFIX_PART * _prefix_length(sizes, percent))
    ).astype(np.int64)
