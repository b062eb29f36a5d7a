"""Task-local Jaccard similarity join using dual-tree traversal of signature trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

FANOUT = 4
_BITMAP_WORDS_AT_ONCE = 2**19


@dataclass(frozen=True)
class Level:
    """One tree level. Node i has up to ``FANOUT`` children, starting at index i * ``FANOUT``."""

    bitmaps: np.ndarray
    most_bits: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> Level:
        """Build the parent level by ORing child bitmaps and merging their set size ranges."""
        child_offsets = np.arange(0, len(self), FANOUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, child_offsets),
            np.maximum.reduceat(self.most_bits, child_offsets),
            np.minimum.reduceat(self.smallest, child_offsets),
            np.maximum.reduceat(self.largest, child_offsets),
        )


def token_bitmaps(set_ids: np.ndarray, tokens: np.ndarray, n_sets: int) -> np.ndarray:
    """Build one bitmap per set. Only tokens shared by two or more sets are assigned a bit."""
    _, token_ids, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    mask = is_shared[token_ids]
    bits = (np.cumsum(is_shared) - 1)[token_ids[mask]]
    width = int(is_shared.sum()) // 64 + 1
    bitmaps = np.zeros(n_sets * width, np.uint64)
    np.add.at(
        bitmaps, set_ids[mask] * width + bits // 64, 1 << (bits % 64).astype(np.uint64)
    )
    return bitmaps.reshape(n_sets, width)


def build_tree(bitmaps: np.ndarray, sizes: np.ndarray, height: int) -> list[Level]:
    """Build the tree levels from the leaves (one per set) up to the given height."""
    levels = [Level(bitmaps, _count_bits(bitmaps), sizes, sizes)]
    for _ in range(height):
        levels.append(levels[-1].parents())
    return levels


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def may_link(
    left: Level, right: Level, a: np.ndarray, b: np.ndarray, percent: int
) -> np.ndarray:
    """Return the indices of node pairs whose overlap upper bound meets the similarity threshold.

    A set's bits are a subset of its node's, so the overlap of two nodes bounds that of their sets.
    For leaves, the bound equals the actual overlap and the check is exact.
    """
    threshold = percent * (left.smallest[a] + right.smallest[b])
    candidates = np.flatnonzero(
        (100 * left.largest[a] >= percent * right.smallest[b])
        & (100 * right.largest[b] >= percent * left.smallest[a])
        & (
            (100 + percent) * np.minimum(left.most_bits[a], right.most_bits[b])
            >= threshold
        )
    )
    overlap = _count_bits(left.bitmaps[a[candidates]] & right.bitmaps[b[candidates]])
    return candidates[(100 + percent) * overlap >= threshold[candidates]]


def traverse(
    left: list[Level], right: list[Level], percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each matching leaf pair of two equal-height trees once, in batches of bounded size."""
    batch_size = max(_BITMAP_WORDS_AT_ONCE // (left[0].bitmaps.shape[1] * FANOUT**2), 1)
    child_a, child_b = np.divmod(np.arange(FANOUT**2), FANOUT)
    stack = [(len(left) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, a, b = stack.pop()
        a, b = (a[:, None] * FANOUT + child_a).ravel(), (
            b[:, None] * FANOUT + child_b
        ).ravel()
        is_valid = (a < len(left[height])) & (b < len(right[height]))
        if left is right:
            is_valid &= a <= b if height else a < b
        a, b = a[is_valid], b[is_valid]
        matches = may_link(left[height], right[height], a, b, percent)
        if height == 0:
            yield a[matches], b[matches]
        else:
            batches = (
                matches[i : i + batch_size] for i in range(0, len(matches), batch_size)
            )
            stack += [(height - 1, a[indices], b[indices]) for indices in batches]


def similar_pairs(
    set_ids: np.ndarray, tokens: np.ndarray, is_right: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of set pairs whose Jaccard similarity is at least ``percent``.

    ``set_ids`` gives the set each token belongs to. Sets flagged in ``is_right`` are joined with
    the remaining sets. If either side is empty, this performs a self-join.
    """
    n_sets = len(is_right)
    sizes = np.bincount(set_ids, minlength=n_sets)
    bitmaps = token_bitmaps(set_ids, tokens, n_sets)
    # Sets with the same minimum token tend to be similar, so grouping them tightens node bounds.
    min_tokens = np.full(n_sets, np.iinfo(tokens.dtype).max)
    np.minimum.at(min_tokens, set_ids, tokens)
    order = np.lexsort((sizes, sizes - _count_bits(bitmaps), min_tokens))

    sides = [
        side for side in (order[~is_right[order]], order[is_right[order]]) if len(side)
    ]
    height = 0
    while FANOUT ** (height + 1) < max(map(len, sides)):
        height += 1
    trees = [build_tree(bitmaps[side], sizes[side], height) for side in sides]
    for a, b in traverse(trees[0], trees[-1], percent):
        yield sides[0][a], sides[-1][b]
