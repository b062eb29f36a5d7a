"""Exact substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period whose differences take every value. For any
two word positions, some common offset smaller than the period maps both to covered positions.
Two equal windows therefore contain an equal *anchor*, a shorter n-gram starting at a covered
position, at the same offset. Only anchors are hashed and shuffled for the whole corpus. Duplicate
anchors are extended in both directions to the full windows that contain them, and those windows
are compared by 128-bit fingerprints.

Occurrences are never compared pairwise, so the cost stays linear however often a passage repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count

from copydesk.llm import arrays, frames
from copydesk.llm.words import Words

# Perfect difference sets keyed by period. Each is a minimum-size cover for its period.
COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}


@dataclass(frozen=True)
class AnchorPasses:
    """Per-task logic for the three passes: hash anchors, hash windows and remove duplicates."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> AnchorPasses:
        """Pick the sparsest cover with anchors over 1/3 of the window, to limit chance matches."""
        if window < 1:
            raise ValueError("a window needs at least one word")
        return cls(
            window, max(period for period in COVERS if 3 * (period - 1) <= 2 * window)
        )

    def anchors(self, chunk: pa.RecordBatch) -> arrays.Columns:
        words = Words(chunk["text"])
        anchor_length = self.window - self.period + 1
        starts = words.window_starts(anchor_length)
        positions = starts - words.offsets[words.rows[starts]]
        is_covered = np.isin(np.arange(self.period), COVERS[self.period])[
            positions % self.period
        ]
        starts = starts[is_covered]
        positions = positions[is_covered]
        fingerprints = arrays.window_hashes(words.hashes(), starts, anchor_length).view(
            np.int64
        )
        keys = chunk["key"].take(words.rows[starts])
        return fingerprints, arrays.copy_numbers(fingerprints), keys, positions

    def extend(self, words: Words, shared_anchors: pa.Array) -> np.ndarray:
        """Return a mask of the words that start a window containing a shared anchor."""
        rows, positions = arrays.flatten_lists(shared_anchors)
        positions = positions.to_numpy()
        start = np.maximum(positions - self.period + 1, 0)
        stop = np.maximum(
            np.minimum(positions, words.counts[rows] - self.window) + 1, start
        )
        return arrays.range_mask(
            words.offsets[rows] + start, words.offsets[rows] + stop, len(words)
        )

    def windows(self, chunk: pa.RecordBatch) -> arrays.Columns:
        chunk = chunk.filter(chunk["shared"].is_valid())
        words = Words(chunk["text"])
        starts = np.flatnonzero(self.extend(words, chunk["shared"]))
        hashes = words.hashes()
        high, low = (
            arrays.window_hashes(hashes, starts, self.window, seed) for seed in (1, 2)
        )
        rows = words.rows[starts]
        positions = starts - words.offsets[rows]
        return (
            high.view(np.int64),
            low.view(np.int64),
            chunk["key"].take(rows),
            positions,
        )

    def cut(
        self, texts: pa.Array, shared_anchors: pa.Array, unique_windows: pa.Array
    ) -> arrays.Columns:
        words = Words(texts)
        is_duplicate = self.extend(words, shared_anchors)
        rows, positions = arrays.flatten_lists(unique_windows)
        is_duplicate[words.offsets[rows] + positions.to_numpy()] = False
        starts = np.flatnonzero(is_duplicate)
        is_removed = arrays.range_mask(starts, starts + self.window, len(words))
        spans = words.spans(is_removed)
        span_lists = spans.to_lists(len(texts))
        return (
            words.counts,
            words.per_text(is_removed),
            span_lists,
            spans.replace_in(texts),
        )


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as code point offsets and
    the remaining ``text`` with its whitespace preserved. Words are delimited by ASCII whitespace.
    All occurrences are removed, including repeats within one document, and duplicates are always
    detected on the original input.

    A null text stays null and has no words. Texts shorter than the window are unchanged, and long
    texts are never truncated. Each input row produces one output row: duplicate rows count as
    repeats of each other, and rows with a null or duplicate id are treated as separate documents.
    Other columns are ignored, and an empty table gives an empty result.
    """
    passes = AnchorPasses.for_window(window)
    keyed_docs = docs.select(
        frames.document_key(frames.has_unique_ids(docs)),
        "doc_id",
        frames.to_valid_utf8(),
    )

    anchors = frames.map_chunks(
        keyed_docs,
        passes.anchors,
        "fingerprint bigint, copy int, key bigint, place int",
    )
    shared_anchors = frames.settle(
        _collect_positions_by_document(
            frames.find_duplicate_fingerprints(anchors), "shared"
        )
    )

    # Both later passes read the full join output, so the texts are shuffled only once.
    docs_with_anchors = keyed_docs.join(shared_anchors, "key", "left")
    windows = frames.map_chunks(
        docs_with_anchors,
        passes.windows,
        "high bigint, low bigint, key bigint, place int",
    )
    # Most candidate windows are duplicates. Finding the unique ones needs no join and yields few rows.
    window_counts = windows.groupBy("high", "low").agg(
        count("*").alias("n"), F.max("key").alias("key"), F.max("place").alias("place")
    )
    unique_windows = _collect_positions_by_document(
        window_counts.where(col("n") == 1), "unique"
    )

    return frames.annotate(
        docs_with_anchors.join(unique_windows, "key", "left"),
        ["doc_id"],
        passes.cut,
        "n_words bigint, n_removed bigint, spans array<struct<start: int, end: int>>, text string",
        inputs=["shared", "unique"],
    )


def _collect_positions_by_document(df: DataFrame, output_col: str) -> DataFrame:
    """Collect distinct word positions per document. Array size is bounded by document length."""
    return df.groupBy("key").agg(collect_set("place").alias(output_col))
