"""Vectorized word and span operations on Arrow buffers, without allocating a string per word."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from copydesk.llm import arrays

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching the pattern to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
CONTINUATION = byte_class(rb"[\x80-\xBF]")


@dataclass(frozen=True)
class Spans:
    """End-exclusive code point ranges, sorted by row and start offset."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def to_lists(self, n_rows: int, **labels: pa.Array) -> pa.ListArray:
        """Return a list of structs per row, with the label fields, then ``start`` and ``end``."""
        bounds = [pa.array(values, pa.int32()) for values in (self.starts, self.ends)]
        spans = pa.StructArray.from_arrays(
            [*labels.values(), *bounds], [*labels, "start", "end"]
        )
        return arrays.to_lists(spans, np.bincount(self.rows, minlength=n_rows))

    def replace_in(
        self, texts: pa.Array, replacements: Sequence[str] | None = None
    ) -> pa.Array:
        """Remove or replace each span. Overlapping spans get a single replacement."""
        replacements = [""] * len(self.rows) if replacements is None else replacements
        spans = zip(
            self.rows.tolist(), self.starts.tolist(), self.ends.tolist(), replacements
        )
        edited = []
        for row, row_spans in groupby(spans, key=lambda span: span[0]):
            text, pieces, cursor = texts[row].as_py(), [], 0
            for _, start, end, replacement in row_spans:
                if start >= cursor:
                    pieces += text[cursor:start], replacement
                cursor = max(cursor, end)
            edited.append("".join(pieces) + text[cursor:])
        is_edited = np.bincount(self.rows, minlength=len(texts)) > 0
        return pc.replace_with_mask(texts, is_edited, pa.array(edited, texts.type))


class Texts:
    """The concatenated UTF-8 bytes of a text column. Nulls are treated as empty strings."""

    def __init__(self, texts: pa.Array):
        filled = texts.fill_null("").cast(pa.large_string())
        _, offsets, data = filled.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        self.bytes = data[bounds[0] : bounds[-1]].to_pybytes()
        self.bounds = bounds - bounds[0]

    def mask(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.bytes.translate(byte_table), bool)

    def count(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a ``byte_class``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.mask(byte_table)), self.bounds)
        )


class Words(Texts):
    """Maximal runs of ``word_bytes`` in each text, indexed across the whole column."""

    def __init__(self, texts: pa.Array, word_bytes: bytes = NON_SPACE):
        super().__init__(texts)
        in_word = np.concatenate(([False], self.mask(word_bytes), [False]))
        before, after = in_word[:-1], in_word[1:]
        is_boundary = before != after
        is_boundary[self.bounds] = True
        self.starts = np.flatnonzero(is_boundary & after)
        self.ends = np.flatnonzero(is_boundary & before)
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Hashing of short words is vectorized in 8-byte blocks."""
        uint64_view = np.ndarray(
            len(self.bytes) + 1, "<u8", self.bytes + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = arrays.mix64(lengths)
        pending = np.arange(len(self))
        for pos in range(0, _SHORT_WORD_BYTES, 8):
            n_left = lengths[pending] - pos
            block = (
                uint64_view[self.starts[pending] + pos]
                & _LOW_BYTE_MASKS[np.minimum(n_left, 8)]
            )
            hashes[pending] = arrays.mix64(hashes[pending] ^ block)
            pending = pending[n_left > 8]
        long_words = zip(self.starts[pending].tolist(), self.ends[pending].tolist())
        digests = (
            xxhash.xxh3_64_intdigest(self.bytes[start:end]) for start, end in long_words
        )
        hashes[pending] = np.fromiter(digests, np.uint64)
        return hashes

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within one text."""
        return np.flatnonzero(
            np.arange(len(self)) + length <= self.offsets[1:][self.rows]
        )

    def per_text(self, selected: np.ndarray) -> np.ndarray:
        """Count the selected words in each text."""
        return np.bincount(self.rows[selected], minlength=len(self.counts))

    def runs(
        self, joins_next: np.ndarray, selected: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last index of each selected word run, linked by ``joins_next``."""
        is_break = np.ones(len(self) + 1, bool)
        is_break[1:-1] = ~joins_next
        is_break[self.offsets] = True
        return np.flatnonzero(selected & is_break[:-1]), np.flatnonzero(
            selected & is_break[1:]
        )

    def spans(self, selected: np.ndarray) -> Spans:
        """Return the text spans covered by runs of consecutive selected words."""
        first, last = self.runs(selected[:-1] & selected[1:], selected)
        rows = self.rows[first]
        offsets = np.stack([self.bounds[rows], self.starts[first], self.ends[last]])
        base, starts, ends = offsets - np.flatnonzero(
            self.mask(CONTINUATION)
        ).searchsorted(offsets)
        return Spans(rows, starts - base, ends - base)
