"""A character-level BiLSTM-CRF for tagging labelled spans in texts of any length.

The network processes text in overlapping windows. Each character is scored by the window in which
it has context on both sides. A single Viterbi path over the whole text combines the windows, so a
span can cross any number of window boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from copydesk.llm import arrays, crf
from copydesk.llm.lstm import BiLstm, ForwardCache

STRIDE, MARGIN = 208, 24
_WINDOW_BATCH_SIZE = 800
_SEPARATOR = "\n"
_NON_ASCII_SYMBOL = 128


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class Example(NamedTuple):
    text: str
    spans: Sequence[Span]


def _symbols(text: str) -> np.ndarray:
    """Encode text as ASCII codes, with one symbol for all digits and one for all non-ASCII."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    codes = np.minimum(code_points, _NON_ASCII_SYMBOL).astype(np.uint8)
    codes[(codes >= ord("1")) & (codes <= ord("9"))] = ord("0")
    return codes


def _windows(texts: Sequence[str], padded_lengths: np.ndarray) -> np.ndarray:
    """Return overlapping windows over the padded texts, followed by one blank window."""
    padded = "".join(
        text.ljust(n, _SEPARATOR) for text, n in zip(texts, padded_lengths.tolist())
    )
    symbols = _symbols(_SEPARATOR * MARGIN + padded + _SEPARATOR * (MARGIN + STRIDE))
    return sliding_window_view(symbols, STRIDE + 2 * MARGIN)[::STRIDE]


@dataclass(frozen=True)
class Tagger:
    """A BIO tagger: tag 2k + 1 begins a span of ``kinds[k]``, and tag 2k + 2 continues it."""

    kinds: tuple[str, ...]
    network: BiLstm
    transitions: np.ndarray

    def find(
        self, texts: Sequence[str], mask: np.ndarray | None = None
    ) -> list[list[Span]]:
        """Predict the spans in each text. Texts excluded by ``mask`` get an empty list."""
        mask = np.ones(len(texts), bool) if mask is None else mask
        # Keep each skipped text's prefix so masking doesn't change the previous window's context.
        texts = [
            text if is_selected else text[:MARGIN]
            for text, is_selected in zip(texts, mask)
        ]
        lengths = np.array([len(text) for text in texts], np.int64)
        padded_lengths = -(-(lengths + MARGIN) // STRIDE) * STRIDE
        windows = _windows(texts, padded_lengths)[
            np.append(np.repeat(mask, padded_lengths // STRIDE), True)
        ]
        lengths = lengths * mask
        padded_lengths = padded_lengths * mask
        offsets = arrays.counts_to_offsets(padded_lengths)
        run_lengths = np.append(
            np.column_stack([lengths, padded_lengths - lengths]), [0, STRIDE]
        )
        is_text = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)

        positions, tags = self._decode(windows, is_text)
        kind_ids = (tags - 1) // 2
        is_boundary = np.ones(len(positions) + 1, bool)
        is_boundary[1:-1] = (
            (tags[1:] % 2 == 1) | (np.diff(positions) > 1) | (np.diff(kind_ids) != 0)
        )
        starts = positions[is_boundary[:-1]]
        ends = positions[is_boundary[1:]] + 1
        rows = np.searchsorted(offsets, starts, side="right") - 1
        spans: list[list[Span]] = [[] for _ in texts]
        span_table = np.column_stack(
            [
                rows,
                kind_ids[is_boundary[:-1]],
                starts - offsets[rows],
                ends - offsets[rows],
            ]
        )
        for row, kind_id, start, end in span_table.tolist():
            spans[row].append(Span(self.kinds[kind_id], start, end))
        return spans

    def _scores(self, windows: np.ndarray):
        """Yield batches of emission scores shaped (window, character, tag), excluding margins."""
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = np.ascontiguousarray(windows[start : start + _WINDOW_BATCH_SIZE].T)
            yield self.network.scores(batch, margin=MARGIN).transpose(2, 0, 1)

    def _decode(
        self, windows: np.ndarray, is_text: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions that the Viterbi path assigns to a span, and their tags.

        To save memory, only the score gap between the best span tag and the outside tag is stored
        per character. Full scores are recomputed for the few positions the gap cannot rule out.
        """
        batch_gaps = (
            batch[..., 1:].max(axis=2) - batch[..., 0]
            for batch in self._scores(windows)
        )
        gaps = np.where(
            is_text, np.concatenate(list(batch_gaps)).ravel(), np.float32(-100)
        )
        positions = np.flatnonzero(
            crf.find_candidate_positions(gaps, self.transitions) & is_text
        )
        if not len(positions):
            return positions, positions
        window_ids, inverse = np.unique(positions // STRIDE, return_inverse=True)
        scores = np.concatenate(list(self._scores(windows[window_ids])))[
            inverse, positions % STRIDE
        ]
        boundaries = np.flatnonzero(np.diff(positions) > 1) + 1
        tags = crf.viterbi(
            scores, np.diff([0, *boundaries, len(positions)]), self.transitions
        )
        return positions[tags != crf.OUTSIDE], tags[tags != crf.OUTSIDE]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Each Adam step samples ``batch`` sequences of ``length`` characters."""

    hidden: int = 10
    embedding: int = 6
    steps: int = 500
    batch: int = 32
    length: int = 72
    rate: float = 0.03
    seed: int = 0


def train_tagger(
    examples: Sequence[Example],
    kinds: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> Tagger:
    """Jointly train the network and CRF transitions by maximum likelihood on the labelled spans."""
    symbols, tags = _encode_examples(examples, kinds, config.length)
    rng = np.random.default_rng(config.seed)
    n_tags = 2 * len(kinds) + 1
    network = BiLstm.random(
        _NON_ASCII_SYMBOL + 1, config.embedding, config.hidden, n_tags, rng
    )
    _init_letter_embeddings(network.embedding)
    transitions = _initial_transitions(n_tags)

    params = [*network.weights(), transitions]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        starts = rng.integers(len(symbols) - config.length + 1, size=config.batch)
        positions = np.arange(config.length)[:, None] + starts
        cache = ForwardCache()
        scores = network.scores(symbols[positions], cache)
        _, d_scores, d_transitions = crf.gradients(scores, transitions, tags[positions])
        d_scores += _per_char_gradient(scores, tags[positions])
        grads = [*network.gradients(symbols[positions], cache, d_scores), d_transitions]

        norm = max(np.sqrt(sum((grad**2).sum() for grad in grads)), config.batch)
        lr = config.rate * min(1, 2.5 * (1 - step / config.steps) + 0.02)
        for param, grad, m, v in zip(params, grads, first_moments, second_moments):
            m += 0.1 * (grad / norm - m)
            v += 0.02 * ((grad / norm) ** 2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.98**step)) + 1e-6)
    return Tagger(tuple(kinds), network, transitions)


def _per_char_gradient(scores: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Return the gradient of a per-character cross-entropy loss, added to reduce decoding work."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    one_hot = tags[:, None] == np.arange(scores.shape[1])[:, None]
    return exp_scores / exp_scores.sum(axis=1, keepdims=True) - one_hot


def _encode_examples(
    examples: Sequence[Example], kinds: Sequence[str], min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    symbols = _symbols(
        _SEPARATOR.join(example.text for example in examples).ljust(
            min_length, _SEPARATOR
        )
    )
    tags, offset = np.zeros(len(symbols), np.int64), 0
    for text, spans in examples:
        for kind, start, end in spans:
            tags[offset + start : offset + end] = 2 * kinds.index(kind) + 2
            tags[offset + start] -= 1
        offset += len(text) + len(_SEPARATOR)
    return symbols, tags


def _init_letter_embeddings(embedding: np.ndarray) -> None:
    """Give same-case letters similar initial embeddings so rare letters behave like common ones."""
    for letters in (
        [*range(ord("a"), ord("z") + 1), _NON_ASCII_SYMBOL],
        range(ord("A"), ord("Z") + 1),
    ):
        embedding[:, letters] = embedding[:, [letters[0]]] + 0.2 * embedding[:, letters]


def _initial_transitions(n_tags: int) -> np.ndarray:
    """Return transition scores that penalise an inside tag unless it follows a tag of its kind."""
    transitions = np.zeros((n_tags, n_tags), np.float32)
    for inside in range(2, n_tags, 2):
        transitions[:, inside] = -8
        transitions[inside - 1 : inside + 1, inside] = 0
    return transitions
