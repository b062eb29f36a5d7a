"""PII detection and masking with regex patterns and a character-level BiLSTM-CRF.

Regex matches always take precedence. The tagger adds what they miss, such as national phone
numbers, obfuscated addresses and social security numbers. It scans the full text of every document
that could contain a valid span, whether or not a regex matches. All processing is map-side, with no
shuffle.

Null and empty texts have no spans, and nulls are preserved. Texts are never truncated. Rows are
processed independently, so null ids and duplicates need no special handling. Spans with the same
start offset are ordered as in ``KINDS``. Empty input returns an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    regexp_replace,
    substring,
)

from copydesk.llm import arrays, frames
from copydesk.llm.pii_examples import KINDS, bootstrap_examples
from copydesk.llm.pii_patterns import (
    PATTERN_KINDS,
    is_plausible,
    may_contain_pii,
    pattern_spans,
)
from copydesk.llm.tagger import Span, Tagger, TrainingConfig, train_tagger
from copydesk.llm.words import Spans

_SNIPPET_CHARS = 160


def fit_tagger(
    docs: DataFrame,
    sample_size: int = 1_000,
    training: TrainingConfig = TrainingConfig(),
) -> Tagger:
    """Train a tagger on auto-labelled snippets, one from each of up to ``sample_size`` documents.

    For manually labelled spans, call ``train_tagger`` instead.
    """
    max_start = greatest(length("text") - _SNIPPET_CHARS, lit(1))
    snippet = substring("text", pmod(F.hash("text"), max_start) + 1, _SNIPPET_CHARS)
    trimmed_snippet = regexp_replace(snippet, r"^\S*\s|\s\S*$", "")
    texts_df = docs.select("doc_id", frames.to_valid_utf8())
    snippets_df = texts_df.select(
        trimmed_snippet, frames.document_key(unique_ids=False)
    )
    sample = frames.hash_sample(snippets_df, sample_size, "key").collect()
    snippets = sorted({text for text, _ in sample if text})
    return train_tagger(
        bootstrap_examples(snippets, seed=training.seed), KINDS, training
    )


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each row. Other columns are ignored.

    Each span has a ``kind``, a ``by_pattern`` flag for regex matches, and ``start`` and exclusive
    ``end`` offsets in code points.
    """

    def build_spans_column(texts: pa.Array) -> arrays.Columns:
        spans, kinds, by_pattern = _detect_spans(texts, tagger)
        kind_array = pa.array(kinds, pa.string())
        by_pattern_array = pa.array(by_pattern, pa.bool_())
        return [
            spans.to_lists(len(texts), kind=kind_array, by_pattern=by_pattern_array)
        ]

    schema = (
        "spans array<struct<kind: string, by_pattern: boolean, start: int, end: int>>"
    )
    return frames.annotate(docs, ["doc_id"], build_spans_column, schema)


def mask_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]`` and update ``n_chars``.

    All rows and columns are preserved.
    """

    def mask_texts(texts: pa.Array) -> arrays.Columns:
        spans, kinds, _ = _detect_spans(texts, tagger)
        masked = spans.replace_in(texts, [f"[{kind.upper()}]" for kind in kinds])
        return masked, np.bincount(spans.rows, minlength=len(texts)) > 0

    masked_df = frames.annotate(
        frames.pack_columns(docs), ["aside"], mask_texts, "text string, edited boolean"
    )
    return frames.unpack_columns(masked_df, docs, edited=col("edited"))


def _detect_spans(
    column: pa.Array, tagger: Tagger
) -> tuple[Spans, list[str], list[bool]]:
    texts = column.fill_null("").to_pylist()
    is_candidate = may_contain_pii(column, {*PATTERN_KINDS, *tagger.kinds})
    tagger_spans = tagger.find(texts, is_candidate)
    locations, kinds, by_pattern = [], [], []
    for row in np.flatnonzero(is_candidate).tolist():
        regex_spans = pattern_spans(texts[row])
        detections = [(span, True) for span in regex_spans]
        detections += [
            (span, False)
            for span in _filter_tagger_spans(texts[row], tagger_spans[row], regex_spans)
        ]
        for span, is_regex_match in sorted(
            detections, key=lambda detection: detection[0].start
        ):
            locations.append((row, span.start, span.end))
            kinds.append(span.kind)
            by_pattern.append(is_regex_match)
    return Spans(*np.array(locations, np.int64).reshape(-1, 3).T), kinds, by_pattern


def _filter_tagger_spans(
    text: str, tagger_spans: list[Span], regex_spans: list[Span]
) -> list[Span]:
    """Return the tagger spans that pass validation and do not overlap a regex match."""
    if not tagger_spans:
        return []
    is_matched = np.zeros(len(text), bool)
    for _, start, end in regex_spans:
        is_matched[start:end] = True
    return [
        Span(kind, start, end)
        for kind, start, end in tagger_spans
        if not is_matched[start:end].any() and is_plausible(kind, text[start:end])
    ]
