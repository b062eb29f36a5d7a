"""All PII in this file is synthetic test data."""

import random
import re
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from copydesk.llm import crf, pii
from copydesk.llm.lstm import BiLstm, ForwardCache
from copydesk.llm.pii_examples import KINDS, bootstrap_examples
from copydesk.llm.pii_patterns import is_plausible, may_contain_pii, pattern_spans
from copydesk.llm.tagger import MARGIN, STRIDE, Span, TrainingConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_words,
    sort_rows,
    with_edge_case_rows,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(digits):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(digits[::-2]) + sum(doubled[digit] for digit in digits[-2::-2])
    ) % 10 == 0


PII_DEFINITIONS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    "a",
    "_",
    "@b.c",
    "@",
    ".",
    "0000",
    "1.",
    "25",
    "0256.",
    "+4",
    " ",
    "-",
    "(",
    "é",
]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=10, max_size=40).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert pattern_spans(text) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_DEFINITIONS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "(at]", "[at)", "\n", "\x00", "😀"]),
        max_size=12,
    )
)
def test_prefilter_keeps_texts_with_plausible_pii(fragments):
    text = "".join(fragments)
    substrings = [
        text[start:end] for end in range(len(text) + 1) for start in range(end)
    ]
    for kind in (*KINDS, "name"):
        if any(is_plausible(kind, substring) for substring in substrings):
            assert may_contain_pii(pa.array([text]), [kind]).all()


def test_skipping_margins_preserves_interior_scores(tagger):
    symbols = np.random.default_rng(0).integers(129, size=(STRIDE + 2 * MARGIN, 5))
    full_scores = tagger.network.scores(symbols, ForwardCache())
    assert np.array_equal(
        tagger.network.scores(symbols, margin=MARGIN), full_scores[MARGIN:-MARGIN]
    )


def test_backpropagation_agrees_with_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(
        *(array.astype(float) for array in BiLstm.random(5, 3, 2, 3, rng).weights())
    )
    transitions = rng.normal(size=(3, 3))
    symbols = rng.integers(5, size=(6, 2))
    tags = rng.integers(3, size=(6, 2))
    cache = ForwardCache()
    loss, d_scores, d_transitions = crf.gradients(
        network.scores(symbols, cache), transitions, tags
    )
    gradients = [*network.gradients(symbols, cache, d_scores), d_transitions]
    for weights, gradient in zip([*network.weights(), transitions], gradients):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            perturbed_loss = crf.gradients(network.scores(symbols), transitions, tags)[
                0
            ]
            weights[index] -= 1e-6
            assert (perturbed_loss - loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_matches_brute_force_and_pruning_keeps_tagged_positions(seed):
    rng = np.random.default_rng(seed)
    transitions = rng.normal(size=(3, 3)) / 2
    lengths = np.array([3, 6, 1])
    scores = 2 * rng.normal(size=(lengths.sum(), 3)) + [2, 0, 0]
    expected_tags = []
    for emissions in np.split(scores, np.cumsum(lengths)[:-1]):
        path_scores = {
            path: emissions[range(len(emissions)), path].sum()
            + sum(transitions[x] for x in pairwise([0, *path, 0]))
            for path in product(range(3), repeat=len(emissions))
        }
        path = np.array(max(path_scores, key=path_scores.get))
        assert not path[
            ~crf.find_candidate_positions(
                emissions[:, 1:].max(axis=1) - emissions[:, 0], transitions
            )
        ].any()
        expected_tags += path.tolist()
    assert crf.viterbi(scores, lengths, transitions).tolist() == expected_tags


def test_tagger_has_high_precision_and_recall_on_held_out_spans(tagger):
    held_out = bootstrap_examples([], n_made_up=600, seed=99)
    predictions = tagger.find([example.text for example in held_out])
    true_positives = sum(
        len(set(spans) & set(example.spans))
        for spans, example in zip(predictions, held_out)
    )
    assert true_positives > 0.9 * sum(len(example.spans) for example in held_out)
    assert true_positives > 0.9 * sum(map(len, predictions))


def test_detects_spans_across_window_boundaries(tagger):
    filler = " ".join(generate_words(random.Random(1), 200))
    starts = range(STRIDE - 20, STRIDE + 5)
    texts = [f"{filler[: start - 1]} (555) 010-4477 {filler}" for start in starts]
    assert tagger.find(texts) == [
        [Span("phone", start, start + 14)] for start in starts
    ]
    assert tagger.find([filler * 20, ""]) == [[], []]


def find_pii_spans(texts, tagger):
    spans, kinds, _ = pii._detect_spans(pa.array(texts, pa.string()), tagger)
    return sorted(
        zip(spans.rows.tolist(), kinds, spans.starts.tolist(), spans.ends.tolist())
    )


def test_skips_inference_for_texts_without_pii_candidates(tagger, monkeypatch):
    original_scores, n_windows = BiLstm.scores, []

    def spy_scores(network, symbols, *args, **kwargs):
        n_windows.append(symbols.shape[1])
        return original_scores(network, symbols, *args, **kwargs)

    monkeypatch.setattr(BiLstm, "scores", spy_scores)
    clean_text = " ".join(generate_words(random.Random(0), 500)) + " in 1999"
    assert find_pii_spans([clean_text] * 20 + ["call 555-010-4477 today"], tagger) == [
        (20, "phone", 5, 17)
    ]
    assert sum(n_windows) < len(clean_text) / STRIDE


@pytest.mark.parametrize("kinds", [KINDS, ("handle", *KINDS[1:])])
def test_prefilter_preserves_all_spans_with_edge_case_rows(tagger, kinds):
    tagger = replace(tagger, kinds=kinds)
    texts = [example.text for example in bootstrap_examples([], n_made_up=400, seed=7)]
    texts = [*texts, *EDGE_CASE_TEXTS, *texts[:20], "jo.doe at example dot org", None]
    non_null_texts = [text or "" for text in texts]
    expected = []
    for row, (text, tagged) in enumerate(
        zip(non_null_texts, tagger.find(non_null_texts))
    ):
        matched = pattern_spans(text)
        expected += [
            (row, *span)
            for span in matched + pii._filter_tagger_spans(text, tagged, matched)
        ]
    assert find_pii_spans(texts, tagger) == sorted(expected)
    assert find_pii_spans([None, ""], tagger) == find_pii_spans([], tagger) == []


def test_find_pii_keeps_pattern_matches_and_adds_tagger_spans(spark, tagger):
    texts = [
        "😀 write to jo.doe@example.org or call 555-010-4477 today",
        "from 10.0.0.255 but not 10.0.0.256",
        "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
        "1.2.3.4@example.org +44 20 7946 0958",
    ]
    rows = with_edge_case_rows(texts)
    docs = create_df(spark, rows).withColumn("spans", lit("mine"))
    actual = pii.find_pii(docs, tagger).collect()

    def get_spans(by_pattern):
        return [
            (
                row.doc_id,
                [
                    (s.kind, s.start, s.end)
                    for s in row.spans
                    if s.by_pattern == by_pattern
                ],
            )
            for row in actual
        ]

    assert sort_rows(get_spans(True)) == sort_rows(
        (
            doc_id,
            sorted(map(tuple, pattern_spans(text or "")), key=lambda span: span[1]),
        )
        for doc_id, text in rows
    )
    assert [doc_spans for doc_spans in get_spans(False) if doc_spans[1]] == [
        (0, [("phone", 38, 50)])
    ] * 2


def test_masking_keeps_rows_and_columns(spark, tagger):
    rows = [
        (1, "é 1.2.3.4@example.org wrote", 0, "mine"),
        (2, "plain", 0, None),
        (None, None, 0, ""),
    ]
    docs = create_df(
        spark, rows, "doc_id bigint, text string, n_chars bigint, edited string"
    )
    masked_df = pii.mask_pii(docs, tagger)
    assert sort_rows(masked_df.collect()) == sort_rows(
        [(1, "é [EMAIL] wrote", 15, "mine"), *rows[1:]]
    )


def test_empty_input_fits_tagger_and_returns_no_spans(spark):
    docs = create_df(spark, [])
    assert (
        pii.find_pii(
            docs, pii.fit_tagger(docs, training=TrainingConfig(steps=2))
        ).collect()
        == []
    )
