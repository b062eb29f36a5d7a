import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from copydesk.llm.substrings import COVERS, AnchorPasses, remove_repeated_passages
from tests.llm.support import (
    create_df,
    generate_words,
    sort_rows,
    with_edge_case_rows,
    split_words,
)


def deduplicate_brute_force(rows, window):
    words_per_doc = [split_words(text) for _, text in rows]
    ngrams_per_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, words_per_doc, ngrams_per_doc):
        removed = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def assert_matches_brute_force(docs, rows, window):
    cleaned = remove_repeated_passages(docs, window).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in cleaned
    ]
    assert sort_rows(actual) == sort_rows(deduplicate_brute_force(rows, window))


@pytest.mark.parametrize("period", COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {(a - b) % period for a in COVERS[period] for b in COVERS[period]} == set(
        range(period)
    )


def test_anchor_density_is_below_25_percent_for_35_word_window():
    period = AnchorPasses.for_window(35).period
    assert len(COVERS[period]) / period < 0.25


def test_detects_window_length_passage_at_every_offset_pair(spark):
    rng, texts = random.Random(1), []
    for first_offset in range(21):
        for second_offset in range(first_offset + 1):
            for length in (34, 35):
                passage = generate_words(rng, length)
                texts += [
                    generate_words(rng, first_offset) + passage,
                    generate_words(rng, second_offset) + passage + ["end"],
                ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    assert_matches_brute_force(create_df(spark, rows).repartition(3), rows, 35)


@pytest.mark.parametrize("window", [1, 12])
def test_overlapping_repeats_and_edge_cases_match_brute_force(spark, window):
    rng = random.Random(window)
    rows = with_edge_case_rows(
        [" ".join(generate_words(rng, rng.randrange(90), 2)) for _ in range(40)]
    )
    docs = create_df(spark, rows).withColumns({"key": lit("mine"), "shared": lit(1)})
    assert_matches_brute_force(docs, rows, window)


def test_uses_code_point_offsets_and_preserves_surrounding_whitespace(spark):
    docs = create_df(spark, [(1, "😀é\na b\tc  z"), (2, "a  b c"), (3, None)])
    cleaned = {row.doc_id: row for row in remove_repeated_passages(docs, 3).collect()}
    assert (cleaned[1].spans, cleaned[1].text) == ([(3, 8)], "😀é\n  z")
    assert (cleaned[2].text, cleaned[3].text) == ("", None)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_df(spark, [])).collect() == []
