"""Test query digests and accuracy against held-out labels on the sample tables."""

import re
import zlib
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from copydesk.llm import queries
from copydesk.llm.pii_patterns import PATTERN_KINDS, pattern_spans
from tests.llm import test_decontamination, test_quality, test_substrings
from tests.llm.support import sort_rows


@pytest.fixture(scope="module")
def read(small_data_dir):
    def read_rows(table_name, *column_names):
        table = pq.read_table(
            f"{small_data_dir}/{table_name}.parquet", columns=list(column_names)
        )
        return list(zip(*table.to_pydict().values()))

    return read_rows


def compute_digest(parts, separator=","):
    return sha256(separator.join(parts).encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "find", "kinds"),
    [
        (queries.personal_data, pattern_spans, PATTERN_KINDS),
    ],
)
def test_span_query_counts_and_digests_match_reference_spans(
    spark, small_data_dir, read, query, find, kinds
):
    expected = []
    for doc_id, text in read("documents", "doc_id", "text"):
        spans = sorted(find(text), key=lambda span: span[1])
        counts = [sum(span[0] == kind for span in spans) for kind in kinds]
        expected.append(
            (
                doc_id,
                *counts,
                compute_digest("{}:{}:{}".format(*span) for span in spans),
            )
        )
    actual = query(spark, small_data_dir).collect()
    assert sort_rows(row[: len(kinds) + 2] for row in actual) == sort_rows(expected)


def test_repeated_passages_returns_digest_of_remaining_words(
    spark, small_data_dir, read
):
    expected = test_substrings.deduplicate_brute_force(
        read("documents", "doc_id", "text"), 35
    )
    assert sort_rows(
        queries.repeated_passages(spark, small_data_dir).collect()
    ) == sort_rows((*counts, compute_digest(words, " ")) for *counts, words in expected)


def test_benchmark_overlap_returns_digest_of_matched_items(spark, small_data_dir, read):
    items = read("benchmark", "item_id", "text")
    expected = []
    for doc_id, text in read("documents", "doc_id", "text"):
        n_words, n_matched, ids = test_decontamination.compute_expected_contamination(
            text, items, 10
        )
        expected.append(
            (doc_id, n_words, n_matched, len(ids), compute_digest(ids), n_matched > 0)
        )
    actual_df = queries.benchmark_overlap(spark, small_data_dir).drop("longest_match")
    assert sort_rows(actual_df.collect()) == sort_rows(expected)


def test_quality_verdicts_match_labels(spark, small_data_dir, read):
    results_by_doc = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, small_data_dir).collect()
    }
    for doc_id, text in read("documents", "doc_id", "text"):
        row = results_by_doc[doc_id]
        assert row[1:6] == test_quality.compute_expected_metrics(text)
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    labelled_rows = [
        (results_by_doc[doc_id], label)
        for doc_id, label in read("labels", "doc_id", "quality")
    ]
    matches = [row.kept == label for row, label in labelled_rows if not row.base_failed]
    assert sum(matches) > 0.95 * len(matches)


def test_page_languages_match_language_codes_in_url_paths(spark, small_data_dir, read):
    actual = {
        row.page_id: row.lang
        for row in queries.page_languages(spark, small_data_dir).collect()
    }
    expected = {
        page_id: re.search("/([a-z]{2})/", url)[1]
        for page_id, url in read("pages", "page_id", "url")
    }
    assert actual.keys() == expected.keys()
    assert sum(
        actual[page_id] == lang for page_id, lang in expected.items()
    ) > 0.95 * len(expected)


def test_toxicity_f1_exceeds_threshold_on_held_out_documents(spark, sample_data_dir):
    scored_df = queries.toxicity_scores(spark, sample_data_dir)
    rows = scored_df.join(
        queries.read(spark, sample_data_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    true_positives = sum(row.predicted and row.toxic for row in held_out)
    assert 2 * true_positives > 0.7 * sum(row.predicted + row.toxic for row in held_out)
