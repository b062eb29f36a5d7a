import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from copydesk.llm.decontamination import (
    ContaminationConfig,
    find_contamination,
    remove_contamination,
)
from copydesk.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    create_df,
    lower_ascii,
    generate_words,
    sort_rows,
    with_edge_case_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(0, 2), max_size=14)


def get_ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def normalize_and_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def compute_expected_contamination(text, items, ngram_size):
    words = normalize_and_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        length = min(ngram_size, len(normalize_and_tokenize(item)))
        item_ngrams = set(get_ngrams(normalize_and_tokenize(item), length)) - {()}
        for start, ngram in enumerate(get_ngrams(words, length)):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@settings(max_examples=300)
@given(st.lists(st.tuples(SEQUENCES, st.integers(1, 5)), max_size=5), SEQUENCES)
def test_automaton_reports_all_matching_ngrams_and_longest_match(items, words):
    automaton = SuffixAutomaton(
        [item for item, _ in items], [ngram_size for _, ngram_size in items]
    )
    matches = list(automaton.scan(words))
    assert {
        (end, automaton.mark_items[i])
        for end, _, _, mark_indices in matches
        for i in mark_indices
    } == {
        (start + ngram_size, item_index)
        for item_index, (item, ngram_size) in enumerate(items)
        for start, ngram in enumerate(get_ngrams(words, ngram_size))
        if ngram in get_ngrams(item, ngram_size)
    }
    for end, match_length, _, _ in matches:
        assert match_length == max(
            length
            for length in range(end + 1)
            for item, _ in items
            if tuple(words[end - length : end]) in get_ngrams(item, length)
        )


@pytest.mark.parametrize("shard_bytes", [10**6, 300])
def test_contamination_matches_brute_force_with_one_or_multiple_shards(
    spark, shard_bytes
):
    rng = random.Random(3)
    items = [
        (i, ", ".join(generate_words(rng, rng.randrange(3, 20), 3))) for i in range(12)
    ]
    items += [
        items[0],
        (0, "TWO words"),
        (None, "one"),
        (20, None),
        (21, "?!"),
        (22, "Ünï cödé"),
    ]
    rows = with_edge_case_rows(
        [" ".join(generate_words(rng, rng.randrange(60), 3)).title() for _ in range(50)]
    )
    docs = create_df(spark, rows).withColumn("n_hit", lit("mine"))
    config = ContaminationConfig(min_words=6, shard_bytes=shard_bytes)
    result_df = find_contamination(docs, create_df(spark, items, ITEMS_SCHEMA), config)
    assert sort_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    ) == sort_rows(
        (doc_id, *compute_expected_contamination(text, items, 6))
        for doc_id, text in rows
    )


def test_removes_matches_and_drops_mostly_contaminated_documents(spark):
    benchmark = create_df(spark, [(1, "what is the capital of peru")], ITEMS_SCHEMA)
    texts = [
        "Café quiz: The capital of Peru? Nobody here knew.",
        "What is the capital?",
        "capital of",
    ]
    rows = [(i, text, -1, "mine") for i, text in enumerate([*texts, None])]
    docs = create_df(
        spark, rows, "doc_id bigint, text string, n_chars bigint, n_hit string"
    )
    cleaned_df = remove_contamination(
        docs, benchmark, ContaminationConfig(min_item_percent=60)
    )
    assert cleaned_df.schema == docs.schema
    assert sort_rows(cleaned_df.collect()) == [
        (0, "Café quiz: ? Nobody here knew.", 30, "mine"),
        *rows[2:],
    ]


def test_empty_inputs_report_no_contamination(spark):
    docs = create_df(spark, [(1, "some words")])
    benchmark = create_df(spark, [(1, "words")], ITEMS_SCHEMA)
    assert (
        find_contamination(docs, create_df(spark, [], ITEMS_SCHEMA)).first().n_hit == 0
    )
    assert find_contamination(create_df(spark, []), benchmark).collect() == []
