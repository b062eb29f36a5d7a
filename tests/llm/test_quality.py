import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from copydesk.llm import quality
from copydesk.llm.quality import RULES, QualityMetric, RuleProfile, Rule
from tests.llm.support import (
    create_df,
    generate_words,
    sort_rows,
    with_edge_case_rows,
    split_words,
)

BASE_METRICS = (
    quality.WORDS,
    quality.WORD_CHARS,
    quality.SYMBOLS,
    quality.DUPLICATE_LINES,
    quality.REPEATED_WORDS,
)
CLEAN_WORDS = generate_words(random.Random(1), 40)


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        n_duplicate_lines,
        len(repeated_positions),
    )


def test_reported_metrics_match_reference_implementation(spark):
    rng = random.Random(2)
    fragments = ["a ", "b ", "é#", "\n", "\n", " ", "\r"]
    rows = with_edge_case_rows(
        ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(60)]
    )
    evaluated_df = quality.evaluate_quality(
        create_df(spark, rows).withColumn("kept", lit("mine")), report=BASE_METRICS
    )
    assert sort_rows(evaluated_df.drop("rejected_by", "kept").collect()) == sort_rows(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("words", "broken"),
    [
        (CLEAN_WORDS, None),
        (CLEAN_WORDS[:10], None),
        (CLEAN_WORDS[:9], "too_few_words"),
        (CLEAN_WORDS + CLEAN_WORDS[:10], "repeated_phrases"),
        ([f"{word}##" for word in CLEAN_WORDS], "symbols"),
        ([word.upper() for word in CLEAN_WORDS], "capitals"),
        ([f"{word} -" for word in CLEAN_WORDS], "letterless_words"),
        ([f"{word}\nmenu\nhome\n" for word in CLEAN_WORDS], "repeated_lines"),
        ([word * 6 for word in CLEAN_WORDS], "long_words"),
        ([word[0] for word in CLEAN_WORDS], "short_words"),
        ([f"{word}1234567" for word in CLEAN_WORDS], "digits"),
    ],
)
def test_each_rule_rejects_matching_low_quality_text(words, broken):
    texts = pa.array([" ".join(words), None])
    assert quality.find_first_failed_rule(texts, RULES, {}).to_pylist() == [
        broken,
        "too_few_words",
    ]
    assert quality.find_first_failed_rule(texts, RULES[::-1], {})[0].is_valid == bool(
        broken
    )


def test_rule_evaluation_short_circuits_on_rejected_text():
    seen = []

    def spy(texts):
        seen.extend(texts.to_pylist())
        return np.zeros(len(texts))

    rules = [
        RULES[0],
        Rule("spy", (QualityMetric("spy", spy),), lambda counts: counts > 0),
    ]
    quality.find_first_failed_rule(
        pa.array(["short", " ".join(CLEAN_WORDS)]), rules, {}
    )
    assert seen == [" ".join(CLEAN_WORDS)]


def test_orders_rules_by_marginal_rejections_per_marginal_cost():
    cheap, redundant, expensive = (
        QualityMetric(name, len) for name in ("cheap", "twin", "dear")
    )
    rules = [
        Rule(metric.name, (metric,), bool) for metric in (expensive, redundant, cheap)
    ]
    profile = RuleProfile(
        {"cheap": 1, "twin": 2, "dear": 10},
        {frozenset({"cheap", "twin"}): 30, frozenset({"dear"}): 50, frozenset(): 20},
    )

    def get_rule_order(precomputed_metrics):
        return [
            rule.name
            for rule in quality.order_rules(rules, profile, precomputed_metrics)
        ]

    assert get_rule_order([]) == ["cheap", "dear", "twin"]
    assert get_rule_order([expensive]) == ["dear", "cheap", "twin"]


def test_rule_profiling_respects_sample_size(spark):
    rows = [
        (doc_id, " ".join(CLEAN_WORDS[: 5 + doc_id % 2 * 30])) for doc_id in range(400)
    ]
    profile = quality.profile_rules(create_df(spark, rows), sample_size=50)
    assert sum(profile.outcomes.values()) == 50
    assert set(profile.outcomes) == {frozenset(), frozenset({"too_few_words"})}
    assert all(seconds > 0 for seconds in profile.seconds.values())


def test_filter_returns_valid_rows_unchanged(spark):
    valid_row = (None, " ".join(CLEAN_WORDS), "mine")
    docs = create_df(
        spark,
        [valid_row, valid_row, (2, None, "x")],
        "doc_id bigint, text string, kept string",
    )
    assert sort_rows(quality.filter_by_quality(docs).collect()) == [
        valid_row,
        valid_row,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.evaluate_quality(create_df(spark, []), report=BASE_METRICS).collect()
        == []
    )
