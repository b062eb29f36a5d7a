"""Text quality rules, applied as a cascade ordered by rejections per unit of cost.

Each rule's cost and selectivity are profiled on a sample. The cascade then short-circuits, running
each rule only on texts that passed all earlier rules. The order affects runtime and which rule is
reported for a text that fails several, but never which texts are kept.

Words are delimited by ASCII whitespace. A null text is treated as empty: all its metrics are 0 and
it fails the minimum word count. Rows are evaluated independently, so null ids and duplicate rows
need no special handling. Texts are never truncated, and an empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col

from copydesk.llm import arrays, frames
from copydesk.llm.words import NON_SPACE, Texts, Words, byte_class

PHRASE_WORDS = 5
SAMPLE_SIZE = 2_000

_WORD_CHARACTER = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOL = byte_class(rb"[#*$%&|<>]")
_CAPITAL = byte_class(rb"[A-Z]")
_DIGIT = byte_class(rb"[0-9]")
_LETTER = byte_class(rb"[A-Za-z\xC3-\xFF]")
_LINE = byte_class(rb"[^\n]")


def _contains_byte_class(words: Words, class_table: bytes) -> np.ndarray:
    """Flag words containing a byte of the given class, which must not include word delimiters."""
    return np.logical_or.reduceat(words.mask(class_table), words.starts)


def _copy_numbers_per_text(
    words: Words, hashes: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    return arrays.copy_numbers(hashes ^ arrays.mix64(words.rows[positions]))


def _count_lines(texts: pa.Array) -> np.ndarray:
    lines = Words(texts, _LINE)
    return lines.per_text(_contains_byte_class(lines, NON_SPACE))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Words(texts, _LINE)
    nonblank = np.flatnonzero(_contains_byte_class(lines, NON_SPACE))
    return lines.per_text(
        nonblank[_copy_numbers_per_text(lines, lines.hashes()[nonblank], nonblank) > 1]
    )


def _count_repeated_words(texts: pa.Array) -> np.ndarray:
    words = Words(texts)
    starts = words.window_starts(PHRASE_WORDS)
    phrase_hashes = arrays.window_hashes(words.hashes(), starts, PHRASE_WORDS)
    repeated = starts[_copy_numbers_per_text(words, phrase_hashes, starts) > 0]
    return words.per_text(
        arrays.range_mask(repeated, repeated + PHRASE_WORDS, len(words))
    )


def _count_letterless_words(texts: pa.Array) -> np.ndarray:
    words = Words(texts)
    return words.per_text(~_contains_byte_class(words, _LETTER))


@dataclass(frozen=True)
class QualityMetric:
    """A named count computed for each text in a column."""

    name: str
    count: Callable[[pa.Array], np.ndarray]


WORDS = QualityMetric("n_words", lambda texts: Words(texts).counts)
WORD_CHARS = QualityMetric(
    "word_chars", lambda texts: Texts(texts).count(_WORD_CHARACTER)
)
SYMBOLS = QualityMetric("n_symbols", lambda texts: Texts(texts).count(_SYMBOL))
CAPITALS = QualityMetric("n_capitals", lambda texts: Texts(texts).count(_CAPITAL))
DIGITS = QualityMetric("n_digits", lambda texts: Texts(texts).count(_DIGIT))
LINES = QualityMetric("n_lines", _count_lines)
DUPLICATE_LINES = QualityMetric("n_dup_lines", _count_duplicate_lines)
REPEATED_WORDS = QualityMetric("n_repeat_words", _count_repeated_words)
LETTERLESS_WORDS = QualityMetric("n_letterless_words", _count_letterless_words)


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``rejects`` takes one array per metric and returns a mask of failed texts."""

    name: str
    measures: tuple[QualityMetric, ...]
    rejects: Callable[..., np.ndarray]


def max_ratio_rule(
    name: str, numerator: QualityMetric, denominator: QualityMetric, max_percent: int
) -> Rule:
    return Rule(
        name,
        (numerator, denominator),
        lambda counts, totals: 100 * counts > max_percent * totals,
    )


MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
RULES = (
    Rule("too_few_words", (WORDS,), lambda words: words < MIN_WORDS),
    Rule("short_words", (WORD_CHARS, WORDS), lambda chars, words: chars < 2 * words),
    Rule("long_words", (WORD_CHARS, WORDS), lambda chars, words: chars > 15 * words),
    max_ratio_rule("repeated_phrases", REPEATED_WORDS, WORDS, MAX_REPEATED_PERCENT),
    max_ratio_rule("repeated_lines", DUPLICATE_LINES, LINES, 40),
    max_ratio_rule("symbols", SYMBOLS, WORDS, 25),
    max_ratio_rule("letterless_words", LETTERLESS_WORDS, WORDS, 45),
    max_ratio_rule("capitals", CAPITALS, WORD_CHARS, 40),
    max_ratio_rule("digits", DIGITS, WORD_CHARS, 60),
)


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: CPU seconds per metric, and text counts per set of failed rules."""

    seconds: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> RuleProfile:
    """Profile all rules on at most ``sample_size`` documents, collecting only the aggregates."""
    metrics = {metric.name: metric for rule in rules for metric in rule.measures}

    def profile_batch(texts: pa.Array) -> arrays.Columns:
        counts, seconds = {}, []
        for name, metric in metrics.items():
            start_time = time.thread_time()
            counts[name] = metric.count(texts)
            seconds.append((time.thread_time() - start_time) / len(texts))
        rejected = [
            rule.rejects(*(counts[m.name] for m in rule.measures)) for rule in rules
        ]
        rows, failed_rules = np.nonzero(
            np.reshape(rejected, (len(rules), len(texts))).T
        )
        failure_counts = np.bincount(rows, minlength=len(texts))
        return arrays.to_lists(failed_rules, failure_counts), [seconds] * len(texts)

    sample = frames.hash_sample(
        docs.select("doc_id", "text"), sample_size, "doc_id", "text"
    )
    profiled = frames.annotate(
        sample, (), profile_batch, "broken array<int>, seconds array<double>"
    )
    timings = array(*(F.sum(col("seconds")[i]) for i in range(len(metrics))))
    stats = (
        profiled.groupBy("broken")
        .agg(F.count("*").alias("n"), timings.alias("spent"))
        .collect()
    )
    return RuleProfile(
        {name: sum(row.spent[i] for row in stats) for i, name in enumerate(metrics)},
        {frozenset(rules[i].name for i in row.broken): row.n for row in stats},
    )


def order_rules(
    rules: Sequence[Rule],
    profile: RuleProfile,
    precomputed: Sequence[QualityMetric] = (),
) -> list[Rule]:
    """Greedily order rules by remaining texts rejected per second of marginal cost.

    Metrics that are ``precomputed`` or used by an earlier rule add no cost. Ties are broken by
    lower cost, then by input order.
    """
    pending, ordered = list(rules), []
    remaining, computed = dict(profile.outcomes), {
        metric.name for metric in precomputed
    }

    def score_rule(rule: Rule) -> tuple[float, float]:
        cost = sum(
            profile.seconds[m.name] for m in rule.measures if m.name not in computed
        )
        n_rejected = sum(n for failed, n in remaining.items() if rule.name in failed)
        return n_rejected / cost if cost else np.inf, -cost

    while pending:
        best = max(pending, key=score_rule)
        pending.remove(best)
        ordered.append(best)
        computed.update(metric.name for metric in best.measures)
        remaining = {
            failed: n for failed, n in remaining.items() if best.name not in failed
        }
    return ordered


def find_first_failed_rule(
    texts: pa.Array, cascade: Sequence[Rule], precomputed: Mapping[str, np.ndarray]
) -> pa.Array:
    """Return the name of each text's first failed rule, or null. Failed texts skip later rules."""
    rejected_by = np.full(len(texts), None, object)
    rows, counts = np.arange(len(texts)), dict(precomputed)
    for rule in cascade:
        if not len(rows):
            break
        counts |= {
            m.name: m.count(texts) for m in rule.measures if m.name not in counts
        }
        passed = ~rule.rejects(*(counts[m.name] for m in rule.measures))
        if not passed.all():
            rejected_by[rows[~passed]] = rule.name
            rows, texts = rows[passed], texts.filter(passed)
            counts = {name: values[passed] for name, values in counts.items()}
    return pa.array(rejected_by, pa.string())


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[QualityMetric] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, the ``report`` metrics, ``rejected_by`` and ``kept`` for every document.

    Other columns of ``docs`` are ignored, regardless of their names.
    """
    cascade = order_rules(rules, profile_rules(docs, rules, sample_size), report)

    def evaluate_batch(texts: pa.Array) -> arrays.Columns:
        counts = {metric.name: metric.count(texts) for metric in report}
        return *counts.values(), find_first_failed_rule(texts, cascade, counts)

    schema = (
        "".join(f"{metric.name} bigint, " for metric in report) + "rejected_by string"
    )
    evaluated = frames.annotate(docs, ["doc_id"], evaluate_batch, schema)
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the rows that pass every rule, with all columns unchanged. Requires no shuffle."""
    cascade = order_rules(rules, profile_rules(docs, rules, sample_size))

    @arrow_udf("boolean")
    def passes_rules(texts: pa.Array) -> pa.Array:
        chunks = arrays.iter_chunks([pa.record_batch({"text": texts})])
        rejected_by = [
            find_first_failed_rule(chunk["text"], cascade, {}) for chunk in chunks
        ]
        return pa.chunked_array(rejected_by, pa.string()).combine_chunks().is_null()

    return docs.where(passes_rules(frames.to_valid_utf8()))
