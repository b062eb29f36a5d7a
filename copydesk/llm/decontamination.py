"""Detect and remove benchmark contamination in training documents.

The words of the benchmark items are indexed in a generalised suffix automaton, which is broadcast.
Documents are scanned map-side, tracking the longest match that ends at each word. A match qualifies
once it reaches a minimum length or covers enough of an item. Words are runs of ASCII letters,
digits and non-ASCII characters, with A to Z lowercased.

A benchmark that is too large for one automaton is split into shards. Each shard needs a separate
pass, and the findings are merged before any text is removed, so the result is the same.

A null or wordless document has no words and no hits, and a null or wordless item matches nothing.
Text is never truncated. Items with the same id count as one, and an item with a null id produces
hits but is not listed. Documents are evaluated independently, so null ids and duplicate rows need
no special handling. An empty benchmark flags nothing, and an empty corpus produces an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    flatten,
    floor,
    octet_length,
)

from copydesk.llm import arrays, frames
from copydesk.llm.suffix_automaton import SuffixAutomaton
from copydesk.llm.words import Words, byte_class
from copydesk.operators.ordered import with_running_totals

_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xFF]")
_UNKNOWN = -1
_FINDINGS_SCHEMA = "hits array<int>, item_ids array<string>, longest_match bigint"


@dataclass(frozen=True)
class ContaminationConfig:
    """A match qualifies at ``min_words`` words, or at ``min_item_percent`` of a shorter item.

    ``shard_bytes`` limits the benchmark text per automaton, to within one item.
    """

    min_words: int = 10
    min_item_percent: int = 100
    shard_bytes: int = 4 * 2**20

    def __post_init__(self):
        if self.min_words < 1 or not 0 < self.min_item_percent <= 100:
            raise ValueError(
                "a match needs a word, and covers from 1 to 100 percent of an item"
            )


def _normalized_words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), _WORD_BYTES)


def _search_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or ``_UNKNOWN`` if it is absent."""
    if not len(sorted_values):
        return np.full(len(values), _UNKNOWN)
    indices = np.searchsorted(sorted_values[:-1], values)
    return np.where(sorted_values[indices] == values, indices, _UNKNOWN)


@dataclass
class _Findings:
    """A per-word hit mask for a batch of texts, with each text's item ids and longest match."""

    words: Words
    is_hit: np.ndarray
    item_ids: list[set[str]]
    longest: np.ndarray

    def listed_ids(self) -> list[list[str]]:
        return [sorted(ids - {None}) for ids in self.item_ids]

    def columns(self) -> arrays.Columns:
        hits = np.flatnonzero(self.is_hit)
        positions = hits - self.words.offsets[self.words.rows[hits]]
        return (
            arrays.to_lists(positions, self.words.per_text(hits)),
            self.listed_ids(),
            self.longest,
        )

    def add(self, hits: pa.Array, item_ids: pa.Array, longest: pa.Array) -> None:
        """Merge in other shards' findings for the same texts, in the format of ``columns``."""
        rows, positions = arrays.flatten_lists(hits)
        self.is_hit[self.words.offsets[rows] + positions.to_numpy()] = True
        for ids, other_ids in zip(self.item_ids, item_ids.to_pylist()):
            ids.update(other_ids or ())
        self.longest = np.maximum(self.longest, longest.fill_null(0).to_numpy())


class _Matcher:
    """The suffix automaton for one benchmark shard, with its vocabulary and bigrams."""

    def __init__(self, items: pa.Table, config: ContaminationConfig):
        words = _normalized_words(items["text"].combine_chunks())
        self.item_ids = items["item_id"].to_pylist()
        self.vocabulary, word_ids = np.unique(words.hashes(), return_inverse=True)
        self.pairs = np.unique(self._pair_numbers(word_ids, words.window_starts(2)))
        windows = np.clip(
            -(-words.counts * config.min_item_percent // 100), 1, config.min_words
        )
        self.shortest = windows[words.counts > 0].min(initial=config.min_words)
        sequences = [item.tolist() for item in np.split(word_ids, words.offsets[1:-1])]
        self.automaton = SuffixAutomaton(sequences, windows.tolist())

    def _pair_numbers(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return word_ids[starts] * len(self.vocabulary) + word_ids[starts + 1]

    def _runs(self, words: Words, word_ids: np.ndarray) -> list[list[int]]:
        """Return the first and last word index of each run long enough for a qualifying match.
        Texts are split at bigrams that occur in no item, because a match cannot span them.
        """
        is_known = word_ids != _UNKNOWN
        is_known_pair = is_known[:-1] & is_known[1:]
        starts = np.flatnonzero(is_known_pair)
        is_known_pair[starts] = (
            _search_sorted(self._pair_numbers(word_ids, starts), self.pairs) != _UNKNOWN
        )
        first, last = words.runs(is_known_pair, is_known)
        return np.column_stack([first, last])[
            last - first + 1 >= self.shortest
        ].tolist()

    def search(self, texts: pa.Array, *prior_findings: pa.Array) -> _Findings:
        words = _normalized_words(texts)
        word_ids = _search_sorted(words.hashes(), self.vocabulary)
        is_hit = np.zeros(len(words), bool)
        longest = np.zeros(len(texts), np.int64)
        marks_by_row: dict[int, set[range]] = defaultdict(set)
        for first, last in self._runs(words, word_ids):
            row = int(words.rows[first])
            run = word_ids[first : last + 1].tolist()
            for end, match_length, window, mark_range in self.automaton.scan(run):
                is_hit[first + end - window : first + end] = True
                longest[row] = max(longest[row], match_length)
                marks_by_row[row].add(mark_range)

        item_ids: list[set[str]] = [set() for _ in range(len(texts))]
        for row, ranges in marks_by_row.items():
            items = {
                self.automaton.mark_items[i]
                for mark_range in ranges
                for i in mark_range
            }
            item_ids[row].update(self.item_ids[item] for item in items)
        findings = _Findings(words, is_hit, item_ids, longest)
        if prior_findings:
            findings.add(*prior_findings)
        return findings


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Report each document's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words in qualifying matches), their
    ``spans`` in code points, the matching ``item_ids`` as sorted strings, and ``longest_match``
    (the word count of the longest qualifying match). Other columns are ignored.
    """
    rows, matcher, inputs = _prepare_search(
        docs.select("doc_id", frames.to_valid_utf8()), benchmark, config
    )

    def summarize_matches(texts: pa.Array, *prior_findings: pa.Array) -> arrays.Columns:
        findings = matcher.search(texts, *prior_findings)
        n_hit = findings.words.per_text(findings.is_hit)
        spans = findings.words.spans(findings.is_hit).to_lists(len(texts))
        return (
            findings.words.counts,
            n_hit,
            spans,
            findings.listed_ids(),
            findings.longest,
        )

    schema = (
        "n_words bigint, n_hit bigint, spans array<struct<start: int, end: int>>,"
        " item_ids array<string>, longest_match bigint"
    )
    return frames.annotate(rows, ["doc_id"], summarize_matches, schema, inputs)


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    max_hit_percent: int = 50,
) -> DataFrame:
    """Remove matched spans, and drop documents that lose over ``max_hit_percent`` of their words.

    All columns are preserved. Only ``text`` and ``n_chars`` change, and only in matched documents.
    """
    rows, matcher, inputs = _prepare_search(
        frames.pack_columns(docs), benchmark, config
    )

    def remove_matches(texts: pa.Array, *prior_findings: pa.Array) -> arrays.Columns:
        findings = matcher.search(texts, *prior_findings)
        cleaned_texts = findings.words.spans(findings.is_hit).replace_in(texts)
        return (
            findings.words.counts,
            findings.words.per_text(findings.is_hit),
            cleaned_texts,
        )

    schema = "n_words bigint, n_hit bigint, text string"
    cleaned_docs = frames.annotate(rows, ["aside"], remove_matches, schema, inputs)
    filtered_docs = cleaned_docs.where(
        100 * col("n_hit") <= max_hit_percent * col("n_words")
    )
    return frames.unpack_columns(filtered_docs, docs, edited=col("n_hit") > 0)


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        frames.to_valid_utf8("item_id"), frames.to_valid_utf8()
    ).where(col("text") != "")
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= shard_bytes:
        return [items]
    with_totals = with_running_totals(
        items.distinct(), ["item_id", "text"], sums={"filled": item_bytes}
    )
    sharded = frames.settle(
        with_totals.withColumn("shard", floor(col("filled") / shard_bytes))
    )
    shard_ids = sorted(
        row.shard for row in sharded.select("shard").distinct().collect()
    )
    return [sharded.where(col("shard") == shard_id) for shard_id in shard_ids]


def _prepare_search(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> tuple[DataFrame, _Matcher, list[str]]:
    """Search all shards but one. Return the documents joined with those findings, the matcher for
    the remaining shard, and the names of the findings columns.
    """
    final_shard, *other_shards = _shard_benchmark(benchmark, config.shard_bytes)
    if not other_shards:
        return docs, _Matcher(final_shard.toArrow(), config), []

    keyed_docs = docs.select(frames.document_key(frames.has_unique_ids(docs)), "*")
    findings = _search_shard(keyed_docs, _Matcher(other_shards[0].toArrow(), config))
    for shard in other_shards[1:]:
        findings = findings.union(
            _search_shard(keyed_docs, _Matcher(shard.toArrow(), config))
        )
    merged = findings.groupBy("key").agg(
        flatten(collect_set("hits")).alias("hits"),
        flatten(collect_set("item_ids")).alias("item_ids"),
        F.max("longest_match").alias("longest_match"),
    )
    return (
        keyed_docs.join(merged, "key", "left"),
        _Matcher(final_shard.toArrow(), config),
        merged.columns[1:],
    )


def _search_shard(keyed_docs: DataFrame, matcher: _Matcher) -> DataFrame:
    findings = frames.annotate(
        keyed_docs,
        ["key"],
        lambda texts: matcher.search(texts).columns(),
        _FINDINGS_SCHEMA,
    )
    return frames.settle(findings.where(col("longest_match") > 0))
