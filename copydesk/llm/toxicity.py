"""Document toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar (see ``abuse_grammar``) models how insults and threats are targeted, negated and
reported. The lexicon of insult words and stems, their severities, and the calibration curve that
maps clause scores to a probability are learned from labelled documents in any language.

A null or empty text has no clauses and gets the lowest score. Texts are never truncated.
Rows are scored independently on their text, so null ids and duplicates need no special handling,
and other columns are ignored. Null labels are ignored, and conflicting labels resolve to toxic.
Without any labels, the default lexicon and curve apply. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    posexplode,
    try_divide,
    xxhash64,
)

from copydesk.llm import arrays, frames
from copydesk.llm.abuse_grammar import LINE_MARK, WORDS_BY_ROLE, Grammar, Role
from copydesk.llm.shingles import shingle_sets

# Default English lexicon. Labelled documents can override these severities.
KNOWN_INSULTS = dict.fromkeys(
    "asshole bastard bitch cretin idiot imbecile moron scumbag".split(), 0.9
)

_SHINGLE_WORDS = 5
_MIN_HASHES = 4
_STEM_LENGTHS = (4, 5, 6, 7)
_STEM_MARK = "*"
_MIN_TOXIC_DOCUMENTS = 3
_MAX_CANDIDATES = 5_000
_MAX_OCCURRENCES = 2_000_000
_MIN_PROBABILITY = 0.15
# Minimum log-likelihood ratio for a cue's association with toxic documents to be significant.
_MIN_SURPRISE = 10


class _Tokens:
    """Lowercased word and punctuation tokens of a text column, as indices into ``distinct``."""

    def __init__(self, texts: pa.Array):
        normalized = pc.utf8_lower(texts.fill_null("").cast(pa.string()))
        normalized = pc.binary_join_element_wise(normalized, "\n", "")
        for old, new in (("’", "'"), ("\n", LINE_MARK)):
            normalized = pc.replace_substring(normalized, old, new)
        normalized = pc.replace_substring_regex(normalized, r"[^\pL\pM\pN' ]", r" \0 ")
        self.rows, tokens = arrays.flatten_lists(pc.ascii_split_whitespace(normalized))
        encoded = pc.ascii_trim(tokens, "'").dictionary_encode()
        self.numbers = encoded.indices.to_numpy()
        self.distinct = encoded.dictionary

    def cues(self) -> list[pa.Array]:
        """Return the distinct tokens, then wildcard stems per length (null without a suffix)."""
        lengths, stems = pc.utf8_length(self.distinct), []
        for length in _STEM_LENGTHS:
            prefixes = pc.utf8_slice_codeunits(self.distinct, 0, length)
            patterns = pc.binary_join_element_wise(prefixes, _STEM_MARK, "")
            stems.append(pc.if_else(pc.greater(lengths, length), patterns, None))
        return [self.distinct, *stems]

    def sightings(self) -> pa.Table:
        """Return the distinct ``(row, cue)`` pairs."""
        tables = []
        for cues in self.cues():
            encoded = cues.dictionary_encode(null_encoding="encode")
            pairs = np.sort(
                self.rows * len(cues) + encoded.indices.to_numpy()[self.numbers]
            )
            rows, cue_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(cues))
            tables.append(
                pa.table({"row": rows, "cue": encoded.dictionary.take(cue_ids)})
            )
        return pa.concat_tables(tables).drop_null().combine_chunks()


def _look_up(keys: pa.Array, mapping: Mapping[str, float]) -> np.ndarray:
    indices = (
        pc.index_in(keys, pa.array(mapping, pa.string()))
        .fill_null(len(mapping))
        .to_numpy()
    )
    return np.array([*mapping.values(), 0])[indices]


@dataclass(frozen=True)
class ToxicityModel:
    """``insults`` maps words and stems (ending in ``*``) to severities. ``curve`` holds the
    logistic coefficients for the intercept, the total clause score and that total per 100 tokens.
    """

    insults: Mapping[str, float] = field(default_factory=KNOWN_INSULTS.copy)
    curve: tuple[float, float, float] = (-3.0, 4.0, 0.0)
    grammar: Grammar = field(default_factory=Grammar)

    def match(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the matched clause count and the calibration features for each text."""
        tokens = _Tokens(texts)
        word_roles = {
            word: role
            for role, words in WORDS_BY_ROLE.items()
            for word in words.split()
        }
        roles = _look_up(tokens.distinct, word_roles)
        severities = np.max(
            [_look_up(cues, self.insults) for cues in tokens.cues()], axis=0
        )
        roles[(roles == Role.WORD) & (severities > 0)] = Role.INSULT
        severities = np.where(roles == Role.VIOLENCE, 1.0, severities)

        counts = np.bincount(tokens.rows, minlength=len(texts))
        offsets = arrays.counts_to_offsets(counts)
        n_clauses = np.zeros(len(texts), np.int64)
        totals = np.zeros(len(texts))
        # Skip texts with no insult or violence token, since the grammar cannot match them.
        for row in np.unique(tokens.rows[(severities > 0)[tokens.numbers]]):
            ids = tokens.numbers[offsets[row] : offsets[row + 1]]
            scores = list(
                self.grammar.clause_scores(
                    roles[ids].tolist(), severities[ids].tolist()
                )
            )
            n_clauses[row], totals[row] = len(scores), sum(scores)
        density = 100 * totals / (counts + 100)
        return n_clauses, np.column_stack(
            [np.ones(len(texts)), np.log1p(totals), np.log1p(density)]
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, toxicity probability ``score`` and matched clause count ``n_clauses``."""

    def score_batch(texts: pa.Array) -> arrays.Columns:
        n_clauses, features = model.match(texts)
        return _sigmoid(features @ model.curve), n_clauses

    return frames.annotate(
        docs, ["doc_id"], score_batch, "score double, n_clauses bigint"
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labels, with columns ``doc_id`` and ``toxic``."""
    any_toxic = F.max(col("toxic").cast("int")).alias("toxic")
    doc_labels = (
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(any_toxic)
    )
    sampled_labels = broadcast(frames.hash_sample(doc_labels, max_examples, "doc_id"))
    labelled = docs.select("doc_id", frames.to_valid_utf8()).join(
        sampled_labels, "doc_id"
    )
    examples = _drop_near_duplicates(
        frames.settle(labelled.groupBy("text").agg(any_toxic))
    )
    model = ToxicityModel(_learn_insults(examples))

    def extract_features(texts: pa.Array) -> arrays.Columns:
        return [model.match(texts)[1].tolist()]

    features_df = frames.annotate(
        examples, ["toxic"], extract_features, "inputs array<double>"
    )
    samples = sorted(features_df.groupBy("inputs", "toxic").count().collect())
    return replace(
        model, curve=_fit_logistic_regression(samples, np.array(model.curve))
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Deduplicate per label, keeping texts with the smallest key in all their MinHash buckets.

    Otherwise every word of a heavily duplicated toxic text would look like an insult.
    """

    def compute_minhashes(texts: pa.Array) -> arrays.Columns:
        rows, shingles = shingle_sets(texts, _SHINGLE_WORDS)
        minhashes = np.full((_MIN_HASHES, len(texts)), np.iinfo(np.int64).max)
        for seed, seed_minhashes in enumerate(minhashes):
            np.minimum.at(
                seed_minhashes, rows, arrays.mix64(shingles + seed).view(np.int64)
            )
        return [minhashes.T.tolist()]

    keyed = examples.withColumn("key", xxhash64("text"))
    sketches = frames.annotate(
        keyed, ["key", "toxic"], compute_minhashes, "sketch array<bigint>"
    )
    buckets = sketches.select("key", "toxic", posexplode("sketch")).groupBy(
        "toxic", "pos", "col"
    )
    min_key_counts = buckets.agg(F.min("key").alias("key")).groupBy("key").count()
    canonical_keys = broadcast(min_key_counts.where(col("count") == _MIN_HASHES))
    return frames.settle(keyed.join(canonical_keys, "key", "left_semi"))


def _learn_insults(examples: DataFrame) -> dict[str, float]:
    """Learn the lexicon: count documents per cue in Spark, then select from the top candidates."""

    def count_cues(chunk: pa.RecordBatch) -> arrays.Columns:
        pairs = _Tokens(chunk["text"]).sightings()
        pairs = pairs.append_column(
            "toxic", chunk["toxic"].take(pairs["row"].to_numpy())
        )
        sums = pairs.group_by("cue", use_threads=False).aggregate(
            [("toxic", "sum"), ("row", "count")]
        )
        return [
            sums[name].combine_chunks() for name in ("cue", "toxic_sum", "row_count")
        ]

    partials = frames.map_chunks(
        examples, count_cues, "cue string, n_toxic bigint, n bigint"
    )
    totals = partials.groupBy("cue").agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n").alias("n")
    )
    is_known = col("cue").isin(*KNOWN_INSULTS)
    is_likely = (col("n_toxic") >= _MIN_TOXIC_DOCUMENTS) & (
        2 * col("n_toxic") > col("n")
    )
    rank_score = col("n_toxic") ** 3 / col("n") ** 2
    ranked = totals.where(is_likely | is_known).orderBy(
        is_known.desc(), rank_score.desc(), "cue"
    )
    candidates = ranked.limit(_MAX_CANDIDATES).toArrow()
    candidates = candidates.filter(_non_redundant_mask(candidates))
    candidates = candidates.filter(
        np.cumsum(candidates["n_toxic"].to_numpy()) <= _MAX_OCCURRENCES
    )
    cues = candidates["cue"].to_pylist()

    def find_candidates(texts: pa.Array) -> arrays.Columns:
        hits = _Tokens(texts).sightings()
        hits = hits.append_column(
            "number", pc.index_in(hits["cue"], pa.array(cues, pa.string()))
        )
        hits = hits.drop_null().sort_by([("row", "ascending"), ("number", "ascending")])
        counts = np.bincount(hits["row"].to_numpy(), minlength=len(texts))
        return [arrays.to_lists(hits["number"].to_numpy(), counts)]

    toxic = examples.where(col("toxic") == 1)
    doc_cues = frames.annotate(
        toxic, (), find_candidates, "numbers array<int>"
    ).orderBy("numbers")
    doc_ids, cue_ids = arrays.flatten_lists(
        doc_cues.toArrow()["numbers"].combine_chunks()
    )
    n_toxic = candidates["n_toxic"].to_numpy()
    n = candidates["n"].to_numpy()
    size = octet_length("text")
    toxic_share = examples.agg(
        try_divide(F.sum(size * col("toxic")), F.sum(size))
    ).first()[0]
    is_insult = _select_cues(
        doc_ids, cue_ids.to_numpy(), n_toxic, n, toxic_share or 0.0
    )

    insults = dict(KNOWN_INSULTS)
    for cue, selected, toxic_freq, doc_freq in zip(
        cues, is_insult, n_toxic.tolist(), n.tolist()
    ):
        if selected or cue in insults:
            insults[cue] = round(
                (toxic_freq + 2 * insults.get(cue, 0)) / (doc_freq + 2), 4
            )
    return insults


def _non_redundant_mask(candidates: pa.Table) -> np.ndarray:
    """Return a mask excluding stems with the same toxic document count as a longer form."""
    toxic_counts = dict(
        zip(candidates["cue"].to_pylist(), candidates["n_toxic"].to_pylist())
    )
    redundant_stems = {
        cue[:length] + _STEM_MARK
        for cue, count in toxic_counts.items()
        for length in range(len(cue.removesuffix(_STEM_MARK)))
        if toxic_counts.get(cue[:length] + _STEM_MARK) == count
    }
    return np.array([cue not in redundant_stems for cue in toxic_counts], bool)


def _select_cues(
    doc_ids: np.ndarray,
    cue_ids: np.ndarray,
    n_toxic: np.ndarray,
    n: np.ndarray,
    toxic_share: float,
) -> np.ndarray:
    """Return a mask of cues that pass the noisy-OR threshold or the likelihood-ratio test.

    Rare words shared by near duplicates also test as significant, but many of them co-occur. Each
    toxic document therefore splits one unit of credit among its significant cues, and a cue needs
    at least one unit in total to be selected on significance.
    """
    precision = n_toxic / n
    base_rate = np.clip(toxic_share, 1e-6, 1 - 1e-6)
    llr = n_toxic * np.log(np.maximum(precision, 1e-9) / base_rate)
    llr += (n - n_toxic) * np.log(np.maximum(1 - precision, 1e-9) / (1 - base_rate))
    is_significant = (precision > base_rate) & (llr >= _MIN_SURPRISE)
    pair_mask = is_significant[cue_ids]
    cues_per_doc = np.bincount(doc_ids[pair_mask])[doc_ids[pair_mask]]
    credit = np.bincount(cue_ids[pair_mask], 1 / cues_per_doc, len(n))
    return (credit >= 1) | (_fit_noisy_or(doc_ids, cue_ids, n) >= _MIN_PROBABILITY)


def _fit_noisy_or(
    doc_ids: np.ndarray, cue_ids: np.ndarray, doc_freq: np.ndarray
) -> np.ndarray:
    """Fit a noisy-OR model by EM and return each cue's probability of causing a toxic label.

    The id arrays pair toxic documents with their cues; ``doc_freq`` counts documents of both
    classes. A pseudocount of two clean documents shrinks cues that only co-occur with insults.
    """
    probs = np.full(len(doc_freq), 0.1)
    for _ in range(150):
        clean_probs = 0.999 * np.exp(np.bincount(doc_ids, np.log1p(-probs)[cue_ids]))
        credit = np.bincount(cue_ids, 1 / (1 - clean_probs[doc_ids]), len(probs))
        probs = probs * credit / (doc_freq + 2)
    return probs


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_logistic_regression(samples: list, prior: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, L2-regularized towards ``prior``."""
    weights = prior
    if samples:
        features, labels, counts = (np.array(column) for column in zip(*samples))
        for _ in range(60):
            probs = _sigmoid(features @ weights)
            gradient = features.T @ (counts * (probs - labels)) + weights - prior
            hessian = (features.T * counts * probs * (1 - probs)) @ features + np.eye(
                len(prior)
            )
            step = np.linalg.solve(hessian, gradient)
            weights = weights - step / max(1, np.abs(step).max())
    return tuple(weights.round(6).tolist())
