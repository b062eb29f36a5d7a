"""Language identification for web pages by Bayesian fusion of four signals.

    P(language | page) ~ P(text | language) * P(declared tag | language) * P(language | URL)

- The text likelihood comes from a byte trigram model trained on labelled documents.
- The reliability of declared tags is estimated from the input pages, by comparing tags with text.
- The URL prior uses hierarchical smoothing: global, suffix, domain, host. A country-code suffix
  starts with a boost for its languages. Each node's prior uses only its siblings' votes
  (leave-one-out) to avoid double counting. Above the host level, each child contributes one vote,
  so a large host cannot dominate its siblings.

Text is scored map-side; only a few numbers per page are shuffled. A null or empty page, tag or URL
is treated as missing, so the prediction uses the remaining signals and finally falls back to the
global language distribution. Pages are never truncated. Ties go to the lowest language code. Every
input row, including duplicates, produces one output row and one vote. Other columns are ignored,
and empty input returns an empty result. A model trained without labelled text only predicts ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    exp,
    get,
    greatest,
    lit,
    log,
    map_from_arrays,
    nullif,
    split,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from copydesk.llm import arrays, frames, markup
from copydesk.llm.words import Texts
from copydesk.operators.sizing import collect_bounded, lookup_join

MAX_LANGUAGES = 500
_BUCKET_BITS = 15
_GRAM_BYTES = 3

# Primary languages for common country-code suffixes.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "be": "fr nl",
    "br": "pt",
    "ca": "en fr",
    "ch": "de fr it",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "nz": "en",
    "pe": "es",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "uk": "en",
    "us": "en",
}


@dataclass(frozen=True)
class PriorConfig:
    """Hyperparameters for the tag and URL priors.

    ``smoothing`` is the weight of a parent's prior, as a pseudo-count of votes. ``declared_odds``
    is the prior odds of a correct tag against any single incorrect tag. ``suffix_odds`` is the
    factor by which a country-code suffix boosts the prior of its languages.
    """

    smoothing: float = 5.0
    declared_odds: float = 20.0
    suffix_odds: float = 10.0


def _hash_trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each lowercased byte trigram and the trigram count per text."""
    texts = Texts(pc.utf8_lower(column))
    data = np.frombuffer(texts.bytes + bytes(2), np.uint8).astype(np.uint32)
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    is_within_text = np.ones(len(trigrams) + 2, bool)
    is_within_text[texts.bounds - 1] = is_within_text[texts.bounds - 2] = False
    buckets = (trigrams[is_within_text[:-2]] * np.uint32(2_654_435_761)) >> (
        32 - _BUCKET_BITS
    )
    return buckets, np.maximum(np.diff(texts.bounds) - _GRAM_BYTES + 1, 0)


@dataclass(frozen=True)
class TextModel:
    """Byte trigram model holding log probabilities per hash bucket, with one row per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language.

        Each byte appears in three trigrams, so the sums are divided by three.
        """
        buckets, counts = _hash_trigrams(texts)
        buckets = buckets.astype(np.intp)
        starts = arrays.counts_to_offsets(counts)[:-1][counts > 0]
        sums = np.zeros((len(texts), len(self.languages)))
        for lang_idx, log_probs in enumerate(self.log_probabilities):
            sums[counts > 0, lang_idx] = np.add.reduceat(
                log_probs[buckets], starts, dtype=np.float64
            )
        return sums / _GRAM_BYTES


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit a trigram model on ``text`` grouped by ``lang``. Rows with either null add no counts."""
    labelled_df = docs.select(
        frames.to_valid_utf8("lang"), frames.to_valid_utf8()
    ).dropna(subset="lang")
    lang_codes = collect_bounded(
        labelled_df.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    languages = sorted(lang_codes["lang"].to_pylist()) or ["und"]

    def count_trigrams(batches):
        totals = np.zeros(len(languages) << _BUCKET_BITS, np.int64)
        for chunk in arrays.iter_chunks(batches):
            buckets, counts = _hash_trigrams(chunk["text"])
            lang_indices = pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()
            np.add.at(
                totals, np.repeat(lang_indices << _BUCKET_BITS, counts) + buckets, 1
            )
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    cells = (
        labelled_df.mapInArrow(count_trigrams, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.full((len(languages), 2**_BUCKET_BITS), 0.1)
    counts.reshape(-1)[cells[0].to_numpy()] += cells[1].to_numpy()
    probs = counts / counts.sum(axis=1, keepdims=True)
    # Texts may quote other languages, so smooth to stop a single trigram from ruling one out.
    smoothed_probs = 0.99 * probs + 0.01 * probs.mean(axis=0)
    return TextModel(tuple(languages), np.log(smoothed_probs, dtype=np.float32))


def identify_languages(
    pages: DataFrame, model: TextModel, priors: PriorConfig = PriorConfig()
) -> DataFrame:
    """Predict the language of each page, given ``page_id``, ``url`` and ``html`` columns.

    Returns ``page_id``, ``host``, ``declared_lang``, the text-only prediction ``text_lang``, and
    the combined prediction ``lang`` with its posterior probability ``confidence``.
    """
    evidence_df = frames.settle(_extract_evidence(pages, model))
    n_languages = len(model.languages)
    votes_by_tag = (
        evidence_df.groupBy("tag").agg(_sum_vectors("vote", n_languages)).collect()
    )
    votes = np.zeros((n_languages + 2, n_languages))
    for tag, tag_votes in votes_by_tag:
        votes[tag] = tag_votes

    global_prior = lit(((votes.sum(axis=0) + 1) / (votes.sum() + n_languages)).tolist())
    with_prior_df = _with_url_prior(
        evidence_df, _suffix_prior(global_prior, model, priors), model, priors
    )
    tag_likelihood = lit(_tag_likelihoods(votes, priors).tolist())[col("tag")]
    url_prior = when(col("host") == "", global_prior).otherwise(col("prior"))
    log_joint = zip_with(
        "log_likelihood",
        zip_with(
            url_prior, tag_likelihood, lambda prior, likelihood: log(prior * likelihood)
        ),
        lambda text_score, metadata_score: text_score + metadata_score,
    )
    scored_df = with_prior_df.withColumn("joint", log_joint).withColumn(
        "best", array_max("joint")
    )
    normalizer = aggregate("joint", lit(0.0), lambda acc, x: acc + exp(x - col("best")))

    def argmax_language(scores_col: str) -> Column:
        index = array_position(scores_col, array_max(scores_col)) - 1
        return get(lit(list(model.languages)), index)

    return scored_df.select(
        "page_id",
        nullif("host", lit("")).alias("host"),
        "declared_lang",
        when(array_max("vote") > 0, argmax_language("log_likelihood")).alias(
            "text_lang"
        ),
        argmax_language("joint").alias("lang"),
        F.round(1 / normalizer, 6).alias("confidence"),
    )


def _extract_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract the host, declared language and text scores of each page.

    ``vote`` is the text-only posterior, or all zeros if the page has no text. ``tag`` is 0 if no
    language is declared, 1 for an unknown language, and otherwise the language's index plus 2.
    """

    def score_texts(texts: pa.Array) -> arrays.Columns:
        scores = model.log_likelihoods(texts)
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        votes = (
            odds / odds.sum(axis=1, keepdims=True) * scores.any(axis=1, keepdims=True)
        )
        widths = np.full(len(texts), len(model.languages))
        return [arrays.to_lists(values.ravel(), widths) for values in (scores, votes)]

    parsed_df = pages.select(
        "page_id",
        markup.host(frames.to_valid_utf8("url")).alias("host"),
        markup.declared_language(frames.to_valid_utf8("html")).alias("declared_lang"),
        markup.visible_text(frames.to_valid_utf8("html")).alias("text"),
    )
    schema = "log_likelihood array<double>, vote array<double>"
    scored_df = frames.annotate(
        parsed_df, ["page_id", "host", "declared_lang"], score_texts, schema
    )
    tag = array_position(lit(list(model.languages)), col("declared_lang")) + 1
    return scored_df.withColumn("tag", coalesce(tag, lit(0)).cast("int"))


def _tag_likelihoods(votes: np.ndarray, priors: PriorConfig) -> np.ndarray:
    """Estimate P(tag | language), with one row per tag. A missing tag is uninformative."""
    prior_odds = np.ones_like(votes[1:])
    np.fill_diagonal(prior_odds[1:], priors.declared_odds)
    counts = votes[1:] + priors.smoothing * prior_odds / prior_odds.sum(axis=0)
    return np.vstack([np.ones(votes.shape[1]), counts / counts.sum(axis=0)])


def _suffix_prior(
    global_prior: Column, model: TextModel, priors: PriorConfig
) -> Column:
    languages_by_suffix = map_from_arrays(
        lit(list(SUFFIX_LANGUAGES)), lit(list(SUFFIX_LANGUAGES.values()))
    )
    suffix_languages = split(try_element_at(languages_by_suffix, "suffix"), " ")

    def boost_prior(prior: Column, language: Column) -> Column:
        return prior * when(
            array_contains(suffix_languages, language), priors.suffix_odds
        ).otherwise(1)

    return _normalize_weights(
        zip_with(global_prior, lit(list(model.languages)), boost_prior)
    )


def _with_url_prior(
    evidence_df: DataFrame, suffix_prior: Column, model: TextModel, priors: PriorConfig
) -> DataFrame:
    """Aggregate votes up the URL hierarchy, then propagate each ``prior`` down to the pages."""

    def aggregate_votes(child_df: DataFrame, level: str) -> DataFrame:
        votes = _sum_vectors("vote", len(model.languages)).alias("votes")
        totals_df = child_df.groupBy(level).agg(votes, count("*").alias("n_children"))
        return totals_df.withColumn("vote", _normalize_weights(col("votes")))

    def propagate_prior(
        child_df: DataFrame, parent_df: DataFrame, level: str
    ) -> DataFrame:
        pooled = zip_with(
            "votes", "prior", lambda votes, prior: votes + priors.smoothing * prior
        )
        lookup_df = parent_df.select(
            level, pooled.alias("pooled"), col("n_children").alias("n")
        )
        row_bytes = 64 + 8 * len(model.languages)
        joined_df = lookup_join(
            child_df, frames.settle(lookup_df), level, "n", row_bytes
        )
        leave_one_out = zip_with(
            "pooled", "vote", lambda total, vote: greatest(total - vote, lit(1e-9))
        )
        return joined_df.withColumn("prior", _normalize_weights(leave_one_out)).drop(
            "pooled", "n"
        )

    hosts = aggregate_votes(evidence_df, "host").withColumn(
        "domain", markup.domain(col("host"))
    )
    domains = aggregate_votes(hosts, "domain").withColumn(
        "suffix", substring_index("domain", ".", -1)
    )
    suffixes = aggregate_votes(domains, "suffix").withColumn("prior", suffix_prior)
    return propagate_prior(
        evidence_df,
        propagate_prior(hosts, propagate_prior(domains, suffixes, "suffix"), "domain"),
        "host",
    )


def _sum_vectors(vector_col: str, width: int) -> Column:
    return array(*(F.sum(col(vector_col)[i]) for i in range(width)))


def _normalize_weights(weights: Column) -> Column:
    """Normalize the weights to sum to 1. An all-zero vector is left unchanged."""

    def divide_by(total: Column) -> Column:
        return transform(weights, lambda weight: weight / greatest(total, lit(1e-300)))

    return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight, divide_by)
