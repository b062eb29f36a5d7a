"""DuckDB SQL for the text queries."""

from copydesk.queries.inputs_sql import (
    ARTICLE_TERMS,
    ARTICLE_TEXTS,
    FOLDED,
    IN_TRAINING,
    LANGUAGES,
    TOKENS,
    utc_day,
)

DETECT_LANGUAGE = f"""
WITH {ARTICLE_TEXTS}, {LANGUAGES}
SELECT id AS article_id, lang, hits FROM languages"""

LANGUAGE_DETECTOR_CONFUSION = f"""
WITH texts AS (SELECT doc_id AS id, text, lang AS true_lang FROM documents WHERE lang IS NOT NULL),
{LANGUAGES}
SELECT true_lang, lang AS detected_lang, count(*) AS n_documents,
       count(*) / sum(count(*)) OVER (PARTITION BY true_lang) AS share
FROM texts JOIN languages USING (id) GROUP BY true_lang, lang"""

ASCII_FOLD = f"""
WITH {ARTICLE_TEXTS}, {FOLDED}
SELECT id AS article_id, folded_text, n_folded, n_unlisted FROM folded"""

NORMALIZE_TEXT = f"""
WITH {ARTICLE_TEXTS}, {FOLDED}
SELECT id AS article_id, normalized_text FROM normalized"""

REMOVE_STOPWORDS = f"""
WITH {ARTICLE_TEXTS}, {TOKENS}
SELECT article_id, coalesce(string_agg(kept.token, ' ' ORDER BY place), '') AS kept_text,
       count(tokens.token) AS n_tokens, count(kept.token) AS n_kept
FROM texts LEFT JOIN tokens USING (id) LEFT JOIN kept USING (id, place) GROUP BY article_id"""

BUILD_LEMMA_TABLE = f"""
WITH {ARTICLE_TERMS}
SELECT token, coalesce(f.lemma, token) AS lemma, f.lemma IS NOT NULL AS in_lexicon, n_occurrences
FROM distinct_tokens LEFT JOIN found_lemmas f USING (token)"""

PREPROCESS_TEXT = f"""
WITH {ARTICLE_TERMS}
SELECT id AS article_id, cleaned_text, n_terms FROM cleaned"""

PREPARE_TRAINING_CORPUS = f"""
WITH {ARTICLE_TERMS}
SELECT article_id, {utc_day("published_at")} AS published_day, label, cleaned_text
FROM english JOIN section_labels USING (section_name) JOIN cleaned USING (id)
WHERE {IN_TRAINING}"""

CORPUS_FUNNEL = f"""
WITH {ARTICLE_TERMS},
stages AS (
    SELECT section_name, 'row' AS stage, article_id AS id, NULL AS term FROM news_articles
    UNION ALL SELECT section_name, 'english', id, NULL FROM english
    UNION ALL SELECT section_name, 'token', id, NULL FROM english JOIN tokens USING (id)
    UNION ALL SELECT section_name, 'term', id, term FROM english JOIN terms USING (id))
SELECT section_name, count(*) FILTER (stage = 'row') AS n_rows, count(DISTINCT id) AS n_articles,
       count(*) FILTER (stage = 'english') AS n_english,
       count(DISTINCT id) FILTER (stage = 'term') AS n_with_terms,
       count(*) FILTER (stage = 'token') AS n_tokens,
       count(term) AS n_terms, count(DISTINCT term) AS n_distinct_terms
FROM stages GROUP BY section_name"""
