"""Common table expressions (CTEs) shared across the DuckDB queries."""

from __future__ import annotations

IN_TRAINING = (
    "(published_at >= TIMESTAMPTZ '2018-10-03 00:00:00+00'"
    " AND published_at < TIMESTAMPTZ '2018-11-04 00:00:00+00')"
)
AFTER_TRAINING = "published_at >= TIMESTAMPTZ '2018-11-04 00:00:00+00'"


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def window_starts(window_minutes: int, slide_minutes: int) -> str:
    """Return SQL that emits one row per sliding window containing ``event_ts``, with its start."""
    slide_us = slide_minutes * 60_000_000
    return f"""unnest(list_transform(range({window_minutes // slide_minutes}),
        lambda i: make_timestamp((epoch_us(event_ts) // {slide_us} - i) * {slide_us})))"""


ARTICLES = """
articles AS (SELECT DISTINCT * FROM news_articles)"""

MESSAGES = r"""
decoded AS (
    SELECT message_id, event_ts, try(decode(msg_value)) AS value,
           CASE WHEN msg_value IS NULL THEN 'no_value'
                WHEN value IS NULL THEN 'bad_utf8'
                WHEN NOT contains(value, '||') THEN 'no_delimiter'
                WHEN NOT regexp_matches(value, '^[0-9]{1,18}\|\|') THEN 'bad_label' END AS reason
    FROM topic_messages),
messages AS (
    SELECT message_id, event_ts, reason,
           CASE WHEN reason IS NULL THEN split_part(value, '||', 1)::BIGINT END AS label,
           CASE WHEN reason IS NULL THEN value[strpos(value, '||') + 2:] END AS text
    FROM decoded)"""


def _parse_timestamp(json_path: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    return f"""CASE WHEN regexp_full_match(result ->> '{json_path}', '{pattern}')
                THEN TRY_CAST(result ->> '{json_path}' AS TIMESTAMPTZ) END"""


RESULTS = f"""
replies AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS reply,
           coalesce(json_type(reply, '$.response.results') = 'ARRAY', false) AS good,
           CASE WHEN good THEN json_extract(reply, '$.response.results[*]') END AS elements
    FROM search_pages),
results AS (
    SELECT fetch_id, pos::INT AS pos, page_no,
           CASE WHEN json_type(result, '$.id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(result ->> '$.id' AS BIGINT) END AS article_id,
           {_parse_timestamp("$.webPublicationDate")} AS published_at,
           {_parse_timestamp("$.fields.lastModified")} AS modified_at,
           result ->> '$.sectionName' AS section_name,
           result ->> '$.fields.headline' AS headline,
           result ->> '$.fields.bodyText' AS body_text
    FROM (SELECT fetch_id, page_no, unnest(elements) AS result, unnest(range(len(elements))) AS pos
          FROM replies)),
complete AS (
    SELECT * FROM results
    WHERE article_id IS NOT NULL AND published_at IS NOT NULL AND section_name IS NOT NULL
      AND headline IS NOT NULL AND body_text IS NOT NULL),
fresh_labels AS (
    SELECT section_name, row_number() OVER (ORDER BY min((fetch_id, pos))) - 1 AS label
    FROM complete WHERE {IN_TRAINING} GROUP BY section_name)"""

# The following CTEs require ``texts(id, text)``.
LANGUAGES = r"""
language_hits AS (
    SELECT id, lang, count(DISTINCT word) AS hits
    FROM (SELECT id, unnest(regexp_extract_all(lower(text), '\pL+')) AS word FROM texts)
    JOIN stop_words USING (word) GROUP BY id, lang
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY hits DESC, lang) = 1),
languages AS (
    SELECT id, coalesce(h.lang, 'und') AS lang, coalesce(hits, 0)::INT AS hits
    FROM texts LEFT JOIN language_hits h USING (id)),
english AS (SELECT * FROM texts WHERE id IN (SELECT id FROM languages WHERE lang = 'en'))"""

FOLDED = r"""
pieces AS (
    SELECT id, unnest(parts) AS piece, unnest(range(len(parts))) AS place
    FROM (SELECT id, regexp_extract_all(text, '[[:ascii:]]+|[^[:ascii:]]') || [''] AS parts
          FROM texts)),
folded AS (
    SELECT id,
           string_agg(CASE WHEN unicode(piece) < 128 THEN piece ELSE coalesce(replacement, ' ') END,
                      '' ORDER BY place) AS folded_text,
           count(replacement) AS n_folded,
           count(*) FILTER (unicode(piece) >= 128 AND replacement IS NULL) AS n_unlisted
    FROM pieces LEFT JOIN ascii_folds ON piece = symbol GROUP BY id),
normalized AS (
    SELECT id, regexp_replace(regexp_replace(lower(folded_text), '[0-9]', '', 'g'),
                              '[[:punct:]]', ' ', 'g') AS normalized_text
    FROM folded)"""

TOKENS = rf"""{FOLDED},
tokens AS (
    SELECT id, unnest(parts) AS token, unnest(range(len(parts))) AS place
    FROM (SELECT id, regexp_extract_all(normalized_text, '[^\x09-\x0d\x1c-\x20]+') AS parts
          FROM normalized)),
kept AS (SELECT * FROM tokens WHERE token NOT IN (SELECT word FROM stop_words WHERE lang = 'en'))"""

TERMS = f"""{TOKENS},
distinct_tokens AS (SELECT token, count(*) AS n_occurrences FROM kept GROUP BY token),
rewrites(plural, singular) AS (
    VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'),
           ('shes', 'sh'), ('men', 'man'), ('ies', 'y')),
candidates AS (
    SELECT token, token AS lemma FROM distinct_tokens
    UNION SELECT token, lemma FROM distinct_tokens JOIN noun_exceptions ON token = word_form
    UNION SELECT token, left(token, length(token) - length(plural)) || singular
          FROM distinct_tokens JOIN rewrites ON ends_with(token, plural)
          WHERE token NOT IN (SELECT word_form FROM noun_exceptions)),
found_lemmas AS (
    SELECT token, first(lemma ORDER BY length(lemma), lemma) AS lemma
    FROM candidates JOIN noun_lexicon USING (lemma) GROUP BY token),
terms AS (
    SELECT id, place, coalesce(lemma, token) AS term
    FROM kept LEFT JOIN found_lemmas USING (token)),
cleaned AS (
    SELECT id, coalesce(string_agg(term, ' ' ORDER BY place), '') AS cleaned_text,
           count(term) AS n_terms
    FROM texts LEFT JOIN terms USING (id) GROUP BY id)"""

ARTICLE_TEXTS = f"""{ARTICLES},
texts AS (SELECT article_id AS id, concat(headline, body_text) AS text, * FROM articles)"""

ARTICLE_TERMS = f"{ARTICLE_TEXTS},{LANGUAGES},{TERMS}"

MESSAGE_TERMS = f"""{MESSAGES},
texts AS (SELECT message_id AS id, * FROM messages WHERE reason IS NULL),{LANGUAGES},{TERMS}"""

LOGGED_TERMS = r"""
terms AS (
    SELECT entry_id AS id, event_ts, label, prediction,
           unnest(regexp_extract_all(cleaned_text, '[^\x09-\x0d ]+')) AS term
    FROM prediction_log)"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::HUGEINT * {factor} % {2**32})::BIGINT"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"((({value}) << {bits}) % {2**32} | (({value}) >> {32 - bits}))"


# MurmurHash3 (x86, 32 bits, seed 42) of each distinct term in ``terms``.
_MURMUR3_MIX_K1 = _multiply_uint32(
    _rotate_left_uint32(_multiply_uint32("block", 0xCC9E2D51), 15), 0x1B873593
)
_MURMUR3_MIX_H1 = (
    f"({_rotate_left_uint32('xor(state, block)', 13)} * 5 + {0xE6546B64}) % {2**32}"
)
HASHES = f"""
term_blocks AS (
    SELECT term, strlen(term) AS n_bytes, hex(encode(term)) || '00000000' AS digits,
           list_transform(range(strlen(term) // 4 + 1), lambda i: ('0x'
               || digits[8 * i + 7:8 * i + 8] || digits[8 * i + 5:8 * i + 6]
               || digits[8 * i + 3:8 * i + 4] || digits[8 * i + 1:8 * i + 2])::BIGINT) AS blocks
    FROM (SELECT DISTINCT term FROM terms)),
scrambled AS MATERIALIZED (
    SELECT term, n_bytes, list_transform(blocks, lambda block: {_MURMUR3_MIX_K1}) AS blocks
    FROM term_blocks),
mixed AS MATERIALIZED (
    SELECT term, xor(xor(list_reduce([42::BIGINT] || blocks[1:n_bytes // 4],
                                     lambda state, block: {_MURMUR3_MIX_H1}), blocks[-1]), n_bytes) AS h
    FROM scrambled),
hashes AS MATERIALIZED (
    SELECT term, (xor(h, h >> 16) + {2**31}) % {2**32} - {2**31} AS hash
    FROM (SELECT term, {_multiply_uint32("xor(h, h >> 13)", 0xC2B2AE35)} AS h
          FROM (SELECT term, {_multiply_uint32("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM mixed)))"""


def bucket_counts(widths_sql: str = "VALUES (1000)") -> str:
    """Return CTEs hashing ``terms`` into ``counts(id, width, bucket, n)`` for each given width."""
    return f"""{HASHES},
widths(width) AS ({widths_sql}),
counts AS (
    SELECT id, width, ((hash % width + width) % width)::INT AS bucket, count(*) AS n
    FROM terms JOIN hashes USING (term), widths GROUP BY ALL)"""


def idf(n_documents: str, doc_freq: str = "doc_freq") -> str:
    return f"CASE WHEN {doc_freq} >= 3 THEN ln(({n_documents} + 1) / ({doc_freq} + 1)) ELSE 0 END"


# Requires ``margins(model, id, class, margin)``.
PREDICTIONS = """
verdicts AS (
    SELECT model, id, min(class) FILTER (behind >= -1e-9) AS prediction,
           arg_min(exp(behind), class) FILTER (behind >= -1e-9) / sum(exp(behind)) AS confidence
    FROM (SELECT *, margin - max(margin) OVER (PARTITION BY model, id) AS behind FROM margins)
    GROUP BY model, id)"""

SAVED_MODEL_PREDICTIONS = f"""{bucket_counts("SELECT DISTINCT len(weights) FROM saved_models")},
saved_weights AS (
    SELECT model_name AS model, label AS class, len(weights) AS width,
           unnest(weights) AS weight, unnest(range(len(weights))) AS bucket
    FROM saved_models),
margins AS (
    SELECT model, id, class, sum(part) AS margin
    FROM (SELECT model_name AS model, id, s.label AS class, intercept AS part
          FROM english, saved_models s
          UNION ALL SELECT model, id, class, n * weight
          FROM counts SEMI JOIN english USING (id) JOIN saved_weights USING (width, bucket))
    GROUP BY ALL),{PREDICTIONS}"""

# Requires ``outcomes(model, label, prediction)`` with no nulls.
QUALITY_METRICS = """
classes AS (
    SELECT model, class, sum(is_label)::BIGINT AS support,
           sum(1 - is_label)::BIGINT AS n_predicted, sum(hit)::BIGINT AS n_correct,
           coalesce(n_correct / nullif(n_predicted, 0), 0) AS "precision",
           coalesce(n_correct / nullif(support, 0), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
    FROM (SELECT model, label AS class, 1 AS is_label, (label = prediction)::INT AS hit
          FROM outcomes
          UNION ALL SELECT model, prediction, 0, 0 FROM outcomes)
    GROUP BY model, class),
quality AS (
    SELECT model, sum(support)::BIGINT AS n_scored, sum(classes.n_correct)::BIGINT AS n_correct,
           sum(classes.n_correct) / n_scored AS accuracy,
           sum("precision" * support) / n_scored AS weighted_precision,
           sum(recall * support) / n_scored AS weighted_recall,
           sum(f1 * support) / n_scored AS weighted_f1
    FROM classes GROUP BY model)"""
