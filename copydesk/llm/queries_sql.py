"""Reference DuckDB SQL for selected corpus queries, comparing words directly instead of hashes."""

_WORDS_CTE = r"""
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM docs
)"""

REPEATED_PASSAGES = f"""
WITH {_WORDS_CTE},
windows AS (
    SELECT *, CASE WHEN place + 34 <= n_words THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
tallied AS (SELECT *, count(passage) OVER (PARTITION BY passage) AS n FROM windows),
judged AS (
    SELECT row_no, place, word,
           max(n) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) > 1 AS removed
    FROM tallied
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM docs LEFT JOIN judged USING (row_no)
GROUP BY row_no, doc_id
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE {_WORDS_CTE},
shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, translate(
        string_agg(word, ' ') OVER ahead, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY place <= greatest(n_words - 2, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS partner
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.row_no <> b.row_no
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached(row_no, id) AS (
    SELECT row_no, doc_id FROM docs
    UNION
    SELECT partner, id FROM reached JOIN links USING (row_no)
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.row_no = docs.row_no) AS n_shingles,
       (SELECT min(id) FROM reached WHERE reached.row_no = docs.row_no) AS component_id,
       (SELECT count(*) FROM links WHERE links.row_no = docs.row_no) AS n_links
FROM docs
"""

QUALITY_VERDICTS = rf"""
WITH {_WORDS_CTE},
windows AS (
    SELECT *, CASE WHEN place + 4 <= n_words THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
tallied AS (SELECT *, count(phrase) OVER (PARTITION BY row_no, phrase) AS n FROM windows),
repeated AS (
    SELECT row_no FROM tallied
    QUALIFY max(n) OVER (PARTITION BY row_no ORDER BY place ROWS 4 PRECEDING) > 1
),
lines AS (
    SELECT * FROM (SELECT row_no, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
           len(regexp_extract_all(body, '[0-9]')) AS n_digits,
           len([w FOR w IN words IF regexp_full_match(w, '[\x00-\x40\x5B-\x60\x7B-\xBF]+')])
               AS n_letterless,
           (SELECT count(*) FROM lines WHERE lines.row_no = docs.row_no) AS n_lines,
           (SELECT count(*) - count(DISTINCT line) FROM lines WHERE lines.row_no = docs.row_no)
               AS n_dup_lines,
           (SELECT count(*) FROM repeated WHERE repeated.row_no = docs.row_no) AS n_repeat_words
    FROM docs
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 100 * n_dup_lines <= 40 * n_lines
           AND 100 * n_symbols <= 25 * n_words
           AND 100 * n_letterless <= 45 * n_words
           AND 100 * n_capitals <= 40 * word_chars
           AND 100 * n_digits <= 60 * word_chars AS kept
FROM measured
"""
