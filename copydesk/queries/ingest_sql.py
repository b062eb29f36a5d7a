"""DuckDB SQL for the ingestion queries."""

from copydesk.queries.inputs_sql import ARTICLES, MESSAGES, RESULTS, utc_day

SCAN_ARTICLE_PAGES = f"""
WITH {RESULTS}
SELECT * FROM results"""

VALIDATE_PAGE_RESULTS = f"""
WITH {RESULTS}
SELECT fetch_id, -1 AS pos, NULL::BIGINT AS article_id, 'bad_page' AS reason
FROM replies WHERE NOT good
UNION ALL
SELECT fetch_id, pos, article_id,
       CASE WHEN article_id IS NULL THEN 'no_id' WHEN published_at IS NULL THEN 'no_date'
            WHEN section_name IS NULL THEN 'no_section' WHEN headline IS NULL THEN 'no_headline'
            ELSE 'no_body' END
FROM results ANTI JOIN complete USING (fetch_id, pos)"""

STREAM_INGEST_PAGES = f"""
WITH {RESULTS}
SELECT {utc_day("published_at")} AS published_day, section_name, count(*) AS n_results,
       count(DISTINCT article_id) AS n_articles, count(DISTINCT fetch_id) AS n_pages,
       sum(length(headline) + length(body_text))::BIGINT AS n_chars
FROM complete GROUP BY ALL"""

MERGE_PAGES_INTO_ARCHIVE = f"""
WITH {RESULTS}, {ARTICLES},
candidates AS (
    SELECT article_id, published_at, modified_at, section_name, headline, body_text FROM complete
    QUALIFY row_number() OVER (
        PARTITION BY article_id ORDER BY modified_at DESC NULLS LAST, fetch_id DESC, pos DESC) = 1),
changes AS (
    SELECT c.*, CASE WHEN a.article_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM candidates c LEFT JOIN articles a ON a.article_id = c.article_id
    WHERE a.article_id IS NULL OR c.modified_at > a.modified_at
       OR (a.modified_at IS NULL AND c.modified_at IS NOT NULL))
SELECT * FROM changes
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM articles ANTI JOIN changes USING (article_id)"""

CRAWL_COMPLETENESS = f"""
WITH {RESULTS},
fetches AS (
    SELECT *,
           max(TRY_CAST(reply ->> '$.response.pages' AS BIGINT)) FILTER (good)
               OVER (PARTITION BY crawl_id) AS announced,
           max(fetch_id) FILTER (good) OVER (PARTITION BY crawl_id, page_no) AS last_good
    FROM replies)
SELECT crawl_id, min(try_strptime(from_date, '%Y-%m-%d'))::DATE AS from_day,
       max(try_strptime(to_date, '%Y-%m-%d'))::DATE AS to_day,
       count(*) AS n_fetches, count(*) FILTER (NOT good) AS n_bad,
       max(announced) AS pages_announced,
       count(DISTINCT page_no) FILTER (good) AS pages_landed,
       CASE WHEN pages_announced < 0 THEN 0 ELSE pages_announced END
           - count(DISTINCT page_no) FILTER (good AND page_no BETWEEN 1 AND announced)
           AS pages_missing,
       coalesce(sum(len(elements)) FILTER (fetch_id = last_good), 0)::BIGINT AS n_results
FROM fetches GROUP BY crawl_id"""

BUILD_LABEL_DICT = f"""
WITH {RESULTS}
SELECT * FROM fresh_labels"""

LABEL_DICT_DRIFT = f"""
WITH {RESULTS}
SELECT coalesce(s.section_name, f.section_name) AS section_name,
       s.label AS stored_label, f.label AS fresh_label,
       CASE WHEN s.label = f.label THEN 'same' WHEN s.label <> f.label THEN 'renumbered'
            WHEN s.label IS NULL THEN 'added' ELSE 'dropped' END AS status,
       misread.section_name AS read_as
FROM section_labels s FULL JOIN fresh_labels f ON s.section_name = f.section_name
LEFT JOIN section_labels misread ON misread.label = f.label"""

ENCODE_LABELS = f"""
WITH {ARTICLES}
SELECT article_id, section_name, label,
       CASE WHEN section_name IS NULL THEN 'no_section'
            WHEN label IS NULL THEN 'unknown_section' ELSE 'labelled' END AS status
FROM articles LEFT JOIN section_labels USING (section_name)"""

NEWEST_ARTICLES = f"""
WITH {ARTICLES},
page AS (
    SELECT *, row_number() OVER (ORDER BY published_at DESC, article_id)::INT AS recency_rank
    FROM articles WHERE {utc_day("published_at")} BETWEEN DATE '2018-11-03' AND DATE '2018-12-24'
    QUALIFY recency_rank <= 200)
SELECT article_id, recency_rank, published_at, section_name, label, headline
FROM page JOIN section_labels USING (section_name)"""

PUBLISH_ARTICLES_JOB = f"""
WITH {RESULTS}
SELECT concat(label, '||', headline, body_text) AS msg_value, published_at AS event_ts
FROM complete JOIN section_labels USING (section_name)
WHERE {utc_day("published_at")} = DATE '2019-01-01'"""

WIRE_DECODE = f"""
WITH {MESSAGES}
SELECT message_id, label, text, reason FROM messages"""

STREAM_COLLECT_MESSAGES = f"""
WITH {MESSAGES}
SELECT {utc_day("event_ts")} AS event_day, label, count(*) AS n_messages,
       sum(length(text))::BIGINT AS n_chars,
       min(message_id) AS first_message_id, max(message_id) AS last_message_id
FROM messages WHERE reason IS NULL GROUP BY ALL"""
