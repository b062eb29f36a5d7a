"""DuckDB reference SQL for the feature queries."""

from copydesk.queries.inputs_sql import (
    ARTICLE_TERMS,
    HASHES,
    IN_TRAINING,
    LOGGED_TERMS,
    bucket_counts,
    idf,
)

HASHING_TF = f"""
WITH {LOGGED_TERMS}, {bucket_counts()}
SELECT id AS entry_id, bucket, n AS n_terms FROM counts"""

IDF_WEIGHTS = f"""
WITH {LOGGED_TERMS}, {bucket_counts()}
SELECT bucket, doc_freq, {idf("(SELECT count(cleaned_text) FROM prediction_log)")} AS idf
FROM (SELECT bucket::INT AS bucket, count(id) AS doc_freq
      FROM range(1000) buckets(bucket) LEFT JOIN counts USING (bucket) GROUP BY ALL)"""

TFIDF_VECTORS = f"""
WITH {ARTICLE_TERMS}, {bucket_counts()},
frequencies AS (
    SELECT article_id, bucket, n,
           count(*) FILTER ({IN_TRAINING}) OVER (PARTITION BY bucket) AS doc_freq
    FROM english JOIN counts USING (id))
SELECT article_id, bucket, n AS n_terms,
       n * {idf(f"(SELECT count(*) FROM english WHERE {IN_TRAINING})")} AS tfidf
FROM frequencies"""

TERM_VOCABULARY = f"""
WITH {ARTICLE_TERMS},
corpus AS (SELECT id FROM english WHERE {IN_TRAINING})
SELECT term, row_number() OVER (ORDER BY n_occurrences DESC, term) - 1 AS term_index,
       doc_freq, n_occurrences, {idf("(SELECT count(*) FROM corpus)")} AS idf
FROM (SELECT term, count(DISTINCT id) AS doc_freq, count(*) AS n_occurrences
      FROM corpus JOIN terms USING (id) GROUP BY term HAVING doc_freq >= 3)"""

HASH_COLLISIONS = f"""
WITH {LOGGED_TERMS}, {HASHES}
SELECT width AS num_buckets, ((hash % width + width) % width)::INT AS bucket,
       count(*) AS n_distinct_terms, sum(n)::BIGINT AS n_occurrences,
       first(term ORDER BY n DESC, term) AS top_term, max(n) / sum(n) AS top_share
FROM (SELECT term, count(*) AS n FROM terms GROUP BY term) JOIN hashes USING (term),
     (VALUES (10), (100), (1000)) widths(width)
GROUP BY ALL"""

ARTICLE_KEYWORDS = f"""
WITH {ARTICLE_TERMS},
scores AS (
    SELECT article_id, term, n * {idf("(SELECT count(*) FROM english)")} AS tfidf
    FROM (SELECT article_id, term, count(*) AS n, count(*) OVER (PARTITION BY term) AS doc_freq
          FROM english JOIN terms USING (id) GROUP BY article_id, term)
    WHERE doc_freq >= 3)
SELECT article_id,
       row_number() OVER (PARTITION BY article_id ORDER BY round(tfidf, 9) DESC, term)::INT
           AS term_rank,
       term, tfidf
FROM scores QUALIFY term_rank <= 5"""
