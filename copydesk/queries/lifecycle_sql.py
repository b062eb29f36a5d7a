"""DuckDB SQL for the end-to-end jobs spanning storage, training, serving and monitoring."""

from copydesk.queries.inputs_sql import (
    AFTER_TRAINING,
    ARTICLE_TERMS,
    IN_TRAINING,
    LANGUAGES,
    MESSAGE_TERMS,
    MESSAGES,
    QUALITY_METRICS,
    RESULTS,
    SAVED_MODEL_PREDICTIONS,
    TERMS,
    bucket_counts,
    utc_day,
)
from copydesk.queries.serving_sql import SCORE_ARTICLES, STREAM_CLASSIFY_JOB
from copydesk.queries.training_sql import FIT_AND_PREDICT, RAW_COUNTS, WEIGHTED_COUNTS

_DAY = utc_day("published_at")
_IN_RETRAINING = f"({_DAY} BETWEEN DATE '2018-11-03' AND DATE '2018-12-24')"
_FROM_SECOND_DAY = "event_ts >= TIMESTAMPTZ '2019-01-02 00:00:00+00'"

COLLECT_TRAIN_SERVE_JOB = f"""
WITH {RESULTS}, {MESSAGES},
texts AS (
    SELECT concat(fetch_id, '/', pos) AS id, headline || body_text AS text, label, true AS trains
    FROM complete JOIN section_labels USING (section_name) WHERE {_IN_RETRAINING}
    UNION ALL SELECT message_id::VARCHAR, text, label, false FROM messages WHERE reason IS NULL),
{LANGUAGES}, {TERMS}, {bucket_counts()},
roles AS (SELECT 0 AS model, 1000 AS width, true AS use_idf, id, label, trains FROM english),
{WEIGHTED_COUNTS}, {FIT_AND_PREDICT}
SELECT id::BIGINT AS message_id, label, prediction, confidence,
       (SELECT count(*) FROM roles WHERE trains) AS n_train
FROM roles JOIN verdicts USING (model, id)"""

# Covers only the naive Bayes rows of ``train_from_corpus_job``, which have a closed-form solution.
CORPUS_PREDICTIONS_OF_NAIVE_BAYES = f"""
WITH {ARTICLE_TERMS}, {bucket_counts()},
roles AS (
    SELECT model, 1000 AS width, model = 'tfidf' AS use_idf, id, label, {IN_TRAINING} AS trains
    FROM english JOIN section_labels USING (section_name), (VALUES ('tf'), ('tfidf')) kinds(model)
    WHERE {IN_TRAINING} OR {AFTER_TRAINING}),
{WEIGHTED_COUNTS}, {FIT_AND_PREDICT}
SELECT 'nb' AS model_name, model AS weighting, id AS article_id, label, prediction FROM outcomes"""

RETRAIN_AND_PROMOTE_JOB = f"""
WITH served AS ({SCORE_ARTICLES}), {ARTICLE_TERMS}, {bucket_counts()},
ranked AS (
    SELECT section_name, row_number() OVER (ORDER BY published_at DESC, article_id) AS place
    FROM articles ANTI JOIN section_labels USING (section_name)
    WHERE {_IN_RETRAINING} AND section_name IS NOT NULL),
extended AS (
    SELECT section_name, label, false AS is_new FROM section_labels
    UNION ALL
    SELECT section_name,
           (SELECT max(label) FROM section_labels) + row_number() OVER (ORDER BY min(place)), true
    FROM ranked GROUP BY section_name),
roles AS (
    SELECT 0 AS model, 1000 AS width, id, label, {_IN_RETRAINING} AS trains
    FROM english JOIN extended USING (section_name) WHERE {_DAY} >= DATE '2018-11-03'),
{RAW_COUNTS}, {FIT_AND_PREDICT}
SELECT *, sum(n_correct_candidate) OVER () > sum(n_correct_served) OVER () AS promoted
FROM (
    SELECT extended.section_name, label, is_new, count(*) FILTER (trains) AS n_train,
           count(*) FILTER (NOT trains) AS n_test,
           count(*) FILTER (NOT trains AND served.prediction = label) AS n_correct_served,
           count(*) FILTER (verdicts.prediction = label) AS n_correct_candidate
    FROM extended LEFT JOIN roles USING (label) LEFT JOIN verdicts USING (id)
    LEFT JOIN served ON article_id = id GROUP BY ALL)"""

STREAM_CLASSIFY_REPORT_JOB = f"""
WITH {MESSAGE_TERMS}, {SAVED_MODEL_PREDICTIONS},
timed AS (
    SELECT message_id, reason, label,
           date_trunc('hour', make_timestamp(epoch_us(event_ts))) AS batch_start
    FROM messages),
outcomes AS (
    SELECT batch_start AS model, label, prediction
    FROM timed JOIN verdicts ON id = message_id AND verdicts.model = 'lr'),
{QUALITY_METRICS}
SELECT batch_start, n_rejected, n_seen, coalesce(n_scored, 0) AS n_scored,
       coalesce(n_correct, 0) AS n_correct,
       coalesce(n_correct, 0) / nullif(n_seen, 0) AS accuracy_seen,
       accuracy, weighted_precision, weighted_recall, weighted_f1
FROM (SELECT batch_start, count(reason) AS n_rejected, count(label) AS n_seen FROM timed GROUP BY 1)
LEFT JOIN quality ON batch_start IS NOT DISTINCT FROM model"""

STREAM_MODEL_HANDOVER_JOB = f"""
WITH served AS ({STREAM_CLASSIFY_JOB}), {MESSAGE_TERMS}, {bucket_counts()},
roles AS (
    SELECT 0 AS model, 1000 AS width, id, label,
           id < ALL (SELECT message_id FROM topic_messages WHERE {_FROM_SECOND_DAY}) AS trains
    FROM english),
{RAW_COUNTS}, {FIT_AND_PREDICT}
SELECT message_id, CASE WHEN id IS NULL THEN 'lr' ELSE 'refreshed' END AS model_name, label,
       coalesce(verdicts.prediction, served.prediction) AS prediction,
       coalesce(verdicts.confidence, served.confidence) AS confidence
FROM served LEFT JOIN verdicts ON id = message_id"""

STREAM_FORWARD_INDEX_JOB = f"""
SELECT message_id, 2 AS run_no, * EXCLUDE (message_id)
FROM ({STREAM_CLASSIFY_JOB}) WHERE {_FROM_SECOND_DAY}"""
