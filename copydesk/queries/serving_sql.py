"""DuckDB SQL for the serving queries."""

from copydesk.queries.inputs_sql import (
    ARTICLE_TERMS,
    MESSAGE_TERMS,
    QUALITY_METRICS,
    SAVED_MODEL_PREDICTIONS,
)

SCORE_ARTICLES = f"""
WITH {ARTICLE_TERMS}, {SAVED_MODEL_PREDICTIONS}
SELECT article_id, english.section_name, prediction, named.section_name AS predicted_section,
       confidence
FROM english JOIN verdicts USING (id) LEFT JOIN section_labels named ON label = prediction
WHERE model = 'lr'"""

COMPARE_SAVED_MODELS = f"""
WITH {ARTICLE_TERMS}, {SAVED_MODEL_PREDICTIONS},
outcomes AS (
    SELECT model, label, prediction,
           count(*) FILTER (label = prediction) OVER (PARTITION BY id) AS n_right
    FROM english JOIN section_labels USING (section_name) JOIN verdicts USING (id)),
{QUALITY_METRICS}
SELECT model AS model_name, n_scored, n_correct, n_only_correct, accuracy, weighted_precision,
       weighted_f1
FROM quality JOIN (
    SELECT model, count(*) FILTER (label = prediction AND n_right = 1) AS n_only_correct
    FROM outcomes GROUP BY model) USING (model)"""

INDEX_PREDICTIONS = """
SELECT entry_id, article_id, model_name, event_ts, label, prediction,
       coalesce(label = prediction, false)::DOUBLE AS score
FROM prediction_log WHERE prediction IS NOT NULL
QUALIFY article_id IS NULL OR entry_id = max(entry_id) OVER (PARTITION BY article_id)"""

STREAM_CLASSIFY_JOB = f"""
WITH {MESSAGE_TERMS}, {SAVED_MODEL_PREDICTIONS}
SELECT message_id, event_ts, label, cleaned_text, prediction, confidence,
       (label = prediction)::DOUBLE AS score
FROM english JOIN cleaned USING (id) JOIN verdicts USING (id) WHERE model = 'lr'"""

STREAM_CLASSIFY_RESTART = f"""
WITH {MESSAGE_TERMS}, {SAVED_MODEL_PREDICTIONS}
SELECT message_id,
       CASE WHEN reason IS NOT NULL THEN 'rejected'
            WHEN prediction IS NULL THEN 'not_english' ELSE 'indexed' END AS outcome,
       prediction, count(label) OVER () AS total_seen,
       count(*) FILTER (label = prediction) OVER () AS total_correct
FROM messages LEFT JOIN verdicts ON id = message_id AND model = 'lr'"""

REINDEX_WITH_MODEL = f"""
WITH {MESSAGE_TERMS}, {SAVED_MODEL_PREDICTIONS}
SELECT id AS message_id, now.model AS model_name, now.prediction, now.confidence,
       past.prediction AS previous_prediction, now.prediction <> past.prediction AS changed
FROM verdicts now JOIN verdicts past USING (id) WHERE now.model = 'nb' AND past.model = 'lr'"""
