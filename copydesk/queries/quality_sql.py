"""DuckDB SQL for the model quality queries."""

from copydesk.queries.inputs_sql import QUALITY_METRICS

_SCORED = "prediction_log WHERE label IS NOT NULL AND prediction IS NOT NULL"
_BY_MODEL = f"outcomes AS (SELECT model_name AS model, * FROM {_SCORED})"

OVERALL_METRICS = f"""
WITH {_BY_MODEL}, {QUALITY_METRICS}
SELECT model AS model_name, * EXCLUDE (model) FROM quality"""

CLASS_METRICS = f"""
WITH {_BY_MODEL}, {QUALITY_METRICS}
SELECT model AS model_name, class AS label, section_name, support, n_predicted, n_correct,
       "precision", recall, f1
FROM classes LEFT JOIN section_labels ON class = section_labels.label"""

CONFUSION_MATRIX = f"""
WITH cells AS (
    SELECT model_name, label, prediction, count(*) AS n_entries FROM {_SCORED} GROUP BY ALL)
SELECT model_name, cells.label, prediction, truth.section_name,
       guess.section_name AS predicted_section, n_entries,
       n_entries / sum(n_entries) OVER (PARTITION BY model_name, cells.label) AS share
FROM cells LEFT JOIN section_labels truth ON truth.label = cells.label
LEFT JOIN section_labels guess ON guess.label = prediction"""

RUNNING_ACCURACY = """
SELECT entry_id, count(*) OVER so_far AS n_seen, count(prediction) OVER so_far AS n_scored,
       count(*) FILTER (label = prediction) OVER so_far AS n_correct,
       n_correct / n_seen AS accuracy_seen, n_correct / nullif(n_scored, 0) AS accuracy_scored
FROM prediction_log WINDOW so_far AS (ORDER BY entry_id)"""

EVALUATE_AUC = """
WITH ranked AS (
    SELECT model_name, label > 0 AS positive,
           (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank
    FROM prediction_log WHERE label IS NOT NULL AND NOT isnan(probability[2])
    WINDOW by_score AS (PARTITION BY model_name ORDER BY probability[2]))
SELECT model_name, count(*) FILTER (positive) AS n_positive,
       count(*) FILTER (NOT positive) AS n_negative,
       (sum(midrank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY model_name"""

ACCURACY_BY_CONFIDENCE = f"""
WITH confident AS (
    SELECT *, list_max(list_filter(probability, lambda p: p BETWEEN 0 AND 1)) AS confidence
    FROM {_SCORED})
SELECT model_name, least(floor(confidence * 10), 9)::INT AS band, count(*) AS n_entries,
       count(*) FILTER (label = prediction) AS n_correct, n_correct / n_entries AS accuracy,
       avg(confidence) AS mean_confidence
FROM confident WHERE confidence IS NOT NULL GROUP BY model_name, band"""

STREAM_RUNNING_ACCURACY = """
SELECT count(*) AS n_seen, count(prediction) AS n_scored,
       count(*) FILTER (label = prediction) AS n_correct,
       n_correct / nullif(n_seen, 0) AS accuracy_seen,
       n_correct / nullif(n_scored, 0) AS accuracy_scored
FROM prediction_log"""

STREAM_BATCH_METRICS = f"""
WITH outcomes AS (SELECT batch_id AS model, * FROM {_SCORED}), {QUALITY_METRICS}
SELECT batch_id, n_seen, coalesce(n_scored, 0) AS n_scored, coalesce(n_correct, 0) AS n_correct,
       accuracy, weighted_precision, weighted_recall, weighted_f1
FROM (SELECT batch_id, count(*) AS n_seen FROM prediction_log GROUP BY batch_id)
LEFT JOIN quality ON model = batch_id"""
