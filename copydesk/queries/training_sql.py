"""DuckDB SQL for the naive Bayes queries. The other classifiers have no closed-form solution."""

from copydesk.queries.inputs_sql import (
    AFTER_TRAINING,
    ARTICLE_TERMS,
    IN_TRAINING,
    LANGUAGES,
    MESSAGE_TERMS,
    QUALITY_METRICS,
    RESULTS,
    TERMS,
    PREDICTIONS,
    bucket_counts,
    idf,
    utc_day,
)

_EXAMPLES = f"""{ARTICLE_TERMS},
examples AS (
    SELECT id, published_at, section_name AS label FROM english WHERE section_name IS NOT NULL)"""

_ALL_WIDTHS = "VALUES (10), (100), (1000)"

# Requires the CTEs ``training(id, label)`` and ``counts`` (hashed into 1000 buckets).
_PARAMETERS = """
class_sizes AS (
    SELECT label, count(*) AS n_documents,
           ln((count(*) + 1) / sum(count(*) + 1) OVER ()) AS log_prior
    FROM training GROUP BY label),
parameters AS (
    SELECT label, bucket::INT AS bucket, n_documents, coalesce(n, 0)::BIGINT AS n_terms, log_prior,
           ln((n_terms + 1) / sum(n_terms + 1) OVER (PARTITION BY label)) AS log_likelihood
    FROM (SELECT * FROM class_sizes, range(1000) buckets(bucket))
    LEFT JOIN (SELECT label, bucket, sum(n) AS n FROM training JOIN counts USING (id) GROUP BY ALL)
        USING (label, bucket))"""

# Requires the CTEs ``roles(model, width, id, label, trains)`` and
# ``features(model, id, feature, x)``.
FIT_AND_PREDICT = f"""
priors AS (
    SELECT model, width, label AS class,
           ln((count(*) + 1) / sum(count(*) + 1) OVER (PARTITION BY model)) AS log_prior
    FROM roles WHERE trains GROUP BY model, width, label),
masses AS (
    SELECT model, label AS class, feature, sum(x) AS mass
    FROM roles JOIN features USING (model, id) WHERE trains GROUP BY ALL),
class_masses AS (SELECT model, class, sum(mass) AS total FROM masses GROUP BY ALL),
margins AS (
    SELECT model, id, class, log_prior + coalesce(
               sum(x * ln((coalesce(mass, 0) + 1) / (coalesce(total, 0) + width))), 0) AS margin
    FROM roles JOIN priors USING (model, width) LEFT JOIN features USING (model, id)
    LEFT JOIN masses USING (model, class, feature) LEFT JOIN class_masses USING (model, class)
    WHERE NOT trains GROUP BY model, id, class, log_prior),{PREDICTIONS},
outcomes AS (SELECT model, id, label, prediction FROM roles JOIN verdicts USING (model, id))"""

RAW_COUNTS = """
features AS (
    SELECT model, id, bucket AS feature, n AS x FROM roles JOIN counts USING (id, width))"""

# Like ``RAW_COUNTS``, with optional IDF weighting. ``roles`` needs an extra ``use_idf`` column.
WEIGHTED_COUNTS = f"""
features AS (
    SELECT model, id, bucket AS feature,
           CASE WHEN use_idf THEN n * {idf("n_training")} ELSE n END AS x
    FROM (SELECT *, count(*) FILTER (trains) OVER (PARTITION BY model, bucket) AS doc_freq
          FROM (SELECT *, count(*) FILTER (trains) OVER (PARTITION BY model) AS n_training
                FROM roles)
          JOIN counts USING (id, width)))"""

NAIVE_BAYES_PARAMETERS = f"""
WITH {_EXAMPLES}, {bucket_counts()},
training AS (SELECT * FROM examples WHERE {IN_TRAINING}), {_PARAMETERS}
SELECT label AS section_name, bucket, n_terms, log_prior, log_likelihood FROM parameters"""

STREAM_REFRESH_NAIVE_BAYES = f"""
WITH {MESSAGE_TERMS}, {bucket_counts()},
training AS (SELECT id, label FROM english), {_PARAMETERS}
SELECT label, bucket, n_documents AS n_messages, n_terms, log_prior, log_likelihood
FROM parameters"""

NAIVE_BAYES_HOLDOUT_METRICS = f"""
WITH {_EXAMPLES},
vocabulary AS (
    SELECT term FROM examples JOIN terms USING (id) WHERE {IN_TRAINING}
    GROUP BY term HAVING count(DISTINCT id) >= 3),
roles AS (
    SELECT 0 AS model, (SELECT count(*) FROM vocabulary) AS width, id, label,
           {IN_TRAINING} AS trains
    FROM examples WHERE {IN_TRAINING} OR {AFTER_TRAINING}),
features AS (
    SELECT 0 AS model, id, term AS feature, count(*) AS x
    FROM terms JOIN vocabulary USING (term) GROUP BY ALL),
{FIT_AND_PREDICT}, {QUALITY_METRICS}
SELECT class AS section_name, * EXCLUDE (model, class) FROM classes"""

CROSS_VALIDATE_NAIVE_BAYES = f"""
WITH {_EXAMPLES}, {bucket_counts(_ALL_WIDTHS)},
roles AS (
    SELECT concat(width, '/', fold) AS model, width, fold::INT AS fold, id, label,
           (id % 3 + 3) % 3 <> fold AS trains
    FROM examples, widths, range(3) folds(fold) WHERE {IN_TRAINING}),
{RAW_COUNTS}, {FIT_AND_PREDICT}, {QUALITY_METRICS}
SELECT *, rank() OVER (ORDER BY round(mean_f1, 12) DESC, num_buckets) = 1 AS is_best
FROM (SELECT width AS num_buckets, fold, n_scored AS n_test, accuracy, weighted_f1,
             avg(weighted_f1) OVER (PARTITION BY width) AS mean_f1
      FROM quality JOIN (SELECT DISTINCT model, width, fold FROM roles) USING (model))"""

COMPARE_TERM_WEIGHTING = f"""
WITH {_EXAMPLES}, {bucket_counts(_ALL_WIDTHS)},
roles AS (
    SELECT concat(weighting, '/', width) AS model, weighting, weighting = 'tfidf' AS use_idf,
           width, id, label, {IN_TRAINING} AS trains
    FROM examples, widths, (VALUES ('tf'), ('tfidf')) weightings(weighting)
    WHERE {IN_TRAINING} OR {AFTER_TRAINING}),
{WEIGHTED_COUNTS}, {FIT_AND_PREDICT}, {QUALITY_METRICS}
SELECT weighting, width AS num_buckets, n_scored AS n_test, n_correct, accuracy, weighted_f1
FROM quality JOIN (SELECT DISTINCT model, weighting, width FROM roles) USING (model)"""

ROLLING_RETRAIN_BACKTEST = f"""
WITH {_EXAMPLES}, {bucket_counts()},
dated AS (SELECT id, label, {utc_day("published_at")} AS day FROM examples),
weeks AS (SELECT DISTINCT date_trunc('week', day)::DATE AS monday FROM dated),
roles AS (
    SELECT monday AS model, 1000 AS width, id, label, day < monday AS trains
    FROM dated JOIN weeks ON day BETWEEN monday - 32 AND monday + 6),
{RAW_COUNTS}, {FIT_AND_PREDICT}, {QUALITY_METRICS}
SELECT model AS week_start, n_train, n_scored AS n_test, n_correct, accuracy
FROM quality
JOIN (SELECT model, count(*) AS n_train FROM roles WHERE trains GROUP BY model) USING (model)"""

TRAIN_FROM_TOPIC = f"""
WITH {MESSAGE_TERMS}, {bucket_counts()},
roles AS (
    SELECT 0 AS model, 1000 AS width, true AS use_idf, id, label,
           event_ts < TIMESTAMPTZ '2019-01-02 00:00:00+00' AS trains
    FROM english WHERE event_ts IS NOT NULL),
{WEIGHTED_COUNTS}, {FIT_AND_PREDICT}
SELECT id AS message_id, label, prediction FROM outcomes"""

TRAIN_PUBLISH_CLASSIFY_JOB = f"""
WITH {RESULTS},
texts AS (
    SELECT concat(fetch_id, '/', pos) AS id, headline || body_text AS text, label,
           {IN_TRAINING} AS trains
    FROM complete JOIN fresh_labels USING (section_name)
    WHERE {IN_TRAINING} OR {utc_day("published_at")} = DATE '2019-01-01'),
{LANGUAGES}, {TERMS}, {bucket_counts()},
roles AS (SELECT 0 AS model, 1000 AS width, id, label, trains FROM english),
{RAW_COUNTS}, {FIT_AND_PREDICT}
SELECT section_name, label, count(id) AS n_published, count(prediction) AS n_scored,
       count(*) FILTER (label = prediction) AS n_correct
FROM fresh_labels LEFT JOIN (SELECT id, label FROM texts WHERE NOT trains) USING (label)
LEFT JOIN verdicts USING (id) GROUP BY ALL"""

# Predictions of ``train_naive_bayes_job`` at every bucket count. The job itself selects one
# bucket count by cross-validation.
HOLDOUT_PREDICTIONS_BY_NUM_BUCKETS = f"""
WITH {RESULTS},
texts AS (
    SELECT concat(fetch_id, '/', pos) AS id, headline || body_text AS text, *
    FROM complete LEFT JOIN fresh_labels USING (section_name)
    WHERE {IN_TRAINING} OR {AFTER_TRAINING}),
{LANGUAGES}, {TERMS}, {bucket_counts(_ALL_WIDTHS)},
roles AS (SELECT width AS model, width, id, label, {IN_TRAINING} AS trains FROM english, widths),
{RAW_COUNTS}, {FIT_AND_PREDICT}
SELECT fetch_id, pos, english.section_name, model AS num_buckets,
       named.section_name AS predicted_section, confidence
FROM english JOIN verdicts USING (id) JOIN fresh_labels named ON named.label = prediction"""
