"""DuckDB SQL for the trend queries."""

from copydesk.queries.inputs_sql import (
    ARTICLES,
    LOGGED_TERMS,
    MESSAGE_TERMS,
    SAVED_MODEL_PREDICTIONS,
    utc_day,
    window_starts,
)

TERM_FREQUENCIES = f"""
WITH {LOGGED_TERMS}
SELECT term, count(*) AS n_occurrences, count(DISTINCT id) AS n_entries,
       count(*) / sum(count(*)) OVER () AS share
FROM terms GROUP BY term"""

TOP_TERMS = f"""
WITH {LOGGED_TERMS}
SELECT prediction,
       row_number() OVER (PARTITION BY prediction ORDER BY n_occurrences DESC, term)::INT
           AS term_rank,
       section_name AS predicted_section, term, n_occurrences
FROM (SELECT prediction, term, count(*) AS n_occurrences FROM terms
      WHERE prediction IS NOT NULL GROUP BY ALL)
LEFT JOIN section_labels ON label = prediction QUALIFY term_rank <= 20"""

RISING_TERMS = f"""
WITH {LOGGED_TERMS},
daily AS (
    SELECT {utc_day("event_ts")} AS event_day, term, count(DISTINCT id) AS n
    FROM terms GROUP BY ALL),
compared AS (
    SELECT now.event_day, now.term, now.n AS n_entries, coalesce(past.n, 0) AS n_before,
           (n_entries + 1) / (n_before + 1) AS growth
    FROM daily now
    LEFT JOIN daily past ON past.term = now.term AND past.event_day = now.event_day - 1
    WHERE now.event_day - 1 IN (
        SELECT {utc_day("event_ts")} FROM prediction_log WHERE cleaned_text IS NOT NULL))
SELECT event_day,
       row_number() OVER (PARTITION BY event_day ORDER BY growth DESC, n_entries DESC, term)::INT
           AS term_rank,
       term, n_entries, n_before, growth
FROM compared QUALIFY term_rank <= 20"""

SECTION_TRENDS = f"""
WITH {ARTICLES},
weeks AS (
    SELECT {utc_day("published_at")} - back::INT AS window_start, section_name, count(*) AS n
    FROM articles, range(7) days(back)
    WHERE published_at IS NOT NULL AND section_name IS NOT NULL GROUP BY ALL)
SELECT now.window_start, now.section_name, now.n AS n_articles,
       now.n / sum(now.n) OVER (PARTITION BY now.window_start) AS share,
       coalesce(past.n, 0) AS n_before, now.n / past.n AS growth
FROM weeks now LEFT JOIN weeks past
  ON past.section_name = now.section_name AND past.window_start = now.window_start - 7"""

LATE_MESSAGE_AUDIT = """
WITH delays AS (
    SELECT CASE WHEN event_ts IS NOT NULL THEN greatest(0, epoch_us(max(event_ts) OVER (
               ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
               - epoch_us(event_ts)) END AS delay
    FROM topic_messages)
SELECT CASE WHEN delay IS NULL THEN 'no_time' WHEN delay = 0 THEN 'in_order'
            WHEN delay <= 600e6 THEN 'up_to_10_minutes' WHEN delay <= 3600e6 THEN 'up_to_1_hour'
            WHEN delay <= 86400e6 THEN 'up_to_1_day' ELSE 'over_1_day' END AS band,
       count(*) AS n_messages, count(*) / sum(count(*)) OVER () AS share,
       max(delay) AS max_delay_us
FROM delays GROUP BY band"""

STREAM_CATEGORY_TRENDS = f"""
WITH windows AS (
    SELECT window_start, prediction, count(*) AS n_articles,
           count(*) FILTER (label = prediction) AS n_correct
    FROM (SELECT {window_starts(60, 15)} AS window_start, label, prediction FROM prediction_log
          WHERE event_ts IS NOT NULL AND prediction IS NOT NULL)
    GROUP BY ALL)
SELECT window_start, prediction, window_start + INTERVAL 1 HOUR AS window_end,
       section_name AS predicted_section, n_articles, n_correct, n_correct / n_articles AS accuracy
FROM windows LEFT JOIN section_labels ON label = prediction"""

STREAM_TAG_CLOUD = f"""
WITH {LOGGED_TERMS}
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, term)::INT AS term_rank,
       term, count(*) AS n_occurrences
FROM (SELECT {window_starts(60, 15)} AS window_start, term FROM terms WHERE event_ts IS NOT NULL)
GROUP BY window_start, term QUALIFY term_rank <= 20"""

STREAM_DASHBOARD_JOB = f"""
WITH {MESSAGE_TERMS}, {SAVED_MODEL_PREDICTIONS},
windowed AS (
    SELECT {window_starts(60, 15)} AS window_start, prediction, id
    FROM english JOIN verdicts USING (id) WHERE model = 'lr' AND event_ts IS NOT NULL),
clouds AS (
    SELECT window_start, prediction,
           array_to_string(list(term ORDER BY n DESC, term)[:10], ' ') AS top_terms
    FROM (SELECT window_start, prediction, term, count(*) AS n
          FROM windowed JOIN terms USING (id) GROUP BY ALL)
    GROUP BY ALL)
SELECT window_start, prediction, section_name AS predicted_section, n_articles,
       coalesce(top_terms, '') AS top_terms
FROM (SELECT window_start, prediction, count(*) AS n_articles FROM windowed GROUP BY ALL)
LEFT JOIN clouds USING (window_start, prediction) LEFT JOIN section_labels ON label = prediction"""

# A fully written table is read as a single micro-batch, so no rows are dropped as late.
STREAM_CLOSED_WINDOWS = f"""
WITH scored AS (FROM prediction_log WHERE event_ts IS NOT NULL AND prediction IS NOT NULL)
SELECT window_start, prediction, window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS n_articles
FROM (SELECT {window_starts(10, 5)} AS window_start, prediction FROM scored)
WHERE epoch_us(window_start + INTERVAL 20 MINUTE) <= (SELECT max(epoch_us(event_ts)) FROM scored)
GROUP BY ALL"""
