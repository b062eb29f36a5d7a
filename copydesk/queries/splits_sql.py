"""DuckDB SQL for the split queries."""

from copydesk.queries.inputs_sql import AFTER_TRAINING, ARTICLES, IN_TRAINING

SPLIT_TEMPORAL = f"""
WITH {ARTICLES}
SELECT section_name, count(*) FILTER ({IN_TRAINING}) AS n_train,
       count(*) FILTER ({AFTER_TRAINING}) AS n_test,
       count(*) - n_train - n_test AS n_unused, n_test > 0 AND n_train = 0 AS unseen
FROM articles GROUP BY section_name"""

ASSIGN_FOLDS = f"""
WITH {ARTICLES}
SELECT article_id, section_name,
       ((row_number() OVER (section ORDER BY published_at, article_id) - 1) % 3)::INT AS fold,
       count(*) OVER section < 3 AS too_rare
FROM articles WHERE {IN_TRAINING} AND section_name IS NOT NULL
WINDOW section AS (PARTITION BY section_name)"""
