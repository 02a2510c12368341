"""DuckDB SQL equivalents of the ``recommenders`` queries that do not require a model."""

from shelfwatch.plans.inputs_sql import (
    PARSED_RATINGS_CTE,
    FEED_RATINGS_CTE,
    md5_hash_sql,
)

_TRAIN_TEST_SPLIT_CTE = f"""
sides AS (SELECT *, {md5_hash_sql("item_id", "user_id")} % 10 < 8 AS is_train FROM ratings),
held_out AS (
    SELECT rating, avg(rating) FILTER (is_train) OVER () AS global_mean,
           avg(rating) FILTER (is_train) OVER (PARTITION BY item_id) AS item_mean,
           avg(rating) FILTER (is_train) OVER (PARTITION BY user_id) AS user_mean
    FROM sides QUALIFY NOT is_train
)"""

SPLIT_RATINGS = f"WITH {FEED_RATINGS_CTE}, {_TRAIN_TEST_SPLIT_CTE} SELECT event_id, item_id, user_id, rating, is_train FROM sides"

SPLIT_ROW_COUNTS = f"""
WITH {FEED_RATINGS_CTE}, {_TRAIN_TEST_SPLIT_CTE}
SELECT 'input' AS name, count(*) AS n FROM rating_events
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'train', count(*) FROM sides WHERE is_train
UNION ALL SELECT 'test', count(*) FROM held_out
UNION ALL SELECT 'scorable', count(*) FROM held_out WHERE item_mean IS NOT NULL AND user_mean IS NOT NULL
UNION ALL SELECT 'new_user', count(*) FROM held_out WHERE item_mean IS NOT NULL AND user_mean IS NULL
UNION ALL SELECT 'new_book', count(*) FROM held_out WHERE item_mean IS NULL AND user_mean IS NOT NULL
UNION ALL SELECT 'new_both', count(*) FROM held_out WHERE item_mean IS NULL AND user_mean IS NULL
"""

BASELINE_RMSE = f"WITH {PARSED_RATINGS_CTE}, {_TRAIN_TEST_SPLIT_CTE}" + "UNION ALL".join(
    f"""
SELECT '{method}' AS method, count(*) AS n, sqrt(avg(pow({method} - rating, 2))) AS rmse,
       avg(abs({method} - rating)) AS mae
FROM held_out WHERE item_mean IS NOT NULL AND user_mean IS NOT NULL
""" for method in ("global_mean", "item_mean", "user_mean")
)
