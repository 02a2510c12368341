"""DuckDB reference SQL for the ``backfills`` queries that need no model, computed over the full tables."""

from shelfwatch.plans.inputs_sql import (
    CATALOGUE_ENTRIES_CTE,
    VALID_VERDICTS_CTE,
    FEED_RATINGS_CTE,
    PREDICTIONS_CTE,
)

CURRENT_RATINGS = f"""
WITH {FEED_RATINGS_CTE}
SELECT item_id, user_id, rating, event_id FROM ratings QUALIFY 1 = row_number() OVER (
    PARTITION BY item_id, user_id ORDER BY coalesce(rated_at, received_at) DESC, event_id DESC)
"""

CURRENT_CATALOGUE = f"""
WITH {CATALOGUE_ENTRIES_CTE}
SELECT item_id, arg_max(title, line_id) AS title, max(line_id) AS line_id, min(line_id) AS first_line_id,
       count(*) AS n_entries
FROM entries GROUP BY item_id
"""

MONTHLY_ITEM_STATS = f"""
WITH {FEED_RATINGS_CTE}
SELECT month, item_id, count(*) AS new_count, CAST(sum(count(*)) OVER so_far AS BIGINT) AS rating_count,
       sum(sum(rating)) OVER so_far / sum(count(*)) OVER so_far AS avg_rating
FROM (SELECT *, CAST(date_trunc('month', received_at) AS DATE) AS month FROM ratings)
GROUP BY month, item_id WINDOW so_far AS (PARTITION BY item_id ORDER BY month)
"""

LANDED_RATINGS = f"""
WITH {FEED_RATINGS_CTE}
SELECT DISTINCT event_id, item_id, user_id, rating, received_at > rated_at + INTERVAL 24 HOURS AS is_late
FROM ratings
"""

DAILY_ITEM_STATS = f"""
WITH {FEED_RATINGS_CTE}
SELECT CAST(coalesce(rated_at, received_at) AS DATE) AS day, item_id, count(*) AS rating_count,
       avg(rating) AS avg_rating
FROM ratings GROUP BY ALL
"""

DAILY_PREDICTION_RMSE = f"""
WITH {FEED_RATINGS_CTE}, {PREDICTIONS_CTE}
SELECT model_name, CAST(predicted_at AS DATE) AS day, count(*) AS n, sqrt(avg(pow(prediction - rating, 2))) AS rmse
FROM predictions JOIN ratings USING (item_id, user_id)
WHERE received_at BETWEEN predicted_at AND predicted_at + INTERVAL 168 HOURS GROUP BY ALL
"""

DAILY_VERDICT_ACCURACY = f"""
WITH {VALID_VERDICTS_CTE}
SELECT model_name, CAST(scored_at AS DATE) AS day, count(*) AS n,
       avg(CAST(actual = predicted AS INTEGER)) AS accuracy,
       count(*) FILTER (actual = 0 AND predicted <> 0) AS n_missed,
       count(*) FILTER (predicted = 0 AND actual <> 0) AS n_false_alarms
FROM decided GROUP BY ALL
"""
