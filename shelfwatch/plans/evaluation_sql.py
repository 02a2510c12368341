"""DuckDB reference SQL for the ``evaluation`` queries with exact results."""

from shelfwatch.plans.inputs_sql import (
    VALID_VERDICTS_CTE,
    FEED_RATINGS_CTE,
    PREDICTIONS_CTE,
    VALID_SITES_CTE,
)

_LATEST_PREDICTIONS_CTE = f"""{FEED_RATINGS_CTE}, {PREDICTIONS_CTE},
latest AS (
    SELECT * FROM predictions QUALIFY 1 = row_number() OVER (
        PARTITION BY model_name, item_id, user_id ORDER BY predicted_at DESC, prediction_id DESC)
)"""
_CLASSES_CTE = f"""{VALID_VERDICTS_CTE},
classes AS (SELECT model_name, actual AS label FROM decided UNION SELECT model_name, predicted FROM decided)"""
_SCORED_CTE = (
    "scored AS (SELECT * FROM site_verdicts WHERE actual IN (0, 1) AND isfinite(score))"
)

PREDICTION_ERRORS = f"""
WITH {FEED_RATINGS_CTE}, {PREDICTIONS_CTE}
SELECT prediction_id, event_id, model_name, item_id, user_id, prediction, rating,
       (prediction - rating) * (prediction - rating) AS squared_error
FROM predictions JOIN ratings USING (item_id, user_id)
"""

PREDICTION_RMSE = f"""
WITH {_LATEST_PREDICTIONS_CTE},
by_match AS (
    SELECT model_name, count(*) AS n, sqrt(avg(pow(prediction - rating, 2))) AS rmse
    FROM predictions JOIN ratings USING (item_id, user_id) GROUP BY ALL
),
by_rating AS (
    SELECT model_name, count(*) AS n, sqrt(avg(pow(prediction - rating, 2))) AS rmse
    FROM latest JOIN ratings USING (item_id, user_id) GROUP BY ALL
)
SELECT model_name, coalesce(by_match.n, 0) AS n_matches, by_match.rmse AS rmse_matches,
       coalesce(by_rating.n, 0) AS n_ratings, by_rating.rmse
FROM (SELECT DISTINCT model_name FROM rating_predictions)
LEFT JOIN by_match USING (model_name) LEFT JOIN by_rating USING (model_name)
"""

RMSE_BY_SUPPORT = f"""
WITH {_LATEST_PREDICTIONS_CTE},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS of_book, count(*) OVER (PARTITION BY user_id) AS of_user
    FROM ratings
)
SELECT model_name,
       CASE WHEN of_book <= 10 THEN '1-10' WHEN of_book <= 100 THEN '11-100' ELSE '101+' END AS item_band,
       CASE WHEN of_user <= 10 THEN '1-10' WHEN of_user <= 100 THEN '11-100' ELSE '101+' END AS user_band,
       count(*) AS n, sqrt(avg(pow(prediction - rating, 2))) AS rmse, avg(abs(prediction - rating)) AS mae
FROM latest JOIN counted USING (item_id, user_id) GROUP BY ALL
"""

RANKING_QUALITY = f"""
WITH {_LATEST_PREDICTIONS_CTE},
listed AS (
    SELECT model_name, user_id, gain,
           row_number() OVER (PARTITION BY model_name, user_id ORDER BY prediction DESC, item_id) AS given,
           row_number() OVER (PARTITION BY model_name, user_id ORDER BY gain DESC) AS best
    FROM latest JOIN (SELECT item_id, user_id, greatest(max(rating), 0) AS gain FROM ratings GROUP BY ALL)
    USING (item_id, user_id)
),
readers AS (
    SELECT model_name, user_id, sum(gain / log2(given + 1)) FILTER (given <= 10) AS worth,
           sum(gain / log2(best + 1)) FILTER (best <= 10) AS ideal
    FROM listed GROUP BY ALL HAVING count(*) >= 2 AND ideal > 0
)
SELECT model_name, count(*) AS n_users, avg(worth / ideal) AS ndcg FROM readers GROUP BY ALL
"""

VERDICT_ACCURACY = """
SELECT model_name, count(*) FILTER (isfinite(actual) AND isfinite(predicted)) AS n,
       count(*) FILTER (isfinite(actual) AND actual = predicted) AS n_correct,
       n_correct / nullif(n, 0) AS accuracy, 1 - accuracy AS test_error
FROM site_verdicts GROUP BY model_name
"""

CLASS_LABELS = f"WITH {_CLASSES_CTE} SELECT * FROM classes"

CONFUSION_MATRIX = f"""
WITH {_CLASSES_CTE},
cells AS (SELECT model_name, a.label AS actual, b.label AS predicted FROM classes a JOIN classes b USING (model_name))
SELECT model_name, actual, predicted, count(verdict_id) AS n
FROM cells LEFT JOIN decided USING (model_name, actual, predicted) GROUP BY ALL
"""

CLASS_REPORT = f"""
WITH {_CLASSES_CTE}
SELECT model_name, label,
       count(*) FILTER (actual = label AND predicted = label) AS tp,
       count(*) FILTER (actual <> label AND predicted = label) AS fp,
       count(*) FILTER (actual = label AND predicted <> label) AS fn,
       count(*) FILTER (actual <> label AND predicted <> label) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       fp / nullif(fp + tn, 0) AS fpr
FROM classes JOIN decided USING (model_name) GROUP BY model_name, label
"""

CLASS_REPORT_SWAPPED = f"""
WITH {VALID_VERDICTS_CTE},
reported AS (SELECT DISTINCT model_name, predicted AS label FROM decided),
cells AS (
    SELECT model_name, a.label, b.label AS other, count(*) FILTER (predicted = a.label AND actual = b.label) AS n
    FROM reported a JOIN reported b USING (model_name) JOIN decided USING (model_name) GROUP BY ALL
)
SELECT model_name, label, matrix_row,
       coalesce(avg(CAST(predicted = label AS INTEGER)) FILTER (actual = label), 0) AS printed_precision,
       avg(CAST(actual = label AS INTEGER)) FILTER (predicted <> label) AS printed_fpr
FROM (SELECT model_name, label, list(n ORDER BY other) AS matrix_row FROM cells GROUP BY ALL)
JOIN decided USING (model_name) GROUP BY ALL
"""

PREVIEW_VERDICTS = """
SELECT model_name,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY scored_at DESC, verdict_id DESC) AS INTEGER)
       AS position, verdict_id, site_id, actual, predicted, features
FROM (SELECT DISTINCT * FROM site_verdicts) LEFT JOIN site_checks USING (site_id) QUALIFY position <= 5
"""

THRESHOLD_CURVE = f"""
WITH {_SCORED_CTE},
curve AS (
    SELECT DISTINCT model_name, score AS threshold,
           count(*) FILTER (actual = 1) OVER above AS tp, count(*) FILTER (actual = 0) OVER above AS fp
    FROM scored WINDOW above AS (PARTITION BY model_name ORDER BY score DESC)
)
SELECT *, tp / nullif(max(tp) OVER model, 0) AS tpr, fp / nullif(max(fp) OVER model, 0) AS fpr,
       tp / (tp + fp) AS "precision"
FROM curve WINDOW model AS (PARTITION BY model_name)
"""

ROC_AUC = f"""
WITH {_SCORED_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank
    FROM scored
)
SELECT model_name, count(*) FILTER (actual = 1) AS n_positive, count(*) FILTER (actual = 0) AS n_negative,
       (sum(mid_rank * actual) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY model_name
"""

SCORE_CALIBRATION = f"""
WITH {_SCORED_CTE}
SELECT model_name, CAST(least(greatest(floor(score * 10), 0), 9) AS INTEGER) AS band, count(*) AS n,
       avg(score) AS mean_score, avg(actual) AS positive_share, avg(pow(score - actual, 2)) AS brier
FROM scored GROUP BY ALL
"""

MODEL_DISAGREEMENT = f"""
WITH {VALID_VERDICTS_CTE},
answers AS (
    SELECT *, actual = predicted AS correct FROM decided
    QUALIFY row_number() OVER (PARTITION BY model_name, site_id ORDER BY scored_at DESC, verdict_id DESC) = 1
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_sites,
       count(*) FILTER (a.correct AND b.correct) AS both_right,
       count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
       count(*) FILTER (NOT a.correct AND b.correct) AS only_b_right,
       count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong,
       count(*) FILTER (a.predicted <> b.predicted) AS n_differ
FROM answers a JOIN answers b ON a.site_id = b.site_id AND a.model_name < b.model_name GROUP BY ALL
"""

ERRORS_BY_FEATURE = f"""
WITH {VALID_VERDICTS_CTE}, {VALID_SITES_CTE}
SELECT model_name, slot, value, count(*) AS n, count(*) FILTER (actual <> predicted) AS n_wrong,
       n_wrong / n AS error_rate
FROM decided JOIN slot_values USING (site_id) JOIN categories USING (slot, value) GROUP BY model_name, slot, value
"""
