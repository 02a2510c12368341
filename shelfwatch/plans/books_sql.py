"""DuckDB reference SQL for the ``books`` queries with exact results."""

from shelfwatch.plans.inputs_sql import (
    CATALOGUE_ENTRIES_CTE,
    PARSED_RATINGS_CTE,
    FEED_RATINGS_CTE,
)

_TITLED_STATS_CTE = f"""{PARSED_RATINGS_CTE}, {CATALOGUE_ENTRIES_CTE},
titled AS (
    SELECT line_id, item_id, title, count(*) AS rating_count, CAST(sum(rating) AS DOUBLE) / count(*) AS avg_rating
    FROM entries JOIN (SELECT item_id, rating FROM ratings) USING (item_id) GROUP BY ALL
)"""

BOOK_RATING_REPORT = f"""
WITH {_TITLED_STATS_CTE} SELECT row_number() OVER (ORDER BY item_id, title, line_id) AS position, * FROM titled
"""

SUPPORTED_BOOKS = (
    f"WITH {_TITLED_STATS_CTE} SELECT * FROM titled WHERE rating_count > 100"
)

MOST_RATED_BOOKS = f"""
WITH {_TITLED_STATS_CTE}
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, item_id, title) AS INTEGER) AS position,
       * EXCLUDE (line_id)
FROM titled QUALIFY position <= 10
"""

TOP_RATED_BOOKS = f"""
WITH {_TITLED_STATS_CTE}
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, title DESC, item_id) AS INTEGER) AS position,
       * EXCLUDE (line_id)
FROM titled WHERE rating_count > 100 QUALIFY position <= 10
"""

TOP_RATED_BOOKS_BY_TEXT = f"""
WITH {_TITLED_STATS_CTE}, keyed AS (SELECT *, printf('%.3f', avg_rating) || ' ' || title AS sort_key FROM titled)
SELECT CAST(row_number() OVER (ORDER BY sort_key DESC, item_id) AS INTEGER) AS position, * EXCLUDE (line_id)
FROM keyed WHERE rating_count > 100 QUALIFY position <= 10
"""

TOP_RATED_WEIGHTED = f"""
WITH {PARSED_RATINGS_CTE}, {CATALOGUE_ENTRIES_CTE},
marks AS (SELECT item_id, CAST(rating AS DOUBLE) AS mark FROM ratings WHERE rating <> 0),
scored AS (
    SELECT item_id, title, count(*) AS mark_count, sum(mark) / count(*) AS avg_mark,
           (sum(mark) + 100 * (SELECT sum(mark) / count(*) FROM marks)) / (count(*) + 100) AS score
    FROM marks JOIN (SELECT item_id, arg_max(title, line_id) AS title FROM entries GROUP BY ALL) USING (item_id)
    GROUP BY item_id, title
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, item_id) AS INTEGER) AS position, *
FROM scored QUALIFY position <= 10
"""

ITEM_RATING_STATS = f"""
WITH {FEED_RATINGS_CTE} SELECT item_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM ratings GROUP BY ALL
"""

USER_RATING_STATS = f"""
WITH {FEED_RATINGS_CTE}
SELECT user_id, count(*) AS rating_count, count(DISTINCT item_id) AS n_books,
       count(*) FILTER (rating = 0) AS zero_count, avg(rating) AS avg_rating,
       avg(rating) FILTER (rating <> 0) AS avg_nonzero, avg(book_mean) AS avg_book_mean
FROM (SELECT *, avg(rating) OVER (PARTITION BY item_id) AS book_mean FROM ratings) GROUP BY user_id
"""

SUPPORTED_BOOK_SPREAD = f"""
WITH {FEED_RATINGS_CTE},
ranked AS (
    SELECT item_id, rating, count(*) OVER (PARTITION BY item_id, rating) AS alike,
           cume_dist() OVER (PARTITION BY item_id ORDER BY rating) AS share
    FROM ratings
)
SELECT item_id, count(*) AS rating_count, avg(rating) AS avg_rating, stddev_samp(rating) AS stddev,
       avg(CAST(rating = 0 AS INTEGER)) AS zero_share, min(rating) FILTER (share >= 0.25) AS q1,
       min(rating) FILTER (share >= 0.5) AS median, min(rating) FILTER (share >= 0.75) AS q3,
       first(rating ORDER BY alike DESC, rating) AS commonest
FROM ranked GROUP BY item_id HAVING rating_count > 100
"""

CO_RATED_BOOKS = f"""
WITH {FEED_RATINGS_CTE},
reads AS (
    SELECT item_id, user_id, count(*) OVER book AS readers FROM ratings GROUP BY item_id, user_id
    WINDOW book AS (PARTITION BY item_id) QUALIFY sum(count(*)) OVER book > 100
),
shared AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n_common,
           count(*) / (a.readers + b.readers - count(*)) AS jaccard
    FROM reads a JOIN reads b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id, a.readers, b.readers
)
SELECT item_id,
       CAST(row_number() OVER (PARTITION BY item_id ORDER BY jaccard DESC, other_item_id) AS INTEGER) AS position,
       other_item_id, n_common, jaccard
FROM shared QUALIFY position <= 10
"""

RATINGS_DENSE_CORE = f"""
WITH RECURSIVE {FEED_RATINGS_CTE},
passes AS (
    SELECT 0 AS pass, item_id, user_id, count(*) AS n_ratings,
           count(*) OVER (PARTITION BY item_id) AS book_users, count(*) OVER (PARTITION BY user_id) AS user_books
    FROM ratings GROUP BY item_id, user_id
    UNION ALL
    SELECT pass + 1, item_id, user_id, n_ratings,
           count(*) OVER (PARTITION BY item_id), count(*) OVER (PARTITION BY user_id)
    FROM (SELECT *, min(least(book_users, user_books)) OVER () AS thinnest FROM passes)
    WHERE thinnest < 5 AND least(book_users, user_books) >= 5
)
SELECT * EXCLUDE (pass) FROM passes QUALIFY min(least(book_users, user_books)) OVER (PARTITION BY pass) >= 5
"""

RATING_GRAPH_COMPONENTS = f"""
WITH RECURSIVE {FEED_RATINGS_CTE},
links AS (
    SELECT 'item' AS side, item_id AS id, 'user' AS other_side, user_id AS other_id FROM ratings
    UNION SELECT 'user', user_id, 'item', item_id FROM ratings
),
reached AS (
    SELECT DISTINCT 'item' AS side, item_id AS id, item_id AS component FROM ratings
    WHERE item_id NOT IN (SELECT item_id FROM ratings QUALIFY item_id > min(item_id) OVER (PARTITION BY user_id))
    UNION SELECT other_side, other_id, component FROM reached JOIN links USING (side, id)
)
SELECT *, count(*) FILTER (side = 'item') OVER members AS n_books,
       count(*) FILTER (side = 'user') OVER members AS n_users
FROM (SELECT side, id, min(component) AS component FROM reached GROUP BY ALL)
WINDOW members AS (PARTITION BY component)
"""

_BIAS_ITERATION_CTES = ",".join(f"""
items_{iteration} AS MATERIALIZED (
    SELECT item_id, count(*) AS n_ratings, sum(surplus - bias) / (1.1 * count(*)) AS bias
    FROM centred JOIN users_{iteration - 1} USING (user_id) GROUP BY item_id
),
users_{iteration} AS MATERIALIZED (
    SELECT user_id, count(*) AS n_ratings, sum(surplus - bias) / (1.1 * count(*)) AS bias
    FROM centred JOIN items_{iteration} USING (item_id) GROUP BY user_id
)""" for iteration in range(1, 11))

RATING_BIASES = f"""
WITH {FEED_RATINGS_CTE},
centred AS MATERIALIZED (SELECT item_id, user_id, rating - avg(rating) OVER () AS surplus FROM ratings),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM ratings), {_BIAS_ITERATION_CTES}
SELECT 'item' AS side, item_id AS id, n_ratings, bias FROM items_10
UNION ALL SELECT 'user', user_id, n_ratings, bias FROM users_10
"""
