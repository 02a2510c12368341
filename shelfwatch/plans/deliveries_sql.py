"""DuckDB reference SQL for the ``deliveries`` queries."""

from shelfwatch.plans.inputs_sql import (
    CATALOGUE_ENTRIES_CTE,
    PARSED_EXAMPLES_CTE,
    PARSED_RATINGS_CTE,
)

_PARSED_CTES = f"{PARSED_RATINGS_CTE}, {CATALOGUE_ENTRIES_CTE}, {PARSED_EXAMPLES_CTE}"
_STATUSES_CTE = """
statuses AS (
    SELECT 'rating_lines' AS source, file_name, status, line_id FROM parsed_ratings
    UNION ALL SELECT 'book_lines', file_name, status, line_id FROM parsed_books
    UNION ALL SELECT 'site_lines', file_name, status, line_id FROM parsed_sites
)"""
# A record with embedded line breaks becomes multiple lines when written to a text file.
_TEXT_FILE_CTES = ", ".join(rf"""{table} AS (
    SELECT line_id, file_name, unnest(regexp_split_to_array(line || chr(10), '\r\n|\r|\n')[:-2]) AS line
    FROM main.{table} WHERE line IS NOT NULL
)""" for table in ("rating_lines", "book_lines", "site_lines"))

INGEST_RATINGS = f"WITH {PARSED_RATINGS_CTE} SELECT * FROM ratings"

INGEST_BOOKS = f"WITH {CATALOGUE_ENTRIES_CTE} SELECT * FROM entries"

INGEST_SITES = f"WITH {PARSED_EXAMPLES_CTE} SELECT * FROM examples"

LOAD_TEXT_FOLDERS = f"""
WITH {_TEXT_FILE_CTES}, {_PARSED_CTES}, {_STATUSES_CTE},
sizes AS (
    SELECT 'rating_lines' AS source, sum(strlen(line)) AS n_bytes FROM rating_lines
    UNION ALL SELECT 'book_lines', sum(strlen(line)) FROM book_lines
    UNION ALL SELECT 'site_lines', sum(strlen(line)) FROM site_lines
)
SELECT source, count(status) AS n_lines, CAST(coalesce(n_bytes, 0) AS BIGINT) AS n_bytes,
       count(*) FILTER (status = 'ok') AS n_loaded, count(*) FILTER (status <> 'ok') AS n_rejected
FROM sizes LEFT JOIN statuses USING (source) GROUP BY source, sizes.n_bytes
"""

VALIDATE_INPUT_FILES = f"""
WITH {_PARSED_CTES}, {_STATUSES_CTE}
SELECT source, file_name, status, count(*) AS n_lines, min(line_id) AS first_line_id FROM statuses GROUP BY ALL
"""

NORMALIZE_ITEM_KEYS = f"""
WITH {PARSED_RATINGS_CTE}, {CATALOGUE_ENTRIES_CTE},
spellings AS (
    SELECT line, split_part(line, ';', 2) AS raw_isbn, item_id FROM rating_lines JOIN parsed_ratings USING (line_id)
    UNION ALL SELECT line, split_part(line, ';', 1), item_id FROM book_lines JOIN parsed_books USING (line_id)
)
SELECT raw_isbn, item_id, count(*) AS n_lines FROM spellings WHERE contains(line, ';') GROUP BY ALL
"""

ITEM_KEY_COLLISIONS = f"""
WITH {PARSED_RATINGS_CTE}, {CATALOGUE_ENTRIES_CTE}
SELECT item_id, count(*) AS n_entries, count(DISTINCT isbn) AS n_isbns, count(DISTINCT title) AS n_titles,
       min(isbn) AS first_isbn, max(isbn) AS last_isbn,
       (SELECT count(*) FROM ratings WHERE ratings.item_id = parsed_books.item_id) AS rating_count
FROM parsed_books WHERE status = 'ok' GROUP BY item_id HAVING n_isbns > 1
"""

CATALOGUE_GAPS = f"""
WITH {PARSED_RATINGS_CTE}, {CATALOGUE_ENTRIES_CTE}
SELECT item_id, 'uncatalogued' AS gap, count(*) AS rating_count, count(DISTINCT user_id) AS n_users, 0 AS n_entries
FROM ratings ANTI JOIN entries USING (item_id) GROUP BY item_id
UNION ALL
SELECT item_id, 'unrated', 0, 0, count(*) FROM entries ANTI JOIN ratings USING (item_id) GROUP BY item_id
"""
