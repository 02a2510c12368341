"""DuckDB SQL common table expressions (CTEs) that parse and validate the query inputs."""

_ASCII_SPACE = r"[\t-\r ]"
_UNICODE_SPACE = r"[\t-\r\x{85}\p{Z}]"
_DECIMAL = (
    rf"{_ASCII_SPACE}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_ASCII_SPACE}*"
)


def md5_hash_sql(*keys: str) -> str:
    """Return the SQL expression for the integer hash that ``md5_bucket`` uses with seed 0."""
    return f"CAST('0x' || substr(md5(concat_ws('|', 0, {', '.join(keys)})), 1, 8) AS BIGINT)"


def _strip_sql(expr: str, chars_to_remove: str, whitespace: str) -> str:
    return f"regexp_replace(regexp_replace({expr}, '[{chars_to_remove}]', '', 'g'), '^{whitespace}+|{whitespace}+$', '', 'g')"


def _parse_integer_sql(field: str, chars_to_remove: str, integer_type: str) -> str:
    stripped = _strip_sql(field, chars_to_remove, _UNICODE_SPACE)
    return f"CASE WHEN regexp_full_match({stripped}, '[+-]?[0-9]+') THEN TRY_CAST({stripped} AS {integer_type}) END"


_QUOTES = "''\""
_ITEM_KEY = """TRY_CAST(left(array_to_string(list_transform(
        regexp_extract_all(hex(encode(isbn)), '..'),
        lambda byte: CASE WHEN byte BETWEEN '30' AND '39' THEN byte[2]
                          ELSE CAST(CAST('0x' || byte AS INTEGER) AS VARCHAR)[1] END
    ), ''), 9) AS BIGINT)"""
_USER_ID = _parse_integer_sql("fields[1]", '"', "BIGINT")
_RATING = _parse_integer_sql("fields[3]", '",', "INTEGER")
_TITLE = _strip_sql("fields[2]", '"', _UNICODE_SPACE)

PARSED_RATINGS_CTE = f"""
parsed_ratings AS (
    SELECT line_id, file_name, {_strip_sql("fields[2]", _QUOTES, _ASCII_SPACE)} AS isbn,
           {_ITEM_KEY} AS item_id, {_USER_ID} AS user_id, {_RATING} AS rating,
           CASE WHEN coalesce(line, '') = '' THEN 'empty' WHEN len(fields) < 3 THEN 'too_few_fields'
                WHEN isbn = '' THEN 'bad_key' WHEN user_id IS NULL OR rating IS NULL THEN 'bad_number'
                ELSE 'ok' END AS status
    FROM (SELECT *, string_split(line, ';') AS fields FROM rating_lines)
),
ratings AS (SELECT line_id, item_id, user_id, rating FROM parsed_ratings WHERE status = 'ok')"""

CATALOGUE_ENTRIES_CTE = f"""
parsed_books AS (
    SELECT line_id, file_name, {_strip_sql("fields[1]", _QUOTES, _ASCII_SPACE)} AS isbn,
           {_ITEM_KEY} AS item_id, {_TITLE} AS title,
           CASE WHEN coalesce(line, '') = '' THEN 'empty' WHEN len(fields) < 2 THEN 'too_few_fields'
                WHEN isbn = '' THEN 'bad_key' ELSE 'ok' END AS status
    FROM (SELECT *, string_split(line, ';') AS fields FROM book_lines)
),
entries AS (SELECT line_id, item_id, title FROM parsed_books WHERE status = 'ok')"""

PARSED_EXAMPLES_CTE = f"""
parsed_sites AS (
    SELECT line_id, file_name,
           CAST(CASE fields[31] WHEN '-1' THEN 0 WHEN '1' THEN 1 END AS DOUBLE) AS label,
           list_transform(fields[1:30], lambda field:
               CASE WHEN regexp_full_match(field, '{_DECIMAL}') THEN TRY_CAST(field AS DOUBLE) END) AS features,
           CASE WHEN coalesce(line, '') = '' THEN 'empty' WHEN len(fields) < 31 THEN 'too_few_fields'
                WHEN len(list_filter(features, lambda x: isfinite(x))) < 30 THEN 'bad_number'
                WHEN label IS NULL THEN 'bad_class' ELSE 'ok' END AS status
    FROM (SELECT *, string_split(line, ',') AS fields FROM site_lines)
),
examples AS (SELECT line_id, label, features FROM parsed_sites WHERE status = 'ok')"""

FEED_RATINGS_CTE = """
ratings AS (
    SELECT * FROM rating_events WHERE item_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL
)"""

PREDICTIONS_CTE = """
predictions AS (
    SELECT * FROM rating_predictions WHERE item_id IS NOT NULL AND user_id IS NOT NULL AND isfinite(prediction)
)"""

VALID_VERDICTS_CTE = """
decided AS (SELECT * FROM site_verdicts WHERE isfinite(actual) AND isfinite(predicted))"""

VALID_SITES_CTE = """
sites AS (
    SELECT * FROM site_checks WHERE len(features) = 30 AND len(list_filter(features, lambda x: isfinite(x))) = 30
),
slot_values AS (
    SELECT site_id, label, CAST(unnest(range(30)) AS INTEGER) AS slot, unnest(features) AS value FROM sites
),
categories AS (
    SELECT slot, CAST(row_number() OVER (PARTITION BY slot ORDER BY value <> 0, value) - 1 AS INTEGER)
           AS category_index, value, count(*) AS n_sites
    FROM slot_values GROUP BY slot, value QUALIFY count(*) OVER (PARTITION BY slot) <= 4
)"""
