"""Reference DuckDB SQL for the corpus queries that have exact results, without the operators' optimizations."""


def _reachability_cte(nodes: str, edges: str) -> str:
    """Build a recursive CTE ``reach (id, other)`` of the ids reachable from ``nodes (id)`` via ``edges (a, b)``."""
    return f"reach AS (SELECT id, id AS other FROM {nodes} UNION SELECT id, b FROM reach JOIN {edges} ON other = a)"


_ASCII_LOWER_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WHITESPACE_TOKEN_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALNUM_TOKEN_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE vectors AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM vectors WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
),
links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y ON len(x.v) = len(y.v) AND x.id <> y.id
    WHERE list_cosine_similarity(x.v, y.v) >= 0.95
),
{_reachability_cte("vectors", "links")}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, min(other) AS component_id,
       min(other) = id AS kept
FROM reach GROUP BY id
"""

# Only valid for pages that declare no aliases.
URL_VERDICTS = f"""
WITH rules (verdict, domain, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
),
parts AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_LOWER_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict,
       NULL::VARCHAR AS alias_rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

REPEATED_SUBSTRINGS = f"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, {_WHITESPACE_TOKEN_PATTERN}) AS list FROM documents)
),
runs AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS run FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS seen FROM runs),
covered AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER_ARGS}), {_ALNUM_TOKEN_PATTERN}) AS list FROM documents
),
items AS (
    SELECT item_id, regexp_extract_all(translate(text, {_ASCII_LOWER_ARGS}), {_ALNUM_TOKEN_PATTERN}) AS list, least(len(list), 10) AS n
    FROM benchmark WHERE len(list) > 0
),
phrases AS (
    SELECT item_id, n, unnest([array_to_string(list[i:i + n - 1], ' ') FOR i IN range(1, len(list) - n + 2)]) AS phrase
    FROM items
),
spans AS (
    SELECT doc_id, n, unnest(range(1, len(list) - n + 2)) AS start,
           unnest([array_to_string(list[i:i + n - 1], ' ') FOR i IN range(1, len(list) - n + 2)]) AS phrase
    FROM docs JOIN (SELECT DISTINCT n FROM items) ON n <= len(list)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS place
    FROM spans JOIN phrases USING (n, phrase)
)
SELECT doc_id, any_value(len(list)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

WARC_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
),
referring AS (
    SELECT *,
           if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS target
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(target IS NULL, 'response', 'revisit') AS record_type,
       target AS refers_to
FROM referring
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id AS id, regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER_ARGS}), {_WHITESPACE_TOKEN_PATTERN}) AS list
    FROM documents
),
shingles AS (
    SELECT DISTINCT id,
           unnest([array_to_string(list[i:i + 4], ' ') FOR i IN range(1, greatest(len(list) - 3, 2))]) AS shingle
    FROM docs WHERE len(list) > 0
),
sizes AS (SELECT id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (id) GROUP BY id),
common AS (
    SELECT x.id AS a, y.id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle)
    WHERE x.id <> y.id GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.id = a JOIN sizes y ON y.id = b
    WHERE 100 * shared >= 75 * (x.n + y.n - shared)
),
{_reachability_cte("sizes", "links")}
SELECT id AS doc_id, n AS n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = id) AS n_links
FROM reach JOIN sizes USING (id) GROUP BY id, n
"""
