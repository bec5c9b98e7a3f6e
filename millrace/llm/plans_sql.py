"""DuckDB SQL implementations of the exact corpus reports. Requires a view for each table."""


def _lower_ascii(sql_expr: str) -> str:
    return f"translate({sql_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


_TEXT_SQL = _lower_ascii("coalesce(text, '')")
_WORDS_SQL = rf"regexp_extract_all({_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_HOST_SQL = _lower_ascii("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")

URL_VERDICTS = f"""
WITH rules (host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), urls AS (
    SELECT page_id, {_HOST_SQL} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

# The leading columns of ``license_labels``, which do not depend on notice matching.
LICENSE_NAMES = f"""
WITH names (phrase, label) AS (
    VALUES (['mit', 'license'], 'mit'), (['apache', 'license'], 'apache'),
           (['general', 'public', 'license'], 'gpl')
), docs AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), places AS (
    SELECT doc_id, label,
           unnest([i FOR i IN range(len(words)) IF words[i + 1 : i + len(phrase)] = phrase])
               AS start
    FROM docs JOIN names ON list_has_all(words, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base,
       min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size
    FROM benchmark
), item_windows AS (
    SELECT item_id, unnest([words[i + 1 : i + size] FOR i IN range(len(words) - size + 1)]) AS gram
    FROM items WHERE size > 0
), doc_windows AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS start,
           unnest([words[i + 1 : i + size] FOR i IN range(len(words) - size + 1)]) AS gram
    FROM docs JOIN (SELECT DISTINCT size FROM items) ON size BETWEEN 1 AND len(words)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
    FROM doc_windows JOIN item_windows USING (gram)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           CASE WHEN strlen(html) >= 1000
                THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM payloads
"""
