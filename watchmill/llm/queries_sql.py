"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_DEDUP = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER preferred AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER preferred = 1 AS kept, sha256(content) AS text_sha256
FROM contents
WINDOW preferred AS (PARTITION BY content ORDER BY chars DESC, doc_id)
"""

LINE_DEDUP = r"""
WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS site_pages,
           doc_id, source, string_split(text, chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (SELECT page, source, site_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM pages)
), rated AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, content) AS line_pages,
           content <> '' AND line_pages >= 5 AND line_pages / site_pages > 0.01 AS dropped
    FROM lines
), cleaned AS (
    SELECT page, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
           count(*) AS n_lines, count(*) FILTER (dropped) AS n_lines_dropped
    FROM rated GROUP BY page
)
SELECT doc_id, source, text, coalesce(n_lines, 0) AS n_lines, coalesce(n_lines_dropped, 0) AS n_lines_dropped
FROM pages LEFT JOIN cleaned USING (page)
"""
