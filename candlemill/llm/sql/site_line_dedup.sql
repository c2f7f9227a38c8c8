WITH numbered AS MATERIALIZED (
    SELECT doc_id, source, text, row_number() OVER () AS page,
           count(*) OVER (PARTITION BY source) AS host_pages
    FROM documents
),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT * EXCLUDE (parts), unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT page, source, host_pages, string_split(text, chr(10)) AS parts FROM numbered)
    )
),
judged AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, content) AS line_pages,
           content <> '' AND line_pages >= 3 AND line_pages / host_pages > 0.02 AS boilerplate
    FROM lines
),
cleaned AS (
    SELECT page, count(*) FILTER (boilerplate) AS dropped,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT boilerplate), '') AS kept
    FROM judged GROUP BY page
)
SELECT doc_id, source, kept AS text, coalesce(dropped, 0) AS n_dropped_lines
FROM numbered LEFT JOIN cleaned USING (page)
