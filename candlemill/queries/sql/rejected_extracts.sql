WITH files AS (
    SELECT DISTINCT file_id, fetched_at,
           list_filter(string_split_regex(content, '\r?\n'), lambda line: line <> '') AS lines,
           string_split(replace(lower(lines[1]), ' ', '_'), ',') AS header,
           CASE WHEN symbol IS NULL THEN 'no_symbol' WHEN header IS NULL THEN 'no_content'
                WHEN list_unique(header) < len(header) THEN 'clashing_columns'
                WHEN NOT list_contains(header, 'date') THEN 'no_date_column' END AS reason
    FROM extract_files
),
clashes AS (
    SELECT file_id, string_agg(name, ',' ORDER BY name) AS names
    FROM (
        SELECT file_id, name FROM (SELECT file_id, unnest(header) AS name FROM files)
        GROUP BY ALL HAVING count(*) > 1
    )
    GROUP BY file_id
),
lines AS (
    SELECT file_id, fetched_at, header, unnest(lines) AS text,
           generate_subscripts(lines, 1)::INT AS line_no
    FROM files WHERE reason IS NULL
),
checked_lines AS (
    SELECT *, string_split(text, ',') AS cells, cells[list_position(header, 'date')][:10] AS day,
           CASE WHEN len(cells) <> len(header) THEN 'cell_count'
                WHEN try_cast(day AS DATE)::VARCHAR IS DISTINCT FROM day THEN 'bad_date' END AS reason
    FROM lines WHERE line_no > 1
)
SELECT file_id, fetched_at, line_no, reason, text, NULL::VARCHAR AS clashing_columns
FROM checked_lines WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, fetched_at, NULL, reason, lines[1], if(reason = 'clashing_columns', names, NULL)
FROM files LEFT JOIN clashes USING (file_id) WHERE reason IS NOT NULL
