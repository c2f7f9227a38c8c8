WITH files AS (
    SELECT DISTINCT extract_id,
           list_filter(string_split_regex(content, '\r?\n'), lambda line: line <> '') AS lines
    FROM wide_extracts
),
lines AS (
    SELECT extract_id, string_split(lower(lines[1]), ',') AS fields,
           string_split(replace(lines[2], '.SA', ''), ',') AS tickers,
           string_split(unnest(lines), ',') AS parts, generate_subscripts(lines, 1)::INT AS line_no
    FROM files
),
single_cells AS (
    SELECT extract_id, line_no, try_cast(parts[1][:10] AS DATE) AS data_pregao,
           unnest(fields) AS field, unnest(tickers) AS ticker, unnest(parts) AS cell,
           generate_subscripts(parts, 1) AS place
    FROM lines
    WHERE line_no > 2 AND len(fields) = len(tickers) AND len(parts) = len(fields)
      AND data_pregao::VARCHAR = parts[1][:10]
),
cells AS (
    SELECT extract_id, line_no, ticker, data_pregao,
           arg_min(cell, place) FILTER (field = 'open') AS open,
           arg_min(cell, place) FILTER (field = 'high') AS high,
           arg_min(cell, place) FILTER (field = 'low') AS low,
           arg_min(cell, place) FILTER (field = 'close') AS close,
           arg_min(cell, place) FILTER (field = 'volume') AS volume
    FROM single_cells WHERE place > 1 GROUP BY ALL
)
SELECT * FROM $typed_cells WHERE coalesce(open, high, low, close, volume) IS NOT NULL
