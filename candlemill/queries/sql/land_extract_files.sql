WITH files AS (
    SELECT *, list_filter(string_split_regex(content, '\r?\n'), lambda line: line <> '') AS lines,
           string_split(replace(lower(lines[1]), ' ', '_'), ',') AS header
    FROM extract_files WHERE symbol IS NOT NULL
),
lines AS (
    SELECT file_id, fetched_at, replace(symbol, '.SA', '') AS ticker, header,
           string_split(unnest(lines), ',') AS cells, generate_subscripts(lines, 1) AS line_no
    FROM files WHERE list_unique(header) = len(header)
),
named AS (
    SELECT *, cells[list_position(header, 'date')] AS date
    FROM lines WHERE line_no > 1 AND len(cells) = len(header)
)
SELECT date[:10] AS data_particao, ticker, date,
       nullif(cells[list_position(header, 'open')], '') AS open,
       nullif(cells[list_position(header, 'high')], '') AS high,
       nullif(cells[list_position(header, 'low')], '') AS low,
       nullif(cells[list_position(header, 'close')], '') AS close,
       nullif(cells[list_position(header, 'adj_close')], '') AS adj_close,
       nullif(cells[list_position(header, 'volume')], '') AS volume,
       (fetched_at::VARCHAR)[:19] AS data_extracao, file_id
FROM named WHERE try_cast(date[:10] AS DATE)::VARCHAR = date[:10]
QUALIFY row_number() OVER (
    PARTITION BY ticker, date[:10] ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1
