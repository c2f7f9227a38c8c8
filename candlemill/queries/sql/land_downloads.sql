WITH entries AS (
    SELECT download_id, fetched_at, replace(symbol, '.SA', '') AS ticker,
           unnest(bars) AS entry, generate_subscripts(bars, 1) AS entry_no
    FROM downloads
)
SELECT (entry.date::VARCHAR)[:if(entry.date = entry.date::DATE, 10, 19)] AS date,
       if(isfinite(entry.open), entry.open, NULL) AS open,
       if(isfinite(entry.high), entry.high, NULL) AS high,
       if(isfinite(entry.low), entry.low, NULL) AS low,
       if(isfinite(entry.close), entry.close, NULL) AS close,
       entry.volume AS volume, ticker, (fetched_at::VARCHAR)[:19] AS data_extracao,
       entry.date::DATE::VARCHAR AS data_particao
FROM entries JOIN symbols USING (ticker)
WHERE fetched_at::DATE - entry.date::DATE BETWEEN 1 AND 30
QUALIFY row_number() OVER (
    PARTITION BY ticker, entry.date::DATE
    ORDER BY fetched_at DESC, download_id DESC, entry_no DESC) = 1
