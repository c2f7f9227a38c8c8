WITH cells AS (FROM text_bars),
united AS (
    SELECT *, 'raw_bars' AS origin, 1 AS precedence FROM raw_bars
    UNION ALL BY NAME
    SELECT *, 'text_bars' AS origin, 2 AS precedence FROM $typed_cells
    UNION ALL BY NAME
    SELECT ticker, make_timestamp_ns(date)::VARCHAR AS date,
           open::DOUBLE AS open, high::DOUBLE AS high, low::DOUBLE AS low, close::DOUBLE AS close,
           adj_close::DOUBLE AS adj_close, try_cast(trunc(volume) AS BIGINT) AS volume,
           (data_extracao::VARCHAR)[:19] AS data_extracao, 'legacy_bars' AS origin, 3 AS precedence
    FROM legacy_bars
)
SELECT ticker, try_cast(date[:10] AS DATE) AS data_pregao,
       if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low, if(isfinite(close), close, NULL) AS close,
       if(isfinite(adj_close), adj_close, NULL) AS adj_close, volume, data_extracao, origin
FROM united WHERE ticker IS NOT NULL AND data_pregao::VARCHAR = date[:10]
QUALIFY row_number() OVER (
    PARTITION BY ticker, data_pregao ORDER BY data_extracao DESC, precedence, date DESC) = 1
