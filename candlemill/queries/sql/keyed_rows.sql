-- Raw rows with a ticker and a real day, and without non-finite prices.
SELECT ticker, try_cast(date[:10] AS DATE) AS data_pregao, date[:7] AS ano_mes, date, data_extracao,
       if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low, if(isfinite(close), close, NULL) AS close, volume
FROM raw_bars
WHERE ticker IS NOT NULL AND data_pregao::VARCHAR = date[:10]
