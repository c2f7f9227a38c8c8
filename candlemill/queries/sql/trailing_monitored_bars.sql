SELECT ticker, data_pregao, company, open, high, low, close, volume
FROM $bars JOIN symbols USING (ticker)
WHERE data_pregao BETWEEN '2025-01-21' AND '2025-02-19'
