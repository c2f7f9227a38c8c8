-- Writes to the raw layer since notices are kept.
SELECT DISTINCT ticker, data_particao, data_extracao FROM raw_bars
WHERE ticker IS NOT NULL AND data_particao IS NOT NULL AND data_extracao >= '2025-02-01'
