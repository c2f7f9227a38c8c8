-- Bars, numbered from 1 along each ticker.
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY data_pregao) AS number FROM $bars
