WITH firsts AS (
    SELECT * FROM $keyed_rows
    QUALIFY row_number() OVER (PARTITION BY ticker, data_pregao ORDER BY data_extracao, date) = 1
)
SELECT ticker, data_pregao, f.data_extracao AS first_extracao, l.data_extracao AS last_extracao,
       f.close AS first_close, l.close AS last_close,
       f.data_extracao >= (data_pregao + 2)::VARCHAR AS late,
       (f.open, f.high, f.low, f.close, f.volume)
           IS DISTINCT FROM (l.open, l.high, l.low, l.close, l.volume) AS corrected,
       f.close IS NOT NULL AND l.close IS NULL AS withdrawn
FROM firsts f JOIN $last_versions l USING (ticker, data_pregao)
WHERE late OR corrected
