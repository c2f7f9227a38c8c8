SELECT ticker, data_pregao::VARCHAR AS data_particao, ano_mes, date, open, high, low, close, volume,
       data_extracao, versions, first_extracao
FROM $last_versions JOIN (
    SELECT ticker, data_pregao, count(DISTINCT (data_extracao, date)) AS versions,
           min(data_extracao) AS first_extracao
    FROM $keyed_rows GROUP BY ALL
) USING (ticker, data_pregao)
